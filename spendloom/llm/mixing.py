"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source with a sampling rate of 1.4 contributes each document once, plus an extra copy with probability 0.4.
Independent draws would miss the target due to sampling variance. Instead, the flight phase takes a random walk over
the inclusion probabilities, preserving the expected word and document counts, until all but two are 0 or 1. Flights
run in parallel on small groups, then on the units those groups leave undecided. Only large documents can offset
another large one, so the few largest in each source are deferred to the landing phase, which rounds them together
with the last two undecided units.

Duplicate rows of a document contribute equally to both totals, so a flight over them always has the same outcome: a
fixed number are selected and at most one remains undecided. Only that row is sampled with the other documents.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    select_columns,
    union_all,
)
from spendloom.functions.sql import array_literal
from spendloom.llm.documents import KEY, select_with_doc_key, make_text_udf
from spendloom.llm.staging import materialize, materialize_with_cleanup
from spendloom.operators.numbering import with_row_numbers

UNITS_PER_FLIGHT = 2048

_UNIT_KEY = (*KEY, "source")
_UNIT_SCHEMA = (
    "doc_id long, text_hash long, source string, size long, flight long, chance double"
)
_DECISION_TOLERANCE = 1e-9
_MAX_DEFERRED_UNITS = 14
_LANDING_TOLERANCE = 0.001


def _null_space_direction(word_counts: list[int], doc_counts: list[int]) -> list[int]:
    """Return an update direction for three probabilities that preserves the expected word and document totals."""
    cross_product = [
        word_counts[i] * doc_counts[j] - word_counts[j] * doc_counts[i]
        for i, j in ((1, 2), (2, 0), (0, 1))
    ]
    return cross_product if any(cross_product) else [doc_counts[1], -doc_counts[0], 0]


def run_flight_phase(
    probs: list[float],
    word_counts: list[int],
    doc_counts: list[int],
    draws: list[float],
) -> list[float]:
    """Round all but at most two inclusion probabilities, preserving both totals and each unit's expected value."""
    probs, active_units = list(probs), []
    for unit, draw in enumerate(draws):
        if 0 < probs[unit] < 1:
            active_units.append(unit)
        if len(active_units) < 3:
            continue
        direction = _null_space_direction(
            [word_counts[i] for i in active_units],
            [doc_counts[i] for i in active_units],
        )
        unit_slopes = [(i, slope) for i, slope in zip(active_units, direction) if slope]
        max_forward = min(((slope > 0) - probs[i]) / slope for i, slope in unit_slopes)
        max_backward = min((probs[i] - (slope < 0)) / slope for i, slope in unit_slopes)
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, slope in unit_slopes:
            new_prob = probs[i] + step * slope
            probs[i] = (
                new_prob
                if _DECISION_TOLERANCE < new_prob < 1 - _DECISION_TOLERANCE
                else float(round(new_prob))
            )
        active_units = [i for i in active_units if 0 < probs[i] < 1]
    return probs


def run_landing_phase(
    probs: list[float], word_counts: list[int], doc_counts: list[int], draw: float = 0.0
) -> list[float]:
    """Round the few remaining fractional probabilities by enumerating all 0/1 outcomes.

    Among outcomes within two units of the expected document count, those with the lowest word count error (up to a
    tolerance) are sampled in proportion to their likelihood.
    """
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]
    errors, likelihoods = np.zeros((1, 2)), np.ones(1)
    for unit in undecided:
        prob, counts = probs[unit], np.array([word_counts[unit], doc_counts[unit]])
        errors = np.vstack([errors - prob * counts, errors + (1 - prob) * counts])
        likelihoods = np.concatenate([likelihoods * (1 - prob), likelihoods * prob])

    word_errors, doc_errors = np.abs(errors).T
    word_errors[doc_errors > (2 - _DECISION_TOLERANCE) * max(doc_counts)] = np.inf
    max_word_error = max(
        word_errors.min(),
        _LANDING_TOLERANCE * sum(word_counts[unit] for unit in undecided),
    )
    cumulative = np.cumsum(np.where(word_errors <= max_word_error, likelihoods, 0))
    outcome = int(np.searchsorted(cumulative, draw * cumulative[-1], side="right"))
    rounded = {unit: float(outcome >> bit & 1) for bit, unit in enumerate(undecided)}
    return [rounded.get(unit, prob) for unit, prob in enumerate(probs)]


def _run_flights(
    units: DataFrame, seed: int, level: int, deferred_count: int, lands: bool
) -> DataFrame:
    def sample_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("order", "ascending")])
        probs, word_counts, doc_counts = (
            group["chance"].to_pylist(),
            group["size"].to_pylist(),
            [1] * len(group),
        )
        draws = (
            np.random.default_rng(abs(group["order"][0].as_py()))
            .random(len(group))
            .tolist()
        )
        probs[deferred_count:] = run_flight_phase(
            *(
                values[deferred_count:]
                for values in (probs, word_counts, doc_counts, draws)
            )
        )
        probs = (
            run_landing_phase(probs, word_counts, doc_counts, draws[0])
            if lands
            else probs
        )
        return group.drop_columns(["order", "chance"]).append_column(
            "chance", pa.array(probs, pa.float64())
        )

    with_sort_key = with_columns(
        units, order=f"xxhash64({seed}L, {level}, {', '.join(_UNIT_KEY)})"
    )
    return materialize(
        with_sort_key.groupBy("source", "flight").applyInArrow(
            sample_group, _UNIT_SCHEMA
        ),
        "flights",
    )


def _sample_units(
    units: DataFrame, flight_count: int, per_flight: int, seed: int
) -> DataFrame:
    """Return the units whose final probability is 1. Flights are merged level by level until each source has one."""
    deferred_count = min(_MAX_DEFERRED_UNITS, per_flight // 4)
    fan_in = per_flight // (deferred_count + 2)
    selected_dfs = []
    while True:
        flight_results = _run_flights(
            units.where("chance > 0 AND chance < 1"),
            seed,
            len(selected_dfs),
            deferred_count,
            lands=flight_count == 1,
        )
        selected_dfs.append(flight_results.where("chance = 1"))
        if flight_count == 1:
            return union_all(selected_dfs)
        units = with_columns(flight_results, flight=f"flight DIV {fan_in}")
        flight_count = math.ceil(flight_count / fan_in)


def _with_source_targets(
    sources: DataFrame, share: float, most_copies: float
) -> DataFrame:
    """Add each source's `target` word count, redistributing any excess over its cap to the other sources by weight."""
    cap_expr = f"{float(most_copies)!r}D * source_size"
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = f"weight > 0 AND {words_per_weight!r}D * weight >= {cap_expr}"
        total_words, capped_count, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, {cap_expr}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return with_columns(
                sources, target=f"least({words_per_weight!r}D * weight, {cap_expr})"
            )
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _build_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    most_copies: float,
    seed: int,
    per_flight: int,
) -> DataFrame:
    """Build a sampling plan with one row per distinct document in each source.

    A document has `repeats` input rows. Each is emitted `copies` times, and `extras` of them get one additional copy.
    """
    if share < 0 or most_copies <= 0 or per_flight < 8:
        raise ValueError(
            "share may not be negative, most_copies must be positive, and a flight takes 8 units or more"
        )
    source = F.col("source").cast("string")

    def build_plan() -> DataFrame:
        word_count = make_text_udf(lambda text: len(text.split()), "long")(
            "text"
        ).alias("size")
        units = materialize(
            aggregate(
                select_with_doc_key(docs, source, word_count),
                [*_UNIT_KEY, "size"],
                repeats="count(*)",
            ),
            "sizes",
        )
        agg_exprs = {
            "source_size": "sum(size * repeats)",
            "flights": f"ceil(count(*) / {per_flight})",
        }
        source_sizes = aggregate(units, ["source"], **agg_exprs)
        valid_weights = weights.select(source, F.col("weight").cast("double")).where(
            "weight > 0 AND weight < double('inf')"
        )
        weighted_sources = join_null_safe(
            source_sizes,
            aggregate(valid_weights, ["source"], weight="sum(weight)"),
            ["source"],
            "left",
        )
        sources = _with_source_targets(
            materialize(weighted_sources.fillna({"weight": 0.0}), "sources"),
            share,
            most_copies,
        )

        rate_expr = f"least(coalesce(try_divide(target, source_size), 0), {float(most_copies)!r}D)"
        with_rates = with_columns(
            with_columns(join_null_safe(units, sources, ["source"]), rate=rate_expr),
            due="repeats * (rate % 1)",
        )
        flight_expr = f"pmod(xxhash64({', '.join(KEY)}, {seed}L), flights)"
        undecided = select_columns(
            with_rates, *_UNIT_KEY, "size", flight=flight_expr, chance="due % 1"
        )
        max_flights = sources.selectExpr("coalesce(max(flights), 1)").first()[0]
        sampled = select_columns(
            _sample_units(undecided, max_flights, per_flight, seed),
            *_UNIT_KEY,
            extra="1",
        )
        with_extras = join_null_safe(with_rates, sampled, _UNIT_KEY, "left")
        count_exprs = {
            "copies": "floor(rate)",
            "extras": "floor(due) + coalesce(extra, 0)",
        }
        return select_columns(
            with_extras,
            *_UNIT_KEY,
            "size",
            "source_size",
            "target",
            "repeats",
            **count_exprs,
        )

    return materialize_with_cleanup(docs.sparkSession, build_plan, "mix")


def _assign_row_copies(docs: DataFrame, plan: DataFrame, payload: Column) -> DataFrame:
    """Join each row to its document's plan and compute its `copies`, passing `payload` through as `carried`.

    When only some of a document's rows get an extra copy, they are numbered using range partitioning so that no single
    task has to process all of them.
    """
    keyed_rows = select_with_doc_key(
        docs, F.col("source").cast("string"), payload.alias("carried")
    ).select(*_UNIT_KEY, "carried")
    has_partial_extras = "extras NOT IN (0, repeats)"
    numbered = with_columns(
        join_null_safe(keyed_rows, plan.where(f"NOT {has_partial_extras}"), _UNIT_KEY),
        place="1L",
    )
    if not (partial_extras_plan := plan.where(has_partial_extras)).isEmpty():
        sort_keys = {
            "content": "xxhash64(string(carried))",
            "serial": "monotonically_increasing_id()",
        }
        duplicates = with_columns(
            join_null_safe(keyed_rows, partial_extras_plan, _UNIT_KEY), **sort_keys
        )
        number_duplicates = partial(
            with_row_numbers, duplicates, _UNIT_KEY, list(sort_keys), "place"
        )
        numbered = numbered.unionByName(
            materialize_with_cleanup(
                docs.sparkSession, number_duplicates, "repeated-rows"
            ).drop(*sort_keys)
        )
    return with_columns(numbered, copies="copies + int(place <= extras)")


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` over the sources in code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    numbered = with_row_numbers(sources, [], ["source IS NULL", "source"], "place")
    return select_columns(
        numbered,
        "source",
        weight=f"{array_literal(cycle)}[int((place - 1) % {len(cycle)})]",
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_copies: float = 3,
    seed: int = 0,
    per_flight: int = UNITS_PER_FLIGHT,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, its source's `source_size` and `target`, and `copies`.

    The word budget is `share` times the corpus word count, allocated in proportion to each `source`'s `weight` in
    `weights`. Targets are capped at `most_copies` times the source size. Each source deviates from its target by at
    most half of one document, and from its expected document count by less than two. The result is deterministic for
    a given seed, regardless of row order or partitioning.

    A null source is treated like any other. Sources with no words or no positive, finite weight contribute nothing.
    Null or empty text has size 0, and long texts are not truncated. Duplicate rows and rows with null ids are sampled
    as separate documents. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    plan = _build_sampling_plan(docs, weights, share, most_copies, seed, per_flight)
    return _assign_row_copies(docs, plan, F.lit(0)).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_copies: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated by the number of copies that `plan_mix` assigns to it."""
    plan = _build_sampling_plan(
        docs, weights, share, most_copies, seed, UNITS_PER_FLIGHT
    )
    sampled = _assign_row_copies(
        docs, plan.where("copies + extras > 0"), F.struct(docs["*"])
    )
    return with_columns(sampled, copy="explode(array_repeat(0, int(copies)))").select(
        "carried.*"
    )
