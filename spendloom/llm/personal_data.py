"""Detect personal data (PII) by bootstrapping from seed entities, using only built-in Spark SQL.

Seeds are matched by strict formats: e-mail and IP addresses, card and phone numbers. Their context words are lexical
patterns, such as `reach me _`. Patterns and the candidate identifiers they occur with form a bipartite graph. A pattern
is trusted if enough of its distinct values are known. Values matched by trusted patterns become known in turn, and
support further patterns in the next pass. For example, an account number is detected because it appears in the same
contexts as phone numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    select_columns,
)
from spendloom.llm.documents import KEY, select_with_doc_key
from spendloom.llm.prefilter import approx_semi_join
from spendloom.llm.staging import materialize, materialize_with_cleanup

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(regexp_extract_all(reverse({_DIGITS}), '.', 0),
              (digit, place) -> int(IF(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))),
    0, (total, digit) -> total + digit)"""

# The regex and SQL validation condition for each kind. Quantifiers are possessive and matches begin only at the start
# of a run, so a long run of digits or letters is scanned in linear time without growing the stack.
_FORMATS = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        f"IF(length({_DIGITS}) BETWEEN 14 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 10 AND 15"),
    # Candidate identifiers: a token containing a digit or an at sign, optionally followed by groups of digits.
    DISCOVERED_KIND: (
        r"(?<![\w.@/-])(?=[A-Za-z_./-]*+[0-9@]|[+(][0-9])[+(@]?\w++(?:[.@/:-]\w++|(?<=[0-9])\)?\x20?\(?[0-9]\w*+)*+",
        "length(value) >= 5",
    ),
}
_KINDS = f"array({', '.join(map(repr, _FORMATS))})"
_CONTEXT_CHARS = 80
_PATTERN_KEY = ("side", "phrase")


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern during bootstrapping.

    A pattern needs at least `least_support` distinct known values and a score of at least `least_confidence`. The score
    is the summed confidence of its distinct values divided by their count plus one. At least `least_selectivity` of the
    phrase's occurrences in the corpus must be adjacent to a candidate identifier, which excludes common words.
    """

    passes: int = 3
    least_support: int = 3
    least_confidence: float = 0.5
    least_selectivity: float = 0.3


def _context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _find_format_matches(texts: DataFrame) -> DataFrame:
    """Return all format matches, valid or not, with their context words and distance from the previous match."""
    scan_exprs = [
        F.struct(
            F.lit(kind_no).alias("kind_no"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("found"),
            F.split("text", pattern).alias("gaps"),
        )
        for kind_no, (pattern, _) in enumerate(_FORMATS.values())
    ]
    scanned_df = texts.where(F.col("text").rlike("[0-9@]")).select(
        *KEY, F.inline(F.array(*scan_exprs))
    )
    explode_expr = "posexplode(arrays_zip(found, slice(gaps, 1, size(found)), slice(gaps, 2, size(found))))"
    exploded_df = scanned_df.selectExpr(
        *KEY, "kind_no", f"{explode_expr} AS (match_no, match)"
    )
    matches = exploded_df.select(*KEY, "kind_no", "match_no", "match.*").toDF(
        *KEY, "kind_no", "match_no", "value", "before", "after"
    )
    when_clauses = " ".join(
        f"WHEN {kind_no} THEN {check}"
        for kind_no, (_, check) in enumerate(_FORMATS.values())
    )
    return matches.select(
        *KEY,
        "kind_no",
        "match_no",
        F.xxhash64(F.lower("value")).alias("instance"),
        F.length("value").alias("length"),
        F.length("before").alias("gap"),
        F.expr(f"CASE kind_no {when_clauses} END").alias("valid"),
        F.slice(
            F.reverse(_context_words(F.right("before", F.lit(_CONTEXT_CHARS)))), 1, 2
        ).alias("before"),
        F.slice(_context_words(F.left("after", F.lit(_CONTEXT_CHARS))), 1, 2).alias(
            "after"
        ),
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return the seeds and the candidate identifiers that overlap no seed. Windows are partitioned by document."""
    matches = _find_format_matches(texts)
    partition_cols = ", ".join(KEY)
    with_offsets = with_columns(
        aggregate(matches, matches.columns, copies="count(*)"),
        end=f"sum(gap + length) OVER (PARTITION BY {partition_cols}, kind_no ORDER BY match_no)",
        is_seed=f"kind_no < {len(SEED_KINDS)}",
    )
    with_seed_bounds = with_columns(
        with_columns(with_offsets, start="end - length").where("valid"),
        seed_end=f"max(IF(is_seed, end, NULL)) OVER (PARTITION BY {partition_cols} ORDER BY start)",
        seed_start=f"min(IF(is_seed, start, NULL)) OVER (PARTITION BY {partition_cols} ORDER BY start DESC)",
    )
    mentions = with_seed_bounds.where(
        "is_seed OR (coalesce(seed_end, 0) <= start AND end <= coalesce(seed_start, end))"
    )
    return mentions.select(
        *KEY,
        "kind_no",
        "start",
        "end",
        "is_seed",
        "instance",
        "before",
        "after",
        "copies",
    )


def _count_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count unigrams and bigrams in the corpus. The result covers `target_phrases` and may include others."""
    words = texts.select(
        F.explode(F.array(_context_words(F.col("text")))).alias("words")
    )
    bigrams = words.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
    )
    phrases = bigrams.selectExpr(
        "stack(2, xxhash64(word), xxhash64(word, coalesce(next, ' '))) AS phrase"
    )
    return aggregate(
        approx_semi_join(phrases, target_phrases, "phrase"),
        ["phrase"],
        occurrences="count(*)",
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct pattern-instance edges for patterns that meet the support and selectivity thresholds."""
    patterns_expr = """stack(3,
        'before', IF(size(before) > 0, xxhash64(before[0]), NULL),
        'before', IF(size(before) > 1, xxhash64(before[1], before[0]), NULL),
        'after', IF(size(after) > 1, xxhash64(after[0], after[1]), NULL)) AS (side, phrase)"""
    occurrences = mentions.selectExpr("instance", "copies", patterns_expr).where(
        "phrase IS NOT NULL"
    )
    edges = materialize(
        aggregate(occurrences, [*_PATTERN_KEY, "instance"], mentions="sum(copies)"),
        "pattern-edges",
    )
    pattern_counts = aggregate(
        edges, _PATTERN_KEY, instances="count(*)", mentions="sum(mentions)"
    )
    supported_patterns = pattern_counts.where(f"instances >= {config.least_support}")
    selective_patterns = supported_patterns.join(
        _count_phrases(texts, supported_patterns), "phrase"
    ).where(f"mentions >= {config.least_selectivity} * occurrences")
    return join_null_safe(
        edges.drop("mentions"),
        selective_patterns.select(*_PATTERN_KEY, "instances"),
        _PATTERN_KEY,
    )


def _discover_identifiers(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Alternately score patterns and instances, and return the instances matched by trusted patterns."""
    discovered_df, count = seeds.limit(0), 0
    for _ in range(0 if graph.isEmpty() else config.passes):
        known_df = aggregate(
            seeds.unionByName(discovered_df), ["instance"], confidence="max(confidence)"
        )
        scores = aggregate(
            join_null_safe(graph, known_df, ["instance"]),
            _PATTERN_KEY,
            support="count(*)",
            trust="round(sum(confidence) / (max(instances) + 1), 9)",
        )
        trusted_patterns = scores.where(
            f"support >= {config.least_support} AND trust >= {config.least_confidence}"
        )
        # Noisy-OR: an instance is a false positive only if all of its trusted patterns are wrong.
        trusted_edges = join_null_safe(graph, trusted_patterns, _PATTERN_KEY)
        discovered_df = materialize(
            aggregate(
                trusted_edges,
                ["instance"],
                confidence="round(1 - exp(sum(ln(1 - trust))), 9)",
            ),
            "instances",
        )
        previous_count = count
        count = discovered_df.count()
        if count == previous_count:
            break
    return discovered_df


def _find_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    texts = select_with_doc_key(docs)
    mentions = materialize(_find_mentions(texts), "mentions")
    seeds = with_columns(mentions.where("is_seed"), confidence="1D")
    graph = materialize(_build_pattern_graph(texts, mentions, config), "pattern-graph")
    discovered_df = _discover_identifiers(
        graph, seeds.select("instance", "confidence"), config
    )
    spans = seeds.unionByName(
        mentions.where("NOT is_seed").join(discovered_df, "instance")
    )
    doc_spans = aggregate(
        spans,
        KEY,
        spans="sort_array(collect_list(struct(start, kind_no, end, confidence)))",
    )
    fields = ", ".join(
        f"span.{name} AS {name}" for name in ("start", "end", "confidence")
    )
    return with_columns(
        doc_spans,
        spans=f"transform(spans, span -> struct({_KINDS}[span.kind_no] AS kind, {fields}))",
    )


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and personal data `spans` (kind, start, end, confidence).

    Offsets are in code points and the end is exclusive. Spans are ordered by start, then by kind: `SEED_KINDS` with
    confidence 1, then `DISCOVERED_KIND`. Seeds are the leftmost non-overlapping matches of each kind. Every occurrence
    of a discovered value is reported unless it overlaps a seed.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids are preserved;
    duplicate values add no support to a pattern. Other columns are ignored, and empty input produces empty output.
    """
    doc_spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_spans(docs, config), "personal-data"
    )
    joined_df = join_null_safe(
        select_with_doc_key(docs).select(*KEY), doc_spans, KEY, "left"
    )
    return select_columns(joined_df, "doc_id", spans="coalesce(spans, array())")
