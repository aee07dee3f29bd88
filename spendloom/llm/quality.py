"""Text quality filtering based on word statistics and compression ratio bands.

Prose has a predictable compression ratio (compressed size / original size) that decreases with length. Repetitive text
falls below that band, while keys, encoded binaries and noise lie above it. Fixed-size chunks are also checked, because
a text that is half repetition and half noise has a normal overall ratio.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import aggregate
from spendloom.llm.documents import KEY, select_with_doc_key, make_text_udf


class CompressionBand(NamedTuple):
    """The minimum and maximum acceptable compression ratio for a text of `length` bytes."""

    length: int
    lowest: float
    highest: float


# Wide enough for prose in any script: UTF-8 Thai or Hindi lies near the lower bounds, Chinese near the upper bounds.
PROSE_BANDS = (
    CompressionBand(64, 0.45, 1.05),
    CompressionBand(256, 0.38, 0.95),
    CompressionBand(1024, 0.30, 0.74),
    CompressionBand(4096, 0.23, 0.68),
    CompressionBand(16384, 0.19, 0.64),
    CompressionBand(65536, 0.16, 0.62),
)

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_FRAME_OVERHEAD_BYTES = 9
_STEPS_PER_OCTAVE = 8
# Weight of a text when fitting the bounds for half or twice its length.
_NEIGHBOUR_WEIGHT = 1 / 16
# Tolerance for the bytes saved when one word repeats by chance, which noticeably shifts the ratio of a short text.
_SLACK_BYTES = 4
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, ratio double, n_chunks long, n_repetitive_chunks long,
    n_incompressible_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text fails the base rules if it has too few words, or too many in repeated n-grams."""

    least_words: int = 20
    window: int = 8
    most_repeated_percent: int = 30
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    most_bad_chunks_percent: int = 30
    level: int = 3

    def __post_init__(self) -> None:
        if not self.bands or any(
            shorter.length >= longer.length for shorter, longer in pairwise(self.bands)
        ):
            raise ValueError("give one or more bands, by rising length")

    def band(self, length: int) -> CompressionBand:
        """Return the bounds for `length`, interpolating linearly in log length between adjacent bands."""
        for shorter, longer in pairwise(self.bands):
            if shorter.length <= length < longer.length:
                fraction = math.log(
                    length / shorter.length, longer.length / shorter.length
                )
                return CompressionBand(
                    length,
                    *(a + fraction * (b - a) for a, b in zip(shorter[1:], longer[1:])),
                )
        return self.bands[0 if length < self.bands[0].length else -1]


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    shifted = [words[offset:] for offset in range(ngram_size)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    num_covered = previous_end = 0
    for start, count in enumerate(map(ngram_counts.get, zip(*shifted))):
        if count > 1:
            num_covered += start + ngram_size - max(start, previous_end)
            previous_end = start + ngram_size
    return num_covered


def _make_compression_ratio_fn(level: int) -> Callable[[bytes], float]:
    """Return a function that computes compressed size over original size, excluding frame overhead."""
    compress = zstandard.ZstdCompressor(level, write_content_size=False).compress
    return lambda text: (
        (len(compress(text)) - _FRAME_OVERHEAD_BYTES) / len(text) if text else 1.0
    )


def _evaluate_text(rules: QualityRules, text: bytes) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    num_repeated = _count_repeated_words(words, rules.window)
    counts = (
        len(words),
        len(b"".join(words).translate(None, _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        num_repeated,
    )

    compute_ratio = _make_compression_ratio_fn(rules.level)
    chunk_size = rules.chunk_bytes
    # Align the last chunk with the end of the text, overlapping the previous one, so all chunks have the same length.
    starts = (
        [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        if len(text) >= chunk_size
        else []
    )
    ratio = compute_ratio(text)
    chunk_ratios = [compute_ratio(text[start : start + chunk_size]) for start in starts]
    band = rules.band(len(text))
    chunk_band = rules.band(chunk_size)
    num_below = sum(r < chunk_band.lowest for r in chunk_ratios)
    num_above = sum(r > chunk_band.highest for r in chunk_ratios)

    base_checks = {
        "too_short": len(words) < rules.least_words,
        "repeated_words": 100 * num_repeated > rules.most_repeated_percent * len(words),
    }
    compression_checks = {
        "repetitive": ratio < band.lowest,
        "incompressible": ratio > band.highest,
        "bad_chunks": 100 * (num_below + num_above)
        > rules.most_bad_chunks_percent * len(chunk_ratios),
    }
    reason = next(
        (name for name, failed in (base_checks | compression_checks).items() if failed),
        None,
    )
    return (
        *counts,
        any(base_checks.values()),
        reason is None,
        reason,
        ratio,
        len(chunk_ratios),
        num_below,
        num_above,
    )


def _ratio_if_kept(rules: QualityRules, text: bytes) -> float | None:
    *_, passed, _reason, ratio, _num_chunks, _num_below, _num_above = _evaluate_text(
        rules, text
    )
    return round(ratio, 3) if passed else None


def _fit_bands(
    bins: Sequence[tuple],
    rules: QualityRules,
    quantile: float,
    lower_margin: float,
    upper_margin: float,
) -> tuple[CompressionBand, ...]:
    """Fit compression bands to a histogram of reference texts, given as (log2 length, ratio, count) bins."""
    log_lengths, ratios, counts = np.array(sorted(bins)).T

    def baseline_ratio(log_length: float) -> float:
        """Return the existing upper bound. It follows the curve of prose, leaving only intercept and slope to fit."""
        return rules.band(round(2**log_length)).highest

    log_ratios = np.log(
        ratios / [baseline_ratio(log_length) for log_length in log_lengths]
    )
    mean_log_length = np.average(log_lengths, weights=counts)
    # Adding 1 regularizes the slope towards zero when all texts have about the same length.
    sum_squares = 1 + counts @ (log_lengths - mean_log_length) ** 2
    slope = counts @ ((log_lengths - mean_log_length) * log_ratios) / sum_squares
    residuals = log_ratios - slope * log_lengths

    def predict_ratio(log_length: float, q: float) -> float:
        weights = counts * _NEIGHBOUR_WEIGHT ** np.abs(log_lengths - log_length)
        residual = np.quantile(residuals, q, weights=weights, method="inverted_cdf")
        return baseline_ratio(log_length) * math.exp(slope * log_length + residual)

    def fit_band(log_length: int) -> CompressionBand:
        length = round(2**log_length)
        clipped = np.clip(log_length, log_lengths[0], log_lengths[-1])
        _, min_ratio, max_ratio = rules.band(length)
        # Scale the margin like a prediction interval. Extrapolating beyond the observed lengths only loosens a bound.
        scale = math.sqrt(
            1 + 1 / counts.sum() + (log_length - mean_log_length) ** 2 / sum_squares
        )
        lower = (
            min(predict_ratio(log_length, quantile), predict_ratio(clipped, quantile))
            * (1 - lower_margin) ** scale
        )
        upper = (
            max(
                predict_ratio(log_length, 1 - quantile),
                predict_ratio(clipped, 1 - quantile),
            )
            * (1 + upper_margin) ** scale
        )
        slack = _SLACK_BYTES / length
        return CompressionBand(
            length, max(min_ratio, lower - slack), min(max_ratio, upper + slack)
        )

    return tuple(map(fit_band, range(32)))


def fit_quality_rules(
    docs: DataFrame,
    reference_ids: DataFrame,
    rules: QualityRules = QualityRules(),
    quantile: float = 0.02,
    lower_margin: float = 0.06,
    upper_margin: float = 0.12,
) -> QualityRules:
    """Return `rules` with its bands tightened to fit the high-quality documents whose `doc_id` is in `reference_ids`.

    A single trend of compression ratio against log length is fitted and extrapolated beyond the longest document. The
    lower bound is `lower_margin` below the `quantile` of the ratios around that trend, with texts of similar length
    weighted most. The upper bound is `upper_margin` above the opposite quantile; it needs a wider margin because a few
    names or numbers raise the ratio of good prose. Margins widen smoothly with fewer samples or greater distance from
    the sampled lengths, and no bound is ever loosened. The reference documents should cover every language and script
    to be retained.

    Duplicates count once, and texts that fail `rules` are excluded. If no texts remain, the rules are returned
    unchanged. Only a histogram is collected to the driver, and its size does not depend on the number of documents.
    """
    ratio = make_text_udf(partial(_ratio_if_kept, rules), "double")("text").alias(
        "ratio"
    )
    log_length = (
        F.round(F.log2(F.octet_length("text")) * _STEPS_PER_OCTAVE) / _STEPS_PER_OCTAVE
    ).alias("octave")
    samples = (
        select_with_doc_key(docs)
        .select(*KEY, log_length, ratio)
        .join(reference_ids.select("doc_id"), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    histogram = aggregate(samples, ["octave", "ratio"], texts="count(*)").collect()
    bins = [row for row in histogram if row.ratio is not None]
    return (
        replace(
            rules, bands=_fit_bands(bins, rules, quantile, lower_margin, upper_margin)
        )
        if bins
        else rules
    )


def _quality_metrics_column(rules: QualityRules) -> Column:
    return make_text_udf(partial(_evaluate_text, rules), _METRICS_SCHEMA)("text")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `kept` flag and first rejection `reason`, if any.

    Rows are evaluated independently on their full text, so duplicate rows and null ids need no special handling. Null
    or empty texts fail as too short and have ratio 1. A value exactly at a threshold passes. Other columns are ignored,
    and empty input produces empty output.
    """
    return docs.select("doc_id", _quality_metrics_column(rules).alias("judged")).select(
        "doc_id", "judged.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    return docs.where(_quality_metrics_column(rules).kept)
