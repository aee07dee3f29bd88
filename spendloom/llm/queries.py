"""Queries that run each operator with its production settings on a full table from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import with_columns, select_columns
from spendloom.llm import byte_bpe
from spendloom.llm.html_text import extract_main_text
from spendloom.llm.line_dedup import dedup_lines
from spendloom.llm.mixing import assign_cyclic_weights, plan_mix
from spendloom.llm.neighbours import build_vector_index, nearest_neighbours
from spendloom.llm.personal_data import SEED_KINDS, find_personal_data
from spendloom.llm.quality import QualityRules, fit_quality_rules, evaluate_quality
from spendloom.llm.secret_scan import GENERIC_RULES, find_secrets
from spendloom.llm.simhash import near_duplicate_groups
from spendloom.llm.url_filter import classify_urls
from spendloom.sources import files

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each row's span count per base kind, a digest of those spans, and all spans as `kind:start:end` text."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def filter_spans(kinds: Sequence[str]) -> str:
        return f"filter(spans, span -> span.kind IN ({', '.join(map(repr, kinds))}))"

    count_exprs = {
        f"n_{kind}": f"bigint(size({filter_spans([kind])}))" for kind in base_kinds
    }
    digest_expr = f"sha2({format_spans(filter_spans(base_kinds))}, 256)"
    return select_columns(
        doc_spans,
        "doc_id",
        **count_exprs,
        base_sha256=digest_expr,
        spans=format_spans("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans of e-mail and IP addresses, card and phone numbers, and identifiers used in similar contexts."""
    return build_span_report(
        find_personal_data(_read_table(spark, data_dir, "documents")), SEED_KINDS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_vector_index(embeddings), embeddings.where("vec_id % 100 = 0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched. Unmatched URLs are allowed."""
    return classify_urls(
        _read_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans of passwords, keys and tokens in each document."""
    return build_span_report(
        find_secrets(_read_table(spark, data_dir, "documents")),
        [rule.kind for rule in GENERIC_RULES],
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks()
    encoded_df = byte_bpe.encode(_read_table(spark, data_dir, "documents"), ranks)
    digest_expr = "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256)"
    decoded_df = byte_bpe.decode(
        with_columns(encoded_df, n_tokens="bigint(size(ids))", ids_sha256=digest_expr),
        ranks,
    )
    return select_columns(
        decoded_df,
        "doc_id",
        "n_tokens",
        "ids_sha256",
        decoded_sha256="sha2(decoded, 256)",
    )


def build_quality_rules(docs: DataFrame, data_dir: str) -> QualityRules:
    """Return the default rules, fitted to the high-quality documents if `data_dir` has a `labels` table."""
    spark = docs.sparkSession
    if not files.exists(spark, f"{data_dir}/labels.parquet"):
        return QualityRules()
    return fit_quality_rules(
        docs, _read_table(spark, data_dir, "labels").where("quality = 1")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and compression ratios, and whether it passes the quality rules."""
    docs = _read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, build_quality_rules(docs, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate group at Hamming radius 4."""
    groups = near_duplicate_groups(
        _read_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2 and 3."""
    docs = _read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines with a word-level Jaccard similarity of at least 0.8 to an earlier line."""
    deduplicated_df = dedup_lines(
        _read_table(spark, data_dir, "documents"), threshold=0.8
    )
    return with_columns(deduplicated_df, n_removed="bigint(size(removed_lines))")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(_read_table(spark, data_dir, "pages"))
