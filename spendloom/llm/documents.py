"""Helpers for reading documents and joining operator results back to the document rows.

A document is identified by its `doc_id` and `text`. Null text is treated as empty, and null is a valid ID. Rows
that match on both are the same document; rows that share only the ID are different documents. Operators select
only the columns they need, so other column names cannot cause conflicts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `KEY` columns, the text and any additional columns."""
    doc_id = F.col("doc_id").cast("long")
    text = text_or_empty()
    return docs.select(
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *columns,
    )


def temp_column_name() -> str:
    return f"column_{uuid.uuid4().hex}"


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join results to their documents as a struct column, returning the DataFrame and that column's name.

    `results` must have at most one row per `KEY`.
    """
    result_col = temp_column_name()
    result = F.col(result_col)
    condition = F.col("doc_id").cast("long").eqNullSafe(result.doc_id) & (
        F.xxhash64(text_or_empty()) == result.text_hash
    )
    return (
        docs.join(results.select(F.struct("*").alias(result_col)), condition, how),
        result_col,
    )


def make_text_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap the row-level function `func(utf8_bytes, *values)` in a UDF that receives rows in Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(scalar.as_py() for scalar in row)) for row in zip(*columns)],
            arrow_type,
        )

    batch_udf = F.arrow_udf(apply_batch, spark_type)
    return lambda text, *values: batch_udf(
        F.coalesce(text, F.lit("")).cast("binary"), *values
    )
