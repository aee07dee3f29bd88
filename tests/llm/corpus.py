"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """text_hash size line ids head spans kept judged fingerprint root copies target weight flight block numbers
    lines queries decoded vector rank score host path rule first""".split()


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: pa.Schema = DOCUMENT_SCHEMA,
    partitions: int = 2,
) -> DataFrame:
    """Build a DataFrame from `rows`, padding missing fields with nulls and adding columns to test name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in schema.names
    }
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def load_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(sample_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words with a compression ratio similar to natural text."""
    rng = random.Random(seed)
    syllables = "an be co de en fa go hi in jo ka le mo nu or pa qui re st th un ve wo ing".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{seed}x{index}"
    return " ".join(tokens)


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c \n"),
    (None, generate_text(1, 60)),
    (None, None),
    (9004, generate_text(2, 60)),
    (9004, generate_text(2, 60)),
    (9004, generate_text(3, 60)),
    (-5, "ÉCOLE İstanbul 𝒳😀 a\u00a0b c\u2028d \x00 \x1c end\r\n"),
]
