"""CSV and JSON table definitions for exports to downstream systems."""

from __future__ import annotations

from spendloom.sources.warehouse import ShuffleStrategy, Table

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Use RFC 4180 quoting and disable the Spark CSV writer's default whitespace trimming.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_export(
    name: str,
    partition_by: tuple[str, ...],
    shuffle: ShuffleStrategy = ShuffleStrategy.BY_SIZE,
    **options: object,
) -> Table:
    """Define a CSV export table with headers that round-trips without data loss."""
    return Table(
        f"exports/{name}",
        partition_by,
        "csv",
        {**_LOSSLESS_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, **options},
        shuffle,
    )


def json_export(name: str, partition_by: tuple[str, ...], **options: object) -> Table:
    """Define a JSON Lines export table."""
    return Table(
        f"exports/{name}", partition_by, "json", {**_TIMESTAMP_OPTIONS, **options}
    )
