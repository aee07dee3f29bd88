"""SQL expressions for parsing CSV stored in a string column, where each row has its own header.

`from_csv` requires a fixed schema and one record per row, so the content is split with regular
expressions instead. Possessive quantifiers keep matching linear in time and avoid recursion on long fields.
A quote opens a quoted field only at the start of a field; anywhere else it is a literal character.
"""

from __future__ import annotations

import re

from spendloom.functions.sql import literal, matches, text

_FIELD = r'(?:"[^"]*+(?:"|\z))*+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_QUOTES = r'(?:"[^"]*+")*+'
_OPEN_LINE = rf'(?:{_CLOSED_QUOTES}(?!")[^,\r]*+[,\r])*+{_CLOSED_QUOTES}"[^"]*+'
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NOT_ALPHANUMERIC = "[^a-z0-9]"

_STRIP_QUOTES_SQL = (
    """substring(field, 2, length(field) - IF(endswith(field, '"'), 2, 1))"""
)
_UNQUOTE_FIELD_SQL = (
    f"""IF(startswith(field, '"'), replace({_STRIP_QUOTES_SQL}, '""', '"'), field)"""
)


def split_records(content: str) -> str:
    """Split CSV content into records, header first. Blank lines are skipped, and quoted fields may span lines."""
    return f"regexp_extract_all({content}, {literal(_RECORD)}, 0)"


def parts(content: str, records_per_chunk: int) -> str:
    """Split CSV content into chunks of up to `records_per_chunk` records. The first chunk starts with the header."""
    chunk_pattern = rf"(?:{_RECORD}[\r\n]*+){{1,{records_per_chunk}}}+"
    return f"regexp_extract_all({content}, {literal(chunk_pattern)}, 0)"


def ends_in_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field, making the following newline part of that field."""
    return matches(f"""concat('"', {line})""" if starts_in_quotes else line, _OPEN_LINE)


def _transform_fields(record: str, field_expr: str) -> str:
    raw_fields = (
        f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD})')}, 1)"
    )
    return f"transform({raw_fields}, field -> {field_expr})"


def fields(record: str) -> str:
    """Split a record into fields and unquote them."""
    return _transform_fields(record, _UNQUOTE_FIELD_SQL)


def cells(record: str) -> str:
    """Split a record like `fields`, mapping empty fields to null. Records without quotes use a plain comma split."""
    quoted = _transform_fields(
        record, f"""IF(field IN ('', '""'), NULL, {_UNQUOTE_FIELD_SQL})"""
    )
    unquoted = f"transform(split({record}, ','), field -> {text('field')})"
    return f"""IF(contains({record}, '"'), {quoted}, {unquoted})"""


def parse_header(content: str) -> str:
    """Extract the column names from the header, or an empty array if the file has no records."""
    return (
        f"coalesce({fields(f'regexp_substr({content}, {literal(_RECORD)})')}, array())"
    )


def loose_name(name: str) -> str:
    """Normalize a column name to lowercase letters and digits so that it matches across header dialects."""
    return re.sub(_NOT_ALPHANUMERIC, "", name.lower())


def normalize_column_names(names: str) -> str:
    """Apply the `loose_name` normalization to each element of an array column."""
    return f"transform({names}, name -> regexp_replace(lower(name), '{_NOT_ALPHANUMERIC}', ''))"


def number(field: str) -> str:
    """Parse a field as a double, defaulting to 0 if it is missing or malformed."""
    return f"IF({matches(field, _DECIMAL)}, double({field}), 0D)"


def exceeds(field: str, limit: float) -> str:
    """Check whether `number(field)` exceeds a positive limit. Skip parsing if it has too few digits and no exponent."""
    may_exceed = f"octet_length({field}) >= {len(str(int(limit)))} OR contains({field}, 'e') OR contains({field}, 'E')"
    return f"IF({may_exceed}, {number(field)} > {limit}, false)"
