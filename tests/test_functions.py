"""Test SQL expression builders for literals, label maps, CSV parsing and Student's t-distribution."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date

import pytest

from spendloom.functions import csv_text
from spendloom.functions.dates import month_end, month_start, utc_day
from spendloom.functions.labels import (
    lowercase_labels,
    format_labels,
    label_value,
    merge_labels,
    parse_labels,
)
from spendloom.functions.sql import literal, round_half_up, zero_snapped_sum
from spendloom.functions.student_t import central_probability, critical_value
from tests.rows import utc_timestamp


def evaluate(spark, expression: str, values: list) -> list:
    """Evaluate a SQL expression with each input bound to the `value` column, preserving input order."""
    values_sql = ", ".join(
        f"({index}, {literal(value)})" for index, value in enumerate(values)
    )
    return [
        row[0]
        for row in spark.sql(
            f"SELECT {expression} FROM VALUES {values_sql} t(n, value) ORDER BY n"
        ).collect()
    ]


def test_string_literals_round_trip_special_characters(spark):
    # Synthetic SQL injection and escaping edge cases.
    strings = [
        "it's",
        "back\\slash\\",
        "' OR '1'='1",
        "${env:HOME}",
        "nul\0",
        "line\nbreak",
        "\\u0041 \\%",
        "\U0001f600",
    ]
    assert evaluate(spark, "value", strings) == strings


def test_utc_day_uses_utc_date_boundaries(spark):
    dates = evaluate(
        spark,
        utc_day("value"),
        [utc_timestamp("03-01 00:00"), utc_timestamp("02-29 23:59")],
    )
    assert dates == [date(2024, 3, 1), date(2024, 2, 29)]


def test_month_arithmetic_handles_year_boundaries():
    assert month_start(date(2024, 2, 29), -4) == date(2023, 10, 1)
    assert month_end(date(2023, 12, 5)) == date(2023, 12, 31)


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    assert (
        spark.sql(
            f"SELECT {zero_snapped_sum('x')} FROM VALUES (0.1D), (0.2D), (-0.3D) t(x)"
        ).first()[0]
        == 0.0
    )


def test_round_half_up_tolerates_floating_point_error(spark):
    assert evaluate(
        spark, round_half_up("value"), [12.499999999999998, 12.4999, 12.5]
    ) == [13, 12, 13]


def test_parse_labels_accepts_only_well_formed_json_objects(spark):
    # The malformed inputs are synthetic.
    expected = {
        '{"b": "2", "a": "1"}': "a=1|b=2",
        '{"a": "first", "a": "last"}': "a=last",
        '{"a": "first", "a": null, "b": ""}': "b=",
        '{"\\u0061": "caf\\u00e9", "B": 2}': "B=2|a=café",
        '{"a": "[1]"}': "a=[1]",
        **dict.fromkeys(['{"a": "b"}] junk', '{"a": "b"}]', '{"a": "b"}], [{}'], ""),
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                '{"a": "1"',
                '{"a": "1"} x',
                '{"a": "1"},{}',
                "{'a': '1'}",
                '[{"a": "1"}]',
            ],
            "",
        ),
    }
    assert evaluate(
        spark, format_labels(parse_labels("value")), list(expected)
    ) == list(expected.values())


def test_label_value_matches_parsed_map_lookup(spark):
    # The malformed inputs are synthetic.
    valid = [
        '{"a": "1", "a": "2"}',
        '{"a": "1", "a": null}',
        '{"A": "1"}',
        '{"\\u0061": 7}',
        '{"b": {"a": "1"}}',
    ]
    malformed = [
        None,
        "",
        '{"a": "1"',
        '{"a": "1", "b": x}',
        '{"a": "1"} x',
        '{"a": "1"},{}',
        '[{"a": "1"}]',
    ]
    map_values = evaluate(spark, f"{parse_labels('value')}['a']", valid + malformed)
    assert map_values == ["2", None, None, "7", None, *[None] * len(malformed)]
    assert evaluate(spark, label_value("value", "a"), valid + malformed) == map_values


def test_merge_labels_keeps_last_non_null_value(spark):
    merged_expr = merge_labels(
        "map('a', 'node', 'b', 'node')",
        "CAST(NULL AS map<string,string>)",
        parse_labels("value"),
    )
    assert evaluate(spark, format_labels(merged_expr), ['{"a": "pod", "b": null}']) == [
        "a=pod|b=node"
    ]


def test_lowercase_labels_keeps_max_value_on_key_collision(spark):
    assert evaluate(
        spark,
        format_labels(lowercase_labels(parse_labels("value"))),
        ['{"OS": "Z", "os": "a"}'],
    ) == ["os=z"]


def test_csv_parsing_matches_stdlib_reader(spark):
    rng = random.Random(1)
    contents = []
    for _ in range(60):
        buffer = io.StringIO()
        records = [
            [
                "".join(rng.choices('a,"\n\\ ', k=rng.randrange(4)))
                for _ in range(rng.randrange(4))
            ]
            for _ in range(4)
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        contents.append(buffer.getvalue())
    contents += ['size,5" disk\nnext,row', 'a,"cut off\nin a field']
    actual = evaluate(
        spark,
        f"transform({csv_text.split_records('value')}, record -> {csv_text.fields('record')})",
        contents,
    )
    assert actual == [
        [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in contents
    ]


def test_large_csv_fields_and_records_do_not_cause_stack_overflow(spark):
    content_expr = """concat('"', repeat('x""', 200000), '"', repeat(',y', 50000))"""
    assert evaluate(spark, f"size({csv_text.parse_header(content_expr)})", [0]) == [
        50001
    ]


def test_number_parses_decimals_and_defaults_to_zero(spark):
    strings = ["-1.5", "2E+2", ".5", "n/a", "NaN", "1d", "", None]
    assert evaluate(spark, csv_text.number("value"), strings) == [
        -1.5,
        200,
        0.5,
        0,
        0,
        0,
        0,
        0,
    ]


# Published two-sided 5% critical values of Student's t, keyed by degrees of freedom.
T_TABLE = {1: 12.706205, 2: 4.302653, 6: 2.446912, 7: 2.364624, 29: 2.045230}


def test_students_t_matches_published_tables(spark):
    assert {dof: critical_value(0.95, dof) for dof in T_TABLE} == pytest.approx(
        T_TABLE, abs=1e-6
    )
    for dof, t_critical in T_TABLE.items():
        angle = math.atan(t_critical / math.sqrt(dof))
        assert evaluate(
            spark, central_probability("value", str(dof)), [angle]
        ) == pytest.approx([0.95], abs=1e-7)
