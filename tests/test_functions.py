"""Tests for column expressions. The malformed JSON here is synthetic test data."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, expr, lit, struct

from tests.support import make_timestamp, day, create_df, settings
from varve.functions.compare import any_changed, sort_key
from varve.functions.dates import (
    tumbling_window_start,
    elapsed_ms,
    load_date,
    utc_to_local_ntz,
    parse_iso_date,
    run_date,
)
from varve.functions.payloads import (
    escape_newlines,
    json_path,
    json_type,
    parse_payload,
    serialize_payload,
)
from varve.functions.text import format_line, glob_match, integer_value, prefix_match


def evaluate_expression(spark, expression, values, data_type="string"):
    """Return a dict mapping each value of column ``x`` to the expression's result."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(df.select("x", expression).collect())


def assert_evaluates_to(spark, expression, expected, data_type="string"):
    assert evaluate_expression(spark, expression, expected, data_type) == expected


def test_parse_payload_requires_single_strict_json_value(spark):
    expected = {
        "[1, 2]": "array",
        ' {\n "a": "it\'s"\n}\n': "object",
        '"[1]"': "string",
        "1e3": "number",
        "false": "boolean",
        "null": "null",
    }
    malformed = [
        None,
        "",
        " ",
        "[1] x",
        "[1]]",
        "1,2",
        "[1,]",
        "NaN",
        '{"a":1,"a":2}',
        '"a\nb"',
    ]
    assert_evaluates_to(
        spark, json_type(parse_payload("x")), expected | dict.fromkeys(malformed)
    )


def test_escape_newlines_fixes_strings_but_breaks_pretty_printed_json(spark):
    parsed_field = json_path(parse_payload(escape_newlines("x")), "$.a", "string")
    assert_evaluates_to(
        spark, parsed_field, {'{"a": "b\nc"}': "b\nc", '{\n"a": "b"}': None}
    )


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            "bigint",
            {
                "7": 7,
                "7.0": None,
                '"7"': None,
                "true": None,
                "9223372036854775808": None,
            },
        ),
        ("string", {'"7"': "7", "7": None, "null": None, "[]": None}),
        ("double", {"7": 7.0, "7.5": 7.5, '"7"': None}),
        ("date", {'"2024-05-01"': day(1), '"soon"': None}),
    ],
)
def test_json_path_returns_null_on_type_mismatch(spark, data_type, expected):
    document = parse_payload(format_line('{"a": {}, "A": 1}', "x"))
    assert_evaluates_to(spark, json_path(document, "$.a", data_type), expected)


def test_serialize_payload_preserves_null_fields(spark):
    expected = {None: '{"x":null}', 'a"\x1f\n': '{"x":"a\\"\\u001F\\n"}'}
    assert_evaluates_to(spark, serialize_payload(struct("x")), expected)


def test_parse_iso_date_accepts_only_valid_full_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-05",
        "2024-5-1",
        "2024-05-01 ",
        "2024-05-01\n",
        "0000-01-01",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date.max,
    } | dict.fromkeys(invalid)
    assert_evaluates_to(spark, parse_iso_date(col("x")), expected)


def test_utc_evening_converts_to_next_day_in_india(spark):
    local_date = load_date(utc_to_local_ntz("x", "Asia/Kolkata"))
    assert_evaluates_to(
        spark,
        local_date,
        {make_timestamp(1, 18, 29): day(1), make_timestamp(1, 19): day(2)},
        "timestamp_ntz",
    )


def test_timestamp_ntz_arithmetic_ignores_session_dst(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 34, 59, 999999)
    elapsed = elapsed_ms(expr("TIMESTAMP_NTZ '2024-03-10 01:34:59'"), "x")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        expected_window = {dst_gap_ts: datetime(2024, 3, 10, 2, 30)}
        assert_evaluates_to(
            spark, tumbling_window_start("x", 5), expected_window, "timestamp_ntz"
        )
        assert_evaluates_to(spark, elapsed, {dst_gap_ts: 3_600_999}, "timestamp_ntz")


def test_run_date_uses_argument_or_defaults_to_today(spark):
    explicit_date, default_date = (
        spark.range(1).select(run_date(day(3)), run_date()).first()
    )
    assert explicit_date == day(3)
    assert abs(default_date - datetime.now(timezone.utc).date()) <= timedelta(days=1)


def test_glob_match_checks_case_and_full_name_unlike_prefix_match(spark):
    matches = struct(glob_match("x", "trips*.csv"), prefix_match("x", "trips*.csv"))
    expected = {
        "trips (2).csv": (True, True),
        "TRIPS.CSV": (False, True),
        "trips.csv.tmp": (False, True),
        "tripsxcsv": (False, True),
        "old_trips.csv": (False, False),
    }
    assert_evaluates_to(spark, matches, expected)


def test_integer_value_parses_only_integer_strings(spark):
    invalid = dict.fromkeys(["", " ", "1.0", "1\n", "١", "9" * 20, None])
    assert_evaluates_to(
        spark, integer_value("x"), {" +007 ": 7, "-0": 0, "0" * 30 + "1": 1} | invalid
    )


def test_integer_value_returns_null_on_64_bit_overflow(spark):
    limits = {str(number): number for number in (-(2**63), 2**63 - 1)}
    assert_evaluates_to(
        spark,
        integer_value("x"),
        limits | dict.fromkeys([str(-(2**63) - 1), str(2**63)]),
    )


def test_any_changed_detects_null_changes_only_when_null_safe(spark):
    args = (struct("x"), struct(lit("a").alias("x")), ["x"])
    changed = struct(
        any_changed(*args, null_safe=True), any_changed(*args, null_safe=False)
    )
    assert_evaluates_to(
        spark, changed, {"a": (False, False), "b": (True, True), None: (True, False)}
    )


def test_sort_key_orders_by_code_point_with_nulls_last(spark):
    expected = ["", "B", "a", "～", "\U0001f600", None]
    df = create_df(spark, "x string", [(value,) for value in reversed(expected)])
    assert [row.x for row in df.orderBy(sort_key(["x"])).collect()] == expected
