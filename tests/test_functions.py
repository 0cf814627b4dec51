"""Tests for scalar functions on typical inputs and edge cases. All malformed inputs are synthetic."""

from datetime import date, datetime

import pytest

from marketflow.functions import calendars, numbers, times
from marketflow.functions.json_text import json_integer, json_number, json_string
from marketflow.functions.text import replace_newlines, quoted_name


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on string column `x` maps each input to its expected value."""

    def assert_expression(expression: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [(text,) for text in cases], "x STRING"
        ).coalesce(1)
        assert dict(input_df.selectExpr("x", expression).collect()) == cases

    return assert_expression


def test_parse_decimal_strips_commas_and_rejects_invalid_formats(check):
    valid = {" 1,234.50 ": 1234.5, "-7": -7.0, "+0.25": 0.25}
    invalid = ["-", "N/A", "", None, "1e3", ".5", "5.", "NaN", "1 2", "12\n", "3d"]
    check(numbers.parse_decimal("x"), valid | dict.fromkeys(invalid))


def test_parse_percent_returns_percentage_points(check):
    check(
        numbers.parse_percent("x"),
        {"-0.53%": -0.53, "1,200%": 1200.0, "4": 4.0, "%": None},
    )


def test_parse_volume_accepts_only_uppercase_m_and_k_suffixes(check):
    valid = {
        "1,234.5M": 1_234_500_000.0,
        "7K": 7000.0,
        "12": 12.0,
        "1.07M": 1_070_000.0,
    }
    check(
        numbers.parse_volume("x"),
        valid | dict.fromkeys(["-", "1.07B", "3.1k", "M", "1MK", None]),
    )


def test_format_size_uses_smallest_unit_with_value_below_10240(check):
    sizes = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10240 * 1024 - 512: "10 MB",
        1 << 60: "1048576 TB",
    }
    check(
        numbers.format_size("BIGINT(x)"),
        {str(size): text for size, text in sizes.items()},
    )


def test_time_parsing_requires_valid_values_and_exact_format(check):
    dst_gap = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-1 10:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00 ",
        "2024-01-01 10:00:00.5",
        "0000-01-01 00:00:00",
    ]
    check(times.parse_time("x"), dst_gap | dict.fromkeys(invalid))
    iso_cases = {
        "2024-03-05T14:30:00.250Z": datetime(2024, 3, 5, 14, 30, 0, 250_000),
        "2024-03-05T14:30:00Z": None,
    }
    check(times.parse_time_with_pattern("x", times.ISO_PATTERN), iso_cases)
    check(
        times.parse_us_date("x"),
        {"02/29/2024": date(2024, 2, 29), "02/29/2023": None, "2/9/2024": None},
    )


def test_epoch_conversions_use_utc_regardless_of_session_timezone(check):
    timestamp_expr = "CAST(x AS TIMESTAMP_NTZ)"
    check(
        times.epoch_millis(timestamp_expr),
        {"2024-01-01 00:00:00": 1704067200000, "1969-12-31 23:59:59.9995": -1},
    )
    check(times.epoch_seconds(timestamp_expr), {"2024-03-10 02:30:00": 1710037800})
    cases = {
        "1704034800000": datetime(2023, 12, 31, 15),
        "253402300800000": None,
        str(-(2**63)): None,
    }
    check(times.parse_epoch_millis("BIGINT(x)"), cases)


def test_periods_are_aligned_to_midnight(check):
    cases = {
        "2024-03-10 02:44:59": datetime(2024, 3, 10, 2, 30),
        "1960-01-01 00:14:00": datetime(1960, 1, 1),
    }
    check(times.period_start("CAST(x AS TIMESTAMP_NTZ)", 15), cases)


def test_business_days_skip_weekends(check):
    friday = date(2024, 1, 5)
    monday = date(2024, 1, 8)
    cases = {
        "2024-01-06": friday,
        "2024-01-07": friday,
        "2024-01-08": friday,
        "2024-01-09": monday,
    }
    check(calendars.previous_business_day("DATE(x)"), cases)
    check(f"size({calendars.business_days(2025)})", {"": 261})
    assert [calendars.trading_date(date(2024, 1, day)) for day in (5, 6, 7, 8)] == [
        friday,
        friday,
        friday,
        monday,
    ]


def test_json_values_are_not_coerced(check):
    null_cases = dict.fromkeys(
        ["7", '"7"', "7.0", "7e0", "true", "null", "[7]", str(2**63)]
    )
    check(json_integer("parse_json(x)"), null_cases | {"7": 7})
    check(json_string("parse_json(x)"), null_cases | {'"7"': "7"})
    check(
        json_number("parse_json(x)"),
        null_cases | {"7": 7.0, "7.0": 7.0, "7e0": 7.0, str(2**63): 2.0**63},
    )


def test_each_newline_character_is_replaced_with_space(check):
    check(replace_newlines("x"), {"a\r\nb\n": "a  b ", "\t": "\t"})


def test_quoted_name_escapes_special_characters(spark):
    assert spark.range(1).toDF("a`b.c").selectExpr(quoted_name("a`b.c")).columns == [
        "a`b.c"
    ]


def test_parse_time_with_pattern_requires_exact_match(check):
    invalid = [
        "2024-03-05T14:30:00.25Z",
        "2024-03-05t14:30:00.250z",
        "2024-02-30T14:30:00.250Z",
        "",
    ]
    check(
        times.parse_time_with_pattern("x", times.ISO_PATTERN),
        dict.fromkeys([*invalid, "2024-03-05T24:00:00.000Z"]),
    )
    month_name_cases = {
        "10 Mar 2024 at 2.30": datetime(2024, 3, 10, 2, 30),
        "10 Mar 2024 at 2.30 ": None,
    }
    check(times.parse_time_with_pattern("x", "d MMM yyyy 'at' H.mm"), month_name_cases)
    check(
        times.parse_time_with_pattern("x", "yyyyMMdd HHXXX"),
        {"20240305 09+09:00": datetime(2024, 3, 5)},
    )
