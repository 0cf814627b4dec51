"""Tests for tick message parsing and validation. All malformed messages are synthetic."""

from datetime import datetime

import pytest

from marketflow.operators.ticks import parse_ticks
from marketflow.plans.ingestion.audits import tick_quarantine
from marketflow.schemas import BAR_COLUMNS
from marketflow.sources.inputs import read_table
from marketflow.sources.store import Store
from marketflow.tables.widening import append_with_schema_evolution
from tests.support import (
    get_query_plan,
    collect_sorted_rows,
    make_tick_message,
    write_messages,
)

VALID_MESSAGES = [
    make_tick_message(),
    f" \n{make_tick_message()}\r\n",
    make_tick_message(Ticker="7203"),
    make_tick_message(Ticker="true", Timeframe="[1]"),
    make_tick_message(Ticker="NaN", Note='say "NaN" \\', Dividends=float("nan")),
    make_tick_message(Ticker="📈" * 10, Volume=2**63 - 1, Open=1e300),
    make_tick_message(Extra={"Ticker": 5, "closed": True}, Note="x" * 30_000 + "NaN"),
]
NON_OBJECT_MESSAGES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    f"[{make_tick_message()}]",
    make_tick_message()[:-1],
    make_tick_message()[:40],
    make_tick_message() + "x",
    make_tick_message() + make_tick_message(),
]
NON_OBJECT_MESSAGES += [
    f"{make_tick_message()},{make_tick_message()}",
    make_tick_message().replace('"', "'"),
    make_tick_message(Open=float("inf")),
    make_tick_message().replace("AAA", "A\nA"),
]
NON_OBJECT_MESSAGES += [make_tick_message().replace('AAA"', "AAA\n")]
EXPECTED_ERRORS_BY_MESSAGE = {
    "{}": ("missing_field", "Ticker"),
    make_tick_message(Ticker=..., ticker="AAA"): ("missing_field", "Ticker"),
    make_tick_message(Ticker=7203, Volume=None): ("missing_field", "Volume"),
    make_tick_message(Timeframe=...): ("missing_field", "Timeframe"),
    make_tick_message(Ticker=7203): ("bad_value", "Ticker"),
    make_tick_message(Ticker=float("nan")): ("bad_value", "Ticker"),
    make_tick_message(Ticker=["A"]): ("bad_value", "Ticker"),
    make_tick_message(Ticker=""): ("bad_value", "Ticker"),
    make_tick_message(Ticker="A" * 11, Open="2"): ("bad_value", "Ticker"),
    make_tick_message(Datetime="2024-02-30 10:00:00"): ("bad_value", "Datetime"),
    make_tick_message(Datetime=1709287200): ("bad_value", "Datetime"),
    make_tick_message(Timeframe=False): ("bad_value", "Timeframe"),
    make_tick_message(Open="2.5"): ("bad_value", "Open"),
    make_tick_message(Open=""): ("bad_value", "Open"),
    make_tick_message(High=float("nan")): ("bad_value", "High"),
    make_tick_message(Low={"value": 1}): ("bad_value", "Low"),
    make_tick_message().replace("2.5", "1e999"): ("bad_value", "Close"),
    make_tick_message(Volume=7.0): ("bad_value", "Volume"),
    make_tick_message(Volume=2**63): ("bad_value", "Volume"),
}


def test_invalid_messages_are_quarantined_with_first_validation_error(
    spark, data_dir, output_dir
):
    write_messages(
        data_dir,
        "tick_messages",
        [*VALID_MESSAGES, *NON_OBJECT_MESSAGES, *EXPECTED_ERRORS_BY_MESSAGE],
    )
    quarantined_rows = collect_sorted_rows(
        tick_quarantine(spark, data_dir, output_dir), "message", "reason", "field"
    )
    expected = (
        dict.fromkeys(NON_OBJECT_MESSAGES, ("not_json_object", None))
        | EXPECTED_ERRORS_BY_MESSAGE
    )
    assert {
        message: (reason, field) for message, reason, field in quarantined_rows
    } == expected
    valid_rows = collect_sorted_rows(
        Store(spark, output_dir).read("clean_ticks"), "msg_offset", "ticker"
    )
    assert [ticker for _, ticker in valid_rows] == [
        "AAA",
        "AAA",
        "7203",
        "true",
        "NaN",
        "📈" * 10,
        "AAA",
    ]


def test_invalid_field_does_not_affect_other_fields(spark, data_dir):
    write_messages(
        data_dir,
        "tick_messages",
        [
            make_tick_message(
                Ticker={"a": 1}, Open=[1, {}], High=float("nan"), Volume="7"
            )
        ],
    )
    parsed_df = parse_ticks(read_table(spark, data_dir, "tick_messages"))
    assert collect_sorted_rows(parsed_df, *BAR_COLUMNS) == [
        (None, datetime(2024, 3, 1, 10), "1m", None, None, 1.5, 2.5, None)
    ]


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark, small_sample):
    parsed_df = parse_ticks(read_table(spark, small_sample, "tick_messages"))
    assert (
        get_query_plan(
            parsed_df.where("volume > 0 AND close_price > 0 AND bar_time IS NOT NULL")
        ).count('"items"')
        == 1
    )


def test_schema_evolution_fails_before_write_when_max_fields_is_exceeded(
    spark, output_dir
):
    store = Store(spark, output_dir)
    with pytest.raises(
        ValueError, match="more than 1 different fields"
    ), store.commit() as commit:
        append_with_schema_evolution(
            commit,
            "wide",
            spark.sql("SELECT 1 AS id, map('a', '1', 'b', '2') AS fields"),
            max_fields=1,
        )
    assert "wide" not in store
