"""Tests that streaming results match SQL over the full input, regardless of micro-batch boundaries or restarts."""

import logging
import re
import shutil
import time
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from marketflow.sources.store import Store
from marketflow.streaming import daily, indicators, lines, sql
from tests.support import (
    assert_matches_sql,
    deliver_in_batches,
    collect_sorted_rows,
    make_tick_message,
    write_messages,
    write_table,
)


def test_ordered_stream_drops_replays_and_fails_on_unseen_lower_offset(
    spark, data_dir, output_dir
):
    for _ in range(2):
        write_messages(data_dir, "tick_messages", [make_tick_message()], first_offset=5)
        assert (
            indicators.late_tick_filter_stream(spark, data_dir, output_dir).count() == 1
        )
    write_messages(data_dir, "tick_messages", [make_tick_message()], first_offset=4)
    with pytest.raises(Exception, match="msg_offset 4 arrived after 5"):
        indicators.late_tick_filter_stream(spark, data_dir, output_dir)


def test_consumer_group_committed_offset_overrides_starting_offset(
    spark, data_dir, output_dir
):
    def consume_messages(group: str, starting_offset: str) -> list[tuple]:
        return collect_sorted_rows(
            lines.consume_as_group(spark, data_dir, output_dir, group, starting_offset)
        )

    write_messages(data_dir, "tick_messages", ["old"])
    assert consume_messages("loader", "latest") == []
    write_messages(data_dir, "tick_messages", [None], first_offset=1)
    assert consume_messages("loader", "latest") == [(1, 2, None)]
    assert consume_messages("verifier", "earliest") == [(0, 1, "old"), (1, 1, None)]


def test_moving_averages_match_sql_when_skewed_ticker_is_split_into_blocks(
    spark, sample, small_blocks
):
    assert_matches_sql(
        indicators.moving_averages_stream(spark, sample), sql.TICK_AVERAGES_SQL, sample
    )


def test_late_tick_filter_accepts_only_strictly_increasing_event_times(
    spark, data_dir, output_dir
):
    messages = [
        make_tick_message(Datetime=f"2024-03-0{day} 10:00:00")
        for day in (1, 3, 2, 3, 5)
    ]
    write_messages(
        data_dir,
        "tick_messages",
        [make_tick_message(Datetime="2030-01-01 00:00:00", Timeframe=...), *messages],
    )
    write_table(data_dir, "ticker_status", [])
    results = collect_sorted_rows(
        indicators.late_tick_filter_stream(spark, data_dir, output_dir),
        "msg_offset",
        "accepted",
    )
    assert results == [(1, True), (2, True), (3, False), (4, False), (5, True)]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read("ticker_status")) == [
        ("AAA", datetime(2024, 3, 5, 10))
    ]
    assert collect_sorted_rows(store.read("rejected_messages"), "reason", "field") == [
        ("missing_field", "Timeframe")
    ]


def test_daily_bar_is_finalized_once_and_not_by_future_dated_tick(
    spark, data_dir, output_dir
):
    def write_tick(offset: int, bar_time: datetime, delay_hours: int = 0) -> None:
        message = dict(
            msg_offset=offset,
            message=make_tick_message(Datetime=bar_time.isoformat(sep=" ")),
        )
        write_table(
            data_dir,
            "tick_messages",
            [message | {"received_at": bar_time + timedelta(hours=delay_hours)}],
        )

    write_tick(0, datetime(2024, 3, 1, 10))
    write_tick(1, datetime(2024, 3, 9, 10), delay_hours=-192)
    assert daily.settled_daily_bars_stream(spark, data_dir, output_dir).isEmpty()
    write_tick(2, datetime(2024, 3, 1, 9), delay_hours=20)
    write_tick(3, datetime(2024, 3, 3, 0, 1))
    finalized_df = daily.settled_daily_bars_stream(spark, data_dir, output_dir)
    assert collect_sorted_rows(finalized_df, "close_time", "bars", "volume") == [
        (datetime(2024, 3, 1, 10), 2, 14)
    ]


def test_audit_log_files_match_returned_lines(
    spark, sample, data_dir, output_dir, caplog
):
    caplog.set_level(logging.INFO, "marketflow")
    for _ in deliver_in_batches(sample, data_dir, "date_records"):
        result_df = lines.topic_audit_log_stream(spark, data_dir, output_dir)
    assert_matches_sql(result_df, sql.AUDIT_LINES_SQL, sample)
    assert collect_sorted_rows(
        Store(spark, output_dir).read("audit_log")
    ) == collect_sorted_rows(result_df, "line")
    assert "audit: batch 1 written" in caplog.text


def test_line_relay_ingests_new_files_incrementally(spark, tmp_path, output_dir):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    for name, text in (("first.txt", " a \n\né\n"), ("second.txt", "é\n{")):
        (input_dir / name).write_text(text, encoding="utf-8")
        result_df = lines.relay_line_files(spark, str(input_dir), output_dir)
    assert dict(collect_sorted_rows(result_df)) == {" a ": 1, "": 1, "é": 2, "{": 1}
