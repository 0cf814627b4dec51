"""Tests for jobs that ingest vendor quotes into the staging table and load staged bars downstream."""

import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from marketflow.operators.ticks import TICK_FIELDS
from marketflow.plans.ingestion import landing, quotes, sql
from marketflow.schemas import PRICE_COLUMNS
from tests.support import (
    assert_ids_match_keys,
    assert_matches_sql,
    get_query_plan,
    collect_sorted_rows,
    write_table,
)


def bar_to_message(bar: dict) -> dict:
    fields = {key: bar[column] for key, column in TICK_FIELDS.items()}
    return fields | {"Datetime": bar["bar_time"] and bar["bar_time"].isoformat(sep=" ")}


def test_any_watchlist_ticker_round_trips_through_topic(spark, data_dir):
    tickers = ["", "7203", "LONGER THAN TEN"]
    defaults = dict(
        timeframe="1d", bar_date=date(2024, 1, 2), volume=1
    ) | dict.fromkeys(PRICE_COLUMNS, 1.0)
    write_table(
        data_dir,
        "quote_bars",
        [
            defaults | dict(quote_id=i, ticker=ticker)
            for i, ticker in enumerate(tickers)
        ],
    )
    write_table(data_dir, "watchlist", [{"ticker": ticker} for ticker in tickers])
    assert collect_sorted_rows(quotes.quotes_to_star(spark, data_dir), "ticker") == [
        (ticker,) for ticker in tickers
    ]


def test_ingest_day_cycle_is_idempotent(spark, sample, output_dir):
    for _ in range(2):
        assert_matches_sql(
            quotes.ingest_day_cycle(spark, sample, output_dir),
            sql.STAGING_AFTER_DAY_SQL,
            sample,
        )


def test_quotes_load_into_star_schema(spark, sample):
    assert_ids_match_keys(
        assert_matches_sql(
            quotes.quotes_to_star(spark, sample), sql.QUOTE_STAR_ROWS_SQL, sample
        )
    )


def test_range_scan_prunes_partitions_and_pushes_down_filters(spark, sample):
    result_df = landing.bar_range_scan(spark, sample)
    assert_matches_sql(result_df, sql.REQUESTED_BARS_SQL, sample)
    assert re.search(
        r"PartitionFilters: .*= 5m.*\nPushedFilters: .*GreaterThanOrEqual\(bar_time",
        get_query_plan(result_df),
    )


def test_range_scan_supports_arbitrary_timeframe_strings(spark, data_dir):
    quote = dict(ticker="A", bar_date=date(2024, 12, 25))
    timeframes = ["5m", "é/" * 200, ""]
    write_table(
        data_dir,
        "quote_bars",
        [
            quote | dict(quote_id=len(timeframe), timeframe=timeframe)
            for timeframe in timeframes
        ],
    )
    write_table(data_dir, "watchlist", [{"ticker": "A"}])
    assert collect_sorted_rows(
        landing.bar_range_scan(spark, data_dir, timeframe=timeframes[1]), "quote_id"
    ) == [(400,)]
