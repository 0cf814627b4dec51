"""Tests that jobs avoid redundant table scans while still handling edge-case rows correctly."""

from datetime import datetime

import pytest
from marketflow.plans.analysis.sql import STAR_AVERAGES_SQL
from marketflow.plans.ingestion import sql
from marketflow.schemas import PRICE_COLUMNS
from marketflow.sources.footers import read_column_bounds
from marketflow.sources.topics import Topic
from tests.support import (
    BAR_SPACING,
    FIRST_TIME,
    collect_sorted_rows,
    count_input_records,
    write_table,
)

BAR_COUNT = 3000


def make_bar(bar_id: int | None, ticker: str | None, step: int, **overrides) -> dict:
    defaults = dict(timeframe="1h", volume=step) | dict.fromkeys(
        PRICE_COLUMNS, step + 0.5
    )
    return (
        dict(bar_id=bar_id, ticker=ticker, bar_time=FIRST_TIME + step * BAR_SPACING)
        | defaults
        | overrides
    )


def make_quote(
    quote_id: int, ticker: str, bar_time: datetime, timeframe: str = "1m"
) -> dict:
    values = dict(timeframe=timeframe, volume=1) | dict.fromkeys(PRICE_COLUMNS, 1.0)
    return dict(quote_id=quote_id, ticker=ticker, bar_time=bar_time) | values


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.parametrize(
    "files, expected",
    [
        ([[3, None, 3], [-7, 2]], (-7, 3)),
        ([[], [5]], (5, 5)),
        ([[None], [5]], (5, 5)),
        ([[None]], (None, None)),
        ([[]], (None, None)),
    ],
)
def test_column_bounds_ignore_nulls_and_empty_files(spark, data_dir, files, expected):
    for ids in files:
        spark.createDataFrame([(row_id,) for row_id in ids], "id BIGINT").coalesce(
            1
        ).write.parquet(data_dir, "append")
    assert (
        read_column_bounds(spark, lambda session: session.read.parquet(data_dir), "id")
        == expected
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_publish_does_not_scan_existing_messages(spark, output_dir):
    topic = Topic(spark, output_dir)
    messages_df = spark.range(BAR_COUNT).selectExpr("id", "STRING(id) AS message")
    topic.publish(messages_df, "id")
    assert (
        count_input_records(
            spark,
            lambda: topic.publish(spark.sql("SELECT 0L AS id, '' AS message"), "id"),
        )
        < BAR_COUNT / 10
    )
    assert collect_sorted_rows(topic.read_last()) == [(BAR_COUNT, "")]


def test_highest_returns_column_max_of_latest_published_batch(spark, output_dir):
    topic = Topic(spark, output_dir)
    assert topic.highest("id") is None
    for id_range, expected in (
        ((10, 13), [-10, 12, 12]),
        ((0, 0), [None] * 3),
        ((1, 3), [-1, 2, 14]),
    ):
        topic.publish(
            spark.range(*id_range).selectExpr("-id AS negative", "'' AS message", "id"),
            "id",
        )
        assert [
            topic.highest(column) for column in ("negative", "id", "msg_offset")
        ] == expected
