"""Ingestion jobs for the quote vendor's bars. They only read the system clock when `keep_polling` is set."""

import time
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.marks import (
    HISTORY_START,
    latest_times,
    diff_watermarks,
    get_resume_points,
)
from marketflow.operators.quotes import normalise_quote_times
from marketflow.operators.ticks import INTERNAL_TICK_VALIDATOR
from marketflow.plans.ingestion.publisher import QuotePublisher
from marketflow.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS, TIME_KEY
from marketflow.sources.inputs import read_table
from marketflow.sources.store import Store
from marketflow.sources.text_files import read_watchlist
from marketflow.streaming.ticks import load_staging, load_star
from marketflow.tables.staging import MARKS, Staging, with_stored_mark
from marketflow.tables.star import StarSchema

DEFAULT_NOW = datetime(2025, 1, 1)
POLL_PERIOD = timedelta(minutes=10)


def quote_backfill_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    watchlist_csv: str | None = None,
) -> DataFrame:
    """Publish each watchlist ticker's daily bars since its watermark as JSON messages, then advance the watermarks."""
    store = _init_store_with_watermarks(
        spark, data_dir, "quote_backfill_publish", output_dir
    )
    published = QuotePublisher(store, data_dir, watchlist_csv).backfill(now)
    return with_stored_mark(published, store, "new_mark").selectExpr(
        "quote_id", "ticker", "bar_time", *BAR_VALUE_COLUMNS, "message", "new_mark"
    )


def quote_intraday_poll(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    watchlist_csv: str | None = None,
    keep_polling: bool = False,
) -> DataFrame:
    """Publish each watchlist ticker's intraday bars (1h to 1m) since its watermark, then overwrite the watermarks.

    With `keep_polling`, repeat every ten minutes, advancing `now` by the elapsed time.
    """
    store = _init_store_with_watermarks(
        spark, data_dir, "quote_intraday_poll", output_dir
    )
    started_at = time.monotonic()
    published = QuotePublisher(store, data_dir, watchlist_csv).poll(now)
    while keep_polling:
        time.sleep(POLL_PERIOD.total_seconds())
        QuotePublisher(store, data_dir, watchlist_csv).poll(
            now + timedelta(seconds=time.monotonic() - started_at)
        )
    return with_stored_mark(published, store, "new_mark").selectExpr(
        "quote_id", "ticker", "timeframe", "bar_time", *BAR_VALUE_COLUMNS, "new_mark"
    )


def ingest_all_timeframes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    watchlist_csv: str | None = None,
) -> DataFrame:
    """Run a backfill and a poll, load the topic into the staging table, and return the inserted bars."""
    store = Store.for_job(spark, "ingest_all_timeframes", output_dir)
    staging = Staging(store, data_dir)
    publisher = QuotePublisher(store, data_dir, watchlist_csv)
    publisher.backfill(now)
    publisher.poll(now)
    load_staging(publisher.topic.stream(), staging, INTERNAL_TICK_VALIDATOR)
    return with_stored_mark(staging.inserted(), store, "final_mark").selectExpr(
        *BAR_COLUMNS, "final_mark"
    )


def ingest_day_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = date(2024, 12, 31),
    watchlist_csv: str | None = None,
) -> DataFrame:
    """Publish the backfill and one day's minute bars, stage them, consolidate the day, and return all staged bars.

    An already consolidated day is skipped to avoid double-counting its minute bars.
    """
    store = Store.for_job(spark, "ingest_day_cycle", output_dir)
    staging = Staging(store, data_dir, TIME_KEY)
    completion_key = f"consolidated-{day}"
    if not store.counter(completion_key):
        publisher = QuotePublisher(store, data_dir, watchlist_csv)
        publisher.publish_day(day)
        load_staging(publisher.topic.stream(), staging, INTERNAL_TICK_VALIDATOR)
        with store.commit() as commit:
            staging.consolidate(commit, day, publisher.watchlist)
            commit.counters[completion_key] = 1
    return staging.read().selectExpr("ticker", "bar_time", *BAR_VALUE_COLUMNS)


def quotes_to_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    watchlist_csv: str | None = None,
) -> DataFrame:
    """Load the daily history and the last day's minute bars through a topic directly into the star schema.

    Daily bars are published first, so they take precedence over minute bars at midnight.
    """
    store = Store.for_job(spark, "quotes_to_star", output_dir)
    star = StarSchema(store)
    publisher = QuotePublisher(store, data_dir, watchlist_csv)
    for timeframe, start in (("1d", HISTORY_START), ("1m", now - timedelta(days=1))):
        publisher.publish(
            publisher.between(timeframe, start, now), f"{timeframe}-{now:%Y%m%dT%H%M%S}"
        )
    load_star(publisher.topic.stream(), star, INTERNAL_TICK_VALIDATOR)
    return star.joined().drop("timeframe")


def watchlist_resume_points(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    watchlist_csv: str | None = None,
) -> DataFrame:
    """Return the times from which each watchlist ticker's historical and intraday loads resume."""
    watermarks = read_table(spark, data_dir, MARKS, optional=True)
    return get_resume_points(
        read_watchlist(spark, data_dir, watchlist_csv), watermarks, now
    )


def ticker_mark_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each ticker's watermark with its latest time in the incoming quotes, and report the changes."""
    store = Store.for_job(spark, "ticker_mark_upsert", output_dir)
    watermarks = (
        store.read(MARKS)
        if MARKS in store
        else read_table(spark, data_dir, MARKS, optional=True)
    )
    batch_watermarks = latest_times(
        normalise_quote_times(read_table(spark, data_dir, "quote_bars"))
    )
    with store.commit() as commit:
        changes = commit.cache(diff_watermarks(watermarks, batch_watermarks))
        commit.replace(
            MARKS, changes.selectExpr("ticker", "new_mark AS last_processed_time")
        )
        commit.replace("mark_changes", changes)
    return store.read("mark_changes")


def _init_store_with_watermarks(
    spark: SparkSession, data_dir: str, job_name: str, output_dir: str | None
) -> Store:
    store = Store.for_job(spark, job_name, output_dir)
    store.create(**{MARKS: read_table(spark, data_dir, MARKS, optional=True)})
    return store
