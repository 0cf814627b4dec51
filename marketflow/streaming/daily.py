"""Aggregate streaming minute ticks into daily bars, either upserted incrementally or appended once finalized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from marketflow.functions.times import epoch_seconds
from marketflow.operators.bars import bar_aggregates, daily_bars
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.keys import prefilter_by_batch_keys, deduplicate_by_key
from marketflow.operators.ticks import COMPLETE_TICK_VALIDATOR
from marketflow.schemas import BAR_VALUE_SCHEMA, BAR_VALUE_COLUMNS, TIME_KEY
from marketflow.sources.inputs import stream_ticks
from marketflow.sources.store import Commit, Partitioning, Store
from marketflow.streaming.runner import consume_ticks, write_to_folder

_DAY_KEY = ["bar_date", "ticker"]
_DAILY_BAR_SCHEMA = f"ticker STRING, bar_date DATE, {BAR_VALUE_SCHEMA}, close_time TIMESTAMP_NTZ, bars BIGINT"


def daily_bars_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay_hours: int = 24,
) -> DataFrame:
    """Upsert one daily bar per ticker and day from minute ticks, dropping duplicate and late ticks.

    Lateness is measured against each tick's own arrival time rather than a watermark, so results do not depend on
    batch boundaries and the most recent days are available immediately.
    """
    store = Store.for_job(spark, "daily_bars_stream", output_dir)
    time_cols = {"daily_bars": "bar_date", "counted_minutes": "bar_time"}
    partition_specs = {
        table: Partitioning.by_time(spark, time_col)
        for table, time_col in time_cols.items()
    }
    store.create(
        partition_specs,
        daily_bars=_DAILY_BAR_SCHEMA,
        counted_minutes="bar_time TIMESTAMP_NTZ, ticker STRING",
    )
    merge_aggs = {
        **bar_aggregates("close_time"),
        "close_time": "max(close_time)",
        "bars": "sum(bars)",
    }

    def upsert_daily_bars(commit: Commit, ticks_df: DataFrame) -> None:
        on_time_df = ticks_df.where(
            _on_time_minute_bar_condition(max_delay_hours)
        ).selectExpr("msg_offset", *TIME_KEY, *BAR_VALUE_COLUMNS)
        minute_bars_df = commit.cache(
            commit.absent(
                "counted_minutes",
                deduplicate_by_key(on_time_df, TIME_KEY, "msg_offset"),
                TIME_KEY,
            )
        )
        commit.append(
            "counted_minutes", minute_bars_df.select(*TIME_KEY), sort_by="bar_time"
        )
        bars_df = daily_bars(
            with_columns(minute_bars_df, bar_date="DATE(bar_time)")
        ).drop("first_open")
        if store.has_files("daily_bars"):
            candidates_df = prefilter_by_batch_keys(
                store.read_near("daily_bars", commit.cache(bars_df)), bars_df, _DAY_KEY
            )
            existing_df = candidates_df.join(
                bars_df.select(*_DAY_KEY), _DAY_KEY, "left_semi"
            )
            bars_df = aggregate(
                bars_df.unionByName(existing_df), _DAY_KEY, **merge_aggs
            )
        commit.upsert("daily_bars", bars_df, _DAY_KEY)

    consume_ticks(
        stream_ticks(spark, data_dir),
        store,
        "daily_bars",
        COMPLETE_TICK_VALIDATOR,
        upsert_daily_bars,
        every,
    )
    return store.read("daily_bars").selectExpr(
        "ticker", "bar_date", *BAR_VALUE_COLUMNS, "close_time", "bars"
    )


def settled_daily_bars_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay_hours: int = 24,
) -> DataFrame:
    """Append each daily bar once, when no on-time tick can change it, for consumers that cannot handle updates.

    The watermark finalizes a day and evicts its state once event time is `max_delay_hours` past the end of that day.
    Ticks timestamped after their arrival time are dropped, since a single one could finalize every open day.
    """
    ticks_df = COMPLETE_TICK_VALIDATOR.accepted(
        COMPLETE_TICK_VALIDATOR.check(stream_ticks(spark, data_dir))
    )
    on_time_df = ticks_df.where(
        f"{_on_time_minute_bar_condition(max_delay_hours)} AND bar_time <= received_at"
    )
    events_df = with_columns(
        on_time_df, event_time=f"timestamp_seconds({epoch_seconds('bar_time')})"
    )
    minute_bars_df = aggregate(
        events_df.withWatermark("event_time", f"{max_delay_hours} hours"),
        ["ticker", "bar_time", window("event_time", "1 minute")],
        **{column: f"min_by({column}, msg_offset)" for column in BAR_VALUE_COLUMNS},
    )
    daily_agg_df = aggregate(
        minute_bars_df,
        ["ticker", window("window", "1 day")],
        **bar_aggregates(),
        close_time="max(bar_time)",
        bars="count(*)",
    )
    bars_df = daily_agg_df.selectExpr(
        "ticker",
        "DATE(close_time) AS bar_date",
        *BAR_VALUE_COLUMNS,
        "close_time",
        "bars",
    )
    return write_to_folder(
        bars_df,
        Store.for_job(spark, "settled_daily_bars_stream", output_dir),
        "settled_bars",
        every,
    )


def _on_time_minute_bar_condition(max_delay_hours: int) -> str:
    return f"timeframe = '1m' AND received_at <= bar_time + INTERVAL {max_delay_hours:d} HOURS"
