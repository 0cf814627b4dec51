"""Data quality checks for the tick topic and the staging table."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.frames import aggregate
from marketflow.operators.skew import lookup_join, repartition_scan
from marketflow.operators.ticks import COMPLETE_TICK_VALIDATOR
from marketflow.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS
from marketflow.sources.inputs import TICK_TOPIC, read_bars, read_table
from marketflow.sources.store import Store


def tick_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ticks into `clean_ticks` and `quarantine` (with rejection reasons), so invalid messages can't fail a load."""
    store = Store.for_job(spark, "tick_quarantine", output_dir)
    with store.commit() as commit:
        validated_ticks = commit.cache(_read_validated_ticks(spark, data_dir))
        commit.replace("clean_ticks", COMPLETE_TICK_VALIDATOR.accepted(validated_ticks))
        commit.replace("quarantine", COMPLETE_TICK_VALIDATOR.rejected(validated_ticks))
    return store.read("quarantine")


def topic_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's bars that are only in the topic, only in staging, or in both with different values.

    A single aggregation selects and pairs the first version of a bar from each source, avoiding a join.
    """
    ticks = COMPLETE_TICK_VALIDATOR.accepted(_read_validated_ticks(spark, data_dir))
    staged_bars = read_bars(spark, data_dir).dropna(subset=BAR_KEY)
    combined_bars = ticks.selectExpr("msg_offset", *BAR_COLUMNS).unionByName(
        staged_bars, allowMissingColumns=True
    )
    bars = aggregate(
        combined_bars,
        BAR_KEY,
        on_topic="count(msg_offset) > 0",
        is_staged="count(bar_id) > 0",
        **{
            f"topic_{column}": f"min_by({column}, msg_offset)"
            for column in BAR_VALUE_COLUMNS
        },
        **{
            f"staged_{column}": f"min_by({column}, bar_id)"
            for column in BAR_VALUE_COLUMNS
        },
    )
    values_match = " AND ".join(
        f"topic_{column} <=> staged_{column}" for column in BAR_VALUE_COLUMNS
    )
    return aggregate(
        bars,
        ["ticker"],
        topic_bars="count_if(on_topic)",
        staged_bars="count_if(is_staged)",
        only_topic="count_if(NOT is_staged)",
        only_staged="count_if(NOT on_topic)",
        differing=f"count_if(on_topic AND is_staged AND NOT ({values_match}))",
        topic_volume="coalesce(sum(topic_volume), 0)",
        staged_volume="coalesce(sum(staged_volume), 0)",
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged row counts, duplicates, time range and bars past the watermark per ticker and timeframe."""
    bar_counts = aggregate(
        read_bars(spark, data_dir).dropna(subset=BAR_KEY), BAR_KEY, copies="count(*)"
    )
    return aggregate(
        lookup_join(bar_counts, read_table(spark, data_dir, "ticker_status"), "ticker"),
        ["ticker", "timeframe"],
        row_count="sum(copies)",
        bar_count="count(*)",
        repeated_bars="count_if(copies > 1)",
        first_time="min(bar_time)",
        last_time="max(bar_time)",
        mark="max(last_processed_time)",
        bars_after_mark="count_if(last_processed_time IS NULL OR bar_time > last_processed_time)",
    )


def _read_validated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return COMPLETE_TICK_VALIDATOR.check(
        repartition_scan(read_table(spark, data_dir, TICK_TOPIC), "msg_offset")
    )
