"""Jobs that load the trade feed into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.inputs import read_table
from marketflow.sources.store import Store
from marketflow.tables.dimensions import (
    TIME_DIMENSION,
    Dimensions,
    extend_time_dimension,
)
from marketflow.tables.trades import (
    FACT_TABLE,
    PARTITION_YEARS,
    TRADE_KEY,
    append_new_trades,
    validate_lines,
    select_rejected_lines,
    flag_duplicates,
)

REJECTED_LINES = "rejected_lines"


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = PARTITION_YEARS,
) -> DataFrame:
    """Load the ten dimensions and the year-partitioned fact table in one commit, and return the fact table.

    Invalid and duplicate lines go to `rejected_lines`, which is overwritten on each load. Existing trades are
    never updated, so reloading a feed adds no rows to the fact table.
    """
    dimensions = Dimensions.read(spark, data_dir)
    store = Store.for_job(spark, "warehouse_load", output_dir)
    with store.commit() as commit:
        for table, df in dimensions.tables().items():
            commit.replace(table, df)
        validated_lines = validate_lines(
            read_table(spark, data_dir, "market_trades"), dimensions, years
        )
        flagged_lines = flag_duplicates(commit, validated_lines)
        append_new_trades(commit, flagged_lines)
        extend_time_dimension(commit, validated_lines.where("reason IS NULL"))
        commit.replace(REJECTED_LINES, select_rejected_lines(flagged_lines))
    return store.read(FACT_TABLE).selectExpr(
        *TRADE_KEY,
        "load_seq",
        "stock_id",
        "company_id",
        "price",
        "volume",
        "transaction_type",
        "partition_year"
    )


def warehouse_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = PARTITION_YEARS,
) -> DataFrame:
    """Quarantine every feed line that a load would reject, along with the first rule it violates."""
    validated_lines = validate_lines(
        read_table(spark, data_dir, "market_trades"),
        Dimensions.read(spark, data_dir),
        years,
    )
    store = Store.for_job(spark, "warehouse_rejected_lines", output_dir)
    with store.commit() as commit:
        commit.replace(
            REJECTED_LINES,
            select_rejected_lines(flag_duplicates(commit, validated_lines)),
        )
    return store.read(REJECTED_LINES).selectExpr(
        "load_seq", *TRADE_KEY, "reason", "unknown_references"
    )


def time_dimension_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the trade feed's timestamps and their calendar attributes to the time dimension, and return it."""
    store = Store.for_job(spark, "time_dimension_build", output_dir)
    with store.commit() as commit:
        extend_time_dimension(commit, read_table(spark, data_dir, "market_trades"))
    return store.read(TIME_DIMENSION)
