"""Summary reports and lookups over the warehouse's trades.

Summaries read the fact table that `warehouse_load` wrote to `warehouse_dir`, or derive it from the feed if no
directory is given.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketflow.functions.numbers import format_size
from marketflow.functions.times import in_period
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.keys import cluster_by
from marketflow.sources.inputs import read_table
from marketflow.sources.store import Partitioning, Store
from marketflow.tables.dimensions import Dimensions
from marketflow.tables.trades import (
    FACT_TABLE,
    PARTITION_YEARS,
    TRADE_KEY,
    append_new_trades,
    validate_lines,
    select_loadable_trades,
    flag_duplicates,
)

# HyperLogLog sketches with 2 ** 14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14

_TRADE_PERIOD = (
    "year(transaction_time) AS trade_year",
    "quarter(transaction_time) AS trade_quarter",
)


def stock_summary_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refresh the materialized `stock_summary` of average price and total volume per stock.

    A failed refresh leaves the previous version intact.
    """
    trades = _read_fact_trades(
        spark, data_dir, Dimensions.read(spark, data_dir), warehouse_dir
    )
    summary = aggregate(
        trades, ["stock_id"], avg_price="avg(price)", total_volume="sum(volume)"
    )
    return Store.for_job(spark, "stock_summary_view", output_dir).save(
        "stock_summary", summary
    )


def sector_quarter_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate trades by sector, country and quarter, with the sector name, continent and average interest rate."""
    dimensions = Dimensions.read(spark, data_dir)
    trades = _read_fact_trades(spark, data_dir, dimensions, warehouse_dir)
    group_keys = ("sector_id", "country_id", "trade_year", "trade_quarter")
    measures = {
        "trades": "count(*)",
        "stocks": "count(DISTINCT stock_id)",
        "avg_price": "avg(price)",
        "total_volume": "sum(volume)",
        "avg_interest_rate": "avg(interest_rate)",
    }
    enriched_trades = dimensions.join(
        trades, "interest_rate", interest_rate="measure"
    ).selectExpr("*", *_TRADE_PERIOD)
    summary = dimensions.join(
        aggregate(enriched_trades, group_keys, **measures),
        "sector",
        sector_name="member_name",
    )
    summary = dimensions.join(summary, "country", continent="continent")
    return summary.selectExpr(*group_keys, "sector_name", "continent", *measures)


def trade_snowflake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the feed by joining its dimensions and their parents. Unmatched foreign keys yield nulls."""
    join_dimension = Dimensions.read(spark, data_dir).join
    enriched_lines = (
        read_table(spark, data_dir, "market_trades")
        .transform(
            join_dimension, "stock", stock_symbol="stock_symbol", issuer_id="company_id"
        )
        .transform(join_dimension, "company", company_name="member_name")
        .transform(join_dimension, "industry", industry_name="member_name")
        .transform(join_dimension, "sector", sector_name="member_name")
        .transform(
            join_dimension, "country", country_name="member_name", continent="continent"
        )
        .transform(
            join_dimension,
            "exchange",
            exchange_name="member_name",
            exchange_country_id="country_id",
        )
        .transform(join_dimension, "interest_rate", interest_rate="measure")
        .transform(join_dimension, "exchange_rate", exchange_rate="measure")
        .transform(join_dimension, "economic_indicator", indicator_value="measure")
        .transform(
            join_dimension,
            "company",
            "issuer_id",
            issuer_name="member_name",
            issuer_industry_id="industry_id",
        )
        .transform(
            join_dimension,
            "industry",
            "issuer_industry_id",
            issuer_sector_id="sector_id",
        )
        .transform(
            join_dimension,
            "sector",
            "issuer_sector_id",
            issuer_sector_name="member_name",
        )
        .transform(
            join_dimension,
            "country",
            "exchange_country_id",
            exchange_country_name="member_name",
        )
    )
    return enriched_lines.selectExpr(
        *("load_seq", "price", "volume", *_TRADE_PERIOD),
        *(
            "stock_symbol",
            "company_name",
            "industry_name",
            "sector_name",
            "country_name",
            "continent",
            "exchange_name",
        ),
        *("interest_rate", "exchange_rate", "indicator_value"),
        *("issuer_name", "issuer_sector_name", "exchange_country_name"),
    )


def fact_partition_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = PARTITION_YEARS,
) -> DataFrame:
    """Append the feed's new trades to the fact table, and report the row count and size of each yearly partition."""
    validated_lines = validate_lines(
        read_table(spark, data_dir, "market_trades"),
        Dimensions.read(spark, data_dir),
        years,
    )
    store = Store.for_job(spark, "fact_partition_stats", output_dir)
    with store.commit() as commit:
        append_new_trades(commit, flag_duplicates(commit, validated_lines))
    file_metadata = store.read(FACT_TABLE).selectExpr(
        "partition_year", "_metadata.file_path", "_metadata.file_size"
    )
    file_stats = aggregate(file_metadata, file_metadata.columns, trades="count(*)")
    declared_partitions = spark.sql(
        f"SELECT explode(array({', '.join(map(str, years))})) AS partition_year"
    )
    partition_stats = aggregate(
        file_stats.unionByName(declared_partitions, allowMissingColumns=True),
        ["partition_year"],
        row_count="coalesce(sum(trades), 0)",
        total_bytes="coalesce(sum(file_size), 0)",
    )
    report = partition_stats.selectExpr(
        f"concat('{FACT_TABLE}_', partition_year) AS partition_name",
        "row_count",
        "total_bytes",
    )
    return with_columns(report, total_size=format_size("total_bytes"))


def fact_partition_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct trades, stocks and timestamps per year, for partition sizing.

    Only HyperLogLog sketches are shuffled, not the underlying rows.
    """

    def approx_distinct_expr(*columns: str) -> str:
        hash_expr = f"IF({columns[0]} IS NULL, NULL, xxhash64({', '.join(columns)}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS}))"

    lines = read_table(spark, data_dir, "market_trades").where(
        "transaction_time IS NOT NULL"
    )
    return aggregate(
        lines.selectExpr("*", *_TRADE_PERIOD),
        ["trade_year"],
        lines="count(*)",
        approx_trades=approx_distinct_expr(*TRADE_KEY),
        approx_stocks=approx_distinct_expr("stock_id"),
        approx_times=approx_distinct_expr("transaction_time"),
    )


def trade_indexed_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = datetime(2024, 4, 1),
    end: datetime = datetime(2024, 7, 1),
    min_volume: int = 100,
    transaction_type: str = "SELL",
    stock_id: str | None = None,
) -> DataFrame:
    """Write the feed to `indexed_trades` in a layout suited to data skipping, and return the matching trades.

    Partitioning by quarter enables partition pruning on time ranges. Each partition is clustered by stock, so
    file statistics can be used to skip data when filtering by stock.
    """
    quarter_expr = "year(transaction_time) * 10 + quarter(transaction_time) AS quarter"
    lines = read_table(spark, data_dir, "market_trades").selectExpr("*", quarter_expr)
    clustered_lines = cluster_by(
        lines, "quarter", "stock_id", "transaction_time", "load_seq"
    )
    store = Store.for_job(spark, "trade_indexed_lookup", output_dir)
    indexed_trades = store.save(
        "indexed_trades", clustered_lines, Partitioning("quarter")
    )
    first_quarter, last_quarter = (
        ts.year * 10 + (ts.month + 2) // 3
        for ts in (start, end - timedelta(microseconds=1))
    )
    matching_trades = indexed_trades.where(
        f"quarter BETWEEN {first_quarter} AND {last_quarter} AND {in_period('transaction_time', start, end)} AND volume >= {min_volume}"
    ).where(col("transaction_type") == transaction_type)
    if stock_id is not None:
        matching_trades = matching_trades.where(col("stock_id") == stock_id)
    return matching_trades.selectExpr(
        "load_seq", *TRADE_KEY, "stock_id", "price", "volume"
    )


def _read_fact_trades(
    spark: SparkSession,
    data_dir: str,
    dimensions: Dimensions,
    warehouse_dir: str | None,
) -> DataFrame:
    if warehouse_dir is not None:
        return Store(spark, warehouse_dir).read(FACT_TABLE)
    return select_loadable_trades(
        validate_lines(read_table(spark, data_dir, "market_trades"), dimensions)
    )
