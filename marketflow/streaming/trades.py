"""Incrementally update the warehouse's per-stock summary from the trade stream."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.frames import aggregate
from marketflow.sources.inputs import stream_table
from marketflow.sources.store import Commit, Store
from marketflow.streaming.runner import consume
from marketflow.tables.dimensions import Dimensions
from marketflow.tables.trades import append_new_trades, validate_lines, flag_duplicates

_TOTALS_SCHEMA = (
    "stock_id STRING, trades BIGINT, price_sum DOUBLE, prices BIGINT, total_volume BIGINT, "
    "last_trade_time TIMESTAMP_NTZ"
)


def stock_summary_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new trades to the fact table and add only those to `stock_totals`, so replays aren't double-counted."""
    dimensions = Dimensions.read(spark, data_dir)
    store = Store.for_job(spark, "stock_summary_stream", output_dir)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        increments_df = append_new_trades(
            commit, flag_duplicates(commit, validate_lines(batch_df, dimensions))
        ).selectExpr(
            "stock_id",
            "1L AS trades",
            "price AS price_sum",
            "BIGINT(price IS NOT NULL) AS prices",
            "BIGINT(volume) AS total_volume",
            "transaction_time AS last_trade_time",
        )
        totals_df = aggregate(
            increments_df.unionByName(
                store.read("stock_totals", if_absent=_TOTALS_SCHEMA)
            ),
            ["stock_id"],
            **{
                name: f"sum({name})"
                for name in ("trades", "price_sum", "prices", "total_volume")
            },
            last_trade_time="max(last_trade_time)",
        )
        commit.replace("stock_totals", totals_df)

    stream_df = stream_table(spark, data_dir, "market_trades")
    consume(
        stream_df,
        store,
        "trades",
        process_batch,
        every,
        order="load_seq",
        in_order=True,
    )
    return store.read("stock_totals", if_absent=_TOTALS_SCHEMA).selectExpr(
        "stock_id",
        "trades",
        "try_divide(price_sum, prices) AS avg_price",
        "total_volume",
        "last_trade_time",
    )
