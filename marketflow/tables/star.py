"""The star schema for bars: `dim_stock`, `dim_date`, `dim_price` and `fact_stock`."""

from pyspark.sql import DataFrame

from marketflow.functions.times import epoch_seconds
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.keys import deduplicate_by_key
from marketflow.operators.skew import lookup_join
from marketflow.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS, TIME_KEY
from marketflow.sources.store import Commit, Partitioning, Store

# The unique integer key of each of the four tables.
STAR_KEYS = {
    "dim_stock": "stock_id",
    "dim_date": "date_id",
    "dim_price": "price_id",
    "fact_stock": "price_id",
}

_PRICE_SCHEMA = ", ".join(f"{column} DOUBLE" for column in PRICE_COLUMNS)
_FULL_TABLE_SCHEMAS = {
    "dim_stock": "stock_id BIGINT, ticker STRING",
    "dim_date": "date_id BIGINT, bar_time TIMESTAMP_NTZ, timeframe STRING",
    "dim_price": f"price_id BIGINT, {_PRICE_SCHEMA}",
    "fact_stock": "stock_id BIGINT, date_id BIGINT, price_id BIGINT, volume BIGINT",
}
_COMPACT_TABLE_SCHEMAS = {
    "dim_stock": "stock_id BIGINT, ticker STRING",
    "dim_date": "date_id BIGINT, bar_time TIMESTAMP_NTZ",
    "fact_stock": f"stock_id BIGINT, date_id BIGINT, {_PRICE_SCHEMA}, volume BIGINT",
}


class StarSchema:
    """Stores one fact per ticker and timestamp, from the first bar received. Each timestamp keeps its first timeframe.

    The `compact` layout omits timeframes and stores prices in the fact table. `date_id` is the timestamp in epoch
    seconds, so it needs no lookup and time ranges map to ID ranges. Other surrogate keys derive from arrival order.
    `fact_stock` and `dim_date` are partitioned by period, so key lookups scan only the partitions a batch touches.
    """

    def __init__(self, store: Store, compact: bool = False):
        """Open the tables, creating any that don't exist."""
        self.store = store
        self._compact = compact
        self._date_columns = ["bar_time"] if compact else ["bar_time", "timeframe"]
        partitioning = Partitioning.by_time(
            store.spark, "date_from_unix_date(INT(floor(date_id / 86400)))"
        )
        store.create(
            {"dim_date": partitioning, "fact_stock": partitioning},
            **(_COMPACT_TABLE_SCHEMAS if compact else _FULL_TABLE_SCHEMAS),
        )

    def insert(
        self, commit: Commit, bars_df: DataFrame, order_column: str = "msg_offset"
    ) -> None:
        """Deduplicate bars and insert missing rows into each table. `order_column` is a unique integer arrival sequence."""
        bars_df = bars_df.selectExpr(
            order_column, "ticker", *self._date_columns, *BAR_VALUE_COLUMNS
        )
        self.insert_distinct(
            commit,
            commit.cache(deduplicate_by_key(bars_df, TIME_KEY, order_column)),
            order_column,
        )

    def insert_distinct(
        self, commit: Commit, bars_df: DataFrame, order_column: str = "msg_offset"
    ) -> None:
        """Like `insert`, but for bars that are already cached and deduplicated by ticker and timestamp."""
        new_id_sql = commit.reserve_ids("last_star_id", bars_df, order_column)
        bars_df = with_columns(
            bars_df, date_id=epoch_seconds("bar_time"), price_id=new_id_sql
        )

        stocks_df = aggregate(bars_df, ["ticker"], stock_id=f"min({new_id_sql})")
        new_stocks_df = commit.cache(commit.absent("dim_stock", stocks_df, ["ticker"]))
        commit.append("dim_stock", new_stocks_df)

        dates_df = deduplicate_by_key(bars_df, ["date_id"], order_column).selectExpr(
            "date_id", *self._date_columns
        )
        commit.append(
            "dim_date",
            commit.absent("dim_date", dates_df, ["date_id"]),
            sort_by="date_id",
        )

        facts_df = lookup_join(
            bars_df,
            self.store.read("dim_stock").unionByName(new_stocks_df),
            "ticker",
            "inner",
        )
        if self.store.has_files("fact_stock"):
            bars_df = facts_df = commit.cache(
                commit.absent("fact_stock", facts_df, ["date_id", "stock_id"])
            )
        if not self._compact:
            commit.append("dim_price", bars_df.selectExpr("price_id", *PRICE_COLUMNS))
        measures = BAR_VALUE_COLUMNS if self._compact else ("price_id", "volume")
        commit.append(
            "fact_stock",
            facts_df.selectExpr("stock_id", "date_id", *measures),
            sort_by="date_id",
        )

    def named_facts(self) -> DataFrame:
        """Return the facts joined to the stock and date dimensions."""
        facts_df = lookup_join(
            self.store.read("fact_stock"),
            self.store.read("dim_stock"),
            "stock_id",
            "inner",
        )
        return lookup_join(facts_df, self.store.read("dim_date"), "date_id", "inner")

    def with_prices(self, facts_df: DataFrame) -> DataFrame:
        """Join the price dimension, unless the layout is compact and the facts already contain prices."""
        return (
            facts_df
            if self._compact
            else facts_df.join(self.store.read("dim_price"), "price_id")
        )

    def joined(self) -> DataFrame:
        """Return one denormalized row per fact, with its dimension attributes and keys."""
        id_columns = (
            ["stock_id", "date_id"]
            if self._compact
            else ["stock_id", "date_id", "price_id"]
        )
        return self.with_prices(self.named_facts()).selectExpr(
            "ticker", *self._date_columns, *BAR_VALUE_COLUMNS, *id_columns
        )
