"""Maintenance jobs: inspect and compact stored tables, and transfer tables to and from SQL databases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.databases import Database
from marketflow.sources.store import Store
from marketflow.tables.star import STAR_KEYS


def list_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the stored tables and their data directories (null for tables without files)."""
    store = Store(spark, output_dir)
    table_paths = [
        (table, f"{store.root}/{table}" if store.has_files(table) else None)
        for table in store.tables()
    ]
    return spark.createDataFrame(table_paths, "table_name STRING, folder STRING")


def compact_table(
    spark: SparkSession, output_dir: str, table: str, where: str = "true"
) -> None:
    """Compact small files in the partitions that contain rows matching the SQL predicate `where`.

    Streaming adds small files with every micro-batch. Run this on completed periods while the stream is stopped.
    """
    store = Store(spark, output_dir)
    with store.commit() as commit:
        commit.replace_partitions(
            table,
            store.read_near(table, store.read(table).where(where)).hint("rebalance"),
        )


def show_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the latest committed version of a stored table."""
    return Store(spark, output_dir).read(table)


def read_database_table(
    spark: SparkSession, table: str, key: str, url: str | None = None
) -> DataFrame:
    """Read a database table in parallel, partitioned on its integer key, e.g. to land it as an input table."""
    return Database.from_settings(spark, url).read(table, key)


def tables_to_database(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, str] = STAR_KEYS,
    url: str | None = None,
) -> None:
    """Insert missing rows into a SQL database. `tables` maps stored tables to integer keys (default: star schema)."""
    store = Store(spark, output_dir)
    database = Database.from_settings(spark, url)
    for table, key in tables.items():
        database.create_table(table, store.read(table), key)
        database.insert_absent(table, store.read(table), key)
