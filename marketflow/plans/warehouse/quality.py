"""Data quality reports on constraint violations in the trade feed and the dimensions."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.constraints import (
    count_nulls,
    count_orphans,
    count_range_violations,
    unpivot_foreign_keys,
    find_duplicate_keys,
)
from marketflow.operators.frames import union_all
from marketflow.schemas import BAR_KEY
from marketflow.sources.inputs import read_table
from marketflow.tables.dimensions import (
    MEMBER_KINDS,
    MEMBER_PARENTS,
    PARENTS,
    RANGE_RULES,
)
from marketflow.tables.trades import REQUIRED_COLUMNS, TRADE_KEY


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column that the warehouse and the star schema require."""
    trade_null_counts = count_nulls(
        read_table(spark, data_dir, "market_trades"),
        "market_trades",
        REQUIRED_COLUMNS,
        "load_seq",
    )
    return trade_null_counts.unionByName(
        count_nulls(
            read_table(spark, data_dir, "stock_data"), "stock_data", BAR_KEY, "bar_id"
        )
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trade keys in the feed. One version indicates exact duplicates; more indicate a conflict."""
    return find_duplicate_keys(
        read_table(spark, data_dir, "market_trades"), TRADE_KEY, "load_seq"
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for every foreign key declared in the warehouse."""
    trades, stocks, members = _read_entities(spark, data_dir)
    foreign_keys = union_all(
        unpivot_foreign_keys(df, parent_kinds, "entity")
        for df, parent_kinds in (
            (trades, PARENTS["trade"]),
            (stocks, PARENTS["stock"]),
            (members, MEMBER_PARENTS),
        )
    )
    parent_keys = members.selectExpr("entity", "member_id").union(
        stocks.selectExpr("entity", "stock_id")
    )
    return count_orphans(foreign_keys, parent_keys.toDF("parent", "parent_id"), PARENTS)


def range_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the warehouse's range rules to the feed and the dimensions, and count the violations."""
    trades, stocks, members = _read_entities(spark, data_dir)
    return union_all(
        count_range_violations(
            df,
            {
                entity: RANGE_RULES[entity]
                for entity in entities
                if entity in RANGE_RULES
            },
        )
        for df, entities in (
            (trades, ["trade"]),
            (stocks, ["stock"]),
            (members, MEMBER_KINDS),
        )
    )


def _read_entities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "market_trades").selectExpr(
            "*", "'trade' AS entity"
        ),
        read_table(spark, data_dir, "dim_stocks").selectExpr("*", "'stock' AS entity"),
        read_table(spark, data_dir, "dim_members").selectExpr(
            "*", "dim_kind AS entity"
        ),
    )
