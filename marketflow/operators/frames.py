"""Helpers for applying named SQL expressions to DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace the named columns."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(
    rows: DataFrame, key: Sequence[str | Column], /, **measures: str
) -> DataFrame:
    """Group by `key` and compute the named aggregates."""
    return rows.groupBy(*key).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with the columns of `rows`, regardless of their case."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def bounds(rows: DataFrame, column: str) -> tuple[int, int] | tuple[None, None]:
    """Return the minimum and maximum of an integer column."""
    return tuple(rows.selectExpr(f"min({column})", f"max({column})").first())
