"""Warehouse dimensions with their foreign keys and range constraints."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.calendars import calendar_fields
from marketflow.operators.frames import with_columns
from marketflow.operators.skew import fits_broadcast, lookup_join
from marketflow.sources.inputs import read_table
from marketflow.sources.store import Commit


class MemberKind(NamedTuple):
    """The warehouse table name and attribute columns of a dimension sourced from `dim_members`."""

    table: str
    attributes: tuple[str, ...]


MEMBER_KINDS = {
    "company": MemberKind("dim_companies", ("member_name", "founded_year", "ceo_name")),
    "country": MemberKind("dim_countries", ("member_name", "continent")),
    "economic_indicator": MemberKind(
        "dim_economic_indicators",
        ("member_name", "measure", "effective_date", "data_source"),
    ),
    "exchange": MemberKind("dim_exchanges", ("member_name", "founded_year")),
    "exchange_rate": MemberKind(
        "dim_exchange_rates",
        ("member_name", "measure", "effective_date", "data_source"),
    ),
    "industry": MemberKind("dim_industries", ("member_name",)),
    "interest_rate": MemberKind(
        "dim_interest_rates", ("member_name", "measure", "effective_date")
    ),
    "sector": MemberKind("dim_sectors", ("member_name",)),
}

# The dimensions that each entity references, always through a foreign key named `<dimension>_id`.
PARENTS = {
    "trade": (
        "interest_rate",
        "industry",
        "country",
        "exchange",
        "economic_indicator",
        "exchange_rate",
        "sector",
        "stock",
        "company",
    ),
    "stock": ("company", "exchange"),
    "company": ("industry", "sector", "country"),
    "industry": ("sector",),
    "exchange": ("country",),
    "interest_rate": ("country",),
    "economic_indicator": ("country",),
}
MEMBER_PARENTS = ("industry", "sector", "country")

# Range constraints on each entity's columns. Nulls pass, and so does NaN, which Spark sorts above all numbers.
RANGE_RULES = {
    "company": {"founded_year": "> 0"},
    "exchange": {"founded_year": "> 0"},
    "economic_indicator": {"measure": ">= 0"},
    "exchange_rate": {"measure": ">= 0"},
    "interest_rate": {"measure": ">= 0"},
    "stock": {"market_cap": ">= 0"},
    "trade": {"price": ">= 0", "volume": ">= 0"},
}
TIME_RANGE_RULES = {
    "year": ">= 0",
    "quarter": "BETWEEN 1 AND 4",
    "month": "BETWEEN 1 AND 12",
    "day": "BETWEEN 1 AND 31",
    "day_of_week": "BETWEEN 1 AND 7",
    "hour": "BETWEEN 0 AND 23",
    "minute": "BETWEEN 0 AND 59",
}

TIME_DIMENSION = "dim_time"


def out_of_range(range_rules: dict[str, str]) -> str:
    """Return a SQL predicate that is true if a row violates any range rule, and false otherwise."""
    return (
        "("
        + " OR ".join(
            f"({column} {rule}) IS FALSE" for column, rule in range_rules.items()
        )
        + ")"
    )


class Dimensions:
    """The nine source dimensions. Their sizes are checked once to decide whether to broadcast them in joins."""

    def __init__(self, stocks: DataFrame, members: DataFrame):
        self.stocks = stocks
        self.members = members

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Dimensions":
        """Read the dimensions from the input tables."""
        return cls(
            read_table(spark, data_dir, "dim_stocks"),
            read_table(spark, data_dir, "dim_members"),
        )

    def of_kind(self, kind: str) -> DataFrame:
        """Return one dimension with its primary key `<kind>_id`, foreign keys and attributes."""
        if kind == "stock":
            return self.stocks
        foreign_keys = [f"{parent}_id" for parent in PARENTS.get(kind, ())]
        members = self.members.where(f"dim_kind = '{kind}'")
        return members.selectExpr(
            f"member_id AS {kind}_id", *foreign_keys, *MEMBER_KINDS[kind].attributes
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all dimensions keyed by table name."""
        return {"dim_stocks": self.stocks} | {
            spec.table: self.of_kind(kind) for kind, spec in MEMBER_KINDS.items()
        }

    def join(
        self, rows: DataFrame, kind: str, join_key: str | None = None, **attributes: str
    ) -> DataFrame:
        """Join a dimension on `join_key` (default `<kind>_id`), adding named SQL expressions over its columns."""
        join_key = join_key or f"{kind}_id"
        dimension_df = self.of_kind(kind).selectExpr(
            f"{kind}_id AS {join_key}",
            *(f"{sql} AS {name}" for name, sql in attributes.items()),
        )
        return lookup_join(
            rows,
            dimension_df,
            join_key,
            small=self._few_stocks if kind == "stock" else self._few_members,
        )

    @cached_property
    def _few_stocks(self) -> bool:
        return fits_broadcast(self.stocks)

    @cached_property
    def _few_members(self) -> bool:
        return fits_broadcast(self.members)


def extend_time_dimension(commit: Commit, trades_df: DataFrame) -> None:
    """Append new transaction times to the time dimension. An out-of-range calendar field fails the commit."""
    times_df = trades_df.select("transaction_time").dropna().distinct()
    new_times_df = commit.absent(TIME_DIMENSION, times_df, ["transaction_time"])
    validated_df = with_columns(
        new_times_df, **calendar_fields("transaction_time")
    ).where(
        f"assert_true(NOT {out_of_range(TIME_RANGE_RULES)}, 'A calendar field is out of range.') IS NULL"
    )
    commit.append(TIME_DIMENSION, validated_df, sort_by="transaction_time")
