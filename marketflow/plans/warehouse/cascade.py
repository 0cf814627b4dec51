"""Cascade rejections from parent rows to all rows that reference them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.frames import with_columns
from marketflow.operators.skew import fits_broadcast, lookup_join
from marketflow.session import checkpoint
from marketflow.sources.inputs import read_table
from marketflow.tables.dimensions import (
    MEMBER_KINDS,
    MEMBER_PARENTS,
    PARENTS,
    RANGE_RULES,
    out_of_range,
)

# Members are checked against the range rules of every kind. Columns that don't apply to a kind are null and pass.
_MEMBER_RANGE_RULES = {
    column: rule
    for kind in MEMBER_KINDS
    for column, rule in RANGE_RULES.get(kind, {}).items()
}


def warehouse_cascade_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rows, with `reject_round` giving their depth in the rejection cascade.

    A row with a range or foreign key violation has depth 0. Any other rejected row has the minimum depth of its
    rejected parents plus one. Only the members table is self-referencing, so only it needs iteration. Stocks and
    then trades are validated in a single pass each.
    """
    members = _propagate_member_rejections(read_table(spark, data_dir, "dim_members"))
    broadcast_members = fits_broadcast(members)
    stocks = with_columns(
        read_table(spark, data_dir, "dim_stocks"), entity="'stock'", row_id="stock_id"
    )
    stocks = _validate_rows(
        stocks,
        RANGE_RULES["stock"],
        [(parent, members, broadcast_members) for parent in PARENTS["stock"]],
    )
    broadcast_stocks = fits_broadcast(stocks)
    trades = with_columns(
        read_table(spark, data_dir, "market_trades"),
        entity="'trade'",
        row_id="STRING(load_seq)",
    )
    parents = [
        ("stock", stocks, broadcast_stocks),
        *((kind, members, broadcast_members) for kind in MEMBER_KINDS),
    ]
    trades = _validate_rows(trades, RANGE_RULES["trade"], parents)
    return (
        members.unionByName(stocks)
        .unionByName(trades)
        .where("reject_round IS NOT NULL")
    )


def _propagate_member_rejections(members: DataFrame) -> DataFrame:
    """Revalidate members against the previous iteration's results until no new rows are rejected."""
    members = with_columns(members, entity="dim_kind", row_id="member_id")
    results = members.selectExpr("entity", "row_id", "INT(NULL) AS reject_round")
    can_broadcast = fits_broadcast(results)
    previous_count, rejected_count = -1, 0
    while rejected_count > previous_count:
        results = checkpoint(
            _validate_rows(
                members,
                _MEMBER_RANGE_RULES,
                [(parent, results, can_broadcast) for parent in MEMBER_PARENTS],
            )
        )
        previous_count = rejected_count
        rejected_count = results.where("reject_round IS NOT NULL").count()
    return results


def _validate_rows(
    df: DataFrame,
    range_rules: dict[str, str],
    parents: Sequence[tuple[str, DataFrame, bool]],
) -> DataFrame:
    """Compute each row's `reject_round`, which is null for valid rows.

    Each entry in `parents` holds a parent kind, its validation results and whether they can be broadcast.
    """
    violation_conditions = [out_of_range(range_rules)]
    depth_columns = []
    for kind, parent_results, can_broadcast in parents:
        parent_lookup = parent_results.where(f"entity = '{kind}'").selectExpr(
            f"row_id AS {kind}_id",
            f"true AS has_{kind}",
            f"reject_round AS {kind}_distance",
        )
        df = lookup_join(df, parent_lookup, f"{kind}_id", small=can_broadcast)
        violation_conditions.append(f"({kind}_id IS NOT NULL AND has_{kind} IS NULL)")
        depth_columns.append(f"{kind}_distance")
    reject_round_expr = f"IF({' OR '.join(violation_conditions)}, 0, least({', '.join(depth_columns)}) + 1)"
    return df.selectExpr("entity", "row_id", f"{reject_round_expr} AS reject_round")
