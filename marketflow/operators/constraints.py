"""Data quality checks for constraints that a database would enforce but Parquet does not.

Each check scans its table once, regardless of the number of rules, and also reports rules with no violations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketflow.operators.frames import aggregate


def count_nulls(
    df: DataFrame, table: str, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Return the row count, null count and lowest `id_col` among the null rows for each required column."""
    rules = ", ".join(
        f"struct('{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows, "
        f"count_if({column} IS NULL) AS null_rows, min({id_col}) FILTER (WHERE {column} IS NULL) AS first_id)"
        for column in columns
    )
    return df.selectExpr(f"array({rules}) AS rules").selectExpr("inline(rules)")


def count_range_violations(
    df: DataFrame, ranges: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return the row count, violation count and lowest violating value for each `entity` and column rule."""
    rules = ", ".join(
        f"struct('{entity}' AS entity, '{column}' AS column_name, count_if(entity = '{entity}') AS checked_rows, "
        f"count_if(entity = '{entity}' AND NOT {column} {rule}) AS violations, "
        f"DOUBLE(min({column}) FILTER (WHERE entity = '{entity}' AND NOT {column} {rule})) AS worst_value)"
        for entity, columns in ranges.items()
        for column, rule in columns.items()
    )
    return df.selectExpr(f"array({rules}) AS rules").selectExpr("inline(rules)")


def find_duplicate_keys(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return duplicate non-null keys with their row count (`copies`), distinct `versions` and min/max `order_col`."""
    content_cols = [column for column in df.columns if column != order_col]
    versions = aggregate(
        df.dropna(subset=list(key)),
        content_cols,
        copies="count(*)",
        first_seq=f"min({order_col})",
        last_seq=f"max({order_col})",
    )
    key_counts = aggregate(
        versions,
        key,
        copies="sum(copies)",
        versions="count(*)",
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
    )
    return key_counts.where("copies > 1")


def unpivot_foreign_keys(
    df: DataFrame, parents: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per non-null `<parent>_id` foreign key, with `id_cols`, `parent` and `parent_id`."""
    pairs = ", ".join(f"'{parent}', {parent}_id" for parent in parents)
    stacked = df.selectExpr(
        *id_cols, f"stack({len(parents)}, {pairs}) AS (parent, parent_id)"
    )
    return stacked.where("parent_id IS NOT NULL")


def count_orphans(
    references: DataFrame, parents: DataFrame, foreign_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the referencing rows, orphan rows and distinct orphan values for each declared foreign key.

    `references` has `entity`, `parent` and `parent_id`; `parents` has the last two. References are pre-aggregated by
    value, so only distinct values are joined to the parents.
    """
    value_counts = aggregate(
        references, ["entity", "parent", "parent_id"], uses="count(*)"
    )
    joined = value_counts.join(
        parents.selectExpr("*", "true AS found"), ["parent", "parent_id"], "left"
    )
    pairs = ", ".join(
        f"('{entity}', '{parent}')"
        for entity, parent_names in foreign_keys.items()
        for parent in parent_names
    )
    rules = references.sparkSession.sql(
        f"SELECT *, true AS is_rule FROM VALUES {pairs} AS rules(entity, parent)"
    )
    counts = aggregate(
        joined.unionByName(rules, allowMissingColumns=True),
        ["entity", "parent"],
        is_rule="any(is_rule)",
        checked_rows="coalesce(sum(uses), 0)",
        orphan_rows="coalesce(sum(uses) FILTER (WHERE found IS NULL), 0)",
        orphan_values="count(uses) FILTER (WHERE found IS NULL)",
    )
    return counts.where("is_rule").selectExpr(
        "entity AS child",
        "concat(parent, '_id') AS column_name",
        "checked_rows",
        "orphan_rows",
        "orphan_values",
    )
