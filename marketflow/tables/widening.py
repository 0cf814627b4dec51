"""Schema evolution for tables that add a column for each new record field."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from marketflow.functions.text import quoted_name
from marketflow.operators.frames import aggregate
from marketflow.sources.store import Commit

# A feed with more fields than this is encoding data in its keys, so the job fails before anything is written.
MAX_FIELDS = 10_000


def append_with_schema_evolution(
    commit: Commit,
    table: str,
    records_df: DataFrame,
    expected: Sequence[str] = (),
    max_fields: int = MAX_FIELDS,
) -> None:
    """Append records, expanding each key of the `fields` map into a nullable string column. Other columns are unchanged.

    Each column is named after its key, which is also stored in its metadata. Column names are case-insensitive, and
    underscores are appended if a key is empty or collides with another column or an `expected` key.
    """
    fixed_columns = [name for name in records_df.columns if name != "fields"]
    column_by_key = (
        _field_columns(commit.store.read(table)) if table in commit.store else {}
    )
    batch_keys = {
        key
        for (key,) in records_df.selectExpr("explode(map_keys(fields))")
        .distinct()
        .take(max_fields + 1)
    }
    if len(batch_keys | column_by_key.keys()) > max_fields:
        raise ValueError(
            f"The records for {table} have more than {max_fields} different fields."
        )
    used_names = {
        name.lower()
        for name in ("", *fixed_columns, *expected, *column_by_key.values())
    }
    for key in sorted(batch_keys - column_by_key.keys()):
        column_by_key[key] = key
        while key not in expected and column_by_key[key].lower() in used_names:
            column_by_key[key] += "_"
        used_names.add(column_by_key[key].lower())
    field_exprs = (
        col("fields")[key].alias(name, metadata={"key": key})
        for key, name in column_by_key.items()
        if key in batch_keys
    )
    commit.append(table, records_df.select(*fixed_columns, *field_exprs))


def compute_field_usage(df: DataFrame, offset_column: str) -> DataFrame:
    """Return the first non-null offset and the non-null row count for each field added by schema evolution."""
    non_null_keys = (
        when(col(quoted_name(name)).isNotNull(), key)
        for key, name in _field_columns(df).items()
    )
    exploded_df = df.select(
        offset_column,
        explode(array(*non_null_keys).cast("array<string>")).alias("column_name"),
    )
    usage_df = aggregate(
        exploded_df.dropna(),
        ["column_name"],
        first_offset=f"min({offset_column})",
        filled_rows="count(*)",
    )
    return usage_df.selectExpr("*", f"{df.count()}L AS table_rows")


def _field_columns(df: DataFrame) -> dict[str, str]:
    return {
        field.metadata["key"]: field.name
        for field in df.schema
        if "key" in field.metadata
    }
