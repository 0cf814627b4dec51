"""Apply a table's change data capture (CDC) feed to its replica."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.keys import prefilter_by_batch_keys, deduplicate_by_key
from marketflow.schemas import BAR_COLUMNS
from marketflow.sources.inputs import read_bars, stream_table
from marketflow.sources.store import Commit, Partitioning, Store
from marketflow.streaming.runner import consume

# Deletes are always valid; creates, updates and snapshot reads must include the new row.
_IS_VALID_CHANGE = (
    "change_type = 'd' OR (change_type IN ('c', 'u', 'r') AND new_row IS NOT NULL)"
)


def change_apply_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    partition_rows: int = 10_000_000,
) -> DataFrame:
    """Keep a replica of the staging table in sync with its CDC feed of creates, updates and deletes.

    Changes are ordered only by log sequence number. A deleted row is retained as a tombstone with its sequence
    number, so an older, late-arriving event cannot restore it.

    The replica is range-partitioned by ID with about `partition_rows` rows per partition, and each batch rewrites
    only the affected partitions.
    """
    store = Store.for_job(spark, "change_apply_stream", output_dir)
    if "replica" not in store:
        snapshot_df = read_bars(spark, data_dir).selectExpr(
            "*", "BIGINT(NULL) AS last_change_seq", "false AS deleted"
        )
        with store.commit() as commit:
            commit.append(
                "replica",
                snapshot_df,
                _build_id_range_partitioning(snapshot_df, partition_rows),
                sort_by="bar_id",
            )

    def merge_changes(commit: Commit, events_df: DataFrame) -> None:
        changes_df = events_df.where(_IS_VALID_CHANGE).selectExpr(
            "bar_id",
            "new_row.*",
            "change_seq AS last_change_seq",
            "change_type = 'd' AS deleted",
        )
        latest_df = commit.cache(
            deduplicate_by_key(changes_df, ["bar_id"], "last_change_seq DESC")
        )
        existing_df = store.read_near("replica", latest_df).selectExpr(
            "bar_id", "last_change_seq AS applied"
        )
        joined_df = latest_df.join(
            prefilter_by_batch_keys(existing_df.dropna(), latest_df, ["bar_id"]),
            "bar_id",
            "left",
        )
        updates_df = joined_df.where(
            "applied IS NULL OR last_change_seq > applied"
        ).drop("applied")
        commit.upsert("replica", updates_df, ["bar_id"])

    consume(
        stream_table(spark, data_dir, "stock_changes"),
        store,
        "changes",
        merge_changes,
        every,
        order="change_seq",
    )
    return (
        store.read("replica")
        .where("NOT deleted")
        .selectExpr("bar_id", *BAR_COLUMNS, "last_change_seq")
    )


def _build_id_range_partitioning(
    bars_df: DataFrame, partition_rows: int
) -> Partitioning:
    row_count, min_id, max_id = bars_df.selectExpr(
        "count(*)", "min(bar_id)", "max(bar_id)"
    ).first()
    avg_id_gap = max((max_id - min_id) // row_count, 1) if row_count else 1
    return Partitioning(
        "id_range", f"bar_id DIV {min(partition_rows * avg_id_gap, 2**62)}L"
    )
