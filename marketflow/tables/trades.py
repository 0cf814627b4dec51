"""Validate, deduplicate and load trade feed rows into the warehouse fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.keys import prefilter_by_batch_keys, deduplicate_by_key
from marketflow.operators.skew import lookup_join
from marketflow.sources.store import Commit, Partitioning
from marketflow.tables.dimensions import PARENTS, RANGE_RULES, Dimensions, out_of_range

FACT_TABLE = "fact_stock_market"
PARTITION_YEARS = (2023, 2024)

TRADE_KEY = ("transaction_id", "transaction_time")
TIME_FIRST_KEY = ("transaction_time", "transaction_id")
REQUIRED_COLUMNS = (*TRADE_KEY, *(f"{parent}_id" for parent in PARENTS["trade"]))


def validate_lines(
    feed_df: DataFrame, dimensions: Dimensions, years: Sequence[int] = PARTITION_YEARS
) -> DataFrame:
    """Add `reason`, the first failed row-level check, and `unknown`, a comma-separated list of unmatched foreign keys."""
    parents = sorted(PARENTS["trade"], key=lambda parent: f"{parent}_id")
    joined_df = feed_df
    for parent in parents:
        joined_df = dimensions.join(joined_df, parent, **{f"has_{parent}": "true"})
    unmatched_keys_sql = ", ".join(
        f"IF({kind}_id IS NOT NULL AND has_{kind} IS NULL, '{kind}_id', NULL)"
        for kind in parents
    )
    any_missing_sql = " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)
    return with_columns(
        joined_df.selectExpr(
            *feed_df.columns, f"concat_ws(',', {unmatched_keys_sql}) AS unknown"
        ),
        reason=f"""CASE WHEN {any_missing_sql} THEN 'missing_value'
                        WHEN year(transaction_time) NOT IN ({", ".join(map(str, years))}) THEN 'no_partition'
                        WHEN {out_of_range(RANGE_RULES["trade"])} THEN 'out_of_range'
                        WHEN unknown != '' THEN 'unknown_reference' END""",
    )


def select_loadable_trades(validated_df: DataFrame) -> DataFrame:
    """Return the first valid row for each trade, with its `partition_year`."""
    valid_df = validated_df.where("reason IS NULL").drop("reason", "unknown")
    return _with_partition_year(
        deduplicate_by_key(valid_df, TIME_FIRST_KEY, "load_seq")
    )


def flag_duplicates(commit: Commit, validated_df: DataFrame) -> DataFrame:
    """Set `reason` to 'duplicate_key' on valid rows whose key is already in the fact table or an earlier valid row.

    `is_new` flags the rows still to be inserted into the fact table. Only the trade keys are shuffled to find
    duplicates, and only the few duplicated keys are joined back.
    """
    trade_key_sql = "concat(transaction_time, '|', transaction_id)"
    batch_keys_df = (
        commit.cache(validated_df)
        .where("reason IS NULL")
        .select(*TIME_FIRST_KEY, "load_seq")
    )
    all_keys_df = with_columns(batch_keys_df, stored="false")
    if commit.store.has_files(FACT_TABLE):
        existing_df = prefilter_by_batch_keys(
            commit.store.read_near(FACT_TABLE, _with_partition_year(batch_keys_df)),
            batch_keys_df,
            TIME_FIRST_KEY,
        )
        all_keys_df = all_keys_df.unionByName(
            with_columns(existing_df.select(batch_keys_df.columns), stored="true")
        )
    retained_seq_sql = "coalesce(min(load_seq) FILTER (WHERE stored), min(load_seq))"
    key_counts_df = aggregate(
        all_keys_df,
        TIME_FIRST_KEY,
        claims="count(*)",
        holder=retained_seq_sql,
        stored="any(stored)",
    )
    duplicate_keys_df = key_counts_df.where("claims > 1").selectExpr(
        f"{trade_key_sql} AS trade", "holder", "stored"
    )
    return with_columns(
        lookup_join(
            with_columns(
                validated_df, trade=f"IF(reason IS NULL, {trade_key_sql}, NULL)"
            ),
            commit.cache(duplicate_keys_df),
            "trade",
        ),
        reason="IF(load_seq != holder, 'duplicate_key', reason)",
        is_new="reason IS NULL AND (holder IS NULL OR load_seq = holder AND NOT stored)",
    ).drop("trade", "holder", "stored")


def select_rejected_lines(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection `reason`, with their `unknown_references` as an array."""
    with_references_df = with_columns(
        flagged_df, unknown_references="array_remove(split(unknown, ','), '')"
    )
    return with_references_df.where("reason IS NOT NULL").drop("unknown", "is_new")


def append_new_trades(commit: Commit, flagged_df: DataFrame) -> DataFrame:
    """Append the rows flagged `is_new` to the fact table, partitioned by year, and return them."""
    new_trades_df = _with_partition_year(
        flagged_df.where("is_new").drop("reason", "unknown", "is_new")
    )
    commit.append(
        FACT_TABLE,
        new_trades_df,
        Partitioning("partition_year"),
        sort_by="transaction_time",
    )
    return new_trades_df


def _with_partition_year(trades_df: DataFrame) -> DataFrame:
    return with_columns(trades_df, partition_year="year(transaction_time)")
