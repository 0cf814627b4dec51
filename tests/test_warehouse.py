"""Tests for market warehouse loads, data quality checks and reports."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from marketflow.plans.warehouse import cascade, loads, quality, reports, sql
from marketflow.sources.inputs import read_table
from marketflow.sources.store import Store
from marketflow.tables.dimensions import MEMBER_KINDS, PARENTS, Dimensions
from marketflow.tables.trades import (
    FACT_TABLE,
    validate_lines,
    select_rejected_lines,
    flag_duplicates,
)
from tests.support import (
    assert_matches_sql,
    deliver_in_batches,
    job_name,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    write_table,
)


def write_warehouse(
    data_dir: str, trade_overrides: list[dict], extra_members: tuple[dict, ...] = ()
) -> None:
    """Write one 'ok' row per dimension, any `extra_members`, and trades with `trade_overrides` applied to valid defaults."""
    write_table(
        data_dir,
        "dim_members",
        [
            *(dict(dim_kind=kind, member_id="ok") for kind in MEMBER_KINDS),
            *extra_members,
        ],
    )
    write_table(
        data_dir, "dim_stocks", [dict(stock_id="ok", company_id="ok", exchange_id="ok")]
    )
    defaults = dict(
        transaction_id="T", transaction_time=datetime(2024, 1, 1), price=1.0, volume=1
    )
    defaults |= {f"{parent}_id": "ok" for parent in PARENTS["trade"]}
    write_table(
        data_dir,
        "market_trades",
        [
            defaults | overrides | {"load_seq": i}
            for i, overrides in enumerate(trade_overrides)
        ],
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (loads.warehouse_rejected_lines, sql.REJECTED_LINES_SQL),
        (loads.time_dimension_build, sql.TIME_DIMENSION_SQL),
        (cascade.warehouse_cascade_rejects, sql.CASCADED_REJECTS_SQL),
        (quality.not_null_violations, sql.NULL_COUNTS_SQL),
        (quality.primary_key_violations, sql.DUPLICATE_KEYS_SQL),
        (quality.foreign_key_violations, sql.ORPHAN_COUNTS_SQL),
        (quality.range_check_violations, sql.RANGE_VIOLATIONS_SQL),
        (reports.stock_summary_view, sql.STOCK_SUMMARY_SQL),
        (reports.sector_quarter_summary, sql.SECTOR_QUARTERS_SQL),
        (reports.trade_snowflake_join, sql.FLATTENED_TRADES_SQL),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, sample, job, expected):
    assert_matches_sql(job(spark, sample), expected, sample)


def test_incremental_load_inserts_or_rejects_each_line_exactly_once(
    spark, sample, data_dir, output_dir
):
    for _ in deliver_in_batches(sample, data_dir, "market_trades"):
        result_df = loads.warehouse_load(spark, data_dir, output_dir)
    fact_table = assert_matches_sql(result_df, sql.LOADED_TRADES_SQL, sample)
    store = Store(spark, output_dir)
    assert_matches_sql(store.read(loads.REJECTED_LINES), sql.REJECTED_LINES_SQL, sample)
    assert sum(table.startswith("dim_") for table in store.tables()) == 10
    assert store.read("dim_time").count() == len(
        fact_table["transaction_time"].unique()
    )
    assert set(store.read(FACT_TABLE).columns) > set(
        read_table(spark, sample, "market_trades").columns
    )
    summary_df = reports.stock_summary_view(spark, sample, warehouse_dir=output_dir)
    assert_matches_sql(summary_df, sql.STOCK_SUMMARY_SQL, sample)


def test_rejection_reason_is_first_violated_rule(spark, data_dir):
    trade_overrides = [
        dict(price=-1.0, stock_id="ok ", company_id=""),
        dict(price=float("nan"), volume=None),
        dict(price=2.0),
        dict(transaction_time=datetime(2024, 1, 1, microsecond=1)),
        dict(transaction_time=datetime(2025, 1, 1), volume=-1),
        dict(sector_id=None, transaction_time=datetime(2022, 1, 1)),
        dict(exchange_rate_id="OK"),
    ]
    write_warehouse(data_dir, trade_overrides)
    assert collect_sorted_rows(
        loads.warehouse_rejected_lines(spark, data_dir),
        "load_seq",
        "reason",
        "unknown_references",
    ) == [
        (0, "out_of_range", ["company_id", "stock_id"]),
        (2, "duplicate_key", []),
        (4, "no_partition", []),
        (5, "missing_value", []),
        (6, "unknown_reference", ["exchange_rate_id"]),
    ]


def test_reject_detection_shuffles_only_key_columns(spark, small_sample, output_dir):
    validated_df = validate_lines(
        read_table(spark, small_sample, "market_trades"),
        Dimensions.read(spark, small_sample),
    )
    with Store(spark, output_dir).commit() as commit:
        plan = get_query_plan(
            select_rejected_lines(flag_duplicates(commit, validated_df))
        )
    shuffle_inputs = re.findall(r"\) Exchange\n(.*)", plan)
    assert (
        shuffle_inputs
        and not any("price" in columns for columns in shuffle_inputs)
        and "LeftAnti" not in plan
    )


def test_rejections_cascade_through_chains_and_cycles(spark, data_dir):
    members = (
        dict(dim_kind="sector", member_id="a", sector_id="c", measure=-1.0),
        dict(dim_kind="sector", member_id="b", sector_id="a"),
        dict(dim_kind="sector", member_id="c", sector_id="b"),
        dict(dim_kind="country", member_id="a", country_id="a"),
    )
    write_warehouse(
        data_dir, [dict(sector_id="c"), dict(country_id="a", stock_id=None)], members
    )
    rejected = collect_sorted_rows(cascade.warehouse_cascade_rejects(spark, data_dir))
    assert rejected == [
        ("sector", "a", 0),
        ("sector", "b", 1),
        ("sector", "c", 2),
        ("trade", "0", 3),
    ]


def test_stock_summary_matches_sql_without_broadcasting_dimensions(
    spark, small_sample, small_blocks, no_broadcast
):
    assert_matches_sql(
        reports.stock_summary_view(spark, small_sample),
        sql.STOCK_SUMMARY_SQL,
        small_sample,
    )


def test_partition_stats_match_data_files(spark, sample, output_dir):
    result_df = reports.fact_partition_stats(spark, sample, output_dir)
    for partition in assert_matches_sql(
        result_df, sql.PARTITION_ROWS_SQL, sample
    ).to_pylist():
        files = Path(output_dir).rglob(
            f"partition_year={partition['partition_name'][-4:]}/part-*"
        )
        assert (
            partition["total_bytes"] == sum(file.stat().st_size for file in files) > 0
        )


def test_partition_stats_include_empty_partitions(spark, data_dir):
    write_warehouse(data_dir, [{}])
    empty_stats, populated_stats = collect_sorted_rows(
        reports.fact_partition_stats(spark, data_dir)
    )
    assert (empty_stats, populated_stats[:2]) == (
        ("fact_stock_market_2023", 0, 0, "0 bytes"),
        ("fact_stock_market_2024", 1),
    )


def test_approximate_distinct_counts_are_within_tolerance(spark, sample):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(sql.YEARLY_DISTINCT_COUNTS_SQL, sample).to_pylist()
    )
    for estimated, exact in zip(
        collect_sorted_rows(reports.fact_partition_estimates(spark, sample)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_trade_lookup_prunes_partitions_by_quarter(spark, sample):
    result_df = reports.trade_indexed_lookup(spark, sample)
    assert_matches_sql(result_df, sql.LOOKED_UP_TRADES_SQL, sample)
    assert all(
        fragment in get_query_plan(result_df)
        for fragment in (
            "PartitionFilters",
            "20242",
            "GreaterThanOrEqual(transaction_time",
        )
    )
