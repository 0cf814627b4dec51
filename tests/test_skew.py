"""Tests that skewed keys are split across tasks and large tables aren't broadcast, without changing results."""

import re

import pytest

from marketflow.operators import skew
from marketflow.operators.keys import find_new_rows, deduplicate_by_key
from marketflow.operators.quartiles import box_plot_stats
from marketflow.operators.ranking import with_row_numbers
from marketflow.operators.running import with_previous_max
from marketflow.operators.series import Series
from marketflow.sources.inputs import read_bars
from tests.support import get_query_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 900 rows with sparse IDs, a third of which have the key 'hot'."""
    return spark.range(900).selectExpr(
        "(id - 300) * 37 AS id",
        "IF(id % 3 = 0, 'hot', STRING(id % 50)) AS name",
        "(id * 7919) % 1000 + id AS value",
    )


def test_split_separates_skewed_from_non_skewed_keys(skewed, small_blocks):
    skewed_keys = skew.find_skewed_keys(skewed, "name")
    non_skewed_df, skewed_df = skewed_keys.split(skewed)
    assert (
        non_skewed_df.count(),
        collect_sorted_rows(skewed_df.select("name").distinct()),
        skewed_keys.most_rows,
    ) == (600, [("hot",)], 300)


def test_compression_does_not_mask_skew_or_table_size(spark, output_dir):
    spark.range(300_000, numPartitions=1).selectExpr(
        "repeat('A', 300) AS ticker"
    ).write.parquet(output_dir)
    assert (
        skew.find_skewed_keys(spark.read.parquet(output_dir), "ticker").most_rows
        == 300_000
    )
    assert not skew.fits_broadcast(spark.read.parquet(output_dir))


def test_quartiles_scan_long_series_once(spark, small_sample, small_blocks):
    plan = get_query_plan(
        box_plot_stats(Series.of_closes(read_bars(spark, small_sample)))
    )
    assert plan.count("stock_data.parquet") == 1 and "SortMergeJoin" not in plan


def test_all_keys_are_treated_as_skewed_when_key_limit_is_exceeded(
    skewed, small_blocks, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    non_skewed_df, skewed_df = skew.find_skewed_keys(skewed, "name").split(skewed)
    assert (non_skewed_df.count(), skewed_df.count()) == (0, 900)


def test_lookup_join_salts_skewed_key_when_lookup_is_too_large_to_broadcast(
    spark, skewed, small_blocks, no_broadcast
):
    df = skewed.selectExpr("id", "nullif(name, '1') AS name")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('2', 2), (NULL, 3) AS t(name, code)"
    )
    joined_df = skew.lookup_join(df, lookup_df, "name")
    assert "Broadcast" not in get_query_plan(joined_df) and "salt" in get_query_plan(
        joined_df
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "name", "left")
    )


@pytest.mark.parametrize(
    "ids", ["id", "IF(id = 0, 9223372036854775807, id)"], ids=["even", "bunched"]
)
def test_running_max_matches_window_function_across_slices(skewed, small_blocks, ids):
    skewed = skewed.selectExpr(f"{ids} AS id", "name", "value")
    window_spec = (
        "PARTITION BY name ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected_df = skewed.selectExpr(
        "*", f"max(value) OVER ({window_spec}) AS previous_max"
    )
    assert collect_sorted_rows(
        with_previous_max(skewed, "name", "id", "value")
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_match_window_function_across_ranges(skewed, small_blocks):
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY name ORDER BY value, id) AS place"
    )
    assert collect_sorted_rows(
        with_row_numbers(skewed, "name", ["value", "id"])
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("copies, shuffles", [(0, 1), (250, 2)])
def test_block_split_needs_second_shuffle_only_with_many_duplicates(
    spark, small_blocks, copies, shuffles
):
    bars_df = spark.range(-copies, 509).selectExpr(
        "id AS bar_id",
        "IF(id < 500, 'LONG', 'SHORT') AS ticker",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL '144' MINUTE * greatest(id, 0) AS bar_time",
        "1D AS close_price",
    )
    series = Series.of_closes(bars_df, lookback=10)
    block_sizes = [
        size
        for _, _, size in collect_sorted_rows(
            series.union().groupBy("ticker", "block").count()
        )
    ]
    assert block_sizes == [70, *[80] * 6, 20, 9]
    assert get_query_plan(series.split).count(") Exchange") == shuffles


def test_partial_deduplication_runs_before_shuffle(skewed):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(deduplicate_by_key(skewed, ["name"], "id")),
        re.MULTILINE,
    )
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_find_new_rows_avoids_shuffling_existing_table_for_small_batch(
    spark, small_sample
):
    existing_df = read_bars(spark, small_sample)
    existing_id = existing_df.first()["bar_id"]
    new_df = find_new_rows(
        spark.sql(f"SELECT explode(array({existing_id}L, -9L)) AS bar_id"),
        existing_df,
        ["bar_id"],
    )
    assert collect_sorted_rows(new_df) == [(-9,)]
    assert f"LessThanOrEqual(bar_id,{existing_id})" in get_query_plan(
        new_df
    ) and "BroadcastHashJoin LeftSemi" in get_query_plan(new_df)


def test_blocks_of_one_key_go_to_separate_partitions(spark):
    blocks_df = skew.repartition_by_block(
        spark.range(8).selectExpr("'hot' AS name", "id AS block"), ["name"]
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    blocks_df.selectExpr("spark_partition_id() AS task")
                )
            )
        )
        == 8
    )


def test_blocks_of_multiple_keys_map_one_to_one_to_partitions(spark):
    blocks_df = skew.repartition_by_block(
        spark.range(8).selectExpr("id DIV 2 AS name", "id % 2 AS block"), ["name"]
    )
    assert blocks_df.rdd.glom().map(len).collect() == [1] * 8


def test_much_larger_keys_get_lower_partition_ids(spark):
    key_counts_df = spark.range(40).selectExpr(
        "id", "array(1, 20, 100, 900)[id % 4] AS n"
    )
    repartitioned_df = skew.repartition_largest_first(
        key_counts_df, ["id"], "n", 800
    ).selectExpr("spark_partition_id() AS task", "n")
    assert [n for _, n in sorted(repartitioned_df.collect())] == [900] * 10 + [
        100
    ] * 10 + [20] * 10 + [1] * 10
