"""Tests for hierarchical token budget allocation and document sampling."""

from collections import Counter
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, lit

from marketflow.llm import queries
from marketflow.llm.mixing import MixtureLevel, allocate_budget, mix_sources
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
)
from tests.support import collect_sorted_rows

LEVELS = (MixtureLevel("lang", {"en": 3, "xx": 0}), MixtureLevel("source", {"en/a": 2}))


@pytest.mark.parametrize(
    "budget, en_a, en_b, expected",
    [
        (1200, 9000, 9000, [150, 150, 600, 300, 0]),
        (1200, 100, 9000, [150, 150, 200, 700, 0]),
        (1200, 100, 200, [300, 300, 200, 400, 0]),
        (10**6, 100, 200, [2000, 2000, 200, 400, 0]),
        (7, 9000, 9000, [1, 1, 3, 2, 0]),
    ],
    ids=[
        "by_weight",
        "siblings_first",
        "then_ancestors",
        "all_there_is",
        "whole_numbers",
    ],
)
def test_allocates_budget_across_leaves(spark, budget, en_a, en_b, expected):
    token_counts = {
        "de/a": 1000,
        "de/b": 1000,
        "en/a": en_a,
        "en/b": en_b,
        "xx/a": 1000,
    }
    leaves = spark.createDataFrame(
        [(k.split("/"), v) for k, v in token_counts.items()],
        "path ARRAY<STRING>, tokens BIGINT",
    )
    assert [
        row.budget
        for row in sorted(allocate_budget(leaves.coalesce(1), LEVELS, budget).collect())
    ] == expected


def test_each_leaf_fills_budget_in_seeded_order_across_epochs(
    spark, no_broadcast, small_blocks
):
    rows = [
        dict(
            doc_id=i,
            text=random_text(5 + i % 30, i),
            source="large" if i % 10 else "small",
        )
        for i in range(300)
    ]
    docs = table(spark, "documents", rows)
    budget = 1100
    candidates = docs.selectExpr("*", "explode(sequence(0, 2)) AS epoch").selectExpr(
        "*", "size(split(text, ' ')) AS size"
    )
    candidates = candidates.selectExpr(
        "*", "xxhash64(7L, epoch, xxhash64(doc_id, text)) AS place"
    )
    expected = []
    for _, source_rows in groupby(
        candidates.orderBy("source", "epoch", "place").collect(), itemgetter("source")
    ):
        remaining = budget
        for row in source_rows:
            expected += (
                [(row.doc_id, row.epoch, min(row.size, remaining))]
                if remaining > 0
                else []
            )
            remaining -= row.size
    mixed = mix_sources(
        docs.repartition(3), [MixtureLevel("source")], 2 * budget, max_epochs=3, seed=7
    )
    assert collect_sorted_rows(mixed, "doc_id", "epoch", "taken_tokens") == sorted(
        expected
    )
    assert max(epoch for _, epoch, _ in expected) == 2


def test_job_token_counts_match_weights_exactly(spark, sample):
    mixed = queries.source_mixture(spark, sample, budget=100_000).toPandas()
    assert mixed.groupby("domain").taken_tokens.sum().to_dict() == {
        "web": 50_000,
        "news": 25_000,
        "books": 25_000,
    }
    assert not mixed.duplicated(["doc_id", "epoch"]).any()
    assert set(mixed.doc_id) != set(
        queries.source_mixture(spark, sample, 100_000, seed=1).toPandas().doc_id
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumns(
        {name: lit("replaced") for name in ("epoch", "place", "n_tokens")}
    )
    rows = collect_dicts(mix_sources(docs, LEVELS, budget=10**9))
    assert Counter(row["doc_id"] for row in rows) == {4: 2, 5: 4, 6: 4, None: 2}
    assert all(
        row["taken_tokens"] == row["n_tokens"] == len(row["text"].split())
        for row in rows
    )
    assert_extra_columns_preserved(rows)


def test_duplicate_rows_split_remaining_budget(spark):
    docs = table(
        spark, "documents", [dict(doc_id=1, text="ten tokens", n_chars=10)] * 2
    )
    mixed = mix_sources(docs, [MixtureLevel("source")], budget=6, tokens=col("n_chars"))
    assert collect_sorted_rows(mixed, "taken_tokens") == [(3,), (3,)]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(make_documents(spark, []), LEVELS).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
