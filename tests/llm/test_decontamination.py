"""Tests for benchmark contamination detection and removal. All benchmark items are synthetic."""

import numpy as np
import pytest

from marketflow.llm import queries, sql
from marketflow.llm.decontamination import (
    find_benchmark_overlap,
    remove_benchmark_spans,
    remove_contaminated_documents,
)
from marketflow.llm.words import Words
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
)
from tests.support import assert_matches_sql, get_query_plan, collect_sorted_rows

BENCHMARK_WORDS = random_text(20, 1).split()
TEXTS = [
    f"Café 😀: {', '.join(BENCHMARK_WORDS[2:16]).upper()}! The end",
    " ".join(BENCHMARK_WORDS[:12]),
    f"{BENCHMARK_WORDS[12]} what is",
    "2 and What is 2+2?",
    f"{' '.join(BENCHMARK_WORDS[:13])} {random_text(247, 2)}",
    f"{' '.join(BENCHMARK_WORDS[:13])} {random_text(248, 2)}",
    f"{' '.join(BENCHMARK_WORDS)} what is 2 2",
]


@pytest.fixture
def benchmark(spark):
    items = [
        (10, " ".join(BENCHMARK_WORDS)),
        (9, "What is 2 + 2"),
        (9, "What is 2 + 2"),
        (None, "the end"),
        (1, None),
        (2, "?!"),
    ]
    return table(
        spark,
        "benchmark",
        [dict(item_id=item_id, text=text) for item_id, text in items],
    )


def test_job_matches_sql(spark, sample):
    result = assert_matches_sql(
        queries.benchmark_overlap(spark, sample), sql.BENCHMARK_OVERLAP_SQL, sample
    )
    assert True in result["contaminated"].to_pylist()


@pytest.mark.parametrize("variant", ["whole", "in_parts", "colliding_hashes"])
def test_overlap_reports_hit_counts_item_ids_and_contamination_flag(
    spark, benchmark, monkeypatch, variant
):
    if variant == "colliding_hashes":
        monkeypatch.setattr(
            Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
        )
    options = {"part_bytes": 50} if variant == "in_parts" else {}
    rows = collect_dicts(
        find_benchmark_overlap(
            make_documents(spark, TEXTS).coalesce(1), benchmark, **options
        )
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in rows
    ] == [
        (18, 16, ["10"], True),
        (12, 0, [], False),
        (3, 0, [], False),
        (6, 4, ["9"], True),
        (260, 13, ["10"], True),
        (261, 13, ["10"], False),
        (24, 24, ["10", "9"], True),
    ]
    assert rows[0]["spans"] == [
        {"start": 8, "end": len(TEXTS[0]), "first_word": 2, "n_words": 16}
    ]


def test_removes_documents_or_spans_in_single_scan_without_shuffle(spark, benchmark):
    docs = make_documents(spark, TEXTS)
    clean_docs = remove_contaminated_documents(docs, benchmark)
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        docs.where("doc_id IN (1, 2, 5)")
    )
    assert (
        "Exchange" not in get_query_plan(clean_docs)
        and get_query_plan(clean_docs).count(") ArrowEvalPython") == 1
    )
    clean_texts = [
        row["text"] for row in collect_dicts(remove_benchmark_spans(docs, benchmark))
    ]
    assert clean_texts == [
        "Café 😀: ",
        *TEXTS[1:3],
        "2 and ?",
        f" {random_text(247, 2)}",
        f" {random_text(248, 2)}",
        "",
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumnsRenamed(
        {"lang": "spans", "source": "contaminated"}
    )
    last_words = " ".join(random_text(60_000, 4).split()[-13:])
    items = table(
        spark,
        "benchmark",
        [dict(item_id=1, text=last_words), dict(item_id=2, text=random_text(60, 5))],
    )
    rows = collect_dicts(find_benchmark_overlap(docs, items))
    assert [row["n_hit"] for row in rows] == [0, 0, 0, 13, 60, 60, 0, 0, 0, 0]
    assert [(row["n_words"], row["clean_text"]) for row in rows[:2]] == [
        (0, None),
        (0, ""),
    ]
    assert_extra_columns_preserved(rows)
    assert collect_dicts(remove_contaminated_documents(docs, items)) == [
        row for row in collect_dicts(docs) if row["doc_id"] != 5
    ]


def test_handles_empty_tables(spark, benchmark):
    assert find_benchmark_overlap(make_documents(spark, []), benchmark).isEmpty()
    assert remove_contaminated_documents(
        make_documents(spark, TEXTS), table(spark, "benchmark", [])
    ).count() == len(TEXTS)
