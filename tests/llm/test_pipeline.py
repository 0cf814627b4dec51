"""Tests for the corpus pipeline stages and for all jobs on edge-case tables. All PII is synthetic."""

import pytest

import corpus_pipeline
from marketflow import cli
from marketflow.llm.corpus import SCHEMAS
from marketflow.llm.queries import JOBS
from marketflow.llm.recipe import SECRET_CONFIG_KEY
from marketflow.session import checkpoint
from tests.llm.support import (
    collect_dicts,
    make_edge_case_documents,
    random_text,
    table,
)
from tests.support import job_name, get_query_plan

BENCHMARK_TEXT = random_text(30, 900)


def write_corpus(spark, corpus_dir: str, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return corpus_dir


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, str(tmp_path_factory.mktemp("empty")))


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, data_dir, setting
):
    setting(SECRET_CONFIG_KEY, "made up")
    texts = [f"{random_text(80, i)}\nAll rights reserved" for i in range(5)]
    texts += [
        "too short",
        random_text(100, 6),
        random_text(100, 6),
        f"{random_text(100, 6)} more",
        f"{random_text(80, 9)} {BENCHMARK_TEXT}",
    ]
    texts += [f"{random_text(80, 10)} 192.0.2.17"]
    rows = [
        dict(doc_id=doc_id, text=text, lang="en", source="src0", n_chars=len(text))
        for doc_id, text in enumerate(texts)
    ]
    write_corpus(
        spark,
        data_dir,
        documents=rows,
        benchmark=[dict(item_id=0, text=BENCHMARK_TEXT)],
    )

    docs, results = table(spark, "documents", rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, data_dir))
        assert docs.dtypes == table(spark, "documents", []).dtypes
        assert all(row["n_chars"] == len(row["text"]) for row in collect_dicts(docs))
        results.append({row["doc_id"]: row["text"] for row in collect_dicts(docs)})
    filtered, deduplicated, decontaminated, pseudonymised = results
    assert filtered == {
        doc_id: text.partition("\n")[0]
        for doc_id, text in enumerate(texts)
        if doc_id != 5
    }
    assert deduplicated == {
        doc_id: filtered[doc_id] for doc_id in filtered.keys() - {7, 8}
    }
    assert decontaminated == {
        doc_id: filtered[doc_id] for doc_id in deduplicated.keys() - {9}
    }
    assert [
        doc_id for doc_id in decontaminated if pseudonymised[doc_id] != filtered[doc_id]
    ] == [10]
    assert {
        row["doc_id"]: row["text"]
        for row in collect_dicts(corpus_pipeline.run(spark, data_dir))
    } == pseudonymised


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", [4, 5, 5, 6, 6, None]),
        ("near_duplicates", [1, 2, 3, 4, 5, 6, 6, None, None]),
        ("decontamination", [1, 2, 3, 4, 5, 5, 6, 6, None, None]),
        ("pseudonyms", [1, 2, 3, 4, 5, 5, 6, 6, None, None]),
    ],
)
def test_stage_handles_edge_case_rows(spark, empty_corpus, stage, kept):
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, make_edge_case_documents(spark), empty_corpus
    )
    assert (
        [row["doc_id"] for row in collect_dicts(result)],
        tuple(result.columns),
    ) == (kept, corpus_pipeline.COLUMNS)


def test_mixing_handles_edge_case_rows(spark, empty_corpus):
    docs = make_edge_case_documents(spark)
    word_count = sum(len((row["text"] or "").split()) for row in collect_dicts(docs))
    assert (
        sum(
            row["taken_tokens"]
            for row in collect_dicts(corpus_pipeline.mix(spark, docs, empty_corpus))
        )
        == word_count
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=job_name)
def test_job_handles_empty_tables(spark, empty_corpus, job):
    result = job(spark, empty_corpus)
    assert not any(
        join in get_query_plan(result)
        for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )
    assert result.collect() == []


def test_jobs_run_from_cli(spark, small_sample, output_dir):
    cli.main(
        ["benchmark_overlap", "--data-dir", small_sample, "--result-dir", output_dir],
        JOBS,
    )
    assert (
        spark.read.parquet(output_dir).count()
        == spark.read.parquet(f"{small_sample}/documents.parquet").count()
    )
