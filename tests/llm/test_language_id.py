"""Tests for language identification. Each synthetic language is generated from its own alphabet."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketflow.llm import queries
from marketflow.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"first": "abcdefghi", "second": "ghijklmnö", "greek": "αβγδε"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        dict(lang=lang, text=random_text(3000, 0, letters))
        for lang, letters in ALPHABETS.items()
    ]
    return train_language_model(
        table(
            spark,
            "documents",
            [*rows, dict(lang="mute", text="12 — 3"), dict(text="zzz")],
        )
    )


def test_predicts_held_out_languages(spark, sample):
    ground_truth = pq.read_table(f"{sample}/documents.parquet").to_pandas()
    rows = queries.document_languages(spark, sample).toPandas().merge(ground_truth)
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.99
    assert len(rows) == len(ground_truth) and rows.score.between(0, 1).all()


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 0, 1, 7, 2, 7, 0, 6])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf
    for doc_scores, spans in zip(
        np.split(scores, np.cumsum(lengths)[:-1]),
        viterbi_decode(scores, lengths, 1.5),
        strict=True,
    ):
        path_scores = {
            path: sum(row[label] for row, label in zip(doc_scores, path))
            - 1.5 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        assert tuple(
            label for start, end, label in spans for _ in range(start, end)
        ) == max(path_scores, key=path_scores.get)


def test_segments_multilingual_text_into_spans(spark, model):
    segments = [
        (lang, random_text(n, n, ALPHABETS[lang]))
        for lang, n in (("first", 20), ("second", 60), ("greek", 10))
    ]
    text = "😀 " + ", ".join(segment for _, segment in segments).upper()
    (row,) = collect_dicts(identify_languages(make_documents(spark, [text]), model))
    actual = [
        (span["lang"], text[span["start"] : span["end"]].lower().removeprefix("😀 "))
        for span in row["spans"]
    ]
    assert actual == segments
    assert row["lang_pred"] == "second" and row["score"] == pytest.approx(
        2 / 3, abs=0.06
    )


def test_single_foreign_word_creates_span_only_when_script_forces_switch(spark, model):
    context = random_text(20, 1, ALPHABETS["first"])
    texts = [
        f"{context} {foreign_word} {context}" for foreign_word in ("kl", "ωω", "мир")
    ]
    rows = collect_dicts(identify_languages(make_documents(spark, texts), model))
    span_languages = [[span["lang"] for span in row["spans"]] for row in rows]
    assert span_languages == [["first"], ["first", "greek", "first"], ["first"]]


def test_texts_without_letters_are_undetermined_and_unknown_letters_score_uniformly(
    spark, model
):
    assert model.languages == ["first", "greek", "second"]
    predictions = identify_languages(
        make_documents(spark, [None, "", "12 ½ — 😀 _", "ა"]), model
    )
    assert [row["lang_pred"] for row in collect_dicts(predictions)] == [
        "und",
        "und",
        "und",
        "first",
    ]
    assert [row["score"] for row in collect_dicts(predictions)] == pytest.approx(
        [0, 0, 0, 1 / 3]
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_dicts(
        identify_languages(
            docs.withColumnRenamed("n_chars", "score"), train_language_model(docs)
        )
    )
    assert (
        len(rows) == 10
        and [row["lang_pred"] for row in rows[:6]] == ["und"] * 3 + ["en"] * 3
    )
    assert rows[3]["spans"][-1]["end"] == len(rows[3]["text"])
    assert_extra_columns_preserved(rows)


def test_handles_empty_tables(spark, model):
    empty_docs = make_documents(spark, [])
    assert identify_languages(empty_docs, model).isEmpty()
    untrained_predictions = identify_languages(
        make_documents(spark, ["abc"]), train_language_model(empty_docs)
    )
    assert collect_sorted_rows(untrained_predictions, "lang_pred", "score") == [
        ("und", 0)
    ]
