"""Span-level language identification for mixed-language text.

A word's script restricts its candidates to the languages that use that script. Each candidate is scored with character
n-grams, and the Viterbi algorithm finds the best label sequence for a text, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marketflow.llm.corpus import with_struct_fields
from marketflow.llm.scripts import NO_LETTER, SCRIPTS, build_letter_tables
from marketflow.llm.words import (
    ALPHABETIC,
    Words,
    chunk_texts,
    group_offsets,
    make_text_udf,
)
from marketflow.operators.frames import aggregate
from marketflow.session import checkpoint

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0

# Limits the size of the broadcast model, which takes 0.5 MB per language.
MAX_LANGUAGES = 256

_GRAM_BITS = 17
_NUM_GRAM_BUCKETS = 1 << _GRAM_BITS
_MAX_GRAM_LENGTH = 4
_UNSEEN_SHARE = 0.01

# A language is considered to use a script if at least this fraction of its letters belong to it.
_MIN_SCRIPT_SHARE = 0.02

# Budget for text bytes per chunk times the number of languages, since the Viterbi table has a column per language.
_TABLE_BYTES = 12 << 20

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT, lang: STRING>>"
_RESULT_SCHEMA = f"lang_pred STRING, score DOUBLE, spans {_SPANS_TYPE}"


class LanguageModel(NamedTuple):
    """Hashed n-gram log-probabilities and a script usage mask (`writes`), each with one column per language."""

    languages: list[str]
    gram_scores: np.ndarray
    writes: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting the scripts and character n-grams in all the `text` for each `lang`.

    Rows with a null language or no letters contribute nothing, and duplicate rows are counted each time. Raises
    `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(build_letter_tables())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for texts in chunk_texts(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    counts_by_lang[lang] += _count_features(
                        texts, *broadcast_tables.value
                    )
        for lang, counts in counts_by_lang.items():
            features = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(features)),
                    "feature": features,
                    "count": counts[features],
                }
            )

    partial_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_partition, "lang STRING, feature BIGINT, count DOUBLE")
    )
    feature_counts = checkpoint(
        aggregate(partial_counts, ["lang", "feature"], count="sum(count)")
    )
    languages = sorted(
        row.lang
        for row in feature_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    table = feature_counts.toArrow()
    counts = np.zeros((_NUM_GRAM_BUCKETS + len(SCRIPTS), len(languages)))
    lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[table["feature"].to_numpy(), lang_indices.to_numpy()] = table[
        "count"
    ].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(counts, [_NUM_GRAM_BUCKETS])
    )
    # Each letter contributes one n-gram of each length, so scale the scores to avoid overcounting.
    scores = (
        np.log((1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / _NUM_GRAM_BUCKETS)
        / _MAX_GRAM_LENGTH
    )
    return LanguageModel(
        languages, scores.astype(np.float32), script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add language `spans` for each row's full text, the predicted language `lang_pred` and a `score` from 0 to 1.

    Span bounds are zero-based code point offsets. The prediction is the language whose spans contain the most letters,
    with ties broken alphabetically. The score is that language's fraction of the letters, with each span weighted by
    the confidence of its label. Null texts and texts without letters get `und`, a score of 0 and no spans, as do all
    texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model), build_letter_tables())
    )
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def label_chunk(texts: list[bytes]) -> pa.Array:
        model_fields, letter_tables = broadcast_model.value
        return pa.array(
            _label_texts(
                texts, LanguageModel(*model_fields), switch_penalty, *letter_tables
            ),
            result_type,
        )

    return with_struct_fields(
        docs,
        make_text_udf(
            label_chunk, _RESULT_SCHEMA, _TABLE_BYTES // max(len(model.languages), 4)
        )("text"),
    )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> list[list[tuple[int, int, int]]]:
    """Return the best label sequence for each text as (first word, exclusive end, label) spans.

    `scores` has one row per word and one column per label, and `word_counts` gives the number of consecutive rows in
    each text. The forward pass is vectorised across texts and advances one word per step.
    """
    offsets = group_offsets(word_counts)
    path_scores = scores.astype(np.float64)
    starts = offsets[np.argsort(-word_counts)]
    for step, num_active in enumerate(
        len(word_counts) - np.cumsum(np.bincount(word_counts))[1:-1]
    ):
        prev_scores = path_scores[starts[:num_active] + step]
        path_scores[starts[:num_active] + step + 1] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - switch_penalty
        )
    # Backpointers: for a path with a given label at a word, find the last earlier word with a different label.
    best_labels = path_scores.argmax(axis=1)
    should_switch = (
        path_scores < path_scores.max(axis=1, keepdims=True) - switch_penalty
    )
    last_switch = np.maximum.accumulate(
        np.where(
            should_switch, np.arange(len(path_scores), dtype=np.int32)[:, None], -1
        )
    )
    spans_by_text = []
    for first_word, end in zip(offsets.tolist(), offsets[1:].tolist()):
        spans = []
        while end > first_word:
            label = int(best_labels[end - 1])
            start = (
                max(first_word, int(last_switch[end - 2, label]) + 1)
                if end - first_word > 1
                else first_word
            )
            spans.append((start, end, label))
            end = start
        spans_by_text.append(spans[::-1])
    return spans_by_text


def _encode_distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points of the space-padded distinct words, their start offsets, and each word's vocabulary id."""
    vocab_text, word_ids = words.vocabulary()
    code_points = np.frombuffer(
        f"{vocab_text.replace(' ', '  ')} "[1:].encode("utf-32-le"), np.uint32
    )
    return code_points, np.flatnonzero(code_points == ord(" "))[::2], word_ids


def _hash_char_ngrams(
    code_points: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start offsets and hashes per n-gram length. N-grams must have a letter, and spaces only at their ends."""
    is_letter = code_points != ord(" ")
    hashes = np.zeros(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    for length in range(1, min(_MAX_GRAM_LENGTH, len(code_points)) + 1):
        count = len(code_points) - length + 1
        hashes = (
            hashes[:count] ^ (hashes[:count] >> 15) ^ code_points[length - 1 :]
        ) * np.uint32(0x9E3779B1)
        if length > 2:
            within_word = within_word[:count] & is_letter[length - 2 : -1]
        starts = np.flatnonzero(
            within_word if length > 2 else is_letter[:count] | is_letter[length - 1 :]
        )
        yield starts, hashes[starts] >> (32 - _GRAM_BITS)


def _count_features(
    texts: list[bytes], script_table: np.ndarray, lowercase_table: np.ndarray
) -> np.ndarray:
    code_points, starts, word_ids = _encode_distinct_words(Words(texts, ALPHABETIC))
    weights = np.repeat(np.bincount(word_ids), np.diff(starts, append=len(code_points)))
    ngram_counts = sum(
        (
            np.bincount(hashes, weights[offsets], _NUM_GRAM_BUCKETS)
            for offsets, hashes in _hash_char_ngrams(lowercase_table[code_points])
        ),
        np.zeros(_NUM_GRAM_BUCKETS),
    )
    script_counts = np.bincount(script_table[code_points], weights, len(SCRIPTS))
    script_counts[NO_LETTER] = 0
    return np.concatenate([ngram_counts, script_counts])


def _score_words(
    words: Words,
    model: LanguageModel,
    script_table: np.ndarray,
    lowercase_table: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each word's letter count and log-likelihood per language (-inf for languages ruled out by script)."""
    code_points, starts, word_ids = _encode_distinct_words(words)
    scores = np.zeros((len(code_points), len(model.languages)), np.float32)
    for offsets, hashes in _hash_char_ngrams(lowercase_table[code_points]):
        scores[offsets] += model.gram_scores[hashes]
    scores = np.add.reduceat(scores, starts)
    is_letter = script_table[code_points] != NO_LETTER
    script_mismatches = np.add.reduceat(
        ~model.writes[script_table[code_points]] & is_letter[:, None],
        starts,
        dtype=np.int32,
    )
    scores[script_mismatches > script_mismatches.min(axis=1, keepdims=True)] = -np.inf
    return (
        np.add.reduceat(is_letter, starts, dtype=np.int64)[word_ids],
        scores[word_ids],
    )


def _label_texts(
    texts: list[bytes],
    model: LanguageModel,
    switch_penalty: float,
    *letter_tables: np.ndarray,
) -> list[dict]:
    words = Words(texts, ALPHABETIC)
    results = [{"lang_pred": UNDETERMINED, "score": 0.0, "spans": []} for _ in texts]
    if not model.languages or not len(words.starts):
        return results
    letter_counts, scores = _score_words(words, model, *letter_tables)
    span_starts, span_ends, labels = np.array(
        [
            span
            for spans in viterbi_decode(scores, words.counts, switch_penalty)
            for span in spans
        ]
    ).T
    span_scores = np.add.reduceat(scores, span_starts, dtype=np.float64)
    span_sizes = np.add.reduceat(letter_counts, span_starts)
    confidence = np.exp(
        span_scores[np.arange(len(span_starts)), labels]
        - np.logaddexp.reduce(span_scores, axis=1)
    )
    text_indices, (letter_totals, weighted_totals) = words.text_of(
        span_starts
    ), np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_totals, (text_indices, labels), span_sizes)
    np.add.at(weighted_totals, (text_indices, labels), span_sizes * confidence)
    for text_idx, start, end, label in np.column_stack(
        [text_indices, *words.character_spans(span_starts, span_ends), labels]
    )[span_sizes > 0]:
        results[text_idx]["spans"].append(
            {"start": start, "end": end, "lang": model.languages[label]}
        )
    for result, counts, weighted_counts in zip(results, letter_totals, weighted_totals):
        if result["spans"]:
            result.update(
                lang_pred=model.languages[counts.argmax()],
                score=weighted_counts[counts.argmax()] / counts.sum(),
            )
    return results
