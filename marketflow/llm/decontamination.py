"""Benchmark decontamination: detect and remove benchmark passages in training documents.

The hashes of the benchmark's word n-grams (windows) are broadcast, and each task scans its own documents against them,
so the corpus is never shuffled. Every hash match is verified against the actual words to rule out collisions.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marketflow.llm.corpus import with_struct_fields
from marketflow.llm.words import ALPHANUMERIC, Words, make_text_udf
from marketflow.operators.frames import with_columns
from marketflow.session import checkpoint

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Bytes of benchmark text per broadcast. The resulting index is about five times this size.
PART_BYTES = 16 << 20

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT, first_word: INT, n_words: INT>>"
_OVERLAP_SCHEMA = f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans {_SPANS_TYPE}, clean_text STRING"


class _BenchmarkIndex(NamedTuple):
    """Benchmark windows sorted by hash. `sieve` is a bitmap of their hash prefixes, used to prefilter lookups."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]
    data: bytes
    sizes: list[int]
    sieve: np.ndarray
    sieve_shift: int


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its text and `benchmark`, a DataFrame of `item_id` and `text`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A window is `window`
    consecutive words of a benchmark item, or the whole item if it is shorter. The added columns are:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a matching window
    - `item_ids`: the distinct ids of the matching items, as sorted strings
    - `spans`: the runs of matched words, with `start` and `end` as zero-based code point offsets
    - `clean_text`: the text with those spans removed
    - `contaminated`: whether there are matches and they cover at least `percent` percent of the words

    Null and empty texts have no words, in either input. An item with a null id still matches but is omitted from
    `item_ids`. Duplicate documents are evaluated independently, and duplicate items count once. A benchmark larger
    than `part_bytes` is broadcast in parts, which takes one pass over the documents per part and gives the same result.
    """
    items = (
        benchmark.selectExpr("STRING(item_id) AS item_id", "BINARY(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.selectExpr(
        "coalesce(sum(length(text) + coalesce(length(item_id), 0)), 0)"
    ).first()[0]
    num_parts = max(1, math.ceil(total_bytes / part_bytes))
    annotated = with_columns(
        docs,
        item_ids="CAST(array() AS ARRAY<STRING>)",
        spans=f"CAST(array() AS {_SPANS_TYPE})",
    )
    for part in range(num_parts):
        part_items = items.where(f"pmod(xxhash64(item_id, text), {num_parts}) = {part}")
        annotated = with_struct_fields(
            checkpoint(annotated) if part else annotated,
            _compute_overlap(part_items, window),
        )
    is_contaminated = f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words"
    return with_columns(
        annotated, clean_text="coalesce(clean_text, text)", contaminated=is_contaminated
    )


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `find_benchmark_overlap` flags as contaminated and return the rest unchanged."""
    annotated = find_benchmark_overlap(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated.where("NOT contaminated").select("row.*")


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return all rows, with the spans found by `find_benchmark_overlap` removed from `text`."""
    annotated = find_benchmark_overlap(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def _compute_overlap(items: DataFrame, window: int) -> Column:
    """Return a struct column of the overlap with `items`, merged with the existing `item_ids` and `spans` columns."""
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        tuple(_build_index(items.toArrow(), window))
    )
    result_type = to_arrow_type(StructType.fromDDL(_OVERLAP_SCHEMA))

    def scan_chunk(texts: list[bytes], item_ids: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            _scan(
                texts,
                item_ids.to_pylist(),
                spans.to_pylist(),
                _BenchmarkIndex(*broadcast_index.value),
            ),
            result_type,
        )

    return make_text_udf(scan_chunk, _OVERLAP_SCHEMA)("text", "item_ids", "spans")


def _build_index(items: pa.Table, window: int) -> _BenchmarkIndex:
    words = Words(items["text"].to_pylist(), ALPHANUMERIC)
    window_starts, window_ends, window_counts = words.windows(window)
    hashes = words.run_hasher()(window_starts, window_ends)
    order = np.argsort(hashes)
    prefix_bits = min(len(hashes).bit_length() + 6, 25)
    prefix_bitmap = np.zeros(1 << prefix_bits, bool)
    prefix_bitmap[hashes >> (64 - prefix_bits)] = True
    return _BenchmarkIndex(
        hashes=hashes[order],
        starts=words.starts[window_starts[order]].astype(np.int32),
        ends=words.ends[window_ends[order] - 1].astype(np.int32),
        items=np.repeat(np.arange(len(window_counts), dtype=np.int32), window_counts)[
            order
        ],
        item_ids=items["item_id"].to_pylist(),
        data=words.data,
        sizes=np.unique(window_ends - window_starts).tolist(),
        sieve=prefix_bitmap,
        sieve_shift=64 - prefix_bits,
    )


def _scan(
    texts: list[bytes],
    item_ids: list[list[str]],
    spans: list[list[dict]],
    index: _BenchmarkIndex,
) -> list[dict]:
    words = Words(texts, ALPHANUMERIC)
    is_hit = np.zeros(len(words.starts), bool)
    matched_ids = [set(ids) for ids in item_ids]
    for word_offset, previous_spans in zip(words.bounds.tolist(), spans):
        for span in previous_spans:
            is_hit[word_offset + span["first_word"] :][: span["n_words"]] = True
    for text_idx, first_word, size, ids in _find_window_matches(words, index):
        is_hit[first_word : first_word + size] = True
        matched_ids[text_idx] |= ids
    return [
        {
            "n_words": word_count,
            "n_hit": sum(span["n_words"] for span in text_spans),
            "item_ids": sorted(ids - {None}),
            "spans": text_spans,
            "clean_text": _remove_spans(text, text_spans) if text_spans else None,
        }
        for text, word_count, ids, text_spans in zip(
            texts, words.counts.tolist(), matched_ids, _build_spans(words, is_hit)
        )
    ]


def _find_window_matches(
    words: Words, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, int, set[str | None]]]:
    """Yield the text index, first word index, window size and item ids of each verified match."""
    hash_runs, match_cache = words.run_hasher(), {}
    for size in (size for size in index.sizes if size <= len(words.starts)):
        hashes = hash_runs(slice(len(words.starts) - size + 1), slice(size, None))
        first_words = np.flatnonzero(
            index.sieve[(hashes >> index.sieve_shift).view(np.int64)]
        )
        low, high = (
            np.searchsorted(index.hashes, hashes[first_words], side)
            for side in ("left", "right")
        )
        text_indices = words.text_of(first_words)
        candidates = np.column_stack(
            [
                text_indices,
                first_words,
                words.starts[first_words],
                words.ends[first_words + size - 1],
                low,
                high,
            ]
        )
        for text_idx, first_word, start, end, *entry_bounds in candidates[
            (low < high) & (first_words + size <= words.bounds[text_indices + 1])
        ].tolist():
            passage = words.data[start:end]
            if passage not in match_cache:
                match_cache[passage] = _find_matching_item_ids(
                    passage.split(), range(*entry_bounds), index
                )
            if match_cache[passage]:
                yield text_idx, first_word, size, match_cache[passage]


def _find_matching_item_ids(
    window_words: list[bytes], entries: range, index: _BenchmarkIndex
) -> set[str | None]:
    matches = (
        entry
        for entry in entries
        if index.data[index.starts[entry] : index.ends[entry]].split() == window_words
    )
    return {index.item_ids[index.items[entry]] for entry in matches}


def _build_spans(words: Words, is_hit: np.ndarray) -> list[list[dict]]:
    hits = np.flatnonzero(is_hit)
    text_indices = words.text_of(hits)
    run_starts = np.flatnonzero(np.diff(hits + text_indices, prepend=-2) > 1)
    first_words = hits[run_starts]
    run_lengths = np.diff(run_starts, append=len(hits))
    text_indices = text_indices[run_starts]
    runs = np.column_stack(
        [
            *words.character_spans(first_words, first_words + run_lengths),
            first_words - words.bounds[text_indices],
            run_lengths,
        ]
    )
    spans = [[] for _ in words.counts]
    for text_idx, run in zip(text_indices.tolist(), runs.tolist()):
        spans[text_idx].append(
            dict(zip(("start", "end", "first_word", "n_words"), run))
        )
    return spans


def _remove_spans(text: bytes, spans: list[dict]) -> str:
    decoded = text.decode(errors="replace")
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return "".join(decoded[start:end] for start, end in zip(starts, ends))
