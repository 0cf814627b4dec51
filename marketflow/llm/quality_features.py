"""Feature extraction for the quality classifier: language-independent character and word ratios."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from marketflow.llm.words import Words, group_sums, group_offsets, make_text_udf

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_runs",
)

FEATURES = (*_CHARACTER_CLASSES, *_WORD_RATIO_FEATURES, "log_words", "log_word_bytes")


def text_features(text_col: str) -> Column:
    """Compute the `FEATURES` vector of the full text, or null if it has no words."""
    return make_text_udf(_extract_features, "ARRAY<FLOAT>")(text_col)


def _extract_features(texts: list[bytes]) -> pa.Array:
    words = Words(texts)
    mean_word_bytes = group_sums(words.ends - words.starts, words.counts) / np.maximum(
        words.counts, 1
    )
    features = np.column_stack(
        [
            _character_ratios(texts),
            _word_ratios(words),
            *np.log1p([words.counts, mean_word_bytes]),
        ]
    )
    offsets = group_offsets([len(FEATURES)] * len(texts))
    return pa.ListArray.from_arrays(
        offsets, features.astype(np.float32).ravel(), mask=pa.array(words.counts == 0)
    )


def _character_ratios(texts: list[bytes]) -> np.ndarray:
    byte_classes = np.array(
        [
            [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
            for byte in range(256)
        ],
        int,
    )
    counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ byte_classes
        for text in texts
    )
    return np.array([count / max(len(text), 1) for text, count in zip(texts, counts)])


def _word_ratios(words: Words) -> np.ndarray:
    hash_ngrams = words.run_hasher()
    lengths = words.ends - words.starts
    hashes = hash_ngrams(slice(len(lengths)), slice(1, None))
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    starts, ends, trigram_counts = words.windows(3)
    flag_counts = (
        group_sums(flags, words.counts)
        for flags in (lengths <= 3, lengths > 20, repeats_previous)
    )
    counts = np.column_stack(
        [
            *flag_counts,
            _count_repeats(hashes, words.counts),
            _count_repeats(hash_ngrams(starts, ends), trigram_counts),
        ]
    )
    return counts / np.maximum(words.counts, 1)[:, None]


def _count_repeats(hashes: np.ndarray, counts: np.ndarray) -> list[int]:
    sorted_groups = map(np.sort, np.split(hashes, group_offsets(counts)[1:-1]))
    return [np.count_nonzero(group[1:] == group[:-1]) for group in sorted_groups]
