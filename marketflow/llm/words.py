"""Vectorised word tokenisation and hashing, applied to a task's texts one chunk at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Sized so that a chunk's working arrays roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def _build_translation_table(separators: Iterable[int]) -> bytes:
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


# Translation tables that lowercase A-Z and map separators to spaces. Non-ASCII bytes are never separators.
NON_SPACE = _build_translation_table(b"\t\n\v\f\r")
ALPHANUMERIC = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
ALPHABETIC = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


class Words:
    """A batch of UTF-8 texts tokenised into words.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` spans the word indices `[bounds[t], bounds[t + 1])`.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes = NON_SPACE):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self._bytes = np.frombuffer(self.data, np.uint8)
        self._text_starts = 1 + group_offsets([len(text) + 1 for text in texts])
        in_word = self._bytes != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        offsets = 8 + 8 * group_positions(n_extra_blocks)
        values = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(values) + offsets.view(np.uint64)))
        return mix64(hashes)

    def run_hasher(
        self,
    ) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
        """Return a polynomial rolling hash function that hashes each word span `[start, end)` in constant time."""
        powers = np.cumprod(np.full(len(self.starts), _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.starts), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes() * powers)]
        )
        return lambda start, end: mix64(
            (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end indices of all sliding windows of `size` words, and the window count per text.

        A text with at least one word but fewer than `size` produces a single window.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return starts, starts + np.repeat(np.minimum(self.counts, size), counts), counts

    def vocabulary(self) -> tuple[str, np.ndarray]:
        """Return the distinct words as one string, each prefixed with a space, and every word's vocabulary index."""
        ids, unique_hashes = pd.factorize(self.hashes())
        word_idx = np.empty(len(unique_hashes), np.int64)
        word_idx[ids] = np.arange(len(ids))
        starts = self.starts[word_idx] - 1
        return (
            self._bytes[concat_ranges(starts, self.ends[word_idx] - starts)]
            .tobytes()
            .decode(errors="replace"),
            ids,
        )

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def character_spans(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans `[start, end)` to code point offsets from the start of their text."""
        continuation_offsets = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self._text_starts[self.text_of(start)],
                self.starts[start],
                self.ends[end - 1],
            ]
        )
        text_start, char_start, char_end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return char_start - text_start, char_end - text_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def group_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])` into one array."""
    offsets = group_offsets(counts)
    values = np.repeat(starts - offsets[:-1], counts)
    values += np.arange(offsets[-1])
    return values


def group_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups of the given sizes."""
    return concat_ranges(0, counts)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `values` over consecutive groups of the given sizes. Empty groups sum to 0."""
    return np.bincount(
        np.repeat(np.arange(len(counts)), counts), values, len(counts)
    ).astype(np.float64)


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in chunks of up to `max_bytes`, with null as empty. An oversized text gets its own chunk."""
    texts = texts.cast(pa.large_binary())
    offsets, start = group_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield [text or b"" for text in texts[start:end].to_pylist()]
        start = end


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each chunk of texts and the matching rows of any extra columns."""

    def apply(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in chunk_texts(texts, chunk_bytes):
            results.append(
                func(chunk, *(col.slice(offset, len(chunk)) for col in extra_cols))
            )
            offset += len(chunk)
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)
