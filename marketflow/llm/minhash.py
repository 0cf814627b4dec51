"""Task-local NumPy routines for the Jaccard join: n-gram sets, MinHash LSH bands and exact similarities."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from marketflow.llm.words import Words, mix64, group_offsets

# The bands that assign a set to a bucket are stored as a bitmask in one signed 64-bit integer.
MAX_BANDS = 63

_GRAMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and LSH search parameters for near-duplicate detection.

    Two texts match if their sets of `gram_words`-word n-grams have a Jaccard similarity of at least `threshold`.
    Texts are split on ASCII whitespace with A-Z lowercased; a text with fewer words forms a single n-gram. Bands and
    rows are chosen, within `max_hashes`, so that a pair at the threshold is found with probability `recall`, and more
    similar pairs with higher probability. `block_nodes` and `block_grams` are approximate limits on the nodes and
    n-grams per block, and do not affect results.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 0
    block_nodes: int = 512
    block_grams: int = 500_000


class Banding(NamedTuple):
    """LSH banding scheme. Two sets are a candidate pair if all `rows` MinHash values match in at least one band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the banding with the most rows per band (fewest false positives) that meets `recall` at `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        bands = (
            1
            if threshold == 1
            else math.log1p(-recall) / min(math.log1p(-(threshold**rows)), -1e-300)
        )
        if bands <= min(MAX_BANDS, max_hashes // rows):
            return Banding(math.ceil(bands), rows)
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}."
    )


def build_ngram_sets(texts: Sequence[bytes], ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams."""
    words = Words(texts)
    starts, ends, counts = words.windows(ngram_size)
    sorted_hashes = map(
        np.sort, np.split(words.run_hasher()(starts, ends), group_offsets(counts)[1:-1])
    )
    return [hashes[_first_occurrence_mask(hashes)] for hashes in sorted_hashes]


def compute_band_hashes(
    sets: Sequence[np.ndarray], banding: Banding, seed: int
) -> np.ndarray:
    """Return one row of band hashes per set. Sets must be non-empty. Each hash's low six bits hold its band index."""
    ngrams = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
    starts = group_offsets([len(ngram_set) for ngram_set in sets])[:-1]
    permuted = np.empty_like(ngrams)
    hash_params = np.random.default_rng(seed).integers(
        0, 2**32, (*banding, 2), np.uint32
    )
    hashes = np.empty((len(sets), banding.bands), np.uint64)
    for band, band_params in enumerate(hash_params):
        band_hash = np.zeros(len(sets), np.uint64)
        for mask, multiplier in band_params:
            np.multiply(
                np.bitwise_xor(ngrams, mask, out=permuted), multiplier | 1, out=permuted
            )
            band_hash = mix64(band_hash + np.minimum.reduceat(permuted, starts))
        hashes[:, band] = band_hash << MAX_BANDS.bit_length() | band
    return hashes.view(np.int64)


def jaccard_similarities(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the sets indexed by `left` and by `right`.

    Intersection sizes come from products of the set-by-n-gram incidence matrix. The matrix omits n-grams that occur
    in every set or in only one, which covers most n-grams among near duplicates.
    """
    sizes = np.array([len(ngram_set) for ngram_set in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    doc_freqs = np.diff(
        np.flatnonzero(_first_occurrence_mask(ngrams[order])), append=len(ngrams)
    )
    is_informative = (doc_freqs > 1) & (doc_freqs < len(sets))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(is_informative, doc_freqs)]
    ]
    intersections = np.full(
        (len(left), len(right)), np.count_nonzero(doc_freqs == len(sets)), np.float64
    )
    doc_freqs = doc_freqs[is_informative]
    for start in range(0, len(doc_freqs), _GRAMS_PER_PRODUCT):
        batch_freqs = doc_freqs[start : start + _GRAMS_PER_PRODUCT]
        batch_set_ids, set_ids = np.split(set_ids, [batch_freqs.sum()])
        incidence = np.zeros((len(sets), len(batch_freqs)), np.float32)
        incidence[
            batch_set_ids, np.repeat(np.arange(len(batch_freqs)), batch_freqs)
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[None, right] - intersections)


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first
