"""Tests for vectorised word tokenisation and hashing, using regular expressions as a reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketflow.llm.words import ALPHANUMERIC, Words, chunk_texts

TEXTS = st.lists(st.text("aAbé1 \n.\0😀", max_size=40), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_counts_and_spans_match_regex(texts):
    words = Words([text.encode() for text in texts], ALPHANUMERIC)
    matches = [list(re.finditer("[^ \n.\0]+", text)) for text in texts]
    indices = np.arange(len(words.starts))
    assert words.counts.tolist() == list(map(len, matches))
    assert list(zip(*words.character_spans(indices, indices + 1))) == [
        match.span() for text_matches in matches for match in text_matches
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts):
    words = Words([text.encode() for text in texts * 2])
    expected_words = [
        word for text in texts * 2 for word in text.encode().lower().split()
    ]
    starts, ends, _ = words.windows(2)
    ngrams = [tuple(expected_words[a:b]) for a, b in zip(starts, ends)]
    hashes = words.run_hasher()(starts, ends).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))
    vocabulary, word_ids = words.vocabulary()
    assert [
        vocabulary.encode().split()[word_id] for word_id in word_ids
    ] == expected_words


def test_chunking_does_not_split_texts():
    texts = pa.array(["ab", None, "c", "much longer", "d"])
    assert list(chunk_texts(texts, 3)) == [[b"ab", b"", b"c"], [b"much longer"], [b"d"]]
