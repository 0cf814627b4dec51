"""Subword tokenisation with a public byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from marketflow.llm.words import Words, group_offsets, concat_ranges, make_text_udf

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Token IDs are stored as uint16. The maximum value is reserved for the end-of-text token.
ID_TYPE = np.dtype("<u2")
END = np.iinfo(ID_TYPE).max

# Encode each word separately, splitting very long words because BPE takes quadratic time.
_PRETOKENISE_PATTERN = " ?[^ ]{1,100}"

# Each distinct word is encoded once per chunk, so larger chunks trade memory for speed.
_CHUNK_BYTES = 4 << 20


def subword_ids(
    spark: SparkSession, text_col: str, vocabulary_path: str | None = None
) -> Column:
    """Tokenise the full text into a binary column of packed `ID_TYPE` token IDs.

    Each word is ASCII-lowercased and prefixed with one space. Null is treated as empty text. The vocabulary is a
    tiktoken rank file on the submitting machine, and defaults to `VOCABULARY_FILE` in `$TOKENIZER_DIR`.
    """
    path = Path(vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    if max(ranks.values()) >= END:
        raise ValueError(f"{path} has ids beyond {END - 1}.")
    is_word_start = np.zeros(END, bool)
    is_word_start[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = (
        True
    )
    encoding = tiktoken.Encoding(
        path.stem,
        pat_str=_PRETOKENISE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    broadcast = spark.sparkContext.broadcast((encoding, is_word_start))
    return make_text_udf(
        lambda texts: _encode(texts, *broadcast.value), "BINARY", _CHUNK_BYTES
    )(text_col)


def _encode(
    texts: list[bytes], encoding: tiktoken.Encoding, is_word_start: np.ndarray
) -> pa.Array:
    words = Words(texts)
    vocab_text, word_ids = words.vocabulary()
    vocab_tokens = encoding.encode_to_numpy(vocab_text, disallowed_special=()).astype(
        ID_TYPE
    )
    starts = np.flatnonzero(is_word_start[vocab_tokens])
    counts = np.diff(starts, append=len(vocab_tokens))[word_ids]
    tokens = vocab_tokens[concat_ranges(starts[word_ids], counts)]
    return pa.array(
        [
            ids.tobytes()
            for ids in np.split(tokens, group_offsets(counts)[words.bounds[1:-1]])
        ],
        pa.binary(),
    )
