"""A corpus-wide word unigram model, used as the baseline for the attention model's scores.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Only the most frequent words are broadcast; the
rest are looked up with a join, which leaves no hot keys to cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketflow.llm.words import (
    Words,
    chunk_texts,
    group_sums,
    group_offsets,
    make_text_udf,
)
from marketflow.operators.frames import aggregate, unique_column_name, with_columns
from marketflow.session import checkpoint

SMOOTHING = 0.1
COMMON_WORDS = 500_000

# Each task flushes its partial counts after buffering this many words.
_WORDS_PER_BATCH = 4_000_000


@dataclass(frozen=True)
class UnigramModel:
    """The `count` per `word` (a 64-bit hash), plus corpus totals for texts, tokens and distinct tokens.

    Words are split on ASCII whitespace, with A-Z lowercased. Each text also contributes one end-of-text token.
    """

    words: DataFrame
    texts: int
    tokens: int
    distinct: int

    def common_part(self, text: str, common_words: int = COMMON_WORDS) -> Column:
        """Return a struct column of partial scores for `add_scores`.

        It holds sums over each text's common words and end-of-text token, plus the hashes of its remaining words.
        """
        common_vocab = self._commonest(common_words).toArrow()
        known_counts = np.append(common_vocab["count"].to_numpy(), 0)
        gains = np.log10(1 + known_counts / SMOOTHING)
        vocab_bc = self.words.sparkSession.sparkContext.broadcast(
            (pd.Index(common_vocab["word"].to_numpy()), gains)
        )
        end_token_gain = math.log10(1 + self.texts / SMOOTHING)

        def compute_partial_scores(texts: list[bytes]) -> pa.Array:
            (index, gains), words = vocab_bc.value, Words(texts)
            hashes = words.hashes().view(np.int64)
            positions = index.get_indexer(hashes)
            n_rare = group_sums(positions < 0, words.counts).astype(np.int64)
            fields = {
                "n_tokens": words.counts + 1,
                "n_known": words.counts - n_rare + (end_token_gain > 0),
                "gain": group_sums(gains[positions], words.counts) + end_token_gain,
                "rare": pa.ListArray.from_arrays(
                    group_offsets(n_rare), hashes[positions < 0]
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return make_text_udf(
            compute_partial_scores,
            "n_tokens BIGINT, n_known BIGINT, gain DOUBLE, rare ARRAY<BIGINT>",
        )(text)

    def add_scores(self, df: DataFrame, partial_col: str) -> DataFrame:
        """Replace `partial_col`, the output of `common_part`, with `n_tokens`, `n_known` and `base_score`.

        `base_score` is the sum over all tokens of log10((count + 0.1) / (tokens + 0.1 * (distinct + 1))).
        """
        row_id_col = unique_column_name(df, "row_no")
        rare_col = unique_column_name(df, "rare")
        indexed_df = checkpoint(
            with_columns(df, **{row_id_col: "monotonically_increasing_id()"})
        )
        matched_df = indexed_df.selectExpr(
            row_id_col, f"explode({partial_col}.rare) AS word"
        ).join(self.words, "word")
        gain_expr = f"sum(log10(1 + count / {SMOOTHING}D))"
        sums_df = aggregate(
            matched_df,
            [row_id_col],
            **{rare_col: f"struct(count(*) AS known, {gain_expr} AS gain)"},
        )
        oov_log_prob = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))
        )
        return with_columns(
            indexed_df.join(sums_df, row_id_col, "left"),
            n_tokens=f"{partial_col}.n_tokens",
            n_known=f"{partial_col}.n_known + coalesce({rare_col}.known, 0)",
            base_score=f"{partial_col}.n_tokens * {oov_log_prob}D + {partial_col}.gain + coalesce({rare_col}.gain, 0)",
        ).drop(row_id_col, rare_col, partial_col)

    def _commonest(self, limit: int) -> DataFrame:
        """Return the most frequent words, using the lowest power-of-two count threshold that keeps at most `limit`."""
        buckets = aggregate(
            with_columns(self.words, level="floor(log2(count))"),
            ["level"],
            words="count(*)",
        ).collect()
        levels_over_limit = [
            level
            for level, _ in buckets
            if sum(n for other, n in buckets if other >= level) > limit
        ]
        return self.words.where(
            f"floor(log2(count)) > {max(levels_over_limit, default=-1)}"
        )


def count_words(docs_df: DataFrame) -> UnigramModel:
    """Build a unigram model from the `text` column. Nulls are treated as empty, and rows are not deduplicated."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_buffer = []
        for texts in (
            texts for batch in batches for texts in chunk_texts(batch["text"])
        ):
            hash_buffer.append(Words(texts).hashes().view(np.int64))
            if sum(map(len, hash_buffer)) >= _WORDS_PER_BATCH:
                yield _count_hashes(hash_buffer)
                hash_buffer = []
        if hash_buffer:
            yield _count_hashes(hash_buffer)

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "word BIGINT, count BIGINT"
    )
    word_counts_df = checkpoint(
        aggregate(partial_counts_df, ["word"], count="sum(count)")
    )
    n_texts = docs_df.count()
    n_words, n_distinct = word_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    return UnigramModel(
        word_counts_df, n_texts, n_words + n_texts, n_distinct + (n_texts > 0)
    )


def _count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(np.concatenate(hashes), return_counts=True)), ["word", "count"]
    )
