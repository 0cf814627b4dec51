"""Train the self-attention model on a full corpus and use it to score texts.

Training uses local SGD over every token. Texts are hash-partitioned into fixed-size shards, so the schedule and the
result are independent of the cluster and the input partitioning. In each phase, every task trains a model replica
on one shard, and Spark averages the replicas' weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketflow.llm.attention import Architecture, Network
from marketflow.llm.subwords import END, ID_TYPE, subword_ids
from marketflow.llm.words import chunk_texts, group_sums, make_text_udf
from marketflow.operators.frames import aggregate, with_columns
from marketflow.session import checkpoint

_SMOOTHING = 0.1
_SCORING_BATCH_SIZE = 320


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters.

    Each shard holds about `shard_tokens` subwords; smaller shards run for multiple epochs to reach that count. The
    first shard is trained alone as a warm-up, so the replicas start from a common solution. The remaining shards are
    split across `phases` further phases. The learning rate decays linearly to zero within each shard.
    """

    shard_tokens: int = 4_000_000
    phases: int = 3
    batch_windows: int = 320
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class AttentionModel:
    """A trained network and the mapping from subword ids to its symbols.

    The most frequent ids each get their own symbol, and the rest share the last one. `id_scores` holds each id's
    smoothed log-probability given its symbol, so every sequence of ids has a probability.
    """

    network: Network
    symbols: np.ndarray
    id_scores: np.ndarray

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the network's input windows for texts encoded as subword ids, and the window count per text."""
        token_ids, token_counts = _unpack_token_ids(texts)
        return self.network.shape.windows(
            self.symbols[token_ids], token_counts, self.symbols[END]
        )

    def score(self, ids_col: Column) -> Column:
        """Return the log10 probability of a text's `subword_ids` followed by the end-of-text token."""

        def score_chunk(texts: list[bytes]) -> pa.Array:
            (windows, window_counts), (token_ids, token_counts) = self.windows(
                texts
            ), _unpack_token_ids(texts)
            batches = np.split(
                windows, range(_SCORING_BATCH_SIZE, len(windows), _SCORING_BATCH_SIZE)
            )
            scores = [
                self.network.log_probabilities(batch).sum(axis=1, dtype=np.float64)
                for batch in batches
            ]
            log_probs = group_sums(np.concatenate(scores), window_counts) + group_sums(
                self.id_scores[token_ids], token_counts
            )
            return pa.array(log_probs / math.log(10))

        return make_text_udf(score_chunk, "DOUBLE")(ids_col)


def train_on_texts(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> AttentionModel:
    """Tokenise the `text` column and train on every subword.

    Null texts are treated as empty and contribute only an end-of-text token. Duplicate rows are counted each time.
    An empty input produces a model with a roughly uniform distribution over symbols.
    """
    ids_col = subword_ids(docs.sparkSession, "text", vocabulary_path)
    return train_on_ids(
        checkpoint(docs.select("doc_id", ids_col.alias("ids"))), architecture, schedule
    )


def score_texts(
    docs: DataFrame, model: AttentionModel, vocabulary_path: str | None = None
) -> DataFrame:
    """Add a `score` column with the log10 probability of each row's full text. Null texts are scored as empty."""
    return docs.withColumn(
        "score", model.score(subword_ids(docs.sparkSession, "text", vocabulary_path))
    )


def train_on_ids(
    encoded_docs: DataFrame,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> AttentionModel:
    """Train on a materialised DataFrame of `doc_id` and subword `ids`."""
    token_counts = _count_token_ids(encoded_docs)
    model = _init_model(token_counts + _SMOOTHING, architecture, schedule.seed)
    num_shards = math.ceil(token_counts.sum() / schedule.shard_tokens)
    hashed_docs = with_columns(
        encoded_docs, place=f"xxhash64({schedule.seed}, doc_id, ids)"
    )
    phase_ends = (
        1 + (num_shards - 1) * phase // schedule.phases
        for phase in range(schedule.phases + 1)
    )
    for start, end in pairwise(sorted({0, *phase_ends}) if num_shards else []):
        sharded_docs = with_columns(
            hashed_docs, shard=f"INT(pmod(place, {num_shards}) - {start})"
        )
        phase_shards = sharded_docs.where(
            f"shard >= 0 AND shard < {end - start}"
        ).repartitionById(end - start, "shard")
        _train_phase(model, phase_shards.sortWithinPartitions("place"), schedule)
    return model


def _unpack_token_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), ID_TYPE), np.array(
        [len(text) // ID_TYPE.itemsize for text in texts]
    )


def _count_token_ids(encoded_docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(END + 1, np.int64)
        for texts in (
            texts for batch in batches for texts in chunk_texts(batch["ids"])
        ):
            counts += np.bincount(_unpack_token_ids(texts)[0], minlength=len(counts))
            counts[END] += len(texts)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = encoded_docs.select("ids").mapInArrow(
        count_partition, "id BIGINT, count BIGINT"
    )
    totals = aggregate(partial_counts, ["id"], count="sum(count)").toArrow()
    return np.bincount(totals["id"], totals["count"], END + 1)


def _init_model(
    token_counts: np.ndarray, architecture: Architecture, seed: int
) -> AttentionModel:
    ranks = np.argsort(np.argsort(-token_counts, kind="stable"))
    symbols = np.minimum(ranks, architecture.symbols - 1).astype(np.uint16)
    symbol_counts = np.bincount(symbols, token_counts)
    id_scores = np.log(token_counts / symbol_counts[symbols]).astype(np.float32)
    return AttentionModel(
        Network.initial(architecture, symbol_counts, seed), symbols, id_scores
    )


def _train_phase(
    model: AttentionModel, shards: DataFrame, schedule: TrainingSchedule
) -> None:
    """Train a replica per partition and set the model's weights to their average, weighted by window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only skew from many identical rows can push a shard far past its target size. It then trains several replicas.
        for windows in _iter_window_chunks(
            model, batches, 2 * schedule.shard_tokens // model.network.shape.stride
        ):
            replica = Network(
                model.network.shape,
                model.network.class_bounds,
                model.network.weights.copy(),
            )
            replica.train(
                _iter_training_batches(windows, model.network.shape, schedule)
            )
            yield pa.record_batch(
                {"windows": [len(windows)], "weights": [replica.weights]}
            )

    replicas = shards.select("ids").mapInArrow(
        train_partition, "windows BIGINT, weights ARRAY<FLOAT>"
    )
    exploded_weights = replicas.selectExpr(
        "windows", "posexplode(weights) AS (position, weight)"
    )
    mean_weights = aggregate(
        exploded_weights,
        ["position"],
        weight="sum(DOUBLE(weight) * windows) / sum(windows)",
    ).toArrow()
    model.network.weights[mean_weights["position"].to_numpy()] = mean_weights[
        "weight"
    ].to_numpy()


def _iter_window_chunks(
    model: AttentionModel, batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    buffer = []
    for texts in (texts for batch in batches for texts in chunk_texts(batch["ids"])):
        buffer.append(model.windows(texts)[0])
        if sum(map(len, buffer)) >= chunk_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _iter_training_batches(
    windows: np.ndarray, architecture: Architecture, schedule: TrainingSchedule
) -> Iterator[tuple[np.ndarray, float]]:
    rng = np.random.default_rng(schedule.seed)
    num_epochs = max(
        1,
        schedule.shard_tokens
        // (architecture.stride * max(len(windows), schedule.batch_windows)),
    )
    split_points = range(schedule.batch_windows, len(windows), schedule.batch_windows)
    batches = [
        indices
        for _ in range(num_epochs)
        for indices in np.split(rng.permutation(len(windows)), split_points)
    ]
    for step, indices in enumerate(batches):
        yield windows.take(indices, axis=0), schedule.learning_rate * (
            1 - step / len(batches)
        )
