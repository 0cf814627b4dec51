"""Run streaming queries with exactly-once processing of each micro-batch."""

import logging
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketflow.operators.frames import bounds
from marketflow.operators.keys import find_new_rows, cluster_by
from marketflow.operators.skew import repartition_scan
from marketflow.operators.ticks import TickValidator
from marketflow.schemas import IN_ORDER
from marketflow.session import get_batch_rows, checkpoint
from marketflow.sources.store import Commit, Store

REJECTED_MESSAGES = "rejected_messages"

_LOG_INTERVAL_SECONDS = 10

log = logging.getLogger(__name__)

BatchHandler = Callable[[Commit, DataFrame], None]


def consume(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    order: str = "msg_offset",
    in_order: bool = False,
    source_rows: Callable[[], int] | None = None,
) -> None:
    """Apply each micro-batch to the store, committing once per `order` range of about `get_batch_rows` rows.

    Each commit records its progress within the batch, so rows that Spark replays after a restart are skipped. Batch IDs
    reset with a new checkpoint, so they are tracked per query ID, which Spark assigns to each checkpoint.

    Set `in_order` if the handler's result depends on arrival order. File sources don't guarantee ordering, so processed
    `order` values are stored: replayed rows are dropped, and an unseen row that arrives out of order fails the stream.

    `source_rows` optionally returns the source's row count. This avoids scanning the first batch, which contains the
    entire backlog, just to check that it fits in one commit.
    """
    enforce_order = in_order and not stream_df.schema[order].metadata.get(IN_ORDER)
    applied_key = f"{name}_applied"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"{name}-{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.counter(last_batch_key, default=-1):
            log.info("%s: batch %d was already written", name, batch_id)
            return
        progress_key = f"{last_batch_key}-reached"
        if store.counter(progress_key, None) is not None:
            batch_df = batch_df.where(f"{order} > {store.counter(progress_key)}L")
        if enforce_order and store.counter(applied_key, None) is not None:
            batch_df = _drop_replayed_rows(
                batch_df, store.read(applied_key), order, store.counter(applied_key)
            )
        max_rows = (
            source_rows()
            if source_rows and batch_id == 0 and not enforce_order
            else None
        )
        ranges = _split_into_ranges(batch_df, order, max_rows)
        for range_number, (range_df, end_offset) in enumerate(ranges, 1):
            with store.commit() as commit:
                if range_number < len(ranges):
                    commit.counters[progress_key] = end_offset
                else:
                    commit.counters.pop(progress_key, None)
                    commit.counters[last_batch_key] = batch_id
                if enforce_order and end_offset is not None:
                    commit.counters[applied_key] = end_offset
                    commit.append(applied_key, range_df.select(order))
                handler(commit, range_df)

    await_termination(
        start(
            stream_df.writeStream.foreachBatch(process_batch),
            store,
            name,
            trigger_interval,
        ),
        name,
    )


def consume_ticks(
    messages_df: DataFrame,
    store: Store,
    name: str,
    validator: TickValidator,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    in_order: bool = True,
    source_rows: Callable[[], int] | None = None,
) -> None:
    """Parse each batch once, store invalid messages with a rejection reason, and pass valid bars to `handler`."""

    def validate_and_process(commit: Commit, batch_df: DataFrame) -> None:
        validated_df = commit.cache(
            validator.check(repartition_scan(batch_df, "msg_offset"))
        )
        commit.append(REJECTED_MESSAGES, validator.rejected(validated_df))
        handler(commit, validator.accepted(validated_df))

    consume(
        messages_df,
        store,
        name,
        validate_and_process,
        trigger_interval,
        in_order=in_order,
        source_rows=source_rows,
    )


def write_to_folder(
    stream_df: DataFrame, store: Store, name: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append a single-output stream to the folder `name` using Spark's file sink, and return the folder's contents."""
    output_path = f"{store.root}/{name}"
    await_termination(
        start(
            stream_df.writeStream.format("parquet").option("path", output_path),
            store,
            name,
            trigger_interval,
        ),
        name,
    )
    return store.spark.read.schema(stream_df.schema).parquet(output_path)


def start(
    writer: DataStreamWriter, store: Store, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under the store's root."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{store.root}/_checkpoints/{name}"
    ).start()


def await_termination(query: StreamingQuery, name: str) -> None:
    """Wait for the query to terminate, logging each written batch and its observed metrics."""
    last_logged_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
        if not log.isEnabledFor(logging.INFO):
            continue
        for progress in query.recentProgress:
            if progress.batchId > last_logged_id and "addBatch" in progress.durationMs:
                last_logged_id = progress.batchId
                log.info(
                    "%s: batch %d written in %d ms",
                    name,
                    last_logged_id,
                    progress.batchDuration,
                )
                for label, metrics in sorted(progress.observedMetrics.items()):
                    log.info(
                        "%s: batch %d, %s: %s", name, last_logged_id, label, metrics
                    )


def _drop_replayed_rows(
    batch_df: DataFrame, applied_df: DataFrame, order: str, high_water_mark: int
) -> DataFrame:
    earlier_offsets_df = batch_df.select(order).where(f"{order} <= {high_water_mark}L")
    if (
        not earlier_offsets_df.isEmpty()
        and (
            late_offset := bounds(
                find_new_rows(earlier_offsets_df, applied_df, [order]), order
            )[0]
        )
        is not None
    ):
        raise ValueError(
            f"{order} {late_offset} arrived after {high_water_mark} was applied, and this stream's result depends on the order. "
            "Run it into a new output folder to apply all rows in order."
        )
    return batch_df.where(f"{order} > {high_water_mark}L")


def _split_into_ranges(
    batch_df: DataFrame, order: str, max_rows: int | None = None
) -> list[tuple[DataFrame, int | None]]:
    """Split the batch into consecutive `order` ranges and return each with its inclusive upper bound.

    If the batch is empty or `max_rows` fits in one commit, return a single range with an upper bound of None.
    """
    if max_rows is not None and max_rows <= get_batch_rows(batch_df.sparkSession):
        return [(batch_df, None)]
    row_count, min_offset, max_offset = batch_df.selectExpr(
        "count(*)", f"min({order})", f"max({order})"
    ).first()
    num_ranges = -(-row_count // get_batch_rows(batch_df.sparkSession))
    if num_ranges <= 1:
        return [(batch_df, max_offset)]
    quantiles = batch_df.approxQuantile(
        order, [i / num_ranges for i in range(1, num_ranges)], 0.05 / num_ranges
    )
    boundaries = sorted(
        {
            min_offset - 1,
            max_offset,
            *(int(end) for end in quantiles if min_offset <= end < max_offset),
        }
    )
    # Checkpoint the backlog once, clustered by `order`, so each range can skip the other ranges' files.
    clustered_df = checkpoint(cluster_by(batch_df, order))
    return [
        (clustered_df.where(f"{order} BETWEEN {prev_end + 1}L AND {end}L"), end)
        for prev_end, end in pairwise(boundaries)
    ]
