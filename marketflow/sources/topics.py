"""File-backed message topics that can be streamed with Spark's file source."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.times import utc_time
from marketflow.operators.frames import bounds
from marketflow.schemas import IN_ORDER
from marketflow.sources.folders import Folder
from marketflow.sources.footers import (
    build_aggregate_pushdown_session,
    read_column_bounds,
)
from marketflow.sources.store import Store

_SEGMENT_SCHEMA = "msg_offset BIGINT, message STRING"
_SEGMENT_GLOB = "segment_*"


class Topic:
    """A topic stored as a directory with one gzip-compressed Parquet segment per published batch.

    Segments are named `segment_<number>_<previous max offset>_<label>`. Each is published with a single atomic rename,
    so consumers never see messages out of order.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)

    @classmethod
    def of(cls, store: Store, name: str) -> "Topic":
        """Return the named topic under a store's root directory."""
        return cls.under(store.spark, store.root, name)

    @classmethod
    def under(cls, spark: SparkSession, root: str, name: str) -> "Topic":
        """Return the named topic under an output directory. Safe to call while the producing job is running."""
        return cls(spark, f"{root}/topics/{name}")

    def exists(self) -> bool:
        """Return whether any segment has been published."""
        return self._folder.last(_SEGMENT_GLOB) is not None

    def publish(
        self, df: DataFrame, order_col: str, label: str | None = None
    ) -> DataFrame:
        """Append each row's `message` and return the stored segment.

        The unique integer column `order_col` defines the arrival order. Other columns are stored as message headers,
        which consumers do not read. `label` is an idempotency key: a restarted producer that reuses it gets back the
        segment it originally wrote and can resume from there.
        """
        label = label or uuid.uuid4().hex
        segment = self._folder.last(f"{_SEGMENT_GLOB}_{label}")
        if segment is None:
            segment_no, max_offset, offset_shift = 0, 0, 0
            if last_segment := self._folder.last(_SEGMENT_GLOB):
                segment_no, prev_max_offset = map(int, last_segment.split("_")[1:3])
                max_offset = max(prev_max_offset, self.highest("msg_offset") or 0)
                offset_shift = max(max_offset + 1 - (bounds(df, order_col)[0] or 0), 0)
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            segment = f"segment_{segment_no + 1:012d}_{max_offset}_{label}"
            writer = df.selectExpr(
                "*", f"{order_col} + {offset_shift}L AS msg_offset"
            ).write
            writer.option("zlib.compress.level", "BEST_SPEED").parquet(
                self._folder.path(staging_dir), compression="gzip"
            )
            self._folder.publish(staging_dir, segment)
        return self._read(segment, f"{df.schema.toDDL()}, msg_offset BIGINT")

    def read(self, schema: str = _SEGMENT_SCHEMA) -> DataFrame:
        """Read all published messages. Pass a wider `schema` to include header columns."""
        return (
            self._read(_SEGMENT_GLOB, schema)
            if self.exists()
            else self.spark.read.schema(schema).parquet()
        )

    def read_last(self, schema: str = _SEGMENT_SCHEMA) -> DataFrame:
        """Read the latest segment, or return an empty DataFrame if there is none."""
        segment = self._folder.last(_SEGMENT_GLOB)
        return self._read(segment, schema) if segment else self.read(schema)

    def count(self) -> int:
        """Count published messages from the Parquet footers, without scanning the data."""
        return (
            Topic(build_aggregate_pushdown_session(self.spark), self._folder.location)
            .read()
            .count()
        )

    def highest(self, column: str) -> int | None:
        """Return the maximum of `column` (`msg_offset` or an integer header) in the latest segment."""
        segment = self._folder.last(_SEGMENT_GLOB)
        if segment is None:
            return None
        location = self._folder.location
        schema = self.spark.read.parquet(self._folder.path(segment)).schema.toDDL()
        return read_column_bounds(
            self.spark, lambda spark: Topic(spark, location).read_last(schema), column
        )[1]

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offset."""
        messages_df = self.spark.readStream.schema(_SEGMENT_SCHEMA).parquet(
            self._folder.path(_SEGMENT_GLOB)
        )
        return messages_df.withMetadata("msg_offset", {IN_ORDER: True})

    def _read(self, segment_glob: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._folder.path(segment_glob))


def with_arrival_time(messages_df: DataFrame) -> DataFrame:
    """Add `received_at` to messages read from a topic, using the source file's modification time."""
    received_at_expr = utc_time("_metadata.file_modification_time")
    return messages_df.selectExpr(
        "msg_offset", f"{received_at_expr} AS received_at", "message"
    )
