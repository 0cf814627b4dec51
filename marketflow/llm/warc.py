"""WARC archives stored as seekable Zstandard bundles, with an index from record IDs to frame-relative offsets.

An archive is a directory containing `bundles/*.warc.zst` and the Parquet table `index`. Each task attempt writes
uniquely named bundles, and Spark commits the index rows of only one attempt, so partial files left by a lost executor
are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.llm.seekable import FrameReader, FrameWriter
from marketflow.llm.warc_records import decode_record, encode_record, record_id
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.skew import (
    broadcast_if_small,
    lookup_join,
    repartition_by_key,
)
from marketflow.session import checkpoint

FRAME_BYTES = 256 << 10
BUNDLE_FRAMES = 4096

INDEX_SCHEMA = "record_id STRING, page_id BIGINT, bundle STRING, frame INT, frame_offset BIGINT, length BIGINT"
RECORD_SCHEMA = (
    "page_id BIGINT, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT, "
    "record_id STRING, refers_to_record STRING, url STRING, payload BINARY"
)

# Assign this many consecutive frames to the same task to amortise the cost of opening their bundle.
_FRAMES_PER_READ = 16
_ROWS_PER_BATCH = 256


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    frame_bytes: int = FRAME_BYTES,
    bundle_frames: int = BUNDLE_FRAMES,
    level: int = 3,
) -> None:
    """Write one record per row to a new archive in `archive_dir`, which must be accessible to all executors.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads are deduplicated: the row with the largest
    (`page_id`, `url`), with nulls sorting lowest, becomes the response and the others become revisits with no payload.
    Exact duplicate rows are written as identical records. URLs are percent-encoded where needed, and a missing URL
    becomes `about:blank`. `captured_at` must be in UTC.

    A frame is flushed once it reaches `frame_bytes`, and records never span frames. Each bundle holds at most
    `bundle_frames` frames. Empty input produces an archive with an empty index.
    """
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _iter_frames(_rows(batches), captured_at, frame_bytes)
        for first_frame in frames:
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            with FrameWriter(f"{archive_dir}/bundles/{bundle}", level) as writer:
                for content, entries in chain(
                    [first_frame], islice(frames, bundle_frames - 1)
                ):
                    location = {"bundle": bundle, "frame": writer.append(content)}
                    yield pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], schema
                    )

    _with_originals(pages).mapInArrow(write_bundles, INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index: each record's bundle, frame, and offset and length within the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose `record_id` is in `record_ids`, skipping frames with no match.

    Revisits have the original payload's length and digest but a null `payload`; follow `refers_to_record` to get it.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    index = read_index(spark, archive_dir)
    if record_ids is not None:
        index = index.join(
            broadcast_if_small(record_ids.select("record_id").distinct()),
            "record_id",
            "left_semi",
        )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
            with FrameReader(f"{archive_dir}/bundles/{bundle}") as reader:
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.read(frame)
                    records = [
                        decode_record(content[entry["start"] : entry["end"]])
                        for entry in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    frame_group = f"frame DIV {_FRAMES_PER_READ} AS stretch"
    locations = index.selectExpr(
        "bundle",
        frame_group,
        "frame",
        "frame_offset AS start",
        "frame_offset + length AS end",
    )
    sorted_df = repartition_by_key(
        locations, ["bundle", "stretch"]
    ).sortWithinPartitions("bundle", "frame", "start")
    return sorted_df.mapInArrow(read_frames, RECORD_SCHEMA)


def _with_originals(pages: DataFrame) -> DataFrame:
    """Prepare pages for `encode_record`, replacing duplicate payloads with a reference to the `original` page."""
    payloads = pages.selectExpr(
        "BIGINT(page_id) AS page_id", "url", "BINARY(coalesce(html, '')) AS payload"
    )
    payloads = with_columns(payloads, sha1="sha1(payload)", size="length(payload)")
    groups = aggregate(
        payloads, ["sha1"], original="max(struct(page_id, url))", copies="count(*)"
    )
    joined = lookup_join(
        payloads, checkpoint(groups.where("copies > 1").drop("copies")), "sha1"
    )
    is_revisit = "original != struct(page_id, url)"
    return with_columns(
        joined,
        original=f"IF({is_revisit}, original, NULL)",
        payload=f"IF({is_revisit}, NULL, payload)",
    )


def _iter_frames(
    pages: Iterable[dict], captured_at: datetime, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield each frame's uncompressed content and the index entries for its records."""
    content, entries = bytearray(), []
    for page in pages:
        record = encode_record(page, captured_at)
        warc_id = record_id(page["page_id"], page["url"], page["sha1"])
        entries.append(
            dict(
                record_id=warc_id,
                page_id=page["page_id"],
                frame_offset=len(content),
                length=len(record),
            )
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
