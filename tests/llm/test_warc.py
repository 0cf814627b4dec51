"""Tests for seekable WARC archives, using synthetic pages and simulated file corruption."""

import struct
from datetime import datetime
from pathlib import Path

import pytest
import zstandard

from marketflow.llm import queries, sql
from marketflow.llm.seekable import FrameReader
from marketflow.llm.warc import read_archive, read_index, write_archive
from tests.llm.support import (
    collect_dicts,
    random_text,
    table,
    with_internal_column_names,
)
from tests.support import assert_matches_sql, collect_sorted_rows

CAPTURE_TIME = datetime(2024, 5, 1, 12)


@pytest.fixture
def archive(spark, output_dir) -> list[dict]:
    pages = [
        dict(
            page_id=i,
            url=f"https://example.org/{i}",
            html=f"<p>{random_text(200, i)} é</p>",
        )
        for i in range(40)
    ]
    write_archive(
        table(spark, "pages", pages).coalesce(1),
        output_dir,
        CAPTURE_TIME,
        frame_bytes=4000,
        bundle_frames=5,
    )
    return pages


def test_job_matches_sql(spark, sample):
    assert_matches_sql(
        queries.archive_pages(spark, sample), sql.ARCHIVED_PAGES_SQL, sample
    )


def test_pages_round_trip(spark, output_dir, archive):
    expected = [
        (page["page_id"], page["url"], page["html"].encode()) for page in archive
    ]
    assert (
        collect_sorted_rows(
            read_archive(spark, output_dir), "page_id", "url", "payload"
        )
        == expected
    )


def test_bundles_are_valid_zstandard_with_seek_table_matching_index(
    spark, output_dir, archive
):
    bundles = {
        path.name: path.read_bytes() for path in Path(output_dir, "bundles").iterdir()
    }
    assert len(bundles) == 3
    streams = [
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
        for data in bundles.values()
    ]
    assert (
        sum(
            stream.read().count(b"WARC/1.1\r\nWARC-Type: response\r\n")
            for stream in streams
        )
        == 40
    )
    for entry in collect_dicts(read_index(spark, output_dir), "page_id"):
        data = bundles[entry["bundle"]]
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert (magic, *struct.unpack_from("<II", data, -17 - 12 * num_frames)) == (
            0x8F92EAB1,
            0x184D2A5E,
            9 + 12 * num_frames,
        )
        frame_sizes = [
            size
            for size, _, _ in struct.iter_unpack(
                "<III", data[-9 - 12 * num_frames : -9]
            )
        ]
        content = zstandard.decompress(
            data[sum(frame_sizes[: entry["frame"]]) :][: frame_sizes[entry["frame"]]]
        )
        record = content[entry["frame_offset"] :][: entry["length"]].decode()
        assert f"WARC-Record-ID: <{entry['record_id']}>" in record
        assert record.startswith("WARC/1.1") and record.endswith(
            archive[entry["page_id"]]["html"] + "\r\n\r\n"
        )


def test_lookup_reads_only_target_frame_and_corruption_is_detected(
    spark, output_dir, archive
):
    index = read_index(spark, output_dir)
    bundle = Path(output_dir, "bundles", index.where("page_id = 0").first().bundle)
    corrupted = bytearray(bundle.read_bytes())
    corrupted[200:210] = bytes(10)
    bundle.write_bytes(corrupted)
    assert collect_sorted_rows(
        read_archive(spark, output_dir, index.where("page_id = 7")), "page_id"
    ) == [(7,)]
    with pytest.raises((ValueError, zstandard.ZstdError)), FrameReader(
        str(bundle)
    ) as reader:
        reader.read(0)


def test_ignores_partial_output_from_failed_task(spark, output_dir, archive):
    complete_bundle = next(Path(output_dir, "bundles").iterdir())
    complete_bundle.with_name("unfinished.warc.zst").write_bytes(
        complete_bundle.read_bytes()[:1000]
    )
    assert read_archive(spark, output_dir).count() == 40


@pytest.mark.parametrize(
    "plan", [(), ("no_broadcast", "small_blocks")], ids=["broadcast", "salted"]
)
def test_duplicate_payloads_become_revisit_records_referring_to_max_id(
    spark, output_dir, request, plan
):
    for fixture in plan:
        request.getfixturevalue(fixture)
    pages = [
        dict(page_id=i, url=f"http://example.org/{i}", html="same" if i else "own")
        for i in range(100)
    ]
    write_archive(table(spark, "pages", pages), output_dir, CAPTURE_TIME)
    unique_record, *revisits, response = collect_dicts(
        read_archive(spark, output_dir), "page_id"
    )
    assert [
        (row["record_type"], row["refers_to"]) for row in (unique_record, response)
    ] == [("response", None)] * 2
    shared_columns = (
        "record_type",
        "refers_to",
        "refers_to_record",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert {tuple(row[name] for name in shared_columns) for row in revisits} == {
        ("revisit", 99, response["record_id"], 4, response["payload_digest"], None)
    }


def test_handles_edge_case_pages(spark, output_dir):
    long_html = "\r\n\r\nWARC/1.1\r\n" * 200_000
    duplicate = dict(page_id=4, url="http://a/", html="twice")
    pages = [
        dict(page_id=1),
        dict(page_id=2, url="http://a/é b\r\nX: y", html=""),
        dict(page_id=3, html=long_html),
    ]
    write_archive(
        with_internal_column_names(
            table(spark, "pages", [*pages, duplicate, duplicate, {}])
        ),
        output_dir,
        CAPTURE_TIME,
    )
    assert collect_sorted_rows(
        read_archive(spark, output_dir),
        "page_id",
        "url",
        "payload_bytes",
        "record_type",
        "refers_to",
    ) == [
        (1, "about:blank", 0, "revisit", 2),
        (2, "http://a/%C3%A9%20b%0D%0AX:%20y", 0, "response", None),
        (3, "about:blank", len(long_html), "response", None),
        *[(4, "http://a/", 5, "response", None)] * 2,
        (None, "about:blank", 0, "revisit", 2),
    ]


def test_empty_input_produces_empty_archive(spark, output_dir):
    write_archive(table(spark, "pages", []), output_dir, CAPTURE_TIME)
    assert read_archive(spark, output_dir).isEmpty()
