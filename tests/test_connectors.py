"""Tests for extracting tables as connector records and transforming them. Malformed messages are synthetic."""

import json
import logging
from datetime import datetime

import pytest

from marketflow.functions.times import epoch_millis
from marketflow.operators.transforms import NINE_HOURS_MILLIS, build_chain
from marketflow.plans.connectors import edits, extracts, replication, sql
from marketflow.sources.databases import Database
from marketflow.sources.store import Store
from marketflow.sources.topics import Topic
from marketflow.streaming.records import date_sink_stream, record_transform_chain_stream
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stopping_at_commit,
    write_messages,
    write_table,
)

DATES_SCHEMA = "date_id BIGINT, date TIMESTAMP_NTZ, timeframe STRING"
TIMESTAMP_SHIFT_CONFIG = {"field": "date", "amount": NINE_HOURS_MILLIS}


def make_envelope(date) -> dict:
    return {
        "schema": {"fields": [{"date": 1}]},
        "payload": {"date": date, "Date": 2.5, "é": None, "in": {"date": 3}},
    }


def test_record_transforms_match_sql(spark, sample):
    assert_matches_sql(
        edits.record_epoch_shift(spark, sample, **TIMESTAMP_SHIFT_CONFIG),
        sql.SHIFTED_EPOCHS_SQL,
        sample,
    )
    assert_matches_sql(
        edits.record_sentinel_replace(spark, sample), sql.REPLACED_DATES_SQL, sample
    )


def test_epoch_shift_changes_only_target_field(spark, data_dir):
    passthrough = [
        None,
        '{"date": 1',
        '{"date": "1"}',
        '{"date": 1.0}',
        '{"payload": null, "date": 1}',
    ]
    passthrough += [f'{{"date": {-(2**63)}}}', '{"payload": "{\\"date\\": 1}"}']
    write_messages(
        data_dir,
        "date_records",
        [json.dumps(make_envelope(1704067200000)), '{"date": 0}', *passthrough],
    )
    enveloped, plain, *others = collect_sorted_rows(
        edits.record_epoch_shift(spark, data_dir, **TIMESTAMP_SHIFT_CONFIG)
    )
    assert enveloped[1:4] == (True, 1704067200000, 1704034800000)
    assert (json.loads(enveloped[4]), json.loads(plain[4])) == (
        make_envelope(1704034800000),
        {"date": -32400000},
    )
    assert [row[1:] for row in others] == [
        (False, None, None, message) for message in passthrough
    ]


def test_epoch_shift_preserves_other_fields_verbatim(spark, data_dir):
    prefix = (
        '{"note": "\\"date\\": 1, }", "payload" : {"a": [7.0, {"date": 5}], "big": '
        + "9" * 43
        + ', "d\\u0061te":'
    )
    suffix = ', "far": 1e400}, "date": 2}'
    write_messages(data_dir, "date_records", [f"{prefix} 32400001 {suffix}"])
    assert (
        edits.record_epoch_shift(spark, data_dir, **TIMESTAMP_SHIFT_CONFIG)
        .first()
        .message
        == f"{prefix}1{suffix}"
    )


def test_shift_only_chain_writes_complete_records(spark, data_dir, output_dir):
    messages = [
        '{"date":1704067200000,"date_id":7.0,"session":"open"}',
        '{"date": "soon"}',
        '{"other": 1e400}',
    ]
    write_messages(data_dir, "date_records", messages)
    result_df = record_transform_chain_stream(
        spark, data_dir, output_dir, chain=extracts.DATE_SHIFT_CHAIN
    )
    assert collect_sorted_rows(result_df.selectExpr("msg_offset", "STRING(date)")) == [
        (0, "1704034800000"),
        (1, "soon"),
        (2, None),
    ]
    written = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/transformed_records"), "msg_offset", "message"
    )
    assert [text for _, text in written] == [
        messages[0].replace("1704067200000", "1704034800000"),
        *messages[1:],
    ]


def test_chain_converts_time_in_place_with_custom_pattern(spark, data_dir, output_dir):
    write_messages(
        data_dir,
        "date_records",
        ['{"day":"02.01.1970","date":null}', '{"day":"never"}'],
    )
    chain = [{"type": "convert_time", "field": "day", "pattern": "dd.MM.yyyy"}]
    chain.append({"type": "set_sentinel", "field": "date"})
    record_transform_chain_stream(spark, data_dir, output_dir, chain=chain)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/transformed_records"), "day", "message"
    ) == [
        (datetime(1970, 1, 2), '{"day":86400000,"date":9999999999999}'),
        (None, '{"day":null}'),
    ]


def test_feed_times_match_sql(spark, sample):
    assert_matches_sql(
        edits.feed_time_conversion(spark, sample), sql.CONVERTED_TIMES_SQL, sample
    )


def test_replica_matches_time_shifted_source_after_restart(spark, data_dir, output_dir):
    edge_case = dict(
        transaction_id=" é\n",
        price=float("nan"),
        transaction_time=datetime(2024, 7, 1, 23, 37, 3, 265_200),
    )
    write_table(
        data_dir,
        "market_trades",
        [
            edge_case | dict(load_seq=2**62 + 1, stock_id="", volume=-1),
            dict(load_seq=1),
        ],
    )
    with stopping_at_commit():
        replication.connector_table_replication(spark, data_dir, output_dir)
    result_df = replication.connector_table_replication(spark, data_dir, output_dir)
    timestamps = assert_matches_sql(result_df, sql.REPLICATED_TRADES_SQL, data_dir)[
        "transaction_time"
    ].drop_null()
    assert timestamps.to_pylist() == [datetime(2024, 7, 1, 14, 37, 3, 265_000)]


def test_sentinel_replaces_existing_field_only(spark, data_dir):
    write_messages(
        data_dir,
        "date_records",
        [json.dumps(make_envelope(None)), '{"date": "x"}', '{ "DATE": 1 }'],
    )
    enveloped, plain, unmatched = [
        row[-1]
        for row in collect_sorted_rows(edits.record_sentinel_replace(spark, data_dir))
    ]
    assert (json.loads(enveloped), json.loads(plain)) == (
        make_envelope(9999999999999),
        {"date": 9999999999999},
    )
    assert unmatched == '{ "DATE": 1 }'


def test_invalid_config_is_rejected(spark, sample):
    with pytest.raises(TypeError, match="'field' and 'amount'"):
        edits.record_epoch_shift(spark, sample)
    with pytest.raises(ValueError, match="field name"):
        edits.record_epoch_shift(spark, sample, "date", amount=None)
    with pytest.raises(ValueError, match="Unknown transform 'shuffle'"):
        record_transform_chain_stream(
            spark, "no such folder", chain=[{"type": "shuffle"}]
        )
    with pytest.raises(ValueError, match="amount"):
        build_chain([{"type": "subtract_millis", "field": "date"}])


def test_transforms_skip_missing_fields_and_unsupported_types(spark):
    steps = [
        {"type": "subtract_millis", "field": field, "amount": 5}
        for field in ("epoch", "text", "absent")
    ]
    steps += [{"type": "set_sentinel", "field": field} for field in ("old", "absent")]
    input_df = spark.sql("SELECT 7L AS epoch, '7' AS text, 1 AS old")
    assert collect_sorted_rows(build_chain(steps)(input_df)) == [
        (2, "7", 9999999999999)
    ]


def test_minimum_timestamp_can_be_shifted_back(spark):
    shifted_df = build_chain(extracts.DATE_SHIFT_CHAIN)(
        spark.sql("SELECT TIMESTAMP_NTZ '0001-01-01' AS date")
    )
    assert collect_sorted_rows(
        shifted_df.selectExpr(f"{epoch_millis('date')} AS millis")
    ) == [(-62135596800000 - 32400000,)]


def test_default_chain_shifts_timestamps_and_logs_their_range(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "marketflow")
    write_messages(
        data_dir,
        "date_records",
        ['{"date": "2024-07-01T23:37:03.265Z"}', '{"date": -62135596800000}'],
    )
    shifted = collect_sorted_rows(
        record_transform_chain_stream(spark, data_dir), "msg_offset", "shifted_time"
    )
    assert shifted == [(0, datetime(2024, 7, 1, 14, 37, 3, 265_000)), (1, None)]
    assert all(
        part in caplog.text
        for part in ("before_shift", "23:37:03.265", "after_shift", "14:37:03.265")
    )


def test_date_sink_evolves_schema_and_stores_rejected_messages(
    spark, data_dir, output_dir
):
    write_messages(
        data_dir,
        "date_records",
        ['{"date_id": 1, "timeframe": 5}', '{"date_id": "2"}', "[]"],
    )
    date_sink_stream(spark, data_dir, output_dir)
    assert "session" not in Store(spark, output_dir).read("dim_date").columns
    write_messages(
        data_dir,
        "date_records",
        ['{"date_id": 3, "date": 0, "session": "open", "Timeframe": "1d"}'],
        3,
    )
    rows = collect_sorted_rows(date_sink_stream(spark, data_dir, output_dir))
    assert rows == [
        (0, 1, None, None, None),
        (3, 3, datetime(1970, 1, 1), None, "open"),
    ]
    rejected = collect_sorted_rows(
        Store(spark, output_dir).read("rejected_messages"), "msg_offset", "reason"
    )
    assert rejected == [(1, "no_date_id"), (2, "no_record")]


def test_schema_evolution_adds_columns_to_wide_table(spark, data_dir, output_dir):
    extra_fields = {f"junk{i}": i for i in range(1600)}
    write_messages(
        data_dir,
        "date_records",
        [json.dumps({"date_id": 1, "Session": "other", **extra_fields})],
    )
    date_sink_stream(spark, data_dir, output_dir)
    write_messages(
        data_dir,
        "date_records",
        ['{"date_id": 2, "session": "open", "isHoliday": true}'],
        first_offset=1,
    )
    assert collect_sorted_rows(
        date_sink_stream(spark, data_dir, output_dir), "date_id", "session"
    ) == [(1, None), (2, "open")]
    stored_df = Store(spark, output_dir).read("dim_date")
    assert collect_sorted_rows(stored_df, "date_id", "isHoliday", "Session_") == [
        (1, None, "other"),
        (2, "true", None),
    ]


def test_database_tables_are_published_as_snapshots_or_incrementally(spark, output_dir):
    dates_df = spark.createDataFrame([(1, datetime(2024, 1, 1), None)], DATES_SCHEMA)
    database = Database.from_settings(spark)
    database.create_table("dim_date", dates_df, "date_id")
    database.insert_absent("dim_date", dates_df, "date_id")

    extracts.database_snapshot(
        spark, output_dir, {"dim_date": "date_id"}, "full-", database.url
    )
    ((_, message),) = collect_sorted_rows(
        Topic.of(Store(spark, output_dir), "full-dim_date").read()
    )
    schema, payload = json.loads(message).values()
    assert payload == {"date_id": 1, "date": 1704034800000, "timeframe": None}
    assert (schema["type"], schema["name"]) == ("struct", "dim_date")
    fields = [
        (field["field"], field["type"], field["optional"]) for field in schema["fields"]
    ]
    assert fields == [
        ("date_id", "int64", False),
        ("date", "int64", True),
        ("timeframe", "string", True),
    ]

    sink_df = date_sink_stream(spark, output_dir, topic="full-dim_date")
    assert collect_sorted_rows(sink_df, "date_id", "date_time") == [
        (1, datetime(2023, 12, 31, 15))
    ]

    args = (spark, output_dir, "dim_date", "date_id", "date", "new-", database.url)
    assert [extracts.database_increment(*args).count() for _ in range(2)] == [1, 0]


def test_extract_is_exactly_once_when_watermark_commit_fails(spark, output_dir):
    source_df = spark.createDataFrame(
        [(day, datetime(2024, 1, day), "1d") for day in (1, 2, 3)], DATES_SCHEMA
    ).coalesce(1)

    def extract(df):
        return extracts.extract_new_rows(
            df, "dim_date", "date_id", "date", Store(spark, output_dir), "new-"
        )

    with stopping_at_commit():
        extract(source_df.where("date_id < 3"))
    runs = [
        collect_sorted_rows(extract(source_df), "date_id", "run_no") for _ in range(3)
    ]
    assert runs == [[(1, 1), (2, 1)], [(3, 2)], []]
    assert Topic.of(Store(spark, output_dir), "new-dim_date").read().count() == 3
