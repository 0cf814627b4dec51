"""Streaming consumers for the connector topic of date dimension records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.json_text import json_integer, json_string
from marketflow.functions.text import quoted_name, string_literal
from marketflow.functions.times import epoch_millis
from marketflow.operators.frames import with_columns
from marketflow.operators.records import replace_json_field_value, with_parsed_records
from marketflow.operators.skew import repartition_scan
from marketflow.operators.transforms import NINE_HOURS_MILLIS, build_chain, convert_time
from marketflow.sources.inputs import RECORD_TOPIC, stream_messages
from marketflow.sources.store import Commit, Store
from marketflow.streaming.runner import REJECTED_MESSAGES, consume, write_to_folder
from marketflow.tables.widening import append_with_schema_evolution

# Timestamps in year 1 are excluded because shifting them back could underflow the supported date range.
SHIFT_CHAIN = (
    {"type": "convert_time", "field": "date", "target": "converted", "first_year": 2},
    {"type": "log_range", "field": "converted", "name": "before_shift"},
    {
        "type": "subtract_millis",
        "field": "converted",
        "amount": NINE_HOURS_MILLIS,
        "target": "shifted_time",
    },
    {"type": "log_range", "field": "shifted_time", "name": "after_shift"},
)

# Fields that are only read from JSON strings. Any other new field is cast to a string regardless of its type.
_TEXT_FIELDS = ("timeframe", "session")

_RESERVED_COLUMNS = {"msg_offset", "message", "document", "record"}


def date_sink_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    topic: str = RECORD_TOPIC,
) -> DataFrame:
    """Unwrap connector messages and append their records to `dim_date`, adding a column for each new field."""
    store = Store.for_job(spark, "date_sink_stream", output_dir)
    extra_fields_sql = (
        "map_filter(record, (name, value) -> name NOT IN ('date_id', 'date'))"
    )
    to_string_sql = (
        f"IF(name IN {_TEXT_FIELDS}, {json_string('value')}, try_cast(value AS STRING))"
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        parsed_df = with_parsed_records(
            repartition_scan(batch_df, "msg_offset")
        ).selectExpr(
            "msg_offset",
            "message",
            "record IS NOT NULL AS has_record",
            f"{json_integer('record.date_id')} AS date_id",
            "record.date AS date_time",
            f"transform_values({extra_fields_sql}, (name, value) -> {to_string_sql}) AS fields",
        )
        records_df = commit.cache(convert_time(parsed_df, "date_time"))
        reason_sql = "IF(has_record, 'no_date_id', 'no_record') AS reason"
        commit.append(
            REJECTED_MESSAGES,
            records_df.where("date_id IS NULL").selectExpr(
                "msg_offset", reason_sql, "message"
            ),
        )
        valid_df = records_df.where("date_id IS NOT NULL").drop("message", "has_record")
        append_with_schema_evolution(
            commit, "dim_date", valid_df, expected=_TEXT_FIELDS
        )

    consume(
        stream_messages(spark, data_dir, topic), store, "date_sink", write_batch, every
    )
    dim_date_df = store.read(
        "dim_date",
        if_absent="msg_offset BIGINT, date_id BIGINT, date_time TIMESTAMP_NTZ",
    )
    text_exprs = [
        name if name in dim_date_df.columns else f"STRING(NULL) AS {name}"
        for name in _TEXT_FIELDS
    ]
    return dim_date_df.selectExpr("msg_offset", "date_id", "date_time", *text_exprs)


def record_transform_chain_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    topic: str = RECORD_TOPIC,
    chain: Sequence[Mapping] = SHIFT_CHAIN,
) -> DataFrame:
    """Run connector records through a chain of named transforms into the folder `transformed_records`.

    The default chain converts the date to a time and moves it back nine hours. Each record is written as its whole
    `message`, in which only the fields that the chain edits in place differ, with times as epoch milliseconds.
    Beside it, and in the result, stand these fields and the chain's targets as columns.
    """
    transform = build_chain(chain)
    target_columns = list(
        dict.fromkeys(step["target"] for step in chain if step.get("target"))
    )
    source_fields = {step["field"] for step in chain} - set(target_columns)
    if conflicts := _RESERVED_COLUMNS & {*source_fields, *target_columns}:
        raise ValueError(f"A chain can't use the names {', '.join(sorted(conflicts))}.")
    in_place_fields = {
        step["field"]
        for step in chain
        if step["type"] != "log_range" and not step.get("target")
    }
    modified_fields = sorted(source_fields & in_place_fields)

    records_df = with_parsed_records(stream_messages(spark, data_dir, topic)).where(
        "record IS NOT NULL"
    )
    records_df = transform(
        with_columns(
            records_df,
            **{field: f"record[{string_literal(field)}]" for field in source_fields},
        )
    )
    for field, dtype in (
        column for column in records_df.dtypes if column[0] in modified_fields
    ):
        quoted_field = quoted_name(field)
        new_json_sql = (
            f"to_json({quoted_field})"
            if dtype == "variant"
            else f"coalesce(STRING({epoch_millis(quoted_field)}), 'null')"
        )
        records_df = replace_json_field_value(
            records_df,
            field,
            f"nullif({new_json_sql}, to_json(record[{string_literal(field)}]))",
        )

    key_fields = {
        "date_id": json_integer("record.date_id"),
        "timeframe": json_string("record.timeframe"),
    }
    key_exprs = [
        f"{sql} AS {name}"
        for name, sql in key_fields.items()
        if name not in (*modified_fields, *target_columns)
    ]
    output_df = records_df.selectExpr(
        "msg_offset",
        *key_exprs,
        *map(quoted_name, modified_fields + target_columns),
        "message",
    )
    store = Store.for_job(spark, "record_transform_chain_stream", output_dir)
    return write_to_folder(output_df, store, "transformed_records", every).drop(
        "message"
    )
