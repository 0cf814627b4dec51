"""Single-field transforms and conversions for feed records. Other fields are left unchanged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.text import quoted_name, string_literal
from marketflow.functions.times import ISO_PATTERN
from marketflow.operators.frames import union_all
from marketflow.operators.records import (
    replace_field,
    shift_epoch_field,
    with_parsed_records,
)
from marketflow.operators.skew import repartition_scan
from marketflow.operators.transforms import convert_time
from marketflow.sources.inputs import RECORD_TOPIC, TICK_TOPIC, read_table

# Timestamp field and format pattern for each feed.
FEED_TIME_FIELDS = (
    {"feed": RECORD_TOPIC, "field": "date", "pattern": ISO_PATTERN},
    {"feed": TICK_TOPIC, "field": "Datetime", "pattern": "yyyy-MM-dd HH:mm:ss"},
    {"feed": "price_history", "field": "date_text", "pattern": "MM/dd/yyyy"},
)


def record_epoch_shift(
    spark: SparkSession, data_dir: str, field: str, amount: int
) -> DataFrame:
    """Subtract `amount` milliseconds from an epoch field, to undo a time zone offset applied by the source."""
    return shift_epoch_field(_read_record_messages(spark, data_dir), field, amount)


def record_sentinel_replace(
    spark: SparkSession, data_dir: str, field: str = "date"
) -> DataFrame:
    """Overwrite a field with a fixed sentinel value in every record that contains the field."""
    return replace_field(_read_record_messages(spark, data_dir), field)


def feed_time_conversion(
    spark: SparkSession, data_dir: str, feeds: Sequence[Mapping] = FEED_TIME_FIELDS
) -> DataFrame:
    """Parse the timestamps of each feed using its configured `field` and `pattern`.

    `status` is `converted` on success, `missing` if there is no value, and `invalid` otherwise.
    """
    return union_all(
        _convert_feed_times(read_table(spark, data_dir, feed["feed"]), **feed)
        for feed in feeds
    )


def _convert_feed_times(
    rows: DataFrame, feed: str, field: str, pattern: str
) -> DataFrame:
    id_column = rows.columns[0]
    value_expr = f"CAST({quoted_name(field)} AS VARIANT)"
    if "message" in rows.columns:
        # Parse an unquoted NaN as false so that it is reported as invalid rather than missing.
        rows = with_parsed_records(repartition_scan(rows, id_column), nan_as="false")
        value_expr = f"record[{string_literal(field)}]"
    converted_df = convert_time(
        rows.selectExpr(f"{id_column} AS row_id", f"{value_expr} AS value"),
        "value",
        "time",
        pattern=pattern,
    )
    status_expr = "CASE WHEN value IS NULL OR is_variant_null(value) THEN 'missing' WHEN time IS NULL THEN 'invalid' END"
    return converted_df.selectExpr(
        f"{string_literal(feed)} AS feed",
        "row_id",
        f"coalesce({status_expr}, 'converted') AS status",
        "time AS converted_time",
    )


def _read_record_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(read_table(spark, data_dir, RECORD_TOPIC), "msg_offset")
