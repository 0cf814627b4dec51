"""Kafka Connect records: JSON objects, either schemaless or wrapped in a `schema`/`payload` envelope."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from marketflow.functions.json_text import (
    json_integer,
    to_json_line,
    parse_json_object,
    find_value_span,
)
from marketflow.functions.text import quoted_name, string_literal
from marketflow.functions.times import epoch_millis, from_epoch_millis
from marketflow.operators.frames import with_columns

SENTINEL_MILLIS = 9_999_999_999_999

# Maps Spark types to Connect schema types. Timestamps are serialized as epoch milliseconds, unlisted types as strings.
_FIELD_TYPES = {
    "tinyint": {"type": "int8"},
    "smallint": {"type": "int16"},
    "int": {"type": "int32"},
    "bigint": {"type": "int64"},
    "float": {"type": "float"},
    "double": {"type": "double"},
    "boolean": {"type": "boolean"},
    "string": {"type": "string"},
    "timestamp_ntz": {
        "type": "int64",
        "name": "org.apache.kafka.connect.data.Timestamp",
        "version": 1,
    },
}

_OBJECT = "MAP<STRING, VARIANT>"
_MAX_SCHEMAS = 100


def with_parsed_records(messages: DataFrame, nan_as: str | None = None) -> DataFrame:
    """Parse each `message` into a `document` and its unwrapped `record`, as variant maps (null for non-objects)."""
    record_sql = f"IF(map_contains_key(document, 'payload'), try_cast(document['payload'] AS {_OBJECT}), document)"
    return with_columns(
        with_columns(messages, document=parse_json_object("message", _OBJECT, nan_as)),
        record=record_sql,
    )


def with_envelope(df: DataFrame, schema_name: str, key: str) -> DataFrame:
    """Add an envelope `message` with the row as its `payload` and a `schema` in which only `key` is required."""
    fields, values = [], []
    for column, dtype in df.dtypes:
        fields.append(
            {
                **_FIELD_TYPES.get(dtype, _FIELD_TYPES["string"]),
                "optional": column != key,
                "field": column,
            }
        )
        values.append(
            f"{_payload_value(quoted_name(column), dtype)} AS {quoted_name(column)}"
        )
    schema = json.dumps(
        {"type": "struct", "fields": fields, "optional": False, "name": schema_name},
        separators=(",", ":"),
    )
    payload = expr(to_json_line(f"struct({', '.join(values)})"))
    return df.withColumn(
        "message", concat(lit(f'{{"schema":{schema},"payload":'), payload, lit("}"))
    )


def shift_epoch_field(messages: DataFrame, field: str, amount: int) -> DataFrame:
    """Subtract `amount` from each record's integer `field`, and add `shifted`, `old_millis` and `new_millis`.

    A message passes through unchanged if it has no such field or the result would overflow 64 bits.
    """
    if not field or not isinstance(amount, int):
        raise ValueError(
            "Shifting needs a field name and a whole number of milliseconds."
        )
    old_value = json_integer(f"record[{string_literal(field)}]")
    records = with_columns(
        with_parsed_records(messages), new_value=f"try_subtract({old_value}, {amount}L)"
    )
    return replace_json_field_value(records, field, "STRING(new_value)").selectExpr(
        "msg_offset",
        "new_value IS NOT NULL AS shifted",
        f"new_value + {amount}L AS old_millis",
        "new_value AS new_millis",
        "message",
    )


def replace_field(
    messages: DataFrame, field: str, sentinel: int = SENTINEL_MILLIS
) -> DataFrame:
    """Set `field` to `sentinel` wherever it is present, regardless of its value, and add `replaced` and `new_date`."""
    if not field:
        raise ValueError("Replacing needs a field name.")
    new_value = (
        f"IF(map_contains_key(record, {string_literal(field)}), {sentinel}L, NULL)"
    )
    replaced = replace_json_field_value(
        with_columns(with_parsed_records(messages), new_value=new_value),
        field,
        "STRING(new_value)",
    )
    return replaced.selectExpr(
        "msg_offset",
        "new_value IS NOT NULL AS replaced",
        "new_value AS new_date",
        "message",
    )


def replace_json_field_value(
    records: DataFrame, field: str, new_json: str
) -> DataFrame:
    """Replace a field's value in `message` with `new_json`, if that is non-null. All other characters are preserved."""
    record_offset = f"IF(map_contains_key(document, 'payload'), {find_value_span('message', string_literal('payload'))}.start, 0)"
    value_span = find_value_span("substr(message, skipped + 1)", string_literal(field))
    splice_sql = f"concat(left(message, skipped + old.start), {new_json}, substr(message, skipped + old.end + 1))"
    new_message = f"transform(array({record_offset}), skipped -> transform(array({value_span}), old -> {splice_sql})[0])[0]"
    should_replace = (
        f"{new_json} IS NOT NULL AND map_contains_key(record, {string_literal(field)})"
    )
    return with_columns(
        records, message=f"IF({should_replace}, {new_message}, message)"
    )


def parse_envelope_payloads(messages: DataFrame) -> DataFrame | None:
    """Parse envelope payloads into typed columns using their embedded schemas. Return None if there is no schema."""
    envelope_sql = "from_json(message, 'schema STRUCT<fields: ARRAY<STRUCT<field: STRING, type: STRING, name: STRING>>>')"
    schemas = (
        messages.selectExpr(f"{envelope_sql}.schema.fields AS fields")
        .dropna()
        .distinct()
        .take(_MAX_SCHEMAS + 1)
    )
    if len(schemas) > _MAX_SCHEMAS:
        raise ValueError(
            f"One batch of envelopes has more than {_MAX_SCHEMAS} different schemas."
        )
    spark_types = {
        (type_spec["type"], type_spec.get("name")): dtype
        for dtype, type_spec in _FIELD_TYPES.items()
    }
    columns = {}
    for field, *type_spec in (
        field for (fields,) in sorted(schemas, key=str) for field in fields
    ):
        if (
            tuple(type_spec) not in spark_types
            or columns.setdefault(field, spark_types[tuple(type_spec)])
            != spark_types[tuple(type_spec)]
        ):
            raise ValueError(
                f"The envelopes give {field} an unknown type, or two different ones."
            )
    if not columns:
        return None
    payload_ddl = ", ".join(
        f"{quoted_name(name)} {dtype.replace('timestamp_ntz', 'bigint')}"
        for name, dtype in columns.items()
    )
    payloads = messages.selectExpr(
        f"inline(array(from_json(message, {string_literal(f'payload STRUCT<{payload_ddl}>')}).payload))"
    )
    timestamps = {
        name: from_epoch_millis(quoted_name(name))
        for name, dtype in columns.items()
        if dtype == "timestamp_ntz"
    }
    return with_columns(payloads, **timestamps)


def _payload_value(column: str, dtype: str) -> str:
    if dtype == "timestamp_ntz":
        return epoch_millis(column)
    return column if dtype in _FIELD_TYPES else f"STRING({column})"
