"""Named record transforms that can be chained through a job's configuration.

A field is either a typed column or a variant column holding a JSON value, which is null if the record lacks the field.
"""

import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketflow.functions.json_text import json_integer, json_string
from marketflow.functions.text import quoted_name
from marketflow.functions.times import (
    ISO_PATTERN,
    epoch_millis,
    from_epoch_millis,
    parse_epoch_millis,
    parse_time_with_pattern,
)
from marketflow.operators.frames import with_columns
from marketflow.operators.records import SENTINEL_MILLIS

NINE_HOURS_MILLIS = 32_400_000


def convert_time(
    records: DataFrame,
    field: str,
    target: str | None = None,
    first_year: int = 1,
    pattern: str = ISO_PATTERN,
) -> DataFrame:
    """Convert integer UTC epoch milliseconds, or a string exactly matching a Spark datetime `pattern`, to a timestamp.

    Other values, and timestamps outside the years `first_year` to 9999, become null.
    """
    value = f"CAST({quoted_name(field)} AS VARIANT)"
    extracted = with_columns(
        records, _millis=json_integer(value), _text=json_string(value)
    )
    parsed = with_columns(
        extracted,
        _time=f"coalesce({parse_epoch_millis('_millis')}, {parse_time_with_pattern('_text', pattern)})",
    )
    valid_time = expr(f"IF(year(_time) BETWEEN {first_year:d} AND 9999, _time, NULL)")
    return parsed.withColumn(target or field, valid_time).drop(
        "_millis", "_text", "_time"
    )


def subtract_millis(
    records: DataFrame, field: str, amount: int, target: str | None = None
) -> DataFrame:
    """Subtract `amount` ms from a timestamp (truncated to ms) or 64-bit epoch. Skip missing fields and other values."""
    value = quoted_name(field)
    sql_by_type = {
        "bigint": f"try_subtract({value}, {amount:d}L)",
        "timestamp_ntz": from_epoch_millis(f"{epoch_millis(value)} - {amount:d}L"),
        "variant": f"coalesce(CAST(try_subtract({json_integer(value)}, {amount:d}L) AS VARIANT), {value})",
    }
    shifted_sql = sql_by_type.get(dict(records.dtypes).get(field))
    return (
        records
        if shifted_sql is None
        else records.withColumn(target or field, expr(shifted_sql))
    )


def set_sentinel(
    records: DataFrame, field: str, sentinel: int = SENTINEL_MILLIS
) -> DataFrame:
    """Overwrite a field with a sentinel epoch value. Records without the field pass through unchanged."""
    dtype = dict(records.dtypes).get(field)
    value = f"{sentinel:d}L"
    if dtype == "variant":
        value = f"IF({quoted_name(field)} IS NULL, NULL, CAST({value} AS VARIANT))"
    return records if dtype is None else records.withColumn(field, expr(value))


def log_range(records: DataFrame, field: str, name: str) -> DataFrame:
    """Observe the record count and a field's min and max, which a streaming query then logs for every batch."""
    value = quoted_name(field)
    metrics = (
        "count(*) AS records",
        f"STRING(min({value})) AS earliest",
        f"STRING(max({value})) AS latest",
    )
    return records.observe(name, *map(expr, metrics))


TRANSFORMS = {
    transform.__name__: transform
    for transform in (convert_time, subtract_millis, set_sentinel, log_range)
}


def build_chain(steps: Sequence[Mapping]) -> Callable[[DataFrame], DataFrame]:
    """Compose steps like `{"type": "subtract_millis", "field": "date", "amount": 1000}` into one transform.

    Unknown transform names and missing or unexpected settings are rejected here, before any data is read.
    """
    chain = []
    for step in steps:
        settings = dict(step)
        name = settings.pop("type", None)
        if name not in TRANSFORMS:
            raise ValueError(
                f"Unknown transform {name!r}; the known ones are {', '.join(TRANSFORMS)}."
            )
        try:
            inspect.signature(TRANSFORMS[name]).bind(None, **settings)
        except TypeError as error:
            raise ValueError(
                f"Bad settings for transform {name!r}: {error}."
            ) from error
        chain.append(partial(TRANSFORMS[name], **settings))
    return lambda records: reduce(lambda df, transform: transform(df), chain, records)
