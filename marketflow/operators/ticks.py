"""JSON serialization, parsing and validation of tick messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketflow.functions.json_text import (
    to_json_line,
    parse_json_object,
    extract_string_field,
)
from marketflow.functions.numbers import is_finite
from marketflow.functions.times import format_time, parse_time
from marketflow.operators.frames import with_columns

# Maps tick message keys to columns, in the order in which validation errors are reported.
TICK_FIELDS = {
    "Ticker": "ticker",
    "Datetime": "bar_time",
    "Timeframe": "timeframe",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}
TICK_SCHEMA = (
    "STRUCT<Ticker: STRING, Datetime: STRING, Timeframe: STRING, "
    "Open: DOUBLE, High: DOUBLE, Low: DOUBLE, Close: DOUBLE, Volume: BIGINT>"
)

MAX_NAME_LENGTH = 10

# Producers write a missing price as an unquoted NaN. It is parsed as a value that is present but invalid for any field.
_NAN_AS = "false"


def with_tick_message(bars: DataFrame, **extra_keys: str) -> DataFrame:
    """Serialize each bar to a JSON `message`. `extra_keys` maps additional JSON keys to columns."""
    values = extra_keys | TICK_FIELDS | {"Datetime": format_time("bar_time")}
    fields = ", ".join(f"{value} AS {key}" for key, value in values.items())
    return with_columns(bars, message=to_json_line(f"struct({fields})"))


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Parse each `message` into bar columns and add `is_object`. Missing or invalid fields become null."""
    prices = {
        TICK_FIELDS[key]: f"IF({is_finite(f'tick.{key}')}, tick.{key}, NULL)"
        for key in ("Open", "High", "Low", "Close")
    }
    return with_columns(
        with_columns(messages, tick=parse_json_object("message", TICK_SCHEMA, _NAN_AS)),
        is_object="tick IS NOT NULL",
        ticker=extract_string_field("tick.Ticker", "message", "Ticker"),
        bar_time=parse_time("tick.Datetime"),
        timeframe=extract_string_field("tick.Timeframe", "message", "Timeframe"),
        **prices,
        volume="tick.Volume",
    ).drop("tick")


@dataclass(frozen=True)
class TickValidator:
    """Validates a message's required keys and, optionally, that ticker and timeframe have 1 to 10 characters."""

    required: tuple[str, ...]
    limit_names: bool = True

    def check(self, messages: DataFrame) -> DataFrame:
        """Parse messages and add `bad_field`, the first invalid required key. Only invalid rows retain `message`."""
        invalid_cases = " ".join(
            f"WHEN {self._is_unusable(key)} THEN '{key}'" for key in self.required
        )
        checked = with_columns(
            parse_ticks(messages), bad_field=f"CASE {invalid_cases} END"
        )
        return with_columns(checked, message="IF(bad_field IS NULL, NULL, message)")

    @staticmethod
    def accepted(checked: DataFrame) -> DataFrame:
        """Return the messages that passed validation, as bars."""
        return checked.where("bad_field IS NULL").drop(
            "message", "is_object", "bad_field"
        )

    def rejected(self, checked: DataFrame) -> DataFrame:
        """Return the messages that failed validation, with the first applicable `reason` and the offending `field`.

        Only these messages are parsed a second time, to distinguish missing fields from invalid ones.
        """
        invalid_df = checked.where("bad_field IS NOT NULL")
        invalid_df = with_columns(
            invalid_df,
            fields=parse_json_object("message", "MAP<STRING, STRING>", _NAN_AS),
        )
        missing_cases = " ".join(
            f"WHEN fields['{key}'] IS NULL THEN '{key}'" for key in self.required
        )
        return with_columns(
            invalid_df, missing_field=f"CASE {missing_cases} END"
        ).selectExpr(
            "msg_offset",
            """CASE WHEN NOT is_object THEN 'not_json_object'
                    WHEN missing_field IS NOT NULL THEN 'missing_field'
                    ELSE 'bad_value' END AS reason""",
            "IF(is_object, coalesce(missing_field, bad_field), NULL) AS field",
            "message",
        )

    def _is_unusable(self, key: str) -> str:
        column = TICK_FIELDS[key]
        if self.limit_names and key in ("Ticker", "Timeframe"):
            return f"(length({column}) BETWEEN 1 AND {MAX_NAME_LENGTH}) IS NOT TRUE"
        return f"{column} IS NULL"


COMPLETE_TICK_VALIDATOR = TickValidator(tuple(TICK_FIELDS))
KEYED_TICK_VALIDATOR = TickValidator(("Ticker", "Datetime", "Timeframe"))

# For messages that a job published itself, from rows it had already filtered.
INTERNAL_TICK_VALIDATOR = TickValidator(
    KEYED_TICK_VALIDATOR.required, limit_names=False
)
