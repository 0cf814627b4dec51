"""Fuzz tests comparing Spark's parsing of randomly corrupted synthetic messages with Python's JSON parser."""

import json
import math
import random
from datetime import datetime

from marketflow.operators.ticks import parse_ticks
from marketflow.plans.connectors.edits import record_epoch_shift
from marketflow.schemas import BAR_COLUMNS
from marketflow.sources.inputs import read_table
from tests.support import collect_sorted_rows, make_tick_message, write_messages

MESSAGE_COUNT = 20_000
MUTATION_TOKENS = [
    *"{}[]\",:.-+eE019 \n\t\\/'é",
    "",
    "",
    "NaN",
    "null",
    "true",
    "Infinity",
    '"x"',
    '"x":',
    "[]",
    "\\u0041",
]


def corrupt_messages(originals: list[str]) -> list[str]:
    """Generate messages with up to three random mutations. Skip any with duplicate keys, which producers never emit."""
    rng, messages = random.Random(1), []
    while len(messages) < MESSAGE_COUNT:
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(MUTATION_TOKENS)
                + text[pos + rng.choice([0, 0, 1, 1, 3, 5]) :]
            )
        try:
            parse_json_object(text, "NaN")
        except KeyError:
            continue
        messages.append(text)
    return messages


def parse_json_object(text: str, *allowed_constants: str) -> dict | None:
    def parse_constant(name: str) -> float:
        return float(name if name in allowed_constants else "not allowed")

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise KeyError(text)
        return dict(pairs)

    try:
        value = json.loads(
            text, parse_constant=parse_constant, object_pairs_hook=reject_duplicate_keys
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value) -> str | None:
    return value if isinstance(value, str) else None


def as_price(value) -> float | None:
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def as_integer(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_time(value) -> datetime | None:
    try:
        timestamp = datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.isoformat(sep=" ") == value else None


def test_tick_parsing_matches_python_reference(spark, data_dir):
    messages = corrupt_messages(
        [
            make_tick_message(),
            make_tick_message(Open=float("nan"), Note='NaN "\\', Ticker="1"),
            make_tick_message(Extra={"a": [1, {}]}),
        ]
    )
    write_messages(data_dir, "tick_messages", messages)
    parsers = dict(Ticker=as_text, Datetime=as_time, Timeframe=as_text)
    parsers |= dict.fromkeys(("Open", "High", "Low", "Close"), as_price) | {
        "Volume": as_integer
    }
    ticks_df = parse_ticks(read_table(spark, data_dir, "tick_messages"))
    for offset, *actual in collect_sorted_rows(
        ticks_df, "msg_offset", "is_object", *BAR_COLUMNS
    ):
        fields = parse_json_object(messages[offset], "NaN")
        expected = [parse((fields or {}).get(key)) for key, parse in parsers.items()]
        assert actual == [fields is not None, *expected], messages[offset]


def test_epoch_shift_matches_python_reference(spark, data_dir):
    record = {
        "date_id": 7,
        "date": 1704067200000,
        "note": "é\n",
        "rate": 2.5,
        "more": [None, {"date": 1}],
    }
    messages = corrupt_messages(
        [
            json.dumps(record),
            json.dumps({"schema": {"optional": False}, "payload": record}),
        ]
    )
    write_messages(data_dir, "date_records", messages)
    result_df = record_epoch_shift(spark, data_dir, "date", 32_400_000)
    for offset, shifted, message in collect_sorted_rows(
        result_df, "msg_offset", "shifted", "message"
    ):
        document = parse_json_object(messages[offset]) or {}
        record = document.get("payload", document)
        if isinstance(record, dict) and as_integer(record.get("date")) is not None:
            record["date"] -= 32_400_000
            assert shifted and json.loads(message) == document, messages[offset]
        else:
            assert (shifted, message) == (False, messages[offset])
