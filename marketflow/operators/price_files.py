"""Parsing of downloaded daily price files, in which every field is a formatted string."""

from pyspark.sql import DataFrame

from marketflow.functions.numbers import parse_decimal, parse_percent, parse_volume
from marketflow.functions.times import parse_us_date
from marketflow.operators.daily import fill_business_days
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.keys import deduplicate_by_ticker_time

# Maps each typed column to its source text column and parser.
_COLUMN_PARSERS = {
    "price": ("price_text", parse_decimal),
    "open_price": ("open_text", parse_decimal),
    "high_price": ("high_text", parse_decimal),
    "low_price": ("low_text", parse_decimal),
    "volume": ("volume_text", parse_volume),
    "change_pct": ("change_text", parse_percent),
}
PRICE_COLUMNS = tuple(_COLUMN_PARSERS)


def parse_daily_prices(lines: DataFrame) -> DataFrame:
    """Parse the first line per ticker and valid `price_date` into typed columns. Unparseable values become null."""
    valid_lines = with_columns(lines, price_date=parse_us_date("date_text")).where(
        "price_date IS NOT NULL"
    )
    parse_exprs = [
        f"{parse(text_col)} AS {column}"
        for column, (text_col, parse) in _COLUMN_PARSERS.items()
    ]
    return deduplicate_by_ticker_time(valid_lines, "price_date", "line_id").selectExpr(
        "ticker", "price_date", "line_id", *parse_exprs
    )


def rejected_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the lines missing from `accepted`, with a `reason` of 'bad_date' or 'repeated_date'."""
    rejected = lines.join(
        accepted.select("line_id", "ticker"), ["line_id", "ticker"], "left_anti"
    )
    return with_columns(
        rejected,
        reason=f"IF({parse_us_date('date_text')} IS NULL, 'bad_date', 'repeated_date')",
    )


def unreadable_cells(accepted: DataFrame) -> DataFrame:
    """Count the accepted lines with a missing or unparseable value, per `column_name`."""
    counts = aggregate(
        accepted,
        [],
        **{column: f"count_if({column} IS NULL)" for column in PRICE_COLUMNS},
    )
    return counts.unpivot([], list(PRICE_COLUMNS), "column_name", "unreadable_cells")


def business_day_prices(lines: DataFrame) -> DataFrame:
    """Parse each ticker's prices and fill in the missing business days."""
    return fill_business_days(parse_daily_prices(lines), "price_date", PRICE_COLUMNS)
