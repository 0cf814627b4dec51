"""Daily series on regular calendars: gap filling and seasonal decomposition.

After deduplication by ticker and date, a ticker's row count is bounded (3,653 per decade) regardless of how many
bars it has. Windows here can therefore safely partition by ticker alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketflow.functions.calendars import is_weekend, previous_business_day
from marketflow.operators.frames import with_columns
from marketflow.operators.keys import deduplicate_by_ticker_time

SEASONAL_PERIOD_DAYS = 30

_TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY bar_date"


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the `close_price` of the first staged daily bar with a non-null close per `ticker` and `bar_date`."""
    daily = bars.where(
        "timeframe = '1d' AND ticker IS NOT NULL AND bar_time IS NOT NULL AND close_price IS NOT NULL"
    )
    closes = daily.selectExpr(
        "ticker", "DATE(bar_time) AS bar_date", "close_price", "bar_id"
    )
    return deduplicate_by_ticker_time(closes, "bar_date", "bar_id").drop("bar_id")


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add `is_weekend`, `previous_business_day` and the close on that exact date, looking back at most three rows."""
    with_calendar = with_columns(
        closes,
        is_weekend=is_weekend("bar_date"),
        previous_business_day=previous_business_day("bar_date"),
    )
    when_clauses = " ".join(
        f"WHEN lag(bar_date, {offset}) OVER ({_TICKER_DATE_WINDOW}) THEN lag(close_price, {offset}) OVER ({_TICKER_DATE_WINDOW})"
        for offset in (1, 2, 3)
    )
    return with_calendar.selectExpr(
        "*", f"CASE previous_business_day {when_clauses} END AS previous_close"
    )


def interpolate(closes: DataFrame) -> DataFrame:
    """Return every day from each ticker's first close to its last, linearly interpolating the missing days."""
    gaps = closes.selectExpr(
        "*",
        f"coalesce(datediff(lead(bar_date) OVER ({_TICKER_DATE_WINDOW}), bar_date), 1) AS days",
        f"lead(close_price) OVER ({_TICKER_DATE_WINDOW}) - close_price AS rise",
    )
    return gaps.selectExpr("*", "explode(sequence(0, days - 1)) AS elapsed").selectExpr(
        "ticker",
        "date_add(bar_date, elapsed) AS bar_date",
        "IF(elapsed = 0, close_price, close_price + rise * elapsed / days) AS close_price",
        "elapsed > 0 AS interpolated",
    )


def fill_business_days(
    df: DataFrame, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return every business day in each ticker's date range, forward-filling and then back-filling `columns`.

    `df` must have one row per ticker and date. Weekend rows can extend the date range but contribute no values.
    `had_line` flags the days present in the input.
    """
    date_window = f"PARTITION BY ticker ORDER BY {date_col}"
    gaps = df.selectExpr(
        "*",
        f"coalesce(datediff(lead({date_col}) OVER ({date_window}), {date_col}), 1) AS days",
    )
    calendar = gaps.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS elapsed"
    ).selectExpr(
        "ticker",
        f"date_add({date_col}, elapsed) AS {date_col}",
        "elapsed = 0 AS had_line",
        *(f"IF(elapsed = 0, {column}, NULL) AS {column}" for column in columns),
    )
    running_window = f"OVER ({date_window} ROWS UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({date_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    fill_exprs = {
        name: f"coalesce(last({name}, true) {running_window}, first({name}, true) {full_window})"
        for name in columns
    }
    return with_columns(calendar.where(f"NOT {is_weekend(date_col)}"), **fill_exprs)


def decompose(closes: DataFrame, period: int = SEASONAL_PERIOD_DAYS) -> DataFrame:
    """Decompose interpolated daily closes into `trend`, `seasonal` and `residual`, which sum to `observed`.

    The trend is a centred moving average over one period; for an even period, both endpoints get half weight. Tickers
    spanning fewer than two periods are dropped.
    """
    half = period // 2
    window_sum = f"sum(close_price) OVER ({_TICKER_DATE_WINDOW} ROWS BETWEEN {half} PRECEDING AND {half} FOLLOWING)"
    endpoint_sum = f"lag(close_price, {half}) OVER ({_TICKER_DATE_WINDOW}) + lead(close_price, {half}) OVER ({_TICKER_DATE_WINDOW})"
    endpoint_discount = 0.0 if period % 2 else 0.5
    with_trend = interpolate(closes).selectExpr(
        "ticker",
        "bar_date",
        "close_price AS observed",
        f"({window_sum} - {endpoint_discount}D * ({endpoint_sum})) / {period} AS trend",
        f"row_number() OVER ({_TICKER_DATE_WINDOW}) - 1 AS day_no",
        f"count(*) OVER ({_TICKER_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS days",
    )
    with_phase_mean = with_trend.where(f"days >= {2 * period}").selectExpr(
        "*",
        f"avg(observed - trend) OVER (PARTITION BY ticker, day_no % {period}) AS phase_mean",
    )
    seasonal = f"phase_mean - avg(IF(day_no < {period}, phase_mean, NULL)) OVER (PARTITION BY ticker)"
    return with_phase_mean.selectExpr(
        "ticker", "bar_date", "observed", "trend", f"{seasonal} AS seasonal"
    ).selectExpr("*", "observed - trend - seasonal AS residual")
