"""DuckDB reference queries over the input tables. Tests compare their results with the analysis jobs' output."""

_OHLCV_COLUMNS = "open_price, high_price, low_price, close_price, volume"
_TICKER_WINDOW = "PARTITION BY ticker ORDER BY bar_time"


def _deduplicated_bars_sql(condition: str = "true") -> str:
    return f"""
        SELECT * FROM stock_data WHERE ticker IS NOT NULL AND bar_time IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY bar_id) = 1"""


def _parse_number_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+(\.\d+)?') THEN try_cast({expr} AS DOUBLE) END"


_MOVING_AVERAGES = f"""
    avg(close_price) OVER ({_TICKER_WINDOW} ROWS 29 PRECEDING) AS ma30,
    avg(close_price) OVER ({_TICKER_WINDOW} ROWS 89 PRECEDING) AS ma90"""

CLOSES = f"""
    SELECT ticker, bar_time, close_price, {_MOVING_AVERAGES},
        row_number() OVER ({_TICKER_WINDOW}) AS row_no, count(*) OVER (PARTITION BY ticker) AS n
    FROM ({_deduplicated_bars_sql("close_price IS NOT NULL")})"""

_MINUTE_BARS = _deduplicated_bars_sql("timeframe = '1m'")

OHLCV_AGGREGATES = """
    min(open_price) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    first(close_price ORDER BY bar_time DESC, bar_id DESC) AS close_price, sum(volume)::BIGINT AS volume"""

DAILY_BARS_SQL = f"""
    SELECT ticker, bar_time::DATE AS bar_date, {OHLCV_AGGREGATES},
        first(open_price ORDER BY bar_time) AS first_open, max(bar_time) AS close_time, count(*) AS bars
    FROM ({_MINUTE_BARS}) GROUP BY ticker, bar_date"""

INTRADAY_BARS_SQL = " UNION ALL ".join(
    f"""SELECT ticker, '{timeframe}' AS timeframe, period AS bar_time, * EXCLUDE (ticker, period) FROM (
        SELECT ticker, time_bucket(INTERVAL {minutes} MINUTE, bar_time) AS period, {OHLCV_AGGREGATES}, count(*) AS bars
        FROM ({_MINUTE_BARS}) GROUP BY ticker, period)"""
    for timeframe, minutes in (("5m", 5), ("15m", 15), ("1h", 60))
)

LATEST_BARS_SQL = f"""
    SELECT ticker, (row_number() OVER ({_TICKER_WINDOW} DESC))::INT AS recency, bar_id, bar_time, timeframe, {_OHLCV_COLUMNS}
    FROM ({_deduplicated_bars_sql()}) QUALIFY recency <= 5"""

TARGET_DATE_BARS_SQL = f"""
    SELECT ticker, bar_time, bar_time::DATE AS target_date, timeframe, {_OHLCV_COLUMNS}
    FROM ({_deduplicated_bars_sql()}) WHERE bar_time::DATE = DATE '2024-12-27'"""

HISTORY_AND_TODAY_SQL = f"""
    SELECT ticker, bar_time, CASE WHEN bar_time::DATE = DATE '2024-12-30' THEN 'today' ELSE 'history' END AS period,
        close_price, volume
    FROM ({_deduplicated_bars_sql()}) WHERE bar_time::DATE <= DATE '2024-12-30'"""

_DAILY_CLOSES = """
    SELECT ticker, bar_time::DATE AS bar_date, close_price FROM stock_data
    WHERE timeframe = '1d' AND ticker IS NOT NULL AND bar_time IS NOT NULL AND close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_time::DATE ORDER BY bar_id) = 1"""

PREVIOUS_BUSINESS_DAY_CLOSES_SQL = f"""
    WITH closes AS ({_DAILY_CLOSES}),
    dated AS (
        SELECT *, isodow(bar_date) > 5 AS is_weekend,
            bar_date - CASE isodow(bar_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS previous_business_day
        FROM closes)
    SELECT dated.*, closes.close_price AS previous_close
    FROM dated LEFT JOIN closes ON closes.ticker = dated.ticker AND closes.bar_date = dated.previous_business_day"""

INTERPOLATED_CLOSES_SQL = f"""
    WITH closes AS ({_DAILY_CLOSES}),
    days AS (
        SELECT ticker, unnest(generate_series(min(bar_date), max(bar_date), INTERVAL 1 DAY))::DATE AS bar_date
        FROM closes GROUP BY ticker)
    SELECT days.ticker, days.bar_date,
        earlier.close_price + (later.close_price - earlier.close_price) * (days.bar_date - earlier.bar_date)
            / greatest(later.bar_date - earlier.bar_date, 1) AS close_price,
        earlier.bar_date < days.bar_date AS interpolated
    FROM days
    ASOF JOIN closes earlier ON days.ticker = earlier.ticker AND days.bar_date >= earlier.bar_date
    ASOF JOIN closes later ON days.ticker = later.ticker AND days.bar_date <= later.bar_date"""

SEASONAL_PARTS_SQL = f"""
    WITH trended AS (
        SELECT ticker, bar_date, close_price AS observed, (row_number() OVER by_date - 1) % 30 AS phase,
            CASE WHEN count(*) OVER (by_date ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING) = 31 THEN
                (avg(close_price) OVER (by_date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
                 + avg(close_price) OVER (by_date ROWS BETWEEN 14 PRECEDING AND 15 FOLLOWING)) / 2 END AS trend
        FROM ({INTERPOLATED_CLOSES_SQL})
        WINDOW by_date AS (PARTITION BY ticker ORDER BY bar_date)
        QUALIFY count(*) OVER (PARTITION BY ticker) >= 60),
    phases AS (SELECT ticker, phase, avg(observed - trend) AS mean FROM trended GROUP BY ticker, phase),
    pattern AS (SELECT ticker, phase, mean - avg(mean) OVER (PARTITION BY ticker) AS seasonal FROM phases)
    SELECT ticker, bar_date, observed, trend, seasonal, observed - trend - seasonal AS residual
    FROM trended JOIN pattern USING (ticker, phase)"""

DAILY_PRICES_SQL = rf"""
    WITH cells AS (
        SELECT ticker, line_id, try_strptime(date_text, '%m/%d/%Y')::DATE AS price_date,
            replace(trim(COLUMNS('^(price|open|high|low|volume|change)_text$'), ' '), ',', '') AS '\1_cell'
        FROM price_history WHERE regexp_full_match(date_text, '\d\d/\d\d/\d\d\d\d') AND date_text NOT LIKE '%0000')
    SELECT ticker, price_date, line_id, {_parse_number_sql("price_cell")} AS price, {_parse_number_sql("open_cell")} AS open_price,
        {_parse_number_sql("high_cell")} AS high_price, {_parse_number_sql("low_cell")} AS low_price,
        {_parse_number_sql("regexp_replace(volume_cell, '[MK]$', '')")}
            * CASE right(volume_cell, 1) WHEN 'M' THEN 1e6 WHEN 'K' THEN 1e3 ELSE 1 END AS volume,
        {_parse_number_sql("replace(change_cell, '%', '')")} AS change_pct
    FROM cells WHERE price_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, price_date ORDER BY line_id) = 1"""

_FILLED_COLUMNS = ", ".join(
    f"coalesce(last_value({name} IGNORE NULLS) OVER earlier, first_value({name} IGNORE NULLS) OVER later) AS {name}"
    for name in (
        "price",
        "open_price",
        "high_price",
        "low_price",
        "volume",
        "change_pct",
    )
)

BUSINESS_DAY_PRICES_SQL = f"""
    WITH prices AS ({DAILY_PRICES_SQL}),
    days AS (
        SELECT ticker, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS price_date
        FROM prices GROUP BY ticker)
    SELECT ticker, price_date, line_id IS NOT NULL AS had_line, {_FILLED_COLUMNS}
    FROM days LEFT JOIN prices USING (ticker, price_date) WHERE isodow(price_date) <= 5
    WINDOW earlier AS (PARTITION BY ticker ORDER BY price_date ROWS UNBOUNDED PRECEDING),
        later AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

FULL_WINDOW_AVERAGES_SQL = f"""
    SELECT ticker, bar_time, close_price,
        CASE WHEN count(close_price) OVER last_30 = 30 THEN avg(close_price) OVER last_30 END AS ma30,
        CASE WHEN count(close_price) OVER last_90 = 90 THEN avg(close_price) OVER last_90 END AS ma90
    FROM ({_deduplicated_bars_sql()})
    WINDOW last_30 AS ({_TICKER_WINDOW} ROWS 29 PRECEDING), last_90 AS ({_TICKER_WINDOW} ROWS 89 PRECEDING)"""

STAR_AVERAGES_SQL = f"""
    SELECT ticker, bar_time, first_value(timeframe) OVER (PARTITION BY bar_time ORDER BY bar_id) AS timeframe,
        {_OHLCV_COLUMNS}, {_MOVING_AVERAGES}
    FROM ({_deduplicated_bars_sql("timeframe IS NOT NULL")})"""

CLOSE_DIFFERENCES_SQL = f"""
    SELECT ticker, bar_time, lag(bar_time) OVER ({_TICKER_WINDOW}) AS previous_time,
        close_price - lag(close_price) OVER ({_TICKER_WINDOW}) AS close_diff
    FROM ({_deduplicated_bars_sql()}) QUALIFY close_diff IS NOT NULL"""

_CLOSES_WITH_IQR_FENCES = f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        CASE WHEN close_price < low_fence - 1e-9 THEN 'low' WHEN close_price > high_fence + 1e-9 THEN 'high' END AS side
    FROM (
        SELECT *, quantile_cont(close_price, 0.25) OVER whole AS q1, median(close_price) OVER whole AS median,
            quantile_cont(close_price, 0.75) OVER whole AS q3
        FROM ({CLOSES}) WINDOW whole AS (PARTITION BY ticker))"""

BOX_PLOTS_SQL = f"""
    SELECT ticker, n, q1, median, q3, least(min(close_price) FILTER (side IS NULL), q1) AS whisker_low,
        greatest(max(close_price) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS outliers
    FROM ({_CLOSES_WITH_IQR_FENCES}) GROUP BY ticker, n, q1, median, q3"""

OUTLIERS_SQL = f"""
    SELECT ticker, bar_time, close_price, side, CASE side WHEN 'low' THEN low_fence ELSE high_fence END AS fence
    FROM ({_CLOSES_WITH_IQR_FENCES}) WHERE side IS NOT NULL"""

AUTOCORRELATIONS_SQL = f"""
    WITH centred AS (
        SELECT ticker, row_no, n, close_price - avg(close_price) OVER whole AS deviation
        FROM ({CLOSES}) WINDOW whole AS (PARTITION BY ticker)
        QUALIFY min(close_price) OVER whole < max(close_price) OVER whole),
    products AS (
        SELECT later.ticker, later.n, lag, sum(later.deviation * earlier.deviation) AS total
        FROM (SELECT *, unnest(range(41))::INT AS lag FROM centred) later
        JOIN centred earlier ON earlier.ticker = later.ticker AND earlier.row_no = later.row_no - lag
        GROUP BY ALL),
    ratios AS (SELECT *, total / first_value(total) OVER (PARTITION BY ticker ORDER BY lag) AS acf FROM products)
    SELECT ticker, lag, acf,
        coalesce(1.959964 * sqrt((2 * sum(acf * acf) OVER earlier - 1) / n), 0) AS band
    FROM ratios WINDOW earlier AS (PARTITION BY ticker ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

TICKER_OVERVIEW_SQL = f"""
    WITH overview AS (
        SELECT ticker, n, min(bar_time) AS first_time, max(bar_time) AS last_time,
            arg_max(close_price, bar_time) AS last_close, avg(close_price) FILTER (row_no > n - 30) AS ma30,
            avg(close_price) FILTER (row_no > n - 90) AS ma90, median(close_price) AS median_close,
            avg(change) AS mean_diff
        FROM (SELECT *, close_price - lag(close_price) OVER ({_TICKER_WINDOW}) AS change FROM ({CLOSES})) GROUP BY ticker, n)
    SELECT overview.*, acf AS acf_1
    FROM overview LEFT JOIN (SELECT * FROM ({AUTOCORRELATIONS_SQL}) WHERE lag = 1) USING (ticker)"""
