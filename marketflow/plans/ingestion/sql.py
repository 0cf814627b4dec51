"""DuckDB reference queries for the ingestion jobs, run on the input tables. Tests compare job output against them.

Generated ids and message payloads are omitted, since their exact values don't matter.
"""

from marketflow.plans.analysis.sql import OHLCV_AGGREGATES
from marketflow.streaming.sql import (
    BAR_SELECT_LIST,
    COMPLETE_TICKS,
    STAGED_BARS,
    TICKS,
    OHLCV_COLUMNS,
    previous_max_time_sql,
    first_per_key_sql,
)

_NOW = "TIMESTAMP '2025-01-01'"
_DAY = "TIMESTAMP '2024-12-31'"
_HISTORY_START = "coalesce(last_processed_time, TIMESTAMP '2015-01-01')"
_IN_WATCHLIST = "ticker IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)"
_FINEST_TIMEFRAME_WATERMARK = """
    first_value(bar_time) OVER (
        PARTITION BY ticker ORDER BY list_position(['1m', '5m', '15m', '1h', '1d'], timeframe), bar_time DESC)"""

_QUOTES = "SELECT DISTINCT * REPLACE (coalesce(bar_time, bar_date::TIMESTAMP) AS bar_time) FROM quote_bars"

_AVAILABLE_QUOTES = f"""
    SELECT * FROM ({_QUOTES}) LEFT JOIN ticker_status USING (ticker)
    WHERE {_IN_WATCHLIST} AND bar_time < {_NOW} AND volume IS NOT NULL
        AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)"""

_BACKFILL = f"{_AVAILABLE_QUOTES} AND timeframe = '1d' AND bar_time >= {_HISTORY_START}"
_INTRADAY = f"{_AVAILABLE_QUOTES} AND timeframe IN ('1h', '15m', '5m', '1m')"

BACKFILLED_QUOTES_SQL = f"""
    SELECT quote_id, ticker, bar_time, {OHLCV_COLUMNS}, max(bar_time) OVER (PARTITION BY ticker) AS new_mark
    FROM ({_BACKFILL})"""

POLLED_QUOTES_SQL = f"""
    SELECT quote_id, ticker, timeframe, bar_time, {OHLCV_COLUMNS}, {_FINEST_TIMEFRAME_WATERMARK} AS new_mark
    FROM ({_INTRADAY}) WHERE bar_time >= coalesce(last_processed_time, {_NOW} - INTERVAL 7 DAY)"""

INGESTED_BARS_SQL = f"""
    WITH daily AS ({_BACKFILL}),
    published AS (
        SELECT quote_id, {BAR_SELECT_LIST} FROM daily
        UNION ALL
        SELECT quote_id, {BAR_SELECT_LIST}
        FROM ({_INTRADAY}) LEFT JOIN (SELECT ticker, max(bar_time) AS reached FROM daily GROUP BY ticker) USING (ticker)
        WHERE bar_time >= coalesce(reached, last_processed_time, {_NOW} - INTERVAL 7 DAY)),
    marked AS (SELECT *, {_FINEST_TIMEFRAME_WATERMARK} AS final_mark FROM published)
    SELECT {BAR_SELECT_LIST}, final_mark FROM ({first_per_key_sql("SELECT * FROM marked", "ticker, bar_time, timeframe", "quote_id")})
    ANTI JOIN stock_data USING (ticker, bar_time, timeframe)"""


def _consolidated_bars_sql(table: str) -> str:
    is_replaced = f"({_IN_WATCHLIST} AND bar_time::DATE = {_DAY})"
    return f"""
        SELECT {BAR_SELECT_LIST}, false AS consolidated FROM {table} WHERE {is_replaced} IS NOT TRUE
        UNION ALL SELECT ticker, {_DAY}, '1d', {OHLCV_AGGREGATES}, true FROM {table} WHERE {is_replaced} GROUP BY ticker"""


CONSOLIDATED_STAGING_SQL = _consolidated_bars_sql("stock_data")

RELAYED_MESSAGES_SQL = f"""
    SELECT coalesce(ticker, '') AS message_key,
        row_number() OVER (PARTITION BY message_key ORDER BY consolidated, bar_id) AS key_position, {BAR_SELECT_LIST}, consolidated
    FROM (
        SELECT *, false AS consolidated FROM stock_data
        UNION ALL BY NAME SELECT * FROM ({CONSOLIDATED_STAGING_SQL}) WHERE consolidated)"""

EXPORTED_FEATURES_SQL = f"""
    WITH relayed AS (
        SELECT *, false AS is_new FROM ({STAGED_BARS})
        UNION ALL BY NAME
        SELECT {BAR_SELECT_LIST}, true AS is_new, list_position(['1d', '1h', '15m', '5m', '1m'], timeframe) AS fineness
        FROM ({INGESTED_BARS_SQL})),
    facts AS (FROM relayed QUALIFY coalesce(bar_time > {previous_max_time_sql("is_new, bar_id, fineness, bar_time")}, true))
    SELECT ticker, bar_time, {OHLCV_COLUMNS}, is_new,
        avg(close_price) OVER (PARTITION BY ticker ORDER BY bar_time ROWS 29 PRECEDING) AS ma30,
        avg(close_price) OVER (PARTITION BY ticker ORDER BY bar_time ROWS 89 PRECEDING) AS ma90
    FROM facts"""

STAGING_AFTER_DAY_SQL = f"""
    WITH published AS (
        ({_BACKFILL} AND bar_time < {_DAY}) UNION ALL ({_AVAILABLE_QUOTES} AND timeframe = '1m' AND bar_time >= {_DAY})),
    loaded AS (
        SELECT bar_id, {BAR_SELECT_LIST} FROM stock_data
        UNION ALL
        SELECT NULL, {BAR_SELECT_LIST} FROM ({first_per_key_sql("SELECT * FROM published", "ticker, bar_time", "quote_id")})
        ANTI JOIN stock_data USING (ticker, bar_time))
    SELECT ticker, bar_time, {OHLCV_COLUMNS} FROM ({_consolidated_bars_sql("loaded")})"""

_STAR_QUOTES = f"""
    {_AVAILABLE_QUOTES} AND (timeframe = '1d' AND year(bar_time) >= 2015 OR timeframe = '1m' AND bar_time >= {_DAY})"""

QUOTE_STAR_ROWS_SQL = f"""
    SELECT ticker, bar_time, {OHLCV_COLUMNS} FROM ({first_per_key_sql(_STAR_QUOTES, "ticker, bar_time", "timeframe, quote_id")})"""

RESUME_POINTS_SQL = f"""
    SELECT DISTINCT ticker, last_processed_time IS NOT NULL AS has_mark, {_HISTORY_START} AS history_start,
        coalesce(last_processed_time, {_NOW} - INTERVAL 7 DAY) AS intraday_start
    FROM watchlist LEFT JOIN ticker_status USING (ticker) WHERE ticker IS NOT NULL"""

WATERMARK_CHANGES_SQL = f"""
    SELECT coalesce(kept.ticker, batch.ticker) AS ticker, last_processed_time AS old_mark,
        coalesce(latest, last_processed_time) AS new_mark,
        CASE WHEN kept.ticker IS NULL THEN 'inserted' WHEN latest IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM ticker_status kept
    FULL JOIN (SELECT ticker, max(bar_time) AS latest FROM ({_QUOTES}) WHERE bar_time IS NOT NULL GROUP BY ticker) batch
        ON kept.ticker = batch.ticker"""

REQUESTED_BARS_SQL = f"""
    SELECT quote_id, ticker, bar_time, CASE WHEN NOT isnan(COLUMNS('_price$')) THEN COLUMNS('_price$') END, volume
    FROM ({_QUOTES})
    WHERE {_IN_WATCHLIST} AND timeframe = '5m'
        AND bar_time >= TIMESTAMP '2024-12-24 10:00:00' AND bar_time < TIMESTAMP '2024-12-30 12:00:00'"""

PUBLISHED_STAGING_SQL = """
    SELECT bar_id, ticker, strftime(bar_time, '%Y-%m-%d %H:%M:%S') AS datetime_text FROM stock_data"""

FLAT_STAGING_SQL = f"SELECT {BAR_SELECT_LIST} FROM stock_data"

COPIED_STAGING_SQL = f"SELECT bar_id, {BAR_SELECT_LIST} FROM stock_data"

WATERMARKED_STAR_ROWS_SQL = f"""
    SELECT ticker, bar_time, first_value(timeframe) OVER (PARTITION BY bar_time ORDER BY bar_id) AS timeframe,
        {OHLCV_COLUMNS}, max(bar_time) OVER (PARTITION BY ticker) AS final_mark
    FROM (SELECT * FROM ({STAGED_BARS}) QUALIFY coalesce(bar_time > {previous_max_time_sql("bar_id")}, true))"""

QUARANTINE_SQL = f"""
    WITH faults AS (
        SELECT *, ['Ticker', 'Datetime', 'Timeframe', 'Open', 'High', 'Low', 'Close', 'Volume'] AS keys,
            [name FOR name IN keys IF coalesce(json_type(doc, '$.' || name), 'NULL') = 'NULL'][1] AS missing,
            keys[list_position([
                (length(ticker) BETWEEN 1 AND 10) IS NOT TRUE, bar_time IS NULL,
                (length(timeframe) BETWEEN 1 AND 10) IS NOT TRUE, open_price IS NULL, high_price IS NULL,
                low_price IS NULL, close_price IS NULL, volume IS NULL], true)] AS unusable
        FROM ({TICKS}))
    SELECT msg_offset,
        CASE WHEN doc IS NULL THEN 'not_json_object' WHEN missing IS NULL THEN 'bad_value' ELSE 'missing_field' END
            AS reason,
        CASE WHEN doc IS NOT NULL THEN coalesce(missing, unusable) END AS field, message
    FROM faults WHERE unusable IS NOT NULL"""

RECONCILIATION_SQL = f"""
    WITH sent AS (SELECT *, [{OHLCV_COLUMNS}] AS figures FROM ({first_per_key_sql(COMPLETE_TICKS, "ticker, bar_time, timeframe")})),
    staged AS (SELECT *, [{OHLCV_COLUMNS}] AS figures FROM ({STAGED_BARS}))
    SELECT ticker, count(msg_offset) AS topic_bars, count(bar_id) AS staged_bars,
        count(*) - count(bar_id) AS only_topic, count(*) - count(msg_offset) AS only_staged,
        count(msg_offset + bar_id) FILTER (sent.figures IS DISTINCT FROM staged.figures) AS differing,
        coalesce(sum(sent.volume), 0)::BIGINT AS topic_volume, coalesce(sum(staged.volume), 0)::BIGINT AS staged_volume
    FROM sent FULL JOIN staged USING (ticker, bar_time, timeframe) GROUP BY ticker"""

COVERAGE_SQL = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY ticker, timeframe, bar_time) AS copy_no FROM stock_data
        WHERE ticker IS NOT NULL AND bar_time IS NOT NULL AND timeframe IS NOT NULL)
    SELECT ticker, timeframe, count(*) AS row_count, count(DISTINCT bar_time) AS bar_count,
        count(*) FILTER (copy_no = 2) AS repeated_bars, min(bar_time) AS first_time, max(bar_time) AS last_time,
        last_processed_time AS mark,
        count(DISTINCT bar_time) FILTER (coalesce(bar_time > last_processed_time, true)) AS bars_after_mark
    FROM numbered LEFT JOIN ticker_status USING (ticker) GROUP BY ticker, timeframe, last_processed_time"""
