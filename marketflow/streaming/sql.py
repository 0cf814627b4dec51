"""DuckDB reference queries over the input tables, which the tests compare with the streaming jobs' output.

Surrogate keys are omitted because only their one-to-one mapping to the natural keys matters.
"""

from marketflow.plans.analysis.sql import CLOSES, OHLCV_AGGREGATES
from marketflow.plans.warehouse.sql import FACT

OHLCV_COLUMNS = "open_price, high_price, low_price, close_price, volume"
BAR_SELECT_LIST = f"ticker, bar_time, timeframe, {OHLCV_COLUMNS}"


def _parsed_documents_sql(table: str) -> str:
    return f"""
        SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
        FROM (SELECT *, try_cast(message AS JSON) AS parsed FROM {table})"""


def _string_field_sql(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def _integer_field_sql(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') LIKE '%BIGINT' THEN try_cast(doc ->> '$.{key}' AS BIGINT) END"


def _price_field_sql(key: str) -> str:
    price_sql = f"try_cast(doc ->> '$.{key}' AS DOUBLE)"
    return f"CASE WHEN json_type(doc, '$.{key}') != 'VARCHAR' AND isfinite({price_sql}) THEN {price_sql} END"


def first_per_key_sql(query: str, key: str, order_by: str = "msg_offset") -> str:
    """Return SQL that deduplicates `query`, keeping the first row per key."""
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def previous_max_time_sql(order_by: str = "msg_offset") -> str:
    """Return a window expression for the maximum `bar_time` over the ticker's preceding rows."""
    return f"max(bar_time) OVER (PARTITION BY ticker ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


TICKS = rf"""
    SELECT *, {_string_field_sql("Ticker")} AS ticker, {_string_field_sql("Timeframe")} AS timeframe,
        CASE WHEN regexp_full_match({_string_field_sql("Datetime")}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({_string_field_sql("Datetime")}, '%Y-%m-%d %H:%M:%S') END AS bar_time,
        {_price_field_sql("Open")} AS open_price, {_price_field_sql("High")} AS high_price, {_price_field_sql("Low")} AS low_price,
        {_price_field_sql("Close")} AS close_price, {_integer_field_sql("Volume")} AS volume
    FROM ({_parsed_documents_sql("tick_messages")})"""

_TICKS_WITH_TICKER_AND_TIME = f"SELECT * FROM ({TICKS}) WHERE length(ticker) BETWEEN 1 AND 10 AND bar_time IS NOT NULL"
_VALID_TICKS = f"{_TICKS_WITH_TICKER_AND_TIME} AND length(timeframe) BETWEEN 1 AND 10"
_HAS_VALUES = f"list_count([{OHLCV_COLUMNS}]) = 5"
COMPLETE_TICKS = f"{_VALID_TICKS} AND {_HAS_VALUES}"

STAGED_BARS = first_per_key_sql(
    "SELECT * FROM stock_data WHERE ticker IS NOT NULL AND bar_time IS NOT NULL AND timeframe IS NOT NULL",
    "ticker, bar_time, timeframe",
    "bar_id",
)

FLAT_TICKS_SQL = f"SELECT msg_offset, {BAR_SELECT_LIST} FROM ({TICKS})"

INSERTED_TICKS_SQL = f"""
    SELECT msg_offset, {BAR_SELECT_LIST} FROM ({first_per_key_sql(COMPLETE_TICKS, "ticker, bar_time, timeframe")})
    ANTI JOIN stock_data USING (ticker, bar_time, timeframe)"""

STAR_ROWS_SQL = f"""
    SELECT ticker, bar_time, first_value(timeframe) OVER (PARTITION BY bar_time ORDER BY msg_offset) AS timeframe,
        {OHLCV_COLUMNS}
    FROM ({first_per_key_sql(_VALID_TICKS, "ticker, bar_time")})"""

COMPACT_STAR_ROWS_SQL = f"""
    SELECT ticker, bar_time, {OHLCV_COLUMNS} FROM ({first_per_key_sql(f"{_TICKS_WITH_TICKER_AND_TIME} AND {_HAS_VALUES}", "ticker, bar_time")})"""

REVISED_BARS_SQL = f"""
    SELECT {BAR_SELECT_LIST}, msg_offset AS last_offset, count(bar_id) OVER same_bar > 0 AS was_stored
    FROM (({STAGED_BARS}) UNION ALL BY NAME ({COMPLETE_TICKS}))
    WINDOW same_bar AS (PARTITION BY ticker, bar_time, timeframe)
    QUALIFY row_number() OVER (same_bar ORDER BY msg_offset DESC NULLS LAST) = 1"""

TICK_FIELD_USAGE_SQL = f"""
    WITH accepted AS (
        SELECT *, count(*) OVER () AS table_rows FROM ({_parsed_documents_sql("tick_messages")}) WHERE doc IS NOT NULL)
    SELECT lower(name) AS column_name, min(msg_offset) AS first_offset, count(DISTINCT msg_offset) AS filled_rows,
        table_rows
    FROM (SELECT *, unnest(json_keys(doc)) AS name FROM accepted)
    WHERE json_type(doc, '$."' || name || '"') != 'NULL' GROUP BY ALL"""

WATERMARKED_TICKS_SQL = f"""
    SELECT msg_offset, ticker, bar_time, greatest(last_processed_time, {previous_max_time_sql()}) AS mark_before,
        coalesce(bar_time > mark_before, true) AS accepted
    FROM ({_VALID_TICKS}) LEFT JOIN ticker_status USING (ticker)"""

TICK_AVERAGES_SQL = f"""
    SELECT ticker, bar_time, msg_offset, close_price,
        avg(close_price) OVER (PARTITION BY ticker ORDER BY msg_offset ROWS 29 PRECEDING) AS ma30,
        avg(close_price) OVER (PARTITION BY ticker ORDER BY msg_offset ROWS 89 PRECEDING) AS ma90
    FROM ({_VALID_TICKS} AND close_price IS NOT NULL QUALIFY coalesce(bar_time > {previous_max_time_sql()}, true))"""

_ON_TIME_MINUTE_BARS = f"{COMPLETE_TICKS} AND timeframe = '1m' AND received_at <= bar_time + INTERVAL 24 HOUR"
_PAST_MINUTE_BARS = f"{_ON_TIME_MINUTE_BARS} AND bar_time <= received_at"


def _daily_bars_sql(minute_bars_sql: str) -> str:
    return f"""
        SELECT ticker, bar_time::DATE AS bar_date, {OHLCV_AGGREGATES}, max(bar_time) AS close_time, count(*) AS bars
        FROM (SELECT *, msg_offset AS bar_id FROM ({first_per_key_sql(minute_bars_sql, "ticker, bar_time")}))
        GROUP BY ticker, bar_date"""


DAILY_TICK_BARS_SQL = _daily_bars_sql(_ON_TIME_MINUTE_BARS)

FINALIZED_TICK_BARS_SQL = f"""
    SELECT * FROM ({_daily_bars_sql(_PAST_MINUTE_BARS)}) QUALIFY bar_date + INTERVAL 2 DAY <= max(close_time) OVER ()"""

REPLICA_SQL = f"""
    WITH versions AS (
        SELECT * FROM stock_data
        UNION ALL BY NAME
        SELECT bar_id, change_seq, change_type, unnest(new_row) FROM stock_changes
        WHERE change_type = 'd' OR (change_type IN ('c', 'u', 'r') AND new_row IS NOT NULL))
    SELECT bar_id, {BAR_SELECT_LIST}, change_seq AS last_change_seq
    FROM ({first_per_key_sql("SELECT * FROM versions", "bar_id", "change_seq DESC NULLS LAST")})
    WHERE change_type IS DISTINCT FROM 'd'"""

MONITORED_CLOSES_SQL = f"""
    WITH ends AS (
        SELECT ticker, max(bar_time) AS last_time, arg_max(close_price, bar_time) AS last_close
        FROM ({CLOSES}) GROUP BY ticker HAVING count(*) >= 32),
    accepted AS (
        FROM ({TICKS}) JOIN ends USING (ticker) WHERE bar_time > last_time AND close_price IS NOT NULL
        QUALIFY coalesce(bar_time > {previous_max_time_sql()}, true))
    SELECT msg_offset, ticker, bar_time, close_price AS actual,
        lag(close_price, 1, last_close) OVER (PARTITION BY ticker ORDER BY bar_time) AS previous_close
    FROM accepted"""

STOCK_TOTALS_SQL = f"""
    SELECT stock_id, count(*) AS trades, avg(price) AS avg_price, sum(volume)::BIGINT AS total_volume,
        max(transaction_time) AS last_trade_time
    FROM ({FACT}) GROUP BY stock_id"""


def unwrapped_records_sql(topic: str) -> str:
    """Return SQL for each message's offset and its record as `doc`, which is null unless it is a JSON object."""
    record_sql = (
        "CASE WHEN json_exists(doc, '$.payload') THEN doc -> '$.payload' ELSE doc END"
    )
    return _parsed_documents_sql(
        f"(SELECT msg_offset, {record_sql} AS message FROM ({_parsed_documents_sql(topic)}))"
    )


RECORDS = rf"""
    SELECT msg_offset, doc, {_integer_field_sql("date_id")} AS date_id, {_integer_field_sql("date")} AS millis,
        CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(millis)
            WHEN regexp_full_match({_string_field_sql("date")}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\dZ')
            THEN try_strptime({_string_field_sql("date")}, '%Y-%m-%dT%H:%M:%S.%gZ') END AS date_time,
        {_string_field_sql("timeframe")} AS timeframe, {_string_field_sql("session")} AS session
    FROM ({unwrapped_records_sql("date_records")})"""

SINK_RECORDS_SQL = f"""
    SELECT msg_offset, date_id, date_time, timeframe, session FROM ({RECORDS}) WHERE date_id IS NOT NULL"""

TRANSFORMED_RECORDS_SQL = f"""
    SELECT msg_offset, date_id, timeframe, CASE WHEN year(date_time) >= 2 THEN date_time END AS converted,
        converted - INTERVAL 9 HOUR AS shifted_time
    FROM ({RECORDS}) WHERE doc IS NOT NULL"""

AUDIT_LINES_SQL = """
    SELECT msg_offset,
        'Received message: ' || replace(replace(coalesce(message, 'null'), chr(13), ' '), chr(10), ' ') AS line
    FROM date_records"""
