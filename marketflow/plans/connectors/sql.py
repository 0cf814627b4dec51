"""DuckDB reference queries. Tests compare their results with the connector jobs' output, excluding messages."""

from marketflow.streaming.sql import RECORDS, unwrapped_records_sql

SHIFTED_EPOCHS_SQL = f"""
    SELECT msg_offset, new_millis IS NOT NULL AS shifted, CASE WHEN shifted THEN millis END AS old_millis, new_millis
    FROM (SELECT *, try_cast(millis::HUGEINT - 32400000 AS BIGINT) AS new_millis FROM ({RECORDS}))"""

REPLACED_DATES_SQL = f"""
    SELECT msg_offset, json_exists(doc, '$.date') IS TRUE AS replaced,
        CASE WHEN replaced THEN 9999999999999 END AS new_date
    FROM ({RECORDS})"""

REPLICATED_TRADES_SQL = """
    SELECT * REPLACE (date_trunc('millisecond', transaction_time) - INTERVAL 9 HOUR AS transaction_time)
    FROM market_trades"""


def _converted_times_sql(feed: str, source_sql: str, time_format: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, row_id, value, try_cast(value ->> '$' AS BIGINT) AS millis,
            try_strptime(value ->> '$', '{time_format}') AS parsed,
            CASE WHEN json_type(value) LIKE '%BIGINT' AND millis BETWEEN -62135596800000 AND 253402300799999
                    THEN epoch_ms(millis)
                WHEN year(parsed) >= 1 AND strftime(parsed, '{time_format}') = (value ->> '$') THEN parsed
            END AS converted_time
        FROM ({source_sql}) AS fields(row_id, value)"""


_RECORD_DATES = (
    f"SELECT msg_offset, doc -> '$.date' FROM ({unwrapped_records_sql('date_records')})"
)
_TICK_TIMES = f"SELECT msg_offset, doc -> '$.Datetime' FROM ({unwrapped_records_sql('tick_messages')})"

CONVERTED_TIMES_SQL = f"""
    SELECT feed, row_id,
        CASE WHEN coalesce(json_type(value), 'NULL') = 'NULL' THEN 'missing'
            WHEN converted_time IS NULL THEN 'invalid' ELSE 'converted' END AS status,
        converted_time
    FROM (
        {_converted_times_sql("date_records", _RECORD_DATES, "%Y-%m-%dT%H:%M:%S.%gZ")}
        UNION ALL {_converted_times_sql("tick_messages", _TICK_TIMES, "%Y-%m-%d %H:%M:%S")}
        UNION ALL {_converted_times_sql("price_history", "SELECT line_id, to_json(date_text) FROM price_history", "%m/%d/%Y")})"""
