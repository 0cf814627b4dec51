"""Input table schemas and column groups shared across jobs."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("ticker", "bar_time", "timeframe", *BAR_VALUE_COLUMNS)

# Composite keys for bars: TIME_KEY ignores the timeframe, while BAR_KEY includes it.
TIME_KEY = ("bar_time", "ticker")
BAR_KEY = (*TIME_KEY, "timeframe")

BAR_VALUE_SCHEMA = "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, volume BIGINT"
_BAR_SCHEMA = (
    f"ticker STRING, bar_time TIMESTAMP_NTZ, {BAR_VALUE_SCHEMA}, timeframe STRING"
)
MESSAGE_SCHEMA = "msg_offset BIGINT, received_at TIMESTAMP_NTZ, message STRING"

# Metadata key set on the offset column when the source guarantees in-order delivery.
IN_ORDER = "in_order"

INPUT_SCHEMAS = {
    "stock_data": f"bar_id BIGINT, {_BAR_SCHEMA}",
    "tick_messages": MESSAGE_SCHEMA,
    "date_records": MESSAGE_SCHEMA,
    "quote_bars": (
        f"quote_id BIGINT, ticker STRING, timeframe STRING, bar_date DATE, bar_time TIMESTAMP_NTZ, {BAR_VALUE_SCHEMA}"
    ),
    "watchlist": "ticker STRING",
    "ticker_status": "ticker STRING, last_processed_time TIMESTAMP_NTZ",
    "stock_changes": (
        f"change_seq BIGINT, change_type STRING, bar_id BIGINT, changed_at TIMESTAMP_NTZ, new_row STRUCT<{_BAR_SCHEMA}>"
    ),
    "price_history": (
        "line_id BIGINT, ticker STRING, date_text STRING, price_text STRING, open_text STRING, high_text STRING, "
        "low_text STRING, volume_text STRING, change_text STRING"
    ),
    "trial_files": "file_path STRING, content STRING",
    "market_trades": (
        "load_seq BIGINT, transaction_id STRING, price DOUBLE, volume INT, transaction_time TIMESTAMP_NTZ, "
        "interest_rate_id STRING, industry_id STRING, country_id STRING, exchange_id STRING, "
        "economic_indicator_id STRING, exchange_rate_id STRING, sector_id STRING, stock_id STRING, "
        "company_id STRING, transaction_type STRING"
    ),
    "dim_stocks": (
        "stock_id STRING, stock_symbol STRING, company_id STRING, exchange_id STRING, isin STRING, market_cap BIGINT"
    ),
    "dim_members": (
        "member_id STRING, dim_kind STRING, member_name STRING, industry_id STRING, sector_id STRING, "
        "country_id STRING, continent STRING, founded_year INT, ceo_name STRING, measure DOUBLE, "
        "effective_date TIMESTAMP_NTZ, data_source STRING"
    ),
}
