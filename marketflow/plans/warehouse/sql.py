"""DuckDB reference queries over the input tables. Tests compare their results with the warehouse jobs' output."""

_PARENTS = """
    SELECT dim_kind || '_id' AS column_name, member_id AS parent_id FROM dim_members
    UNION ALL SELECT 'stock_id', stock_id FROM dim_stocks"""

_TRADE_REFERENCES = (
    "interest_rate_id, industry_id, country_id, exchange_id, economic_indicator_id, exchange_rate_id, sector_id, "
    "stock_id, company_id"
)

_FOREIGN_KEY_REFERENCES = f"""
    SELECT entity, row_id, column_name, parent_id, found IS NULL AS orphan FROM (
        SELECT 'trade' AS entity, load_seq::VARCHAR AS row_id, column_name, parent_id
        FROM market_trades UNPIVOT (parent_id FOR column_name IN ({_TRADE_REFERENCES}))
        UNION ALL SELECT 'stock', stock_id, column_name, parent_id
        FROM dim_stocks UNPIVOT (parent_id FOR column_name IN (company_id, exchange_id))
        UNION ALL SELECT dim_kind, member_id, column_name, parent_id
        FROM dim_members UNPIVOT (parent_id FOR column_name IN (industry_id, sector_id, country_id)))
    LEFT JOIN (SELECT *, true AS found FROM ({_PARENTS})) USING (column_name, parent_id)"""

_VALIDATED_LINES = f"""
    WITH unknown AS (
        SELECT try_cast(row_id AS BIGINT) AS load_seq, list(column_name ORDER BY column_name) AS names
        FROM ({_FOREIGN_KEY_REFERENCES}) WHERE entity = 'trade' AND orphan GROUP BY row_id),
    faults AS (
        SELECT market_trades.*, coalesce(names, []) AS unknown_references,
            CASE WHEN transaction_time IS NULL OR list_count([transaction_id, {_TRADE_REFERENCES}]) < 10
                    THEN 'missing_value'
                WHEN year(transaction_time) NOT IN (2023, 2024) THEN 'no_partition'
                WHEN price < 0 OR volume < 0 THEN 'out_of_range'
                WHEN names IS NOT NULL THEN 'unknown_reference' END AS fault
        FROM market_trades LEFT JOIN unknown USING (load_seq))
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER same_trade > 1 THEN 'duplicate_key' END) AS reason
    FROM faults WINDOW same_trade AS (PARTITION BY transaction_id, transaction_time, fault ORDER BY load_seq)"""

FACT = f"SELECT * FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"

LOADED_TRADES_SQL = f"""
    SELECT transaction_id, transaction_time, load_seq, stock_id, company_id, price, volume, transaction_type,
        year(transaction_time)::INT AS partition_year
    FROM ({FACT})"""

REJECTED_LINES_SQL = f"""
    SELECT load_seq, transaction_id, transaction_time, reason, unknown_references
    FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"""

STOCK_SUMMARY_SQL = f"""
    SELECT stock_id, avg(price) AS avg_price, sum(volume)::BIGINT AS total_volume FROM ({FACT}) GROUP BY stock_id"""

PARTITION_ROWS_SQL = f"""
    SELECT 'fact_stock_market_' || years.range AS partition_name, count(load_seq) AS row_count
    FROM range(2023, 2025) years LEFT JOIN ({FACT}) ON year(transaction_time) = years.range GROUP BY ALL"""

YEARLY_DISTINCT_COUNTS_SQL = """
    SELECT year(transaction_time)::INT AS trade_year, count(*) AS lines,
        count(DISTINCT (transaction_id, transaction_time)) FILTER (transaction_id IS NOT NULL) AS trades,
        count(DISTINCT stock_id) AS stocks, count(DISTINCT transaction_time) AS times
    FROM market_trades WHERE transaction_time IS NOT NULL GROUP BY trade_year"""

TIME_DIMENSION_SQL = """
    SELECT t AS transaction_time, year(t)::INT AS year, quarter(t)::INT AS quarter, month(t)::INT AS month,
        day(t)::INT AS day, isodow(t)::INT AS day_of_week, hour(t)::INT AS hour, minute(t)::INT AS minute
    FROM (SELECT DISTINCT transaction_time AS t FROM market_trades WHERE transaction_time IS NOT NULL)"""


def _member_join_sql(alias: str, kind: str, foreign_key: str) -> str:
    return f"LEFT JOIN dim_members {alias} ON {alias}.dim_kind = '{kind}' AND {alias}.member_id = {foreign_key}"


FLATTENED_TRADES_SQL = f"""
    SELECT load_seq, price, volume, year(transaction_time)::INT AS trade_year,
        quarter(transaction_time)::INT AS trade_quarter, stock_symbol, company.member_name AS company_name,
        industry.member_name AS industry_name, sector.member_name AS sector_name, country.member_name AS country_name,
        country.continent, venue.member_name AS exchange_name, interest.measure AS interest_rate,
        currency.measure AS exchange_rate, economy.measure AS indicator_value, issuer.member_name AS issuer_name,
        issuer_sector.member_name AS issuer_sector_name, venue_country.member_name AS exchange_country_name
    FROM market_trades trade LEFT JOIN dim_stocks stock USING (stock_id)
    {_member_join_sql("company", "company", "trade.company_id")}
    {_member_join_sql("industry", "industry", "trade.industry_id")}
    {_member_join_sql("sector", "sector", "trade.sector_id")}
    {_member_join_sql("country", "country", "trade.country_id")}
    {_member_join_sql("venue", "exchange", "trade.exchange_id")}
    {_member_join_sql("interest", "interest_rate", "trade.interest_rate_id")}
    {_member_join_sql("currency", "exchange_rate", "trade.exchange_rate_id")}
    {_member_join_sql("economy", "economic_indicator", "trade.economic_indicator_id")}
    {_member_join_sql("issuer", "company", "stock.company_id")}
    {_member_join_sql("issuer_industry", "industry", "issuer.industry_id")}
    {_member_join_sql("issuer_sector", "sector", "issuer_industry.sector_id")}
    {_member_join_sql("venue_country", "country", "venue.country_id")}"""

SECTOR_QUARTERS_SQL = f"""
    SELECT trade.sector_id, trade.country_id, year(transaction_time)::INT AS trade_year,
        quarter(transaction_time)::INT AS trade_quarter, sector.member_name AS sector_name, country.continent,
        count(*) AS trades, count(DISTINCT stock_id) AS stocks, avg(price) AS avg_price,
        sum(volume)::BIGINT AS total_volume, avg(interest.measure) AS avg_interest_rate
    FROM ({FACT}) trade
    {_member_join_sql("sector", "sector", "trade.sector_id")}
    {_member_join_sql("country", "country", "trade.country_id")}
    {_member_join_sql("interest", "interest_rate", "trade.interest_rate_id")}
    GROUP BY ALL"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows,
        count(*) - count({column}) AS null_rows, min({id_column}) FILTER ({column} IS NULL) AS first_id FROM {table}"""
    for table, id_column, columns in (
        (
            "market_trades",
            "load_seq",
            f"transaction_id, transaction_time, {_TRADE_REFERENCES}",
        ),
        ("stock_data", "bar_id", "ticker, bar_time, timeframe"),
    )
    for column in columns.split(", ")
)

DUPLICATE_KEYS_SQL = f"""
    SELECT transaction_id, transaction_time, count(*) AS copies,
        count(DISTINCT (price, volume, transaction_type, {_TRADE_REFERENCES})) AS versions,
        min(load_seq) AS first_seq, max(load_seq) AS last_seq
    FROM market_trades WHERE transaction_id IS NOT NULL AND transaction_time IS NOT NULL
    GROUP BY ALL HAVING copies > 1"""

ORPHAN_COUNTS_SQL = f"""
    WITH declared AS (
        SELECT entity, unnest(string_split(columns, ', ')) AS column_name
        FROM (VALUES ('trade', '{_TRADE_REFERENCES}'), ('stock', 'company_id, exchange_id'),
            ('company', 'industry_id, sector_id, country_id'), ('industry', 'sector_id'), ('exchange', 'country_id'),
            ('interest_rate', 'country_id'), ('economic_indicator', 'country_id')) rules(entity, columns))
    SELECT entity AS child, column_name, count(parent_id) AS checked_rows, count(*) FILTER (orphan) AS orphan_rows,
        count(DISTINCT parent_id) FILTER (orphan) AS orphan_values
    FROM declared LEFT JOIN ({_FOREIGN_KEY_REFERENCES}) USING (entity, column_name) GROUP BY ALL"""

RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, '{column}' AS column_name, count(*) AS checked_rows,
        count(*) FILTER ({column} {violation_condition}) AS violations,
        (min({column}) FILTER ({column} {violation_condition}))::DOUBLE AS worst_value
        FROM {table or f"dim_members WHERE dim_kind = '{entity}'"}"""
    for entity, table, column, violation_condition in (
        ("company", None, "founded_year", "<= 0"),
        ("exchange", None, "founded_year", "<= 0"),
        ("economic_indicator", None, "measure", "< 0"),
        ("exchange_rate", None, "measure", "< 0"),
        ("interest_rate", None, "measure", "< 0"),
        ("stock", "dim_stocks", "market_cap", "< 0"),
        ("trade", "market_trades", "price", "< 0"),
        ("trade", "market_trades", "volume", "< 0"),
    )
)

CASCADED_REJECTS_SQL = f"""
    WITH RECURSIVE links AS ({_FOREIGN_KEY_REFERENCES}),
    faulty AS (
        SELECT entity, row_id FROM links WHERE orphan
        UNION SELECT dim_kind, member_id FROM dim_members WHERE founded_year <= 0 OR measure < 0
        UNION SELECT 'stock', stock_id FROM dim_stocks WHERE market_cap < 0
        UNION SELECT 'trade', load_seq::VARCHAR FROM market_trades WHERE price < 0 OR volume < 0),
    rejected AS (
        SELECT entity, row_id, [entity || row_id] AS trail FROM faulty
        UNION
        SELECT links.entity, links.row_id, list_append(trail, links.entity || links.row_id)
        FROM rejected JOIN links ON links.column_name = rejected.entity || '_id' AND links.parent_id = rejected.row_id
        WHERE NOT list_contains(trail, links.entity || links.row_id))
    SELECT entity, row_id, (min(len(trail)) - 1)::INT AS reject_round FROM rejected GROUP BY ALL"""

LOOKED_UP_TRADES_SQL = """
    SELECT load_seq, transaction_id, transaction_time, stock_id, price, volume FROM market_trades
    WHERE year(transaction_time) = 2024 AND quarter(transaction_time) = 2
        AND volume >= 100 AND transaction_type = 'SELL'
"""
