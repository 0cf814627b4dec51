"""Small test cases with hand-computed expected results, independent of any reference implementation."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from marketflow.plans.analysis.bars import intraday_bar_rollup
from marketflow.plans.analysis.daily import seasonal_decomposition
from marketflow.plans.warehouse import quality, reports
from marketflow.schemas import BAR_VALUE_COLUMNS
from marketflow.streaming.changes import change_apply_stream
from marketflow.streaming.daily import daily_bars_stream
from marketflow.tables.dimensions import PARENTS
from tests.support import (
    list_data_files,
    collect_sorted_rows,
    make_tick_message,
    write_table,
)

TEN_AM = datetime(2024, 3, 1, 10)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    members = [
        dict(dim_kind="country", member_id="a", member_name="Aland", continent="North"),
        dict(dim_kind="country", member_id="b", member_name="Beland"),
        dict(dim_kind="sector", member_id="a", member_name="Energy"),
        dict(dim_kind="sector", member_id="b", member_name="Food"),
        dict(dim_kind="industry", member_id="a", member_name="Baking", sector_id="b"),
        dict(
            dim_kind="company",
            member_id="a",
            member_name="Broker",
            founded_year=0,
            sector_id="gone",
        ),
        dict(
            dim_kind="company",
            member_id="b",
            member_name="Issuer",
            founded_year=-5,
            industry_id="a",
        ),
        dict(
            dim_kind="exchange",
            member_id="a",
            member_name="Floor",
            founded_year=1,
            country_id="b",
        ),
        dict(dim_kind="interest_rate", member_id="a", measure=2.0),
        dict(dim_kind="interest_rate", member_id="b", measure=5.0),
        dict(dim_kind="exchange_rate", member_id="a", measure=0.0),
        dict(dim_kind="economic_indicator", member_id="a", measure=-0.5),
    ]
    base_trade = dict(transaction_id="T", transaction_time=TEN_AM, price=10.0, volume=1)
    base_trade |= {f"{parent}_id": "a" for parent in PARENTS["trade"]}
    overrides = [
        {},
        {},
        dict(price=99.0),
        dict(
            transaction_id="U",
            price=20.0,
            volume=None,
            stock_id="b",
            interest_rate_id="b",
        ),
        dict(transaction_time=datetime(2024, 4, 1), price=None, volume=7),
        dict(transaction_id=None, stock_id="a ", price=-3.0),
        dict(transaction_id=None, stock_id="a ", price=-1.0, sector_id=None),
    ]
    stocks = [
        dict(stock_id=key, stock_symbol=key.upper(), company_id="b", exchange_id=key)
        for key in "ab"
    ]
    write_table(warehouse_dir, "dim_members", members)
    write_table(warehouse_dir, "dim_stocks", stocks)
    write_table(
        warehouse_dir, "stock_data", [dict(bar_id=4, ticker="", bar_time=TEN_AM)]
    )
    write_table(
        warehouse_dir,
        "market_trades",
        [base_trade | row | {"load_seq": i} for i, row in enumerate(overrides)],
    )
    return warehouse_dir


def test_reports_not_null_violations(spark, warehouse):
    assert collect_sorted_rows(
        quality.not_null_violations(spark, warehouse).where("null_rows > 0")
    ) == [
        ("market_trades", "sector_id", 7, 1, 6),
        ("market_trades", "transaction_id", 7, 2, 5),
        ("stock_data", "timeframe", 1, 1, 4),
    ]


def test_reports_duplicate_primary_keys(spark, warehouse):
    assert collect_sorted_rows(quality.primary_key_violations(spark, warehouse)) == [
        ("T", TEN_AM, 3, 2, 0, 2)
    ]


def test_reports_foreign_key_violations(spark, warehouse):
    assert collect_sorted_rows(
        quality.foreign_key_violations(spark, warehouse).where("orphan_rows > 0")
    ) == [
        ("company", "sector_id", 1, 1, 1),
        ("stock", "exchange_id", 2, 1, 1),
        ("trade", "stock_id", 7, 2, 1),
    ]


def test_reports_out_of_range_values(spark, warehouse):
    assert collect_sorted_rows(
        quality.range_check_violations(spark, warehouse).where("violations > 0")
    ) == [
        ("company", "founded_year", 2, 2, -5.0),
        ("economic_indicator", "measure", 1, 1, -0.5),
        ("trade", "price", 7, 2, -3.0),
    ]


def test_aggregates_trades_by_sector_and_quarter(spark, warehouse):
    assert collect_sorted_rows(reports.sector_quarter_summary(spark, warehouse)) == [
        ("a", "a", 2024, 1, "Energy", "North", 2, 2, 15.0, 1, 3.5),
        ("a", "a", 2024, 2, "Energy", "North", 1, 1, None, 7, 2.0),
    ]


def test_snowflake_join_resolves_nested_dimensions(spark, warehouse):
    rows = collect_sorted_rows(reports.trade_snowflake_join(spark, warehouse))
    shared = ("Aland", "North", "Floor", 2.0, 0.0, -0.5)
    assert rows[0] == (
        0,
        10.0,
        1,
        2024,
        1,
        "A",
        "Broker",
        "Baking",
        "Energy",
        *shared,
        "Issuer",
        "Food",
        "Beland",
    )
    assert rows[6] == (
        6,
        -1.0,
        1,
        2024,
        1,
        None,
        "Broker",
        "Baking",
        None,
        *shared,
        None,
        None,
        "Beland",
    )


def test_seasonal_decomposition_recovers_linear_trend_and_monthly_seasonality(
    spark, data_dir
):
    trend = 100 + 0.5 * np.arange(90)
    seasonal = 3 * np.sin(np.arange(90) * 2 * np.pi / 30)
    bars = [
        dict(bar_id=i, bar_time=TEN_AM + timedelta(i), close_price=close)
        for i, close in enumerate(trend + seasonal)
    ]
    write_table(
        data_dir, "stock_data", [bar | dict(ticker="A", timeframe="1d") for bar in bars]
    )
    components = (
        seasonal_decomposition(spark, data_dir).toPandas().sort_values("bar_date")
    )
    trend_mask = np.where((np.arange(90) >= 15) & (np.arange(90) < 75), 1, np.nan)
    for column, expected in {
        "trend": trend * trend_mask,
        "seasonal": seasonal,
        "residual": 0 * trend_mask,
    }.items():
        np.testing.assert_allclose(components[column], expected, atol=1e-9)


def test_minute_bars_roll_up_into_half_open_windows(spark, data_dir):
    minute_rows = [(0, 5.0, 6.0, 4.0, 5.5, 1), (4, 3.0, 9.0, 2.0, None, 2)]
    minute_rows += [(4, 0.0, 99.0, 0.0, 1.0, 50), (5, 7.0, 8.0, 6.0, 7.5, 4)]
    bars = [
        dict(
            zip(BAR_VALUE_COLUMNS, values),
            bar_id=i,
            ticker="A",
            timeframe="1m",
            bar_time=TEN_AM + timedelta(minutes=minute),
        )
        for i, (minute, *values) in enumerate(minute_rows)
    ]
    write_table(data_dir, "stock_data", bars)
    assert collect_sorted_rows(intraday_bar_rollup(spark, data_dir)) == [
        ("A", "15m", TEN_AM, 3.0, 9.0, 2.0, 7.5, 7, 3),
        ("A", "1h", TEN_AM, 3.0, 9.0, 2.0, 7.5, 7, 3),
        ("A", "5m", TEN_AM, 3.0, 9.0, 2.0, None, 3, 2),
        ("A", "5m", TEN_AM + timedelta(minutes=5), 7.0, 8.0, 6.0, 7.5, 4, 1),
    ]


def test_cdc_applies_highest_change_seq_and_does_not_rewrite_unchanged_partitions(
    spark, data_dir, output_dir
):
    def apply_changes(*events: tuple) -> list[tuple]:
        columns = ("change_seq", "change_type", "bar_id", "new_row")
        write_table(
            data_dir, "stock_changes", [dict(zip(columns, event)) for event in events]
        )
        replica_df = change_apply_stream(spark, data_dir, output_dir, partition_rows=2)
        return collect_sorted_rows(replica_df, "bar_id", "ticker", "last_change_seq")

    write_table(
        data_dir,
        "stock_data",
        [dict(bar_id=bar_id, ticker="OLD") for bar_id in range(4)],
    )
    initial_rows = apply_changes(
        (9, "d", 2, None),
        (7, "u", 3, {"ticker": "NEW"}),
        (5, "d", 3, None),
        (6, "u", 0, None),
    )
    assert initial_rows == [(0, "OLD", None), (1, "OLD", None), (3, "NEW", 7)]
    files_before = list_data_files(output_dir, "replica/id_range=0")
    updated_rows = apply_changes(
        (8, "c", 2, {"ticker": "LATE"}),
        (10, "u", 3, {"ticker": None}),
        (11, "r", 8, {"ticker": "READ"}),
    )
    assert updated_rows == [*initial_rows[:2], (3, None, 10), (8, "READ", 11)]
    assert list_data_files(output_dir, "replica/id_range=0") == files_before


def test_daily_bar_aggregates_only_on_time_minute_bars(spark, data_dir, output_dir):
    def ingest_ticks(*ticks: tuple) -> list[tuple]:
        for offset, minute, hours_late, overrides in ticks:
            event_time = TEN_AM + timedelta(minutes=minute)
            message = dict(
                msg_offset=offset,
                message=make_tick_message(Datetime=str(event_time), **overrides),
            )
            write_table(
                data_dir,
                "tick_messages",
                [message | {"received_at": event_time + timedelta(hours=hours_late)}],
            )
        return collect_sorted_rows(daily_bars_stream(spark, data_dir, output_dir))

    assert ingest_ticks((0, 0, 0, {})) == [
        ("AAA", date(2024, 3, 1), 2.0, 3.5, 1.5, 2.5, 7, TEN_AM, 1)
    ]
    new_ticks = [
        (1, 0, 1, dict(High=50)),
        (2, -1, 24, dict(Open=1, Close=9)),
        (3, 1, 25, {}),
    ]
    new_ticks.append((4, 2, 0, dict(Timeframe="5m")))
    assert ingest_ticks(*new_ticks) == [
        ("AAA", date(2024, 3, 1), 1.0, 3.5, 1.5, 2.5, 14, TEN_AM, 2)
    ]
    assert spark.read.parquet(f"{output_dir}/daily_bars").count() == 1
