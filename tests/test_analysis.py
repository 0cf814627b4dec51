"""Tests for rollups, calendar handling and statistics on staged bars and price files."""

from datetime import date, datetime

import numpy as np
import pytest

from marketflow.plans.analysis import bars, closes, daily, exports, sql
from marketflow.session import BLOCK_ROWS_CONF
from marketflow.sources.store import Store
from tests.support import (
    assert_matches_sql,
    job_name,
    get_query_plan,
    random_walk,
    collect_sorted_rows,
    write_closes,
    write_table,
)

# Jobs with special handling for skewed tickers, followed by those without.
SPLITTING_JOBS = [
    (bars.minute_to_daily_bars, sql.DAILY_BARS_SQL),
    (daily.daily_close_interpolation, sql.INTERPOLATED_CLOSES_SQL),
    (closes.moving_averages_full_window, sql.FULL_WINDOW_AVERAGES_SQL),
    (closes.close_differences, sql.CLOSE_DIFFERENCES_SQL),
    (closes.close_box_plot, sql.BOX_PLOTS_SQL),
    (closes.close_outliers, sql.OUTLIERS_SQL),
    (closes.close_autocorrelation, sql.AUTOCORRELATIONS_SQL),
    (exports.moving_average_export, sql.STAR_AVERAGES_SQL),
]
OTHER_JOBS = [
    (bars.intraday_bar_rollup, sql.INTRADAY_BARS_SQL),
    (bars.latest_bars_preview, sql.LATEST_BARS_SQL),
    (bars.target_date_bars, sql.TARGET_DATE_BARS_SQL),
    (bars.history_today_split, sql.HISTORY_AND_TODAY_SQL),
    (daily.previous_business_day_close, sql.PREVIOUS_BUSINESS_DAY_CLOSES_SQL),
    (daily.seasonal_decomposition, sql.SEASONAL_PARTS_SQL),
    (daily.price_history_clean, sql.DAILY_PRICES_SQL),
    (daily.business_day_fill, sql.BUSINESS_DAY_PRICES_SQL),
]


@pytest.mark.parametrize("job, expected", SPLITTING_JOBS + OTHER_JOBS, ids=job_name)
def test_job_matches_sql(spark, sample, job, expected):
    assert_matches_sql(job(spark, sample), expected, sample)


@pytest.mark.parametrize("job, expected", SPLITTING_JOBS, ids=job_name)
def test_job_matches_sql_with_skewed_tickers(
    spark, sample, small_blocks, job, expected
):
    assert_matches_sql(job(spark, sample), expected, sample)


def test_full_analysis_writes_consistent_results(
    spark, small_sample, output_dir, any_blocks
):
    overview_df = exports.ticker_analysis_run(spark, small_sample, output_dir)
    tickers = assert_matches_sql(overview_df, sql.TICKER_OVERVIEW_SQL, small_sample)
    store = Store(spark, output_dir)
    assert_matches_sql(store.read("box_plots"), sql.BOX_PLOTS_SQL, small_sample)
    assert_matches_sql(
        store.read("autocorrelations"), sql.AUTOCORRELATIONS_SQL, small_sample
    )
    assert_matches_sql(
        store.read("moving_averages"),
        f"SELECT * EXCLUDE (row_no, n) FROM ({sql.CLOSES})",
        small_sample,
    )
    assert (
        store.read("stationarity_tests").where("diff_order = 0").count()
        == tickers.num_rows
    )
    assert {"partial_autocorrelations", "seasonal_decomposition"} < set(store.tables())


@pytest.mark.parametrize(
    "job",
    [
        closes.moving_averages_full_window,
        closes.close_autocorrelation,
        closes.close_box_plot,
        closes.stationarity_test,
        bars.intraday_bar_rollup,
        daily.seasonal_decomposition,
        daily.business_day_fill,
    ],
)
def test_job_shuffles_once_without_skew(spark, sample, job):
    assert get_query_plan(job(spark, sample)).count(") Exchange") == 1


def test_series_scan_prunes_unused_columns(spark, sample):
    plan = get_query_plan(closes.moving_averages_full_window(spark, sample))
    assert (
        "ReadSchema: struct<bar_id:bigint,ticker:string,bar_time:timestamp_ntz,close_price:double>"
        in plan
    )


def test_date_and_timeframe_filters_are_pushed_down(spark, sample):
    assert "GreaterThanOrEqual(bar_time,2024-12-27T00:00)" in get_query_plan(
        bars.target_date_bars(spark, sample)
    )
    assert "EqualTo(timeframe,1d)" in get_query_plan(
        closes.close_differences(spark, sample, timeframe="1d")
    )


def test_box_plot_handles_short_and_constant_series(spark, data_dir):
    write_closes(data_dir, {"A": [1, 2, 3, 10], "B": [5], "C": [0, 0, 0]})
    assert collect_sorted_rows(closes.close_box_plot(spark, data_dir)) == [
        ("A", 4, 1.75, 2.5, 4.75, 1.0, 4.75, 1),
        ("B", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ("C", 3, 0.0, 0.0, 0.0, 0.0, 0.0, 0),
    ]


def test_sketch_assisted_quartiles_are_exact_for_long_series(spark, data_dir, setting):
    setting(BLOCK_ROWS_CONF, "5000")
    series = {
        "DISTINCT": random_walk(30_002, 1),
        "TIED": random_walk(12_000, 2).round(),
    }
    write_closes(data_dir, series)
    for ticker, *quartiles in collect_sorted_rows(
        closes.close_box_plot(spark, data_dir), "ticker", "q1", "median", "q3"
    ):
        assert quartiles == pytest.approx(
            np.percentile(series[ticker], [25, 50, 75]), abs=1e-12
        )


def test_approximate_quartile_rank_error_is_within_one_percent(spark, data_dir):
    values = random_walk(20_000, 3)
    rows = [
        *(dict(ticker="A", close_price=close) for close in values),
        dict(ticker="A"),
        dict(close_price=1.0),
    ]
    write_table(data_dir, "stock_data", rows)
    ((ticker, n, min_close, *quartiles, max_close),) = collect_sorted_rows(
        closes.close_quartiles_approx(spark, data_dir)
    )
    assert (ticker, n, min_close, max_close) == (
        "A",
        len(values),
        values.min(),
        values.max(),
    )
    assert [np.mean(values <= quartile) for quartile in quartiles] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.01
    )


def test_gaps_are_linearly_interpolated(spark, data_dir):
    observed = [
        dict(bar_id=day, bar_time=datetime(2024, 1, day), close_price=float(day))
        for day in (1, 4)
    ]
    write_table(
        data_dir,
        "stock_data",
        [bar | dict(ticker="A", timeframe="1d") for bar in observed],
    )
    filled = collect_sorted_rows(daily.daily_close_interpolation(spark, data_dir))
    assert filled == [
        ("A", date(2024, 1, day), day, day in (2, 3)) for day in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize("piece_bytes", ["1000", "60"])
def test_parses_price_files_and_reports_invalid_records(
    spark, tmp_path, output_dir, setting, piece_bytes
):
    setting("spark.sql.files.maxPartitionBytes", piece_bytes)
    # The invalid lines are synthetic test data.
    lines = [
        '"Date","Price","Open","High","Low","Vol.","Change %"',
        '"01/08/2024","1,234.50","1","2","3","12.5M","-0.53%"',
        '"01/08/2024","9","9","9","9","9","9%"',
        '"02/30/2024","9","9","9","9","9","9%"',
        '"01/06/2024","7","7","7","7","7K","7%"',
        '"01/04/2024","5","N/A","5","5","-","5%"',
    ]
    csv_dir = tmp_path / "price files"
    csv_dir.mkdir()
    (csv_dir / "A+B Historical Data.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig"
    )

    cleaned_df = daily.price_history_clean(spark, "unused", output_dir, str(csv_dir))
    assert collect_sorted_rows(cleaned_df.drop("line_id"))[-1] == (
        "A+B",
        date(2024, 1, 8),
        1234.5,
        1,
        2,
        3,
        12_500_000,
        -0.53,
    )
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read("rejected_lines"), "line_id", "reason") == [
        (2, "repeated_date"),
        (3, "bad_date"),
    ]
    assert {
        column
        for column, count in collect_sorted_rows(store.read("unreadable_cells"))
        if count
    } == {"open_price", "volume"}

    filled = collect_sorted_rows(
        daily.business_day_fill(spark, "unused", str(csv_dir)),
        "price_date",
        "price",
        "open_price",
    )
    assert filled == [
        (date(2024, 1, 4), 5, 1),
        (date(2024, 1, 5), 5, 1),
        (date(2024, 1, 8), 1234.5, 1),
    ]
