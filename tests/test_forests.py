"""Tests for per-ticker random forests, evaluated on holdout dates."""

import numpy as np
import pandas as pd
import pytest

from marketflow.models.trees import sum_tree_predictions
from marketflow.operators.forests import fit_predict_forests
from marketflow.plans.forecasting import forests
from marketflow.sources.store import Store
from tests.support import collect_sorted_rows, write_table

DATES = pd.bdate_range("2023-10-02", periods=123).date
PRICES = (100 + 20 * np.sin(np.arange(len(DATES)) / 4)).round(2)
FEATURES = np.column_stack(
    [
        PRICES + 0.5,
        PRICES + 1,
        PRICES - 1,
        np.full(len(DATES), 1e3),
        np.zeros(len(DATES)),
    ]
)


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory) -> str:
    """Write one trainable ticker (with a synthetic duplicate date and malformed line) and three tickers to skip."""
    lines = [
        dict(
            date_text=f"{day:%m/%d/%Y}",
            price_text=str(price),
            volume_text="1K",
            change_text="0%",
        )
        | dict(zip(("open_text", "high_text", "low_text"), map(str, features)))
        for day, price, features in zip(DATES, PRICES, FEATURES)
    ]
    lines_by_ticker = {
        "WAVE": [*lines[::-1], lines[0] | {"price_text": "999"}, {"date_text": "Date"}],
        "FEW": lines[:9],
        "NO_VOLUME": [line | {"volume_text": "-"} for line in lines],
        "NO_DATES": [{}],
    }
    input_dir = str(tmp_path_factory.mktemp("prices"))
    rows = [
        line | {"ticker": ticker}
        for ticker, ticker_lines in lines_by_ticker.items()
        for line in ticker_lines
    ]
    write_table(
        input_dir,
        "price_history",
        [line | {"line_id": i} for i, line in enumerate(rows)],
    )
    return input_dir


def test_holdout_predictions_are_accurate(spark, files, output_dir, any_blocks):
    predictions = (
        forests.forest_price_holdout(spark, files, output_dir)
        .toPandas()
        .sort_values("price_date")
    )
    year_indices = np.flatnonzero([day.year == 2024 for day in DATES])
    assert list(predictions["price_date"]) == list(DATES[year_indices])
    assert list(predictions["in_training"]) == list(year_indices < 98)
    np.testing.assert_array_equal(predictions["actual"], PRICES[year_indices])
    np.testing.assert_allclose(
        predictions["predicted"], predictions["actual"], rtol=0.01
    )
    store = Store(spark, output_dir)
    skip_reasons = {
        "FEW": "too_few_days",
        "NO_DATES": "too_few_days",
        "NO_VOLUME": "empty_column",
    }
    assert dict(collect_sorted_rows(store.read("skipped_tickers"))) == skip_reasons
    assert store.read("metrics").first()["r2"] > 0.99


def test_cross_validation_scores_out_of_fold_predictions(spark, files):
    metrics = (
        forests.forest_cross_validation(spark, files).toPandas().sort_values("fold")
    )
    folds = np.array_split(np.arange(len(DATES)), 5)
    expected_rmse = []
    for fold in folds:
        train_idx = np.delete(np.arange(len(DATES)), fold)
        prediction_sums = sum_tree_predictions(
            FEATURES[train_idx], PRICES[train_idx], FEATURES[fold], range(100), 42
        )
        expected_rmse.append(
            np.sqrt(np.mean((prediction_sums / 100 - PRICES[fold]) ** 2))
        )
    assert list(zip(metrics["first_date"], metrics["days"])) == [
        (DATES[fold[0]], len(fold)) for fold in folds
    ]
    np.testing.assert_allclose(metrics["rmse"], expected_rmse)
    np.testing.assert_allclose(metrics["mean_rmse"], np.mean(expected_rmse))
    assert (metrics["accuracy_2024"] > 0.99).all()


def test_each_fit_trains_on_its_own_rows_without_pandas_conversion(spark):
    train_rows = [
        ("A", fit, DATES[i], 10.0 * fit, i, None, True, False)
        for fit in (1, 2, 3)
        for i in range(4)
    ]
    test_rows = [
        ("A", fit, DATES[4], None, 2, line, False, True)
        for fit in (1, 2, 4)
        for line in (None, 2**53 + 1)
    ]
    ddl = "ticker STRING, fit INT, price_date DATE, price DOUBLE, day INT, line BIGINT, learn BOOLEAN, predict BOOLEAN"
    result_df = fit_predict_forests(
        spark.createDataFrame(train_rows + test_rows, ddl).selectExpr("*", "5 AS n"),
        ["day"],
    )
    expected = {(fit, line): 10.0 * fit for fit in (1, 2) for line in (None, 2**53 + 1)}
    assert {
        (row.fit, row.line): row.predicted for row in result_df.collect()
    } == expected
    assert "InPandas" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_next_year_forecast_forward_fills_latest_features(spark, files, output_dir):
    forecast = (
        forests.forest_next_year_forecast(spark, files, output_dir)
        .toPandas()
        .sort_values("forecast_date")
    )
    dates = pd.bdate_range("2025-01-01", "2025-12-31")
    assert list(zip(forecast["forecast_date"], forecast["day_of_year"])) == list(
        zip(dates.date, dates.dayofyear)
    )
    np.testing.assert_array_equal(
        forecast[list(forests.FEATURES)].drop_duplicates(), FEATURES[-1:]
    )
    np.testing.assert_allclose(forecast["predicted"], PRICES[-1], rtol=0.02)
    assert Store(spark, output_dir).read("fold_errors").count() == 5


def test_training_error_is_low_on_sample_data(spark, sample):
    predictions = (
        forests.forest_price_holdout(spark, sample)
        .where("in_training AND actual != 0")
        .toPandas()
    )
    assert (predictions["predicted"] / predictions["actual"] - 1).abs().median() < 0.01
