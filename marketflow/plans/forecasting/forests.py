"""Per-ticker random forests that predict the daily price from the other columns of the price file."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.calendars import business_days
from marketflow.operators.forests import fit_predict_forests
from marketflow.operators.frames import aggregate, union_all, with_columns
from marketflow.operators.metrics import error_metrics
from marketflow.operators.price_files import PRICE_COLUMNS, business_day_prices
from marketflow.operators.splits import FOLDS, fold_number, is_held_out
from marketflow.sources.store import Commit, Store
from marketflow.sources.text_files import read_price_history

FEATURES = ("open_price", "high_price", "low_price", "volume", "change_pct")
MIN_DAYS = 10

# The `fit` column identifies each of a ticker's models: the validation fold number, or this ID for the final model.
_FINAL_FIT_ID = 0


def forest_price_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2024,
    csv_dir: str | None = None,
) -> DataFrame:
    """Train on the first 80% of each ticker's days, then write the `predictions` for `year` and their `metrics`."""
    store = Store.for_job(spark, "forest_price_holdout", output_dir)
    with store.commit() as commit:
        prices_df = _prepare_training_days(
            commit, read_price_history(spark, data_dir, csv_dir)
        )
        splits_df = prices_df.selectExpr(
            "*",
            *_split_flag_exprs(
                _FINAL_FIT_ID, f"NOT {is_held_out()}", f"year(price_date) = {year}"
            ),
        )
        predictions_df = fit_predict_forests(splits_df, FEATURES).selectExpr(
            "ticker",
            "price_date",
            "price AS actual",
            "learn AS in_training",
            "predicted",
        )
        commit.replace("predictions", commit.cache(predictions_df))
        commit.replace("metrics", error_metrics(predictions_df))
    return store.read("predictions")


def forest_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2024,
    csv_dir: str | None = None,
) -> DataFrame:
    """Cross-validate on five contiguous folds, refit on all days and evaluate on `year`.

    Writes `fold_errors` and the refitted model's `predictions` and `metrics`. All six fits run in parallel.
    """
    store = Store.for_job(spark, "forest_cross_validation", output_dir)
    with store.commit() as commit:
        prices_df = _prepare_training_days(
            commit, read_price_history(spark, data_dir, csv_dir)
        )
        refit_df = prices_df.selectExpr(
            "*", *_split_flag_exprs(_FINAL_FIT_ID, "true", f"year(price_date) = {year}")
        )
        predictions_df = commit.cache(
            fit_predict_forests(
                refit_df.unionByName(_with_fold_split_flags(prices_df)), FEATURES
            )
        )
        final_predictions_df = predictions_df.where(
            f"fit = {_FINAL_FIT_ID}"
        ).selectExpr("ticker", "price_date", "price AS actual", "predicted")
        commit.replace("fold_errors", _compute_fold_errors(predictions_df))
        commit.replace("predictions", final_predictions_df)
        commit.replace("metrics", error_metrics(final_predictions_df))
    accuracy_df = store.read("metrics").selectExpr(
        "ticker", f"accuracy AS accuracy_{year}"
    )
    return store.read("fold_errors").join(accuracy_df, "ticker", "left")


def forest_next_year_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    csv_dir: str | None = None,
) -> DataFrame:
    """Forecast every business day of `year` from the day of year and each ticker's latest feature values.

    Writes the `forecasts`, and the model's cross-validated `fold_errors` as a measure of their reliability.
    """
    store = Store.for_job(spark, "forest_next_year_forecast", output_dir)
    with store.commit() as commit:
        prices_df = _prepare_training_days(
            commit, read_price_history(spark, data_dir, csv_dir)
        )
        train_df = prices_df.where(f"NOT {is_held_out()}").selectExpr(
            "*", *_split_flag_exprs(_FINAL_FIT_ID, "true", "false")
        )
        future_df = with_columns(
            prices_df.where("row_no = n"), price_date=f"explode({business_days(year)})"
        )
        splits_df = union_all(
            [
                train_df,
                future_df.selectExpr(
                    "*", *_split_flag_exprs(_FINAL_FIT_ID, "false", "true")
                ),
                _with_fold_split_flags(prices_df),
            ]
        )
        features_df = splits_df.selectExpr("*", "dayofyear(price_date) AS day_of_year")
        predictions_df = commit.cache(
            fit_predict_forests(features_df, [*FEATURES, "day_of_year"])
        )
        forecasts_df = predictions_df.where(f"fit = {_FINAL_FIT_ID}").selectExpr(
            "ticker",
            "price_date AS forecast_date",
            "day_of_year",
            *FEATURES,
            "predicted",
        )
        commit.replace(
            "forecasts", forecasts_df.sortWithinPartitions("ticker", "forecast_date")
        )
        commit.replace("fold_errors", _compute_fold_errors(predictions_df))
    return store.read("forecasts")


def _prepare_training_days(commit: Commit, raw_df: DataFrame) -> DataFrame:
    """Return gap-filled, numbered business-day prices for trainable tickers. Record the rest in `skipped_tickers`."""
    ticker_window = "PARTITION BY ticker ORDER BY price_date"
    prices_df = business_day_prices(raw_df).selectExpr(
        "* EXCEPT (had_line)",
        f"row_number() OVER ({ticker_window}) AS row_no",
        f"count(*) OVER ({ticker_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n",
    )
    not_null_expr = " AND ".join(f"{column} IS NOT NULL" for column in PRICE_COLUMNS)
    tickers_df = (
        raw_df.select("ticker")
        .distinct()
        .join(commit.cache(prices_df).where("row_no = 1"), "ticker", "left")
    )
    reason_expr = f"CASE WHEN coalesce(n, 0) < {MIN_DAYS} THEN 'too_few_days' WHEN NOT ({not_null_expr}) THEN 'empty_column' END"
    commit.replace(
        "skipped_tickers",
        tickers_df.selectExpr("ticker", f"{reason_expr} AS reason").where(
            "reason IS NOT NULL"
        ),
    )
    return prices_df.where(f"n >= {MIN_DAYS} AND {not_null_expr}")


def _split_flag_exprs(
    fit_id: int | str, train_condition: str, predict_condition: str
) -> tuple[str, ...]:
    return (
        f"{fit_id} AS fit",
        f"{train_condition} AS learn",
        f"{predict_condition} AS predict",
    )


def _with_fold_split_flags(prices_df: DataFrame) -> DataFrame:
    folds_df = prices_df.selectExpr(
        "*", f"{fold_number()} AS fold", f"explode(sequence(1, {FOLDS})) AS left_out"
    )
    return folds_df.selectExpr(
        *prices_df.columns,
        *_split_flag_exprs("left_out", "fold != left_out", "fold = left_out"),
    )


def _compute_fold_errors(predictions_df: DataFrame) -> DataFrame:
    errors_df = aggregate(
        predictions_df.where(f"fit != {_FINAL_FIT_ID}").withColumnRenamed(
            "fit", "fold"
        ),
        ["ticker", "fold"],
        first_date="min(price_date)",
        days="count(*)",
        rmse="sqrt(avg(pow(price - predicted, 2)))",
    )
    return errors_df.selectExpr(
        "*", "avg(rmse) OVER (PARTITION BY ticker) AS mean_rmse"
    )
