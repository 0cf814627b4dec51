"""Linear next-close models on 30-step windows of the close and its moving averages, one model per ticker."""

import json
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketflow.models import CHANNELS, WINDOW_STEPS
from marketflow.models import window_regression as regression
from marketflow.models.early_stopping import (
    MAX_EPOCHS,
    PATIENCE,
    EarlyStopping,
    best_epoch,
)
from marketflow.models.window_regression import Settings
from marketflow.operators.blockwise import Reduction, flat_map, reduce_series
from marketflow.operators.frames import aggregate
from marketflow.operators.rolling import AVERAGE_LOOKBACK, with_moving_averages
from marketflow.operators.scaling import Scaler
from marketflow.operators.series import Series
from marketflow.operators.skew import lookup_join
from marketflow.plans.forecasting.search import (
    BEST_TRIALS,
    SEED,
    TRIALS,
    run_search,
    trial_random,
)
from marketflow.plans.forecasting.training_set import (
    MODELS,
    SCALERS,
    TrainingSet,
    block_examples,
    loss_curves,
    predict,
)
from marketflow.sources.inputs import read_bars
from marketflow.sources.store import Store

_MODEL_SCHEMA = "ticker STRING, n BIGINT, weights ARRAY<DOUBLE>"
_TRIAL_SCHEMA = "ticker STRING, trial_no INT, n_train BIGINT, n_validation BIGINT, settings STRING, val_loss DOUBLE"


def sequence_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Train each ticker's model on the first 80% of its windows and predict the remaining 20%.

    Writes `models`, `scalers`, `predictions`, `metrics` and `skipped_tickers` (those with too little history).
    """
    store = Store.for_job(spark, "sequence_forecast", output_dir)
    dataset = TrainingSet.build(store, read_bars(spark, data_dir, timeframe))

    def train(
        train_moments: np.ndarray, _holdout_moments: np.ndarray, _ticker: str
    ) -> list[dict]:
        return [{"weights": regression.fit(train_moments, Settings())}]

    with store.commit() as commit:
        dataset.save_forecast(commit, _fit_from_moments(dataset, train, _MODEL_SCHEMA))
    return store.read("predictions")


def sequence_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeframe: str | None = None,
    trials: int = TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Run a random hyperparameter search per ticker and flag the trial with the lowest validation loss.

    Writes `trials` and `best_trials`. A restart skips completed trials, and fails if the bars or the seed have
    changed.
    """
    store = Store.for_job(spark, "sequence_model_search", output_dir)
    return _search_hyperparameters(
        store,
        TrainingSet.resume(store, read_bars(spark, data_dir, timeframe), (seed,)),
        trials,
        seed,
    )


def tuned_sequence_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeframe: str | None = None,
    trials: int = TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Tune each ticker's hyperparameters, train with the best ones, and predict the last 20% of its windows.

    Writes the outputs of both `sequence_model_search` and `sequence_forecast`, and resumes like the former.
    """
    store = Store.for_job(spark, "tuned_sequence_forecast", output_dir)
    dataset = TrainingSet.resume(store, read_bars(spark, data_dir, timeframe), (seed,))
    _search_hyperparameters(store, dataset, trials, seed)
    best_trials = store.read(BEST_TRIALS).select(
        "ticker", "trial_no", "settings", "val_loss"
    )

    def flatten_moments(
        train_moments: np.ndarray, _holdout_moments: np.ndarray, _ticker: str
    ) -> list[dict]:
        return [{"inputs": len(train_moments), "moments": train_moments.ravel()}]

    def train(row: dict) -> list[dict]:
        moments = row["moments"].reshape(row["inputs"], -1)
        return [
            row
            | {
                "weights": regression.fit(
                    moments, Settings(**json.loads(row["settings"]))
                )
            }
        ]

    moments = _fit_from_moments(
        dataset,
        flatten_moments,
        "ticker STRING, n BIGINT, inputs INT, moments ARRAY<DOUBLE>",
    )
    with store.commit() as commit:
        dataset.save_forecast(
            commit,
            flat_map(
                lookup_join(moments, best_trials, "ticker", "inner"),
                train,
                _MODEL_SCHEMA,
            ),
        )
    return lookup_join(store.read("predictions"), best_trials, "ticker", "inner")


def sequence_training_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeframe: str | None = None,
    max_epochs: int = MAX_EPOCHS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Train each ticker's model with early stopping; write the per-epoch `history` and the best `models`."""
    store = Store.for_job(spark, "sequence_training_history", output_dir)
    dataset = TrainingSet.build(store, read_bars(spark, data_dir, timeframe))
    early_stopping = EarlyStopping(max_epochs, patience)

    def train(
        train_moments: np.ndarray, val_moments: np.ndarray, _ticker: str
    ) -> list[dict]:
        epochs = regression.descend(train_moments)
        models = []
        val_losses = []
        while not early_stopping.is_done(val_losses):
            models.append(next(epochs))
            val_losses.append(regression.mean_squared_error(val_moments, models[-1]))
        losses = [
            regression.mean_squared_error(train_moments, weights) for weights in models
        ]
        return [
            {
                "weights": models[best_epoch(val_losses) - 1],
                "losses": losses,
                "val_losses": val_losses,
            }
        ]

    with store.commit() as commit:
        trained = commit.cache(
            _fit_from_moments(
                dataset,
                train,
                f"{_MODEL_SCHEMA}, losses ARRAY<DOUBLE>, val_losses ARRAY<DOUBLE>",
            )
        )
        dataset.save_models(commit, trained)
        commit.replace("history", loss_curves(trained))
    return store.read("history")


def next_close_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Train and save each ticker's model on all its windows, then predict its next close with the saved model."""
    store = Store.for_job(spark, "next_close_scoring", output_dir)
    train_on_all_windows(store, read_bars(spark, data_dir, timeframe))
    return score_latest_bars(spark, data_dir, store.root, timeframe)


def train_on_all_windows(store: Store, bars: DataFrame) -> None:
    """Train each ticker's model on all its windows, including the holdout, and save `models` and `scalers`."""
    dataset = TrainingSet.build(store, bars)

    def train(
        train_moments: np.ndarray, holdout_moments: np.ndarray, _ticker: str
    ) -> list[dict]:
        return [
            {"weights": regression.fit(train_moments + holdout_moments, Settings())}
        ]

    with store.commit() as commit:
        dataset.save_models(commit, _fit_from_moments(dataset, train, _MODEL_SCHEMA))


def score_latest_bars(
    spark: SparkSession, data_dir: str, model_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Predict each ticker's next close from its latest 30 bars, with the linear or recurrent models in `model_dir`."""
    model_store = Store(spark, model_dir)
    scaler = Scaler.load(model_store.read(SCALERS), CHANNELS)
    series = Series.of_closes(read_bars(spark, data_dir, timeframe), AVERAGE_LOOKBACK)
    recent_series = series.where(f"row_no > n - {WINDOW_STEPS + AVERAGE_LOOKBACK}")
    windows = aggregate(
        with_moving_averages(recent_series)
        .rows()
        .where(f"n >= {WINDOW_STEPS} AND row_no > n - {WINDOW_STEPS}"),
        ["ticker"],
        last_time="max(bar_time)",
        last_close="max_by(close_price, bar_time)",
        cells=f"flatten(sort_array(collect_list(struct(bar_time, array({', '.join(CHANNELS)}) AS cells))).cells)",
    )

    def score(row: dict) -> list[dict]:
        window = scaler.scale(row["cells"].reshape(1, WINDOW_STEPS, len(CHANNELS)))
        return [
            row | {"predicted": scaler.restore(predict(window, row), "close_price")[0]}
        ]

    schema = (
        "ticker STRING, last_time TIMESTAMP_NTZ, last_close DOUBLE, predicted DOUBLE"
    )
    return flat_map(windows.join(model_store.read(MODELS), "ticker"), score, schema)


def _search_hyperparameters(
    store: Store, dataset: TrainingSet, trials: int, seed: int
) -> DataFrame:
    def run_trials(trial_numbers: range) -> DataFrame:
        def evaluate_trials(
            train_moments: np.ndarray, val_moments: np.ndarray, ticker: str
        ) -> Iterable[dict]:
            for trial_no in trial_numbers:
                settings = Settings.draw(trial_random(seed, ticker, trial_no))
                yield {
                    "trial_no": trial_no,
                    "n_train": regression.example_count(train_moments),
                    "n_validation": regression.example_count(val_moments),
                    "settings": json.dumps(settings._asdict()),
                    "val_loss": regression.mean_squared_error(
                        val_moments, regression.fit(train_moments, settings)
                    ),
                }

        return _fit_from_moments(dataset, evaluate_trials, _TRIAL_SCHEMA)

    return run_search(store, trials, run_trials)


def _fit_from_moments(
    dataset: TrainingSet,
    fit_fn: Callable[[np.ndarray, np.ndarray, str], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Sum each ticker's training and holdout moments across its blocks, then call `fit_fn` to build output rows."""
    scaler = dataset.scaler

    def compute_block_moments(row: dict) -> np.ndarray:
        return np.stack(
            [regression.moments(*examples) for examples in block_examples(row, scaler)]
        )

    def fit_ticker(key: dict, moments: np.ndarray) -> Iterable[dict]:
        return fit_fn(*moments, key["ticker"])

    return reduce_series(
        dataset.blocks, Reduction(compute_block_moments, sum, fit_ticker, schema)
    )
