"""Parse and rank the trial files written by earlier hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.json_text import (
    json_integer,
    json_number,
    parse_json_object,
    json_string,
)
from marketflow.functions.numbers import is_finite
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.ranking import with_row_numbers
from marketflow.sources.store import Partitioning, Store
from marketflow.sources.text_files import read_trial_files

# Captures the ticker and trial number from a trial file's path.
_TRIAL_PATH_PATTERN = r"lstm_stock_model_([^/]+)/trial_(\d+)/trial\.json\z"

_TRIAL_SCHEMA = """STRUCT<
    status: VARIANT, score: DOUBLE, best_step: INT,
    hyperparameters: STRUCT<`values`: MAP<STRING, VARIANT>>,
    metrics: STRUCT<metrics: STRUCT<loss: STRUCT<observations: VARIANT>>>>"""

_IS_CANDIDATE = f"((status = 'COMPLETED' AND {is_finite('score')}) IS TRUE)"
_RANKING_ORDER = ("score", "trial_no", "file_path")

_REPORT_EXPR = r"""concat_ws('\n',
    concat('Ticker: ', ticker),
    concat('Best of ', candidates, ' completed trials: number ', trial_no, ' with validation loss ', score),
    concat('Layers: ', coalesce(STRING(num_layers), 'unknown')),
    transform(layer_units, (units, i) -> concat('Layer ', i + 1, ': ', coalesce(STRING(units), 'unknown'), ' units')),
    concat('Learning rate: ', coalesce(STRING(learning_rate), 'unknown'), '\n')) AS report"""


def parse_trials(files: DataFrame) -> DataFrame:
    """Flatten each trial file into a row, with `readable` false and null fields if it isn't a valid JSON object."""
    trial_files = files.where(f"file_path RLIKE r'{_TRIAL_PATH_PATTERN}'")
    parsed = with_columns(
        with_columns(
            trial_files,
            trial=parse_json_object("content", _TRIAL_SCHEMA, nan_as="null"),
        ),
        settings="trial.hyperparameters.`values`",
        first_loss="try_variant_get(trial.metrics.metrics.loss.observations, '$[0].value[0]')",
    )
    unit_entries = (
        "filter(map_entries(settings), setting -> startswith(setting.key, 'units_'))"
    )
    return parsed.selectExpr(
        "file_path",
        f"regexp_extract(file_path, r'{_TRIAL_PATH_PATTERN}', 1) AS ticker",
        f"try_cast(regexp_extract(file_path, r'{_TRIAL_PATH_PATTERN}', 2) AS INT) AS trial_no",
        "trial IS NOT NULL AS readable",
        f"{json_string('trial.status')} AS status",
        "trial.score",
        "trial.best_step",
        f"{json_integer('settings.num_layers', 'INT')} AS num_layers",
        f"{json_number('settings.learning_rate')} AS learning_rate",
        *(
            f"{json_integer(f'settings.{name}', 'INT')} AS {name}"
            for name in ("units_0", "units_1", "units_2")
        ),
        f"transform({unit_entries}, one -> struct(one.key, {json_integer('one.value', 'INT')} AS units)) AS stored_units",
        f"{json_number('first_loss')} AS train_loss",
    )


def trial_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning_dir: str | None = None,
) -> DataFrame:
    """Write all trials to `leaderboard`, ranking completed ones per ticker, and parse failures to `unreadable_files`."""
    store = Store.for_job(spark, "trial_leaderboard", output_dir)
    with store.commit() as commit:
        parsed = commit.cache(
            parse_trials(read_trial_files(spark, data_dir, tuning_dir)).drop(
                "stored_units"
            )
        )
        trials = parsed.where("readable").drop("readable")
        ranked_trials = with_row_numbers(
            trials.where(_IS_CANDIDATE), "ticker", _RANKING_ORDER
        )
        unranked_trials = trials.where(f"NOT {_IS_CANDIDATE}")
        commit.replace(
            "leaderboard",
            ranked_trials.unionByName(unranked_trials, allowMissingColumns=True),
        )
        commit.replace(
            "unreadable_files",
            parsed.where("NOT readable").select("file_path", "ticker", "trial_no"),
        )
    return store.read("leaderboard")


def best_trial_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning_dir: str | None = None,
    file_per_ticker: bool = False,
) -> DataFrame:
    """Find each ticker's best completed trial, and write its layers, units and learning rate as a text report.

    `reports` has one paragraph per ticker. `file_per_ticker` partitions it by ticker; use it only with few tickers.
    """
    candidates = parse_trials(read_trial_files(spark, data_dir, tuning_dir)).where(
        _IS_CANDIDATE
    )
    trial_struct = (
        f"struct({', '.join(_RANKING_ORDER)}, num_layers, stored_units, learning_rate)"
    )
    top_ranked = aggregate(
        candidates, ["ticker"], candidates="count(*)", best=f"min({trial_struct})"
    ).select("*", "best.*")
    # Expand layers only for the best trials, since the others may have an arbitrarily large num_layers.
    units_expr = "map_from_entries(stored_units)[concat('units_', layer)]"
    layer_units = f"transform(array_repeat(0, num_layers), (unused, layer) -> {units_expr}) AS layer_units"
    best_trials = top_ranked.selectExpr(
        "ticker",
        "candidates",
        "trial_no",
        "score",
        "num_layers",
        layer_units,
        "learning_rate",
    )
    store = Store.for_job(spark, "best_trial_report", output_dir)
    with store.commit() as commit:
        commit.replace("best_trials", commit.cache(best_trials))
        if file_per_ticker:
            commit.replace(
                "reports",
                best_trials.selectExpr(_REPORT_EXPR, "ticker"),
                Partitioning("ticker"),
                "text",
            )
        else:
            commit.replace("reports", best_trials.selectExpr(_REPORT_EXPR), form="text")
    return store.read("best_trials")
