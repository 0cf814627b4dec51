"""Tests for reading hyperparameter search trial files. All malformed files are synthetic."""

import json
from pathlib import Path

import pytest

from marketflow.plans.forecasting import sql
from marketflow.plans.forecasting.trials import best_trial_report, trial_leaderboard
from marketflow.sources.store import Store
from tests.support import assert_matches_sql, collect_sorted_rows


def make_trial(score, status="COMPLETED", **hyperparameters) -> dict:
    loss = {"observations": [{"value": [0.5, 9], "step": 0}, {"value": [9], "step": 1}]}
    return dict(
        hyperparameters={"values": hyperparameters},
        metrics={"metrics": {"loss": loss}},
        score=score,
        status=status,
    )


@pytest.fixture
def tuning_dir(tmp_path) -> str:
    files = {
        "trial_00/trial.json": json.dumps(make_trial(0.001, "RUNNING")),
        "trial_01/trial.json": json.dumps(
            make_trial(0.2, num_layers=2, units_0=64, units_2=32, learning_rate=1),
            indent=2,
        ),
        "trial_02/trial.json": json.dumps(
            make_trial(0.2, num_layers="2", units_0=1.5, learning_rate="0.1")
        ),
        "trial_03/trial.json": json.dumps(
            make_trial("0.1") | {"hyperparameters": [1], "metrics": 7}
        ),
        "trial_04/trial.json": json.dumps(make_trial(0.1))[:-1],
        "search.json": json.dumps(make_trial(0.0)),
    }
    for name, text in files.items():
        path = tmp_path / "tuning" / "lstm_stock_model_A B" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return str(tmp_path / "tuning")


def test_reports_match_sql(spark, sample):
    assert_matches_sql(
        trial_leaderboard(spark, sample), sql.TRIAL_LEADERBOARD_SQL, sample
    )
    assert_matches_sql(best_trial_report(spark, sample), sql.BEST_TRIALS_SQL, sample)


def test_only_completed_trials_with_a_score_are_ranked(spark, tuning_dir, output_dir):
    leaderboard_df = trial_leaderboard(spark, "unused", output_dir, tuning_dir)
    assert collect_sorted_rows(
        leaderboard_df,
        "trial_no",
        "status",
        "place",
        "num_layers",
        "units_0",
        "learning_rate",
        "train_loss",
    ) == [
        (0, "RUNNING", None, None, None, None, 0.5),
        (1, "COMPLETED", 1, 2, 64, 1.0, 0.5),
        (2, "COMPLETED", 2, None, None, None, 0.5),
        (3, "COMPLETED", None, None, None, None, None),
    ]
    assert collect_sorted_rows(
        Store(spark, output_dir).read("unreadable_files"), "ticker", "trial_no"
    ) == [("A B", 4)]


def test_report_lists_only_active_layers(spark, tuning_dir, output_dir):
    best_trials_df = best_trial_report(
        spark, "unused", output_dir, tuning_dir, file_per_ticker=True
    )
    assert collect_sorted_rows(best_trials_df) == [
        ("A B", 2, 1, 0.2, 2, [64, None], 1.0)
    ]
    (report_path,) = Path(output_dir).rglob("ticker=A B/part-*")
    assert (
        "Layer 1: 64 units\nLayer 2: unknown units\nLearning rate: 1.0"
        in report_path.read_text()
    )


def test_report_tolerates_extreme_layer_count_in_lower_ranked_trial(spark, tuning_dir):
    trial_path = Path(tuning_dir, "lstm_stock_model_A B", "trial_00", "trial.json")
    trial_path.write_text(json.dumps(make_trial(0.9, num_layers=2**31 - 1)))
    assert collect_sorted_rows(
        best_trial_report(spark, "unused", tuning_dir=tuning_dir),
        "candidates",
        "trial_no",
    ) == [(3, 1)]
