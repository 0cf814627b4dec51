"""Tests for the CLI and maintenance jobs."""

from datetime import date, datetime

import pytest

from marketflow import cli
from marketflow.plans import upkeep
from marketflow.plans.analysis.sql import LATEST_BARS_SQL
from tests.support import assert_matches_sql


def parse_options(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


def test_options_are_parsed_by_parameter_type():
    assert parse_options("daily_consolidation --data-dir d --run-date 2024-05-02")[
        "run_date"
    ] == date(2024, 5, 2)
    assert parse_options("warehouse_load --data-dir d --years [2024,2025]")[
        "years"
    ] == [2024, 2025]
    options = parse_options(
        "quote_intraday_poll --data-dir d --output-dir o --now 2024-05-02T10:00 --keep-polling"
    )
    assert (options["output_dir"], options["now"], options["keep_polling"]) == (
        "o",
        datetime(2024, 5, 2, 10),
        True,
    )


def test_run_date_is_required(capsys):
    with pytest.raises(SystemExit):
        parse_options("daily_consolidation --data-dir d")
    assert "required: --run-date" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    for args in [[], *([job.__name__] for job in cli.JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
        assert "usage: marketflow" in capsys.readouterr().out


def test_writes_result_without_overwriting_existing_files(
    spark, small_sample, output_dir
):
    command = [
        "latest_bars_preview",
        "--data-dir",
        small_sample,
        "--result-dir",
        output_dir,
    ]
    cli.main(command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main([*command, "--count", "1"])
    assert_matches_sql(spark.read.parquet(output_dir), LATEST_BARS_SQL, small_sample)
