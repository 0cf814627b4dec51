"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from marketflow.jobs import JOBS
from marketflow.session import build_session

# Option parsers by parameter type. Lists and mappings are passed as JSON.
_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="marketflow", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="write the result as Parquet to this new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the job named on the command line, and write its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketflow").setLevel(logging.INFO)
    result = job(build_session(f"marketflow {job.__name__}"), **options)
    if result is None:
        return
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif default is parameter.empty or parameter.annotation in (date, datetime):
        # Dates are always required: jobs never read the system clock, and scheduled runs must not use a fixed default.
        parser.add_argument(
            flag, type=_get_type_parser(parameter.annotation), required=True
        )
    else:
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(
            flag,
            type=_get_type_parser(parameter.annotation),
            default=default,
            help=help_text,
        )


def _get_type_parser(annotation: type) -> Callable[[str], object]:
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    return _TYPE_PARSERS.get(annotation, json.loads)
