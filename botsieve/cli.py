"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from botsieve.plans import (
    datasets,
    evaluation,
    exploration,
    features,
    ingestion,
    languages,
    monitoring,
    name_checks,
    posts,
    profiles,
    releases,
    scoring,
    texts,
    training,
    training_file,
    tuning,
)
from botsieve.session import get_session
from botsieve.sources.tables import write_table
from botsieve.streaming import (
    post_streams,
    profile_streams,
    scoring_streams,
    verdict_streams,
)

JOB_MODULES = (
    ingestion,
    profiles,
    posts,
    languages,
    datasets,
    training_file,
    exploration,
    texts,
    features,
    training,
    tuning,
    evaluation,
    scoring,
    monitoring,
    releases,
    name_checks,
    post_streams,
    profile_streams,
    scoring_streams,
    verdict_streams,
)
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="botsieve", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--result", help="write the returned table here instead of showing it"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to show (default: 20)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job, master, result_path, n_rows = map(
        options.pop, ("job", "master", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("botsieve").setLevel(logging.INFO)
    result_df = job(get_session(master), **options)
    if result_path is None:
        result_df.show(n_rows)
    else:
        write_table(result_df, result_path)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        command.add_argument(flag, type=param_type, required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parse = _PARSERS.get(param_type, param_type)
        command.add_argument(
            flag, type=parse, default=parameter.default, help=help_text
        )
