"""Command-line interface: one subcommand per job, with the job's arguments and settings as options."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shelfshift.jobs import (
    checks,
    drafts,
    forecasts,
    network,
    planning,
    rebalancing,
    routes,
    sales,
    search,
    stock,
    stress,
    upkeep,
    uploads,
)
from shelfshift.settings import SettingError
from shelfshift.sources.tables import InputError

_MODULES = (
    rebalancing,
    stress,
    stock,
    sales,
    checks,
    routes,
    planning,
    search,
    drafts,
    network,
    forecasts,
    uploads,
    upkeep,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in `argv` and return the exit code."""
    return run_command("shelfshift", "Retail stock rebalancing on Spark.", JOBS, argv)


def run_command(
    program: str,
    description: str,
    jobs: Mapping[str, Job],
    argv: Sequence[str] | None = None,
) -> int:
    """Register `jobs` as subcommands, run the one specified in `argv` and return the exit code."""
    options = vars(_build_parser(program, description, jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfshift").setLevel(logging.INFO)
    job = jobs[options["job"]]
    try:
        arguments = {
            parameter.name: _resolve_argument(parameter, options)
            for parameter in _get_job_parameters(job)
        }
        result = job(
            SparkSession.builder.appName(f"{program} {options['job']}").getOrCreate(),
            **arguments,
        )
    except (InputError, FileExistsError, SettingError) as error:
        print(f"{program}: {error}", file=sys.stderr)
        return 2
    if options["save_to"]:
        result.write.parquet(options["save_to"])
    else:
        result.show()
    return 0


def _build_parser(
    program: str, description: str, jobs: Mapping[str, Job]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for option, default, annotation in _iter_job_options(job):
            flag = "--" + option.replace("_", "-")
            if default is inspect.Parameter.empty or default is None:
                arg_type = float if float in get_args(annotation) else str
                subparser.add_argument(
                    flag, required=default is not None, type=arg_type
                )
            elif isinstance(default, bool):
                subparser.add_argument(
                    flag, default=default, action=argparse.BooleanOptionalAction
                )
            else:
                subparser.add_argument(
                    flag,
                    default=default,
                    type=type(default),
                    help=f"default: {default}",
                )
        subparser.add_argument(
            "--save-to",
            help="a new Parquet folder for the returned rows; else some are shown",
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _iter_job_options(job: Job) -> Iterator[tuple[str, object, object]]:
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield field.name, getattr(parameter.default, field.name), field.type
        else:
            yield parameter.name, parameter.default, parameter.annotation


def _resolve_argument(
    parameter: inspect.Parameter, options: dict[str, object]
) -> object:
    if dataclasses.is_dataclass(parameter.default):
        return type(parameter.default)(
            **{name: options[name] for name in dataclasses.asdict(parameter.default)}
        )
    return options[parameter.name]
