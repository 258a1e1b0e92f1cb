"""Command-line job runner. Arguments and options are generated from each job's signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from fractions import Fraction
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import models, plans, streaming
from tallyhouse.session import build_session

OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat, Fraction: Fraction}

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return all warehouse jobs, keyed by name."""
    return find_jobs_in_modules(
        importlib.import_module(module.name)
        for package in (streaming, plans, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def find_jobs_in_modules(modules: Iterable[ModuleType]) -> Jobs:
    """Return the public functions defined in `modules` whose first parameter is `spark`."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job, and show or write its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((offered or discover_jobs()).items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=40)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        converter = OPTION_PARSERS.get(type(default), str)
        parser.add_argument(
            option, type=converter, default=default, help="default: %(default)s"
        )
