"""Command-line interface: ``python -m farecraft JOB SOURCE [options]``.

Each public function in the job modules becomes a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from farecraft.plans import (
    database,
    dimensions,
    fares,
    features,
    network,
    offers,
    ranking,
    streams,
    training,
    travellers,
)
from farecraft.session import build_session
from farecraft.sources.jdbc import Database

_JOB_MODULES = (
    offers,
    dimensions,
    database,
    fares,
    network,
    travellers,
    features,
    training,
    ranking,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _database(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _source(location: str) -> str | Database:
    return _database(location) if location.endswith(".json") else location


def _get_arg_converter(annotation) -> Callable[[str], object]:
    arg_type, *_ = typing.get_args(annotation) or (annotation,)
    return {
        Database: _database,
        datetime: datetime.fromisoformat,
        dict: json.loads,
    }.get(arg_type, arg_type)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farecraft", description="Run one flight data job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source",
            type=_source,
            help="input folder, or a .json file of database settings",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_get_arg_converter(param.annotation),
                default=param.default,
                help="default: %(default)s",
            )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farecraft").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"farecraft {job.__name__}"
    )
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)
