"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skillmill import learning, plans, streaming
from skillmill.errors import SkillmillError
from skillmill.plans.ranking.tables import drop_tables
from skillmill.runtime import build_session
from skillmill.sinks.warehouse import Warehouse

Job = Callable[..., DataFrame]


def get_default_jobs() -> dict[str, Job]:
    """Return the vacancy and company jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming, learning):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= discover_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that require only spark and data_dir, except readers."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {name: function for name, function in functions if _is_job(name, function)}


def parse_arguments(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> argparse.Namespace:
    """Parse arguments for the ``offered`` jobs, or else the default jobs and ``drop_tables``."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--database", help="catalog database of the warehouse's tables"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser = argparse.ArgumentParser(prog="skillmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    for name, job in (offered or get_default_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n\n")[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        for option, default in _get_job_options(job).items():
            _add_option(job_parser, option, default)

    if not offered:
        drop_parser = subparsers.add_parser(
            "drop_tables", parents=[common_parser], help=drop_tables.__doc__
        )
        for option, default in {
            "warehouse": None,
            **_get_job_options(drop_tables),
        }.items():
            _add_option(drop_parser, option, default)
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command. Without --output, show the first rows of the result."""
    values = dict(vars(args))
    if "warehouse" in values:
        values["warehouse"] = Warehouse(spark, args.warehouse, args.database)
    if args.command == "drop_tables":
        drop_tables(
            values["warehouse"],
            **{flag: values[flag] for flag in _get_job_options(drop_tables)},
        )
        return
    job = args.job
    options = {
        name: _get_option_value(values, name, default)
        for name, default in _get_job_options(job).items()
    }
    result_df = job(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv, offered)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skillmill").setLevel(logging.INFO)
    with build_session(dict(setting.split("=", 1) for setting in args.conf)) as spark:
        try:
            run_command(spark, args)
        except SkillmillError as error:
            print(f"skillmill: {error}", file=sys.stderr)
            return 1
    return 0


def _is_job(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [p.name for p in parameters if p.default is p.empty]
    return not name.startswith(("_", "read_")) and required == ["spark", "data_dir"]


def _get_job_options(function: Callable) -> dict[str, Any]:
    """Return CLI options and their defaults. Keyword-only parameters are for Python callers only."""
    parameters = inspect.signature(function).parameters.values()
    cli_parameters = (p for p in parameters if p.kind is not p.KEYWORD_ONLY)
    return {p.name: p.default for p in cli_parameters if p.default is not p.empty}


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = "--" + name.replace("_", "-")
    common_kwargs = {"default": default, "help": "(%(default)s)"}
    if name == "warehouse":
        parser.add_argument(
            flag, required=True, help="folder of the stored tables and files"
        )
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", **common_kwargs)
    elif isinstance(default, date):
        parser.add_argument(flag, type=date.fromisoformat, **common_kwargs)
    else:
        parser.add_argument(
            flag, type=str if default is None else type(default), **common_kwargs
        )


def _get_option_value(values: dict[str, Any], name: str, default: Any) -> Any:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: values[field] for field in dataclasses.asdict(default)}
        )
    return values[name]
