"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType

from pyspark.sql import DataFrame, SparkSession

from heatline import jobs, plans
from heatline.session import build_session
from heatline.sinks.console import print_table
from heatline.sinks.tables import publish_table

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def discover_entry_points(package: ModuleType) -> dict[str, Callable]:
    """Find the public functions in a package's modules whose first parameter is ``spark``."""
    entry_points = {}
    for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes_session = list(inspect.signature(function).parameters)[:1] == [
                "spark"
            ]
            if (
                function.__module__ == info.name
                and takes_session
                and not name.startswith("_")
            ):
                entry_points[name] = function
    return entry_points


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with ``query`` and a subcommand for each job with CLI-compatible arguments."""
    parser = argparse.ArgumentParser(
        prog="heatline", description="Sensor analytics on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    parser.add_argument("--label", help="a label for the printed rows")
    parser.add_argument(
        "--verbose", action="store_true", help="log every batch of a stream"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    query = commands.add_parser(
        "query", help=run_query.__doc__, description=run_query.__doc__
    )
    query_names = sorted(discover_entry_points(plans))
    query.add_argument("name", choices=query_names, metavar="NAME", help="%(choices)s")
    query.add_argument("--data-dir", required=True)
    query.add_argument("--output")
    query.set_defaults(run=run_query)

    for name, job in discover_entry_points(jobs).items():
        options = {
            parameter: _get_argument_options(parameter)
            for parameter in _get_cli_parameters(job)
        }
        if all(options.values()):
            description = inspect.getdoc(job)
            command = commands.add_parser(
                name.replace("_", "-"),
                help=description.splitlines()[0],
                description=description,
            )
            for parameter, kwargs in options.items():
                command.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
            command.set_defaults(run=job)
    return parser


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a named query over a directory of stored feeds."""
    result_df = discover_entry_points(plans)[name](spark, data_dir)
    return publish_table(result_df, output) if output else result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    run, n_rows, label = (args.pop(name) for name in ("run", "show", "label"))
    if args.pop("verbose"):
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("heatline").setLevel(logging.INFO)
    spark = build_session(f"heatline {run.__name__}")
    # Raise SystemExit on a signal so the job unwinds and stops its streams gracefully.
    for shutdown_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(shutdown_signal, lambda signum, frame: sys.exit(128 + signum))
    result_df = run(spark, **args)
    if n_rows:
        print_table(result_df, label, n_rows)


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, except the session and keyword-only hooks for Python callers."""
    _session, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def _get_argument_options(parameter: inspect.Parameter) -> dict | None:
    """Return the ``add_argument`` options for a parameter, or None if its type is unsupported."""
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    type_args = typing.get_args(parameter.annotation)
    is_optional = NoneType in type_args
    parse = _PARSERS.get(type_args[0] if is_optional else parameter.annotation)
    if parse is None:
        return None
    if parameter.default is parameter.empty:
        return {"type": parse, "required": True}

    def value(text: str):
        return None if is_optional and text == "none" else parse(text)

    return {"type": value, "default": parameter.default, "help": "default: %(default)s"}
