"""Command-line interface with one subcommand per job and `query` for the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args

from pyspark.sql import SparkSession

from daytally.commands import COMMANDS
from daytally.plans.catalog import QUERIES
from daytally.session import build_session
from daytally.sources.schema import Table
from daytally.sources.tables import OUTPUT_TABLES
from daytally.sources.warehouse import Snapshot, Warehouse
from daytally.streaming.runner import STREAMS, Stream

_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Snapshot: {"metavar": "FOLDER"},
    Warehouse: {"metavar": "FOLDER"},
    Stream: {"choices": list(STREAMS)},
    Table: {"choices": list(OUTPUT_TABLES), "metavar": "TABLE"},
}
_REGISTRIES_BY_TYPE = {Stream: STREAMS, Table: OUTPUT_TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    function = options["function"]
    spark = build_session(f"daytally {function.__name__}")
    kwargs = {
        parameter.name: _resolve_option_value(
            spark, _get_parameter_type(parameter), options.get(parameter.name)
        )
        for parameter in inspect.signature(function).parameters.values()
    }
    result = function(**kwargs)
    if options.get("output"):
        result.write.parquet(options["output"])
    elif result is not None:
        result.show(options["show"], truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its function signature."""
    parser = argparse.ArgumentParser(prog="daytally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_subcommand(
            commands.add_parser, command.__name__.replace("_", "-"), command
        )

    query_parser = commands.add_parser(
        "query", help="Run a ready-made query; changes no table."
    )
    queries = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = _add_subcommand(queries.add_parser, name, query)
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write all rows to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print so many rows"
        )
    return parser


def _add_subcommand(
    add_parser: Callable, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    parser = add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if _get_parameter_type(parameter) is SparkSession:
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=parameter.default,
            help=(
                f"default: {parameter.default}"
                if parameter.default and not required
                else None
            ),
            **_OPTION_TYPES.get(_get_parameter_type(parameter), {}),
        )
    return parser


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's annotated type, without `| None`."""
    member_types = get_args(parameter.annotation) or [parameter.annotation]
    return next(kind for kind in member_types if kind is not NoneType)


def _resolve_option_value(spark: SparkSession, kind: type, option: object) -> object:
    if kind is SparkSession:
        return spark
    if kind in _REGISTRIES_BY_TYPE:
        return _REGISTRIES_BY_TYPE[kind][option]
    return kind(spark, option) if issubclass(kind, Snapshot) else option
