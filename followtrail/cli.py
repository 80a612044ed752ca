"""Command-line interface. Options mirror the keyword-only parameters of commands and queries."""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from followtrail import defaults
from followtrail.plans.catalog import COMMANDS, QUERIES, STEPS
from followtrail.session import build_session
from followtrail.sources.listings import show_or_save
from followtrail.sources.scratch import scratch_scope

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}
_SAMPLE_DATA_DEFAULTS = [
    inspect.Parameter.empty,
    *(value for name, value in vars(defaults).items() if name.isupper()),
]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        hint = hints[name]
        if hint is bool:
            parser.add_argument(flag, action="store_true")
            continue
        arg_type = next(iter(typing.get_args(hint)), hint)
        required = any(parameter.default is value for value in _SAMPLE_DATA_DEFAULTS)
        parser.add_argument(
            flag,
            type=_PARSERS.get(arg_type, arg_type),
            nargs="+" if typing.get_origin(hint) is Sequence else None,
            required=required,
            default=parameter.default,
            help="default: %(default)s" if parameter.default and not required else None,
        )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    summary = inspect.getdoc(function).splitlines()[0]
    return {"help": summary, "description": summary}


def _run_query(
    spark: SparkSession,
    *,
    query: Callable,
    data: str,
    output: str | None,
    **parameters: object,
) -> None:
    show_or_save(query(spark, data, **parameters), output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands and queries."""
    parser = argparse.ArgumentParser(prog="followtrail")
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = command_parsers.add_parser(
            name.replace("_", "-"), **_get_help_kwargs(function)
        )
        subparser.set_defaults(run=function)
        _add_options(subparser, function)

    query_parser = command_parsers.add_parser(
        "query", help="Show or save a query's result; changes no table."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in (QUERIES | STEPS).items():
        subparser = query_subparsers.add_parser(name, **_get_help_kwargs(function))
        subparser.set_defaults(run=_run_query, query=function)
        subparser.add_argument(
            "--data", required=True, help="a store or a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", help="a new Parquet folder; without it, rows are shown"
        )
        _add_options(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    master = options.pop("master")
    spark_conf = dict(options.pop("conf"))
    with scratch_scope():
        metrics = run(
            SparkSession.getActiveSession() or build_session(master, spark_conf),
            **options,
        )
    if metrics is not None:
        print(json.dumps(metrics))
