"""Command-line interface: ``python -m salesloom --warehouse FOLDER <job> ...`` or ``... query <name> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from salesloom import commands
from salesloom.plans.catalog import QUERIES, collect_public_functions
from salesloom.session import build_session
from salesloom.sources.extracts import write_csv, write_json
from salesloom.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    warehouse_path = options.pop("warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesloom").setLevel(logging.INFO)
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    if options.pop("command") == "query":
        condition = options.pop("where")
        path = options.pop("save_to")
        file_format = options.pop("format")
        _output_result(
            handler(spark, warehouse_path, **options).filter(condition),
            path,
            file_format,
        )
    elif (result := handler(Warehouse(spark, warehouse_path), **options)) is not None:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesloom", description="Sales attribution, targets and audits on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_subcommands(subparsers, collect_public_functions(commands), skipped=1)

    query_parser = subparsers.add_parser(
        "query", help="Show or save the result of a ready-made query."
    )
    for subparser in _add_subcommands(
        query_parser.add_subparsers(required=True, metavar="NAME"), QUERIES, skipped=2
    ):
        subparser.add_argument(
            "--where",
            default="true",
            help="a SQL condition on the result, such as period_year = 2026",
        )
        subparser.add_argument(
            "--save-to",
            help="a new folder for the whole result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def _add_subcommands(
    subparsers, functions: Mapping[str, Callable], skipped: int
) -> list[argparse.ArgumentParser]:
    """Add a subcommand per function, with an option for all but its first ``skipped`` parameters."""
    parsers = []
    for name, function in functions.items():
        parser = subparsers.add_parser(
            name.replace("_", "-"), help=function.__doc__, description=function.__doc__
        )
        parser.set_defaults(run=function)
        hints = get_type_hints(function)
        for parameter in list(inspect.signature(function).parameters.values())[
            skipped:
        ]:
            required_or_default = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **required_or_default,
                **_get_argparse_options(hints[parameter.name]),
            )
        parsers.append(parser)
    return parsers


def _get_argparse_options(hint) -> dict:
    """Map a type hint to ``add_argument`` keyword arguments."""
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is UnionType:
        return _get_argparse_options(get_args(hint)[0])
    if get_origin(hint) is list:
        return {"nargs": "+", **_get_argparse_options(get_args(hint)[0])}
    return {"type": hint.fromisoformat if hint in (date, datetime) else hint}


def _output_result(result: DataFrame, path: str | None, file_format: str) -> None:
    if path is None:
        result.show(truncate=False)
    elif file_format == "csv":
        write_csv(result, path, result.columns)
    elif file_format == "json":
        write_json(result, path)
    else:
        result.write.parquet(path)
