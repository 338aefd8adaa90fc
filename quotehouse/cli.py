"""Command-line interface. Public functions in :mod:`quotehouse.jobs` become subcommands, and their parameters options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from quotehouse import catalog, jobs
from quotehouse.session import build_session

OPTION_HELP = {
    "attempts": "how often a request is tried at most",
    "checkpoint": "folder in which progress is saved",
    "column": "bind IDENTIFIER(:NAME) to a column name; may be repeated",
    "connections": "number of database connections used at once",
    "data": "folder that holds the tables as NAME.parquet",
    "database": "name of a database in Spark's catalog",
    "every": "keep running and look for new files this often, such as '1 minute'",
    "files_per_batch": "most files taken up in one batch",
    "first_day": "day of the first scheduled run",
    "from_handoff": "the source was written by the transform command",
    "history": "stored quotes to carry over",
    "jdbc_url": "JDBC address; user, password and class come from "
    + ", ".join(jobs.CONNECTION_VARIABLES.values()),
    "keys": "comma-separated columns of the table's unique key",
    "landing": "folder for the raw responses",
    "limit": "most rows returned; 0 means all",
    "location": "folder of a new table; by default in its database's folder",
    "lookups": "Parquet table of lookups, each with its asset, time range, order and limit",
    "max_loads": "leave partitions alone that lie in no more loads than this",
    "name": "a name shown by the list command",
    "order_by": "sort keys, such as 'rank, priceusd desc'",
    "partition": "comma-separated columns of numbers, times or text by which the read is split",
    "quarantine": "table for what is set aside, with the reason",
    "requests": "Parquet table of planned requests",
    "select": "comma-separated columns to read",
    "since": "read only the quotes from this UTC time on; earlier days aren't opened",
    "snapshot": "have the database run the query only once, into a work table",
    "source": "Parquet file or folder to read, or the name of a quote table",
    "sql": "text of the query",
    "step": "the clean-up to apply",
    "strict": "store each response whole or refuse it whole",
    "subject": "the table to keep up to date",
    "table": "name of the table; in a relational database also SCHEMA.TABLE",
    "target": "folder to write to; for a quote table also DATABASE.TABLE in Spark's catalog",
    "timeout": "seconds to wait for an answer",
    "until": "read only the quotes before this UTC time; later days aren't opened",
    "url": f"the feed's address, with {{api_key}} where the value of {jobs.API_KEY_VARIABLE} goes",
    "value": "bind :NAME to a text value; may be repeated",
    "wave_size": "land the responses after about this many calls, so that a stop loses no more",
    "where": "a predicate on the result's columns",
    "whole": "return every stored row and column of the assets, whatever the ranges and limits",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    if job is None:
        _list_reports()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotehouse").setLevel(logging.INFO)
    output_path = args.pop("output", None)
    num_rows = args.pop("show", None)
    spark = build_session(args.pop("master"), dict(args.pop("conf")))
    result = job(
        spark,
        **{
            name: dict(value) if isinstance(value, list) else value
            for name, value in args.items()
        },
    )
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=60)
    elif result is not None:
        print(*(result if isinstance(result, list) else [result]), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotehouse",
        description="Collect a market-data feed into a time-series table and analyse it.",
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="Show the names that the report command takes."
    ).set_defaults(job=None)
    for name, job in catalog.public_functions(jobs).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            help=OPTION_HELP[name],
            **kwargs,
            **_argparse_kwargs(hints[name]),
        )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        default=[],
        help="a Spark setting; may be repeated",
        **_argparse_kwargs(Mapping[str, str]),
    )


def _argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for an option with the given type hint."""
    if get_origin(hint) is UnionType:
        [hint] = (arg for arg in get_args(hint) if arg is not NoneType)
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is Mapping:
        return {"action": "append", "type": _parse_key_value, "metavar": "NAME=TEXT"}
    return {"type": hint.fromisoformat if hint in (date, datetime) else hint}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=TEXT, got {text!r}")
    return key, value


def _list_reports() -> None:
    for category, module in catalog.QUERY_MODULES.items():
        print(category)
        for name, report in catalog.public_functions(module).items():
            print(f"  {name:32} {report.__doc__}")
