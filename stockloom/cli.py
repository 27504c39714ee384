"""Command-line interface: `python -m stockloom GROUP COMMAND [options]`."""

import inspect
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from stockloom.commands import COMMANDS, ChecksFailedError
from stockloom.session import build_session
from stockloom.settings import REFRESH_SECONDS
from stockloom.sources.extracts import Extracts
from stockloom.sources.operations import Operations
from stockloom.sources.tables import ConcurrentWriteError, MissingTableError, TableSet
from stockloom.streaming.runner import LostCheckpointError, Stream
from stockloom.streaming.schedule import AlreadyRunningError
from stockloom.warehouse.state import DerivedWarehouse, StoredWarehouse, Warehouse

SOURCE_READER_TYPES = (Extracts, Operations, Warehouse, StoredWarehouse)
RANK_COLUMNS = (
    "list_position",
    "gap_rank",
    "seller_rank",
    "need_rank",
    "queue_position",
)
EXPECTED_ERRORS = (
    ValueError,
    MissingTableError,
    ChecksFailedError,
    ConcurrentWriteError,
    AlreadyRunningError,
    LostCheckpointError,
)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_options(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the CLI options that `_build_argument` needs to build a value of the parameter's type."""
    param_type = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is SparkSession:
        return
    if param_type in SOURCE_READER_TYPES:
        parser.add_argument(
            "--sources",
            required=True,
            metavar="FOLDER",
            help="the source systems' extracts",
        )
        parser.add_argument(
            "--operations",
            required=param_type is Operations,
            metavar="FOLDER",
            help="changes to them",
        )
        if param_type in (Warehouse, StoredWarehouse):
            parser.add_argument(
                "--warehouse", required=param_type is StoredWarehouse, metavar="FOLDER"
            )
    elif param_type is Stream:
        parser.add_argument(
            "--inbox",
            required=True,
            metavar="FOLDER",
            help="has a folder of new files per table",
        )
        parser.add_argument("--output", required=True, metavar="FOLDER")
        parser.add_argument(
            "--interval", type=int, default=REFRESH_SECONDS, metavar="SECONDS"
        )
        parser.add_argument(
            "--once", action="store_true", help="take what has arrived and stop"
        )
    elif param_type is TableSet:
        parser.add_argument(flag, required=True, metavar="FOLDER")
    elif param_type is bool:
        parser.add_argument(
            flag, action=BooleanOptionalAction, default=parameter.default is True
        )
    elif parameter.name == "as_of":
        parser.add_argument(
            flag,
            type=instant,
            default=datetime.now(UTC),
            help="an ISO time; now by default",
        )
    else:
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        param_type, nargs = (
            (get_args(param_type)[0], "+")
            if get_origin(param_type) is Sequence
            else (param_type, None)
        )
        converter = {date: date.fromisoformat, datetime: instant}.get(
            param_type, param_type
        )
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=converter,
            nargs=nargs,
            required=required,
            default=parameter.default,
        )


def _build_argument(
    spark: SparkSession, options: Namespace, parameter: inspect.Parameter
) -> object:
    param_type = parameter.annotation
    if param_type is SparkSession:
        return spark
    if param_type is Stream:
        return Stream(
            spark, options.inbox, options.output, options.interval, options.once
        )
    if param_type is TableSet:
        return TableSet(spark, getattr(options, parameter.name))
    if param_type not in SOURCE_READER_TYPES:
        return getattr(options, parameter.name)
    operations = Operations.open(spark, options.sources, options.operations)
    if param_type is Operations:
        return operations
    if param_type is Extracts:
        return operations.sources
    if options.warehouse:
        return StoredWarehouse(TableSet(spark, options.warehouse), operations.sources)
    return DerivedWarehouse(operations.sources)


def _get_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())


def build_parser() -> ArgumentParser:
    """Build an argument parser with a subcommand for every job in `COMMANDS`."""
    parser = ArgumentParser(
        prog="stockloom", description="A stock warehouse for stores and a web shop."
    )
    group_parsers = parser.add_subparsers(required=True, metavar="GROUP")
    for (group, group_help), jobs in COMMANDS.items():
        command_parsers = group_parsers.add_parser(
            group, help=group_help
        ).add_subparsers(required=True, metavar="COMMAND")
        for name, job in jobs.items():
            description = inspect.getdoc(job)
            subparser = command_parsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            subparser.set_defaults(job=job)
            for parameter in _get_parameters(job):
                _add_options(subparser, parameter)
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                metavar="ROWS",
                help="rows of the result to print",
            )
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the whole result to this new folder instead",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = options.job(
            *(
                _build_argument(spark, options, parameter)
                for parameter in _get_parameters(options.job)
            )
        )
    except EXPECTED_ERRORS as error:
        print(f"stockloom: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and options.save:
        result.write.parquet(options.save)
    elif isinstance(result, DataFrame):
        rank_columns = [name for name in result.columns if name in RANK_COLUMNS]
        (result.orderBy(*rank_columns) if rank_columns else result).show(
            options.show, truncate=60
        )
    elif result is not None:
        print(result)
    return 0
