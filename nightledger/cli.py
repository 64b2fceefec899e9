"""Command-line interface. See `python -m nightledger --help`; the same arguments work with `spark-submit`."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nightledger.catalog import discover_queries
from nightledger.errors import DeliveryError
from nightledger.plans.file_loads import load_waiting_days
from nightledger.plans.history import run_on_files
from nightledger.plans.nightly import run_nights, get_run_time
from nightledger.session import build_session
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.tables import JdbcTables, ParquetTables, Tables
from nightledger.storage.upkeep import compact, find_superseded_folders
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming.report import continuous_report


def _create_drop_folder(spark: SparkSession, options: Namespace) -> DropFolder:
    return DropFolder(spark, options.drop, options.archive)


def _open_source_tables(spark: SparkSession, options: Namespace) -> Tables:
    if options.source:
        return ParquetTables(spark, options.source)
    return JdbcTables(spark, **json.loads(options.source_database.read_text()))


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _nightly(spark: SparkSession, options: Namespace) -> int:
    """Reload the warehouse from each day's delivery, report fraud, and archive the files."""
    drop_folder = _create_drop_folder(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    outcomes = run_nights(
        drop_folder,
        warehouse,
        _open_source_tables(spark, options),
        options.date,
        options.strict,
    )
    for outcome in outcomes:
        print(outcome.day, outcome.status, outcome.error or "")
    return int(any(outcome.error for outcome in outcomes))


def _history(spark: SparkSession, options: Namespace) -> None:
    """Load all pending files into a warehouse that retains history, and report fraud over the full history."""
    drop_folder = _create_drop_folder(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    run_on_files(
        drop_folder,
        warehouse,
        _open_source_tables(spark, options),
        get_run_time(options.date),
    )


def _append(spark: SparkSession, options: Namespace) -> None:
    """Append pending transaction files to the historical fact table, and archive them."""
    load_waiting_days(
        _create_drop_folder(spark, options), Warehouse(spark, options.warehouse)
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load files as they land, and keep the fraud report current."""
    drop_folder = _create_drop_folder(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    continuous_report(
        drop_folder, _open_source_tables(spark, options), warehouse
    ).start(**trigger).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query over a folder of Parquet tables."""
    query = discover_queries()[options.name]
    kwargs = {
        "warehouse_dir": options.warehouse,
        "run_time": options.run_time,
        "cutoff": options.cutoff,
    }
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    if unsupported := kwargs.keys() - signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {' or '.join(sorted(unsupported))}")
    _write_or_show(query(spark, options.data, **kwargs), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on the published tables, such as 'show tables'."""
    Warehouse(spark, options.warehouse).snapshot(options.release).create_views()
    _write_or_show(spark.sql(options.statement), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the parts of a table fragmented by repeated appends."""
    compact(Warehouse(spark, options.warehouse), options.table)


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders referenced only by older releases. Nothing is deleted."""
    for folder in find_superseded_folders(
        Warehouse(spark, options.warehouse), options.keep
    ):
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="nightledger", description="A card-fraud warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        func: Callable, drop: bool = False, source: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            func.__name__.lstrip("_"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        subparser.add_argument(
            "--warehouse",
            required=func is not _query,
            help="folder of the published tables",
        )
        if drop:
            subparser.add_argument(
                "--drop",
                required=True,
                help="folder into which the files are delivered",
            )
            subparser.add_argument(
                "--archive", help="folder for loaded files; by default DROP/archive"
            )
        if source:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--source", help="folder with the source system's tables in Parquet"
            )
            source_group.add_argument(
                "--source-database",
                type=Path,
                help="JSON file with `names` and JDBC `options`",
            )
        return subparser

    nightly = add_command(_nightly, drop=True, source=True)
    nightly.add_argument(
        "--date",
        type=date.fromisoformat,
        nargs="+",
        help="by default, all days with waiting files",
    )
    nightly.add_argument(
        "--strict", action="store_true", help="refuse a day with a bad line or workbook"
    )
    history = add_command(_history, drop=True, source=True)
    history.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="the business day that has ended",
    )
    add_command(_append, drop=True)
    add_command(_watch, drop=True, source=True).add_argument(
        "--every", help="such as '1 minute'; else catch up and stop"
    )
    query = add_command(_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    query.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="dates the report and the audit columns",
    )
    query.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the first delivery day that a model isn't trained on",
    )
    sql = add_command(_sql)
    sql.add_argument("statement")
    sql.add_argument("--release", type=int, help="an earlier release's number, from 1")
    for command in (query, sql):
        command.add_argument(
            "--output",
            help="new folder for the result in Parquet; else its first rows are shown",
        )
    add_command(_compact).add_argument("table")
    add_command(_superseded).add_argument(
        "--keep", type=int, default=10, help="how many releases stay readable"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a delivery failed to load."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightledger").setLevel(logging.INFO)
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except DeliveryError as error:
        print(error, file=sys.stderr)
        return 1
