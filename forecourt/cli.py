"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from forecourt.collection.catalog import MOTOR_FUELS, ResourceFilter
from forecourt.collection.landing import get_latest_ready_file
from forecourt.collection.recovery import recover_prices
from forecourt.jobs import acquisition, corrections, loading, publishing, refresh, sync
from forecourt.plans.registry import QUERIES
from forecourt.session import build_session
from forecourt.sinks.tables import overwrite_table
from forecourt.sources.csv_files import parse_raw_records
from forecourt.sources.folders import (
    CsvFolder,
    list_landing_files,
    read_download_folder,
)
from forecourt.sources.tables import read_tables, table_path
from forecourt.streaming.ingest import ingest_folder
from forecourt.streaming.runner import StreamRunner

_DATA_HELP = "folder with the input tables"
_INPUT_HELP = "folder of CSV files"
_TABLE_HELP = "price table"

log = logging.getLogger("forecourt")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its result and return the exit code (1 on failure)."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(args.master)
    try:
        args.run(spark, args).show(args.show, truncate=False)
    except (OSError, ValueError, PySparkException) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    finally:
        if owns_session:
            spark.stop()
    return 0


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against the tables in a data folder."""
    query = QUERIES[args.name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, args.data, args.output)
    result = query(spark, args.data)
    return overwrite_table(result, args.output) if args.output else result


def _acquire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the CSV files of the selected catalog titles under unique names."""
    pages, downloads, landing_files = read_tables(
        spark, args.data, "catalog_pages", "downloads", "landing_files"
    )
    return acquisition.acquire(
        pages,
        downloads,
        args.output,
        landing_files,
        ResourceFilter(args.keywords, args.years),
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Collect the selected files, load them, and publish the diesel result and both reports."""
    pages, downloads = read_tables(spark, args.data, "catalog_pages", "downloads")
    return refresh.refresh(
        pages, downloads, args.output, ResourceFilter(args.keywords, args.years)
    )


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save new downloads of the selected resources, keeping only each resource's latest files in the price table."""
    pages, downloads = read_tables(spark, args.data, "catalog_pages", "downloads")
    return sync.sync_prices(
        pages,
        downloads,
        args.folder,
        args.table,
        ResourceFilter(args.keywords, args.years),
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of CSV files into the price table, replacing files of the same name."""
    files = CsvFolder(spark, args.input)
    table = loading.load_files(files, args.table)
    if args.quarantine:
        loading.quarantine_lines(files, args.quarantine)
    if args.recovered:
        overwrite_table(recover_prices(files), args.recovered)
    return table


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a folder of CSV files into a data folder's raw records table, which the predefined queries read."""
    return loading.import_records(
        CsvFolder(spark, args.input), table_path(args.data, "price_rows")
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a folder of CSV files into a table with one price per outlet, product and day."""
    files = CsvFolder(spark, args.input)
    files.require_any()
    return corrections.upsert_batch(parse_raw_records(files), args.table)


def _load_downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a price table from a folder of CSV files and ZIP archives."""
    return loading.load_downloads(read_download_folder(spark, args.input), args.table)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append each new CSV file in a folder to a price table, exactly once."""
    return ingest_folder(
        spark, args.input, args.table, StreamRunner(args.checkpoint, args.every)
    )


def _latest_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the latest completed download in each folder with no download in progress."""
    return get_latest_ready_file(list_landing_files(spark, args.input))


def _diesel_mean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add CSV files to the input folder, then publish the mean diesel price in SP across all files in the folder."""
    return publishing.put_and_publish_diesel_mean(
        spark, args.source, args.input, args.output
    )


def _compact_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the compact report for a folder of CSV files, resolving columns by position."""
    return publishing.publish_compact_report(CsvFolder(spark, args.input), args.output)


def _detailed_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the detailed report for a folder of CSV files, resolving columns by header name."""
    return publishing.publish_detailed_report(CsvFolder(spark, args.input), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "forecourt", description="Collect, load and analyse retail fuel prices."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], DataFrame],
        **path_options: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser

    query_parser = add_command("query", _query, data=_DATA_HELP)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--output",
        metavar="PATH",
        help="where the query's files, or else its result, are stored",
    )
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:32}{query.__doc__}" for name, query in QUERIES.items()
    )

    _add_selection_arguments(
        add_command(
            "acquire",
            _acquire,
            data=_DATA_HELP,
            output="root below which the files are saved",
        )
    )
    _add_selection_arguments(
        add_command(
            "refresh",
            _refresh,
            data=_DATA_HELP,
            output="root for files, table and reports",
        )
    )
    _add_selection_arguments(
        add_command(
            "sync",
            _sync,
            data=_DATA_HELP,
            folder="folder for the saved files",
            table=_TABLE_HELP,
        )
    )

    load_parser = add_command("load", _load, input=_INPUT_HELP, table=_TABLE_HELP)
    load_parser.add_argument(
        "--quarantine", metavar="PATH", help="table for the lines that are dropped"
    )
    load_parser.add_argument(
        "--recovered",
        metavar="PATH",
        help="table for the prices rescued from refused files",
    )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        input=_INPUT_HELP,
        table=_TABLE_HELP,
        checkpoint="folder for the progress",
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching at this interval, such as '5 minutes'",
    )

    add_command("import", _import, input=_INPUT_HELP, data=_DATA_HELP)
    add_command("merge", _merge, input=_INPUT_HELP, table="table of daily prices")
    add_command(
        "load-downloads",
        _load_downloads,
        input="folder of downloads",
        table=_TABLE_HELP,
    )
    add_command("latest-files", _latest_files, input="root of the download folders")
    add_command(
        "diesel-mean",
        _diesel_mean,
        source="folder of new CSV files",
        input=_INPUT_HELP,
        output="result folder",
    )
    add_command(
        "compact-report",
        _compact_report,
        input=_INPUT_HELP,
        output="report folder; must not exist",
    )
    add_command(
        "detailed-report",
        _detailed_report,
        input=_INPUT_HELP,
        output="report file; is replaced",
    )
    return parser


def _add_selection_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keywords",
        nargs="+",
        default=MOTOR_FUELS.keywords,
        help="a title must contain one",
    )
    parser.add_argument(
        "--years",
        nargs="+",
        type=int,
        default=MOTOR_FUELS.years,
        help="a title must contain one",
    )
