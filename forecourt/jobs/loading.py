"""Load price files into tables."""

import logging
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count

from forecourt.collection.deliveries import find_rejected_lines
from forecourt.layout import PRICE_COLUMNS
from forecourt.sinks.tables import FileTable, overwrite_table
from forecourt.sources.archives import (
    read_csv_member_blocks,
    list_csv_members,
    get_latest_downloads,
    filter_downloads_by_id,
)
from forecourt.sources.csv_files import (
    OK,
    CsvFiles,
    header_status,
    parse_raw_records,
    parse_prices_with_lineage,
)
from forecourt.sources.prices import clean_price_records, parse_lines
from forecourt.sources.tables import read_table_or_empty
from forecourt.sources.text_blocks import explode_blocks
from forecourt.workspace import materialize

# Approximate CSV input size per table partition. Reloading a file rewrites its whole partition.
PACK_BYTES = 4 << 30
# Shuffle when the mean input file size is below this threshold, to avoid writing one small Parquet file per input.
SMALL_FILE_BYTES = 64 << 20
# Queries filter on these columns, so sorting by them lets Parquet readers skip most of each file.
SORT_COLUMNS = ("product", "state")
# The rejection report is stored in the table's folder. The leading underscore makes Spark's readers ignore it.
REJECTED_FILES_TABLE = "_refused/files"

log = logging.getLogger(__name__)


def store_clean_prices(records: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with typed prices parsed from raw records, and return it."""
    return overwrite_table(
        clean_price_records(records).select("source_file", *PRICE_COLUMNS), table
    )


def load_files(
    source: CsvFiles,
    table: str,
    partition_bytes: int = PACK_BYTES,
    keep_others: bool = True,
) -> DataFrame:
    """Load files into the price table and return the full table.

    Each file replaces all existing rows with its file name, even if it yields no rows. Rows from other files are kept
    unless ``keep_others`` is false. Files that are empty or lack a valid header are listed in
    ``<table>/_refused/files``.
    """
    source.require_any()
    files_to_remove = (
        None
        if keep_others
        else read_table_or_empty(source.spark, table, "file_name string").distinct()
    )
    stored = replace_files(
        source,
        parse_prices_with_lineage(source),
        "file_name",
        table,
        partition_bytes,
        files_to_remove,
    )
    report_rejected_files(source, f"{table}/{REJECTED_FILES_TABLE}")
    return stored


def import_records(
    source: CsvFiles, table: str, partition_bytes: int = PACK_BYTES
) -> DataFrame:
    """Like ``load_files``, but keep all fields as strings. Builds the ``price_rows`` table used by the analyses."""
    source.require_any()
    stored = replace_files(
        source, parse_raw_records(source), "source_file", table, partition_bytes
    )
    report_rejected_files(source, f"{table}/{REJECTED_FILES_TABLE}")
    return stored


def quarantine_lines(source: CsvFiles, table: str) -> DataFrame:
    """Overwrite ``table`` with the lines that loading these files would reject, and return it."""
    return overwrite_table(find_rejected_lines(source), table)


def load_downloads(downloads: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with the prices from each URL's latest download (plain file or archive), and return it.

    Failed downloads, unreadable archives and rejected files are listed in ``<table>/_refused/files``.
    """
    latest_downloads = materialize(get_latest_downloads(downloads))
    status = coalesce("problem", header_status(col("header")))
    members = materialize(
        list_csv_members(
            filter_downloads_by_id(downloads, latest_downloads)
        ).withColumn("status", status)
    )

    blocks = read_csv_member_blocks(downloads, members.filter(col("status") == OK))
    prices = parse_lines(explode_blocks(blocks)).filter("price IS NOT NULL")
    stored = overwrite_table(
        prices.select("download_id", "member_no", "line_no", *PRICE_COLUMNS), table
    )
    member_statuses = members.join(latest_downloads, "download_id").select(
        "download_id", "member_no", "status", "url"
    )
    write_rejection_report(member_statuses, f"{table}/{REJECTED_FILES_TABLE}")
    return stored


def replace_files(
    source: CsvFiles,
    rows: DataFrame,
    file_column: str,
    table: str,
    partition_bytes: int = PACK_BYTES,
    also_withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Replace the stored rows of the source files, and of each ``file_name`` in ``also_withdrawn``, with ``rows``."""
    n_files = source.totals()["n_files"]
    size_bytes = source.totals()["file_bytes"]
    n_partitions = ceil(size_bytes / partition_bytes) or 1
    should_shuffle = n_partitions > 1 and size_bytes / n_files < SMALL_FILE_BYTES
    file_names = source.files().select("file_name")
    file_names = (
        file_names
        if also_withdrawn is None
        else file_names.union(also_withdrawn.select("file_name"))
    )
    target_table = FileTable(
        source.spark, table, rows.schema, file_column, SORT_COLUMNS
    )
    target_table.replace(
        file_names.toDF(file_column), rows, n_partitions, should_shuffle
    )
    return target_table.read()


def report_rejected_files(source: CsvFiles, path: str) -> None:
    """Write the ``file_name`` and ``status`` of files that are empty or lack a valid header, and warn if any exist."""
    write_rejection_report(source.files().select("file_name", "status"), path)


def write_rejection_report(files: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with the rows whose ``status`` is not ``ok``, and warn if there are any."""
    observation = Observation()
    overwrite_table(
        files.filter(col("status") != OK).observe(observation, count("*").alias("n")),
        path,
    )
    if n_rejected := observation.get["n"]:
        log.warning("%d files brought no rows; they are listed in %s", n_rejected, path)
