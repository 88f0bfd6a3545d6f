"""Incrementally sync a download folder and the price table with the portal, counting each resource once.

Three append-only ledgers in the table's folder track reserved names, unpacked downloads, and each file's synced state.
Each step is idempotent and is recorded after it completes. Later runs therefore process only new data, and an
interrupted run can safely be restarted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from forecourt.collection.catalog import MOTOR_FUELS, ResourceFilter, extract_headings
from forecourt.functions import exact
from forecourt.functions.text import slug
from forecourt.jobs.loading import (
    REJECTED_FILES_TABLE,
    replace_files,
    write_rejection_report,
)
from forecourt.jobs.saving import save_under_free_names
from forecourt.locations import Location
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import aggregate_price_totals
from forecourt.sinks.writers import appending
from forecourt.sources.archives import list_csv_members, filter_downloads_by_id
from forecourt.sources.csv_files import OK, header_status, parse_prices_with_lineage
from forecourt.sources.folders import CsvFolder
from forecourt.sources.tables import read_table_or_empty
from forecourt.workspace import materialize, materialize_with_count

NAMES_LEDGER = "_sync/names"
UNPACKED_LEDGER = "_sync/unpacked"
SETTLED_LEDGER = "_sync/settled"

_FILE_KEY = ["download_id", "file_no"]
_UNPACKED_SCHEMA = "download_id bigint, file_no int, url string, saved_name string, path string, content string"
_SYNCED_SCHEMA = f"download_id bigint, file_no int, status string, n bigint, total {exact.TOTAL_TYPE}"


def sync_prices(
    pages: DataFrame,
    downloads: DataFrame,
    folder: str,
    table: str,
    selection: ResourceFilter = MOTOR_FUELS,
) -> DataFrame:
    """Save new downloads of the selected URLs to ``folder``, and keep only each URL's latest files in ``table``.

    Returns one row per file saved so far, with the count ``n`` and ``mean_price`` of its rows in the table. Its
    ``status`` is ``superseded`` if a later download of the same URL yields any file, otherwise ``refused`` if it lacks
    a valid header, otherwise ``loaded``. Saved files are never deleted. Downloads that yield no files, and files
    without a valid header, are listed in ``<table>/_refused/files``.
    """
    spark = pages.sparkSession
    _save_new_downloads(
        _get_selected_urls(pages, selection),
        downloads,
        Location.of(spark, folder),
        table,
    )
    unpacked = read_table_or_empty(
        spark, f"{table}/{UNPACKED_LEDGER}", _UNPACKED_SCHEMA
    )
    write_rejection_report(
        unpacked.selectExpr(*_FILE_KEY, "url", "content AS status"),
        f"{table}/{REJECTED_FILES_TABLE}",
    )

    files = _with_status(unpacked.filter("file_no > 0"))
    _reconcile_table(files, folder, table)
    synced = files.join(
        read_table_or_empty(spark, f"{table}/{SETTLED_LEDGER}", _SYNCED_SCHEMA),
        [*_FILE_KEY, "status"],
    )
    return synced.select(
        *_FILE_KEY, "url", "saved_name", "status", "n", exact.mean().alias("mean_price")
    )


def _get_selected_urls(pages: DataFrame, selection: ResourceFilter) -> DataFrame:
    """Return each ``url`` whose heading matches ``selection``, with the ``slug`` of its first matching heading."""
    selected = extract_headings(pages).filter(
        selection.matches(col("title")) & isnotnull("download_url")
    )
    first_title = expr("min_by(title, struct(page_id, heading_no)) AS title")
    url_titles = selected.groupBy(col("download_url").alias("url")).agg(first_title)
    return url_titles.select("url", slug(col("title")).alias("slug"))


def _save_new_downloads(
    urls: DataFrame, downloads: DataFrame, folder: Location, table: str
) -> None:
    """Save the selected downloads that are not yet in the ledger, then record them.

    The ledger's ``content`` column holds either the header status or the download or archive error.
    """
    ledger_path = f"{table}/{UNPACKED_LEDGER}"
    selected = join_lookup(downloads.select("download_id", "url"), urls, ["url"])
    unpacked = read_table_or_empty(urls.sparkSession, ledger_path, _UNPACKED_SCHEMA)
    new_downloads, n_new = materialize_with_count(
        selected.join(unpacked, "download_id", "left_anti")
    )
    if not n_new:
        return
    members = materialize(
        list_csv_members(filter_downloads_by_id(downloads, new_downloads)).join(
            new_downloads, "download_id"
        )
    )
    files = members.filter("file_no > 0").withColumn("folder", lit(""))
    saved = save_under_free_names(
        files, _FILE_KEY, downloads, folder, f"{table}/{NAMES_LEDGER}"
    )

    content_status = coalesce("problem", header_status(col("header"))).alias("content")
    entries = members.join(saved, _FILE_KEY, "left").withColumnRenamed(
        "file_name", "saved_name"
    )
    # Write all of a download's entries to one part file, so they are recorded atomically if the run is interrupted.
    appending(
        entries.select(
            *_FILE_KEY, "url", "saved_name", "path", content_status
        ).repartition("download_id")
    ).parquet(ledger_path)


def _with_status(files: DataFrame) -> DataFrame:
    latest_downloads = files.groupBy("url").agg(F.max("download_id").alias("newest_id"))
    status = when(expr("download_id < newest_id"), "superseded").when(
        col("content") == OK, "loaded"
    )
    return join_lookup(files, latest_downloads, ["url"]).withColumn(
        "status", status.otherwise("refused")
    )


def _reconcile_table(files: DataFrame, folder: str, table: str) -> None:
    """Load or delete the rows of files whose status is not yet synced, and record their totals in the ledger."""
    spark = files.sparkSession
    ledger_path = f"{table}/{SETTLED_LEDGER}"
    unsynced = files.join(
        read_table_or_empty(spark, ledger_path, _SYNCED_SCHEMA),
        [*_FILE_KEY, "status"],
        "left_anti",
    )
    changed, n_changed = materialize_with_count(
        unsynced.selectExpr(*_FILE_KEY, "status", "path AS file_name")
    )
    if not n_changed:
        return
    source = CsvFolder(spark, folder, changed.filter("status = 'loaded'"))
    prices = replace_files(
        source,
        parse_prices_with_lineage(source),
        "file_name",
        table,
        also_withdrawn=changed,
    )
    entries = changed.join(
        aggregate_price_totals(prices, ["file_name"]), "file_name", "left"
    ).fillna(0, "n")
    appending(entries.drop("file_name")).parquet(ledger_path)
