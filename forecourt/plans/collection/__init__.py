"""Queries over the catalog, downloads and landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from forecourt.collection import catalog, landing
from forecourt.jobs.acquisition import acquire
from forecourt.jobs.refresh import refresh
from forecourt.jobs.sync import sync_prices
from forecourt.sources import archives
from forecourt.sources.tables import read_table, read_tables
from forecourt.workspace import new_folder


def catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract resource titles and their download buttons from all stored pages."""
    return catalog.extract_headings(read_table(spark, data_dir, "catalog_pages"))


def select_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title with its slug and whether it matches a target fuel and year."""
    return catalog.select_titles(read_table(spark, data_dir, "catalog_pages"))


def assign_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an unused file name to each downloadable resource."""
    return catalog.plan_file_names(
        *read_tables(spark, data_dir, "catalog_pages", "landing_files")
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that were added, removed or retitled between snapshots of a page."""
    return catalog.find_catalog_changes(read_table(spark, data_dir, "catalog_pages"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and downloaded resources for each target fuel and year."""
    return catalog.compute_coverage(
        *read_tables(spark, data_dir, "catalog_pages", "downloads")
    )


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected resources that the next collection run must download, with the reason for each."""
    return catalog.find_pending_downloads(
        *read_tables(spark, data_dir, "catalog_pages", "downloads")
    )


def ready_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed downloads from directories with no download in progress."""
    return landing.get_ready_files(read_table(spark, data_dir, "landing_files"))


def latest_ready_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed download from each directory with no download in progress."""
    return landing.get_latest_ready_file(read_table(spark, data_dir, "landing_files"))


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines of all archive members and flag corrupt archives."""
    return archives.expand_archives(read_table(spark, data_dir, "downloads"))


def acquire_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the CSV files of all selected titles under unused names and return the status of each title."""
    pages, downloads, landing_files = read_tables(
        spark, data_dir, "catalog_pages", "downloads", "landing_files"
    )
    return acquire(
        pages, downloads, output or new_folder(spark, "collection"), landing_files
    ).drop("path")


def full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the collect, load and publish steps and return a summary of the loaded table."""
    return refresh(
        *read_tables(spark, data_dir, "catalog_pages", "downloads"),
        output or new_folder(spark, "refresh"),
    )


def sync_portal_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync a directory and a price table with the portal in two runs: older downloads first, then all downloads."""
    pages, downloads = read_tables(spark, data_dir, "catalog_pages", "downloads")
    root = output or new_folder(spark, "sync")
    (median_id,) = downloads.select(percentile_approx("download_id", 0.5)).first()
    sync_prices(
        pages,
        downloads.filter(col("download_id") <= lit(median_id)),
        f"{root}/csv",
        f"{root}/prices",
    )
    return sync_prices(pages, downloads, f"{root}/csv", f"{root}/prices")
