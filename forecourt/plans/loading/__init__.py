"""Queries that build price tables from raw records, uploads and downloads.

The ``load``, ``import``, ``merge`` and ``load-downloads`` commands run the same jobs on a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.collection.recovery import recover_prices
from forecourt.jobs import corrections, curation, exporting, loading
from forecourt.layout import PRICE_COLUMNS
from forecourt.sources.csv_files import parse_records_by_position
from forecourt.sources.prices import read_records
from forecourt.sources.tables import read_table
from forecourt.sources.uploads import read_current_files
from forecourt.workspace import new_folder


def clean_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw records to the typed price table."""
    return loading.store_clean_prices(
        read_records(spark, data_dir), output or new_folder(spark, "prices")
    )


def load_price_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the current uploads into a price table, replacing files of the same name."""
    return loading.load_files(
        read_current_files(spark, data_dir), output or new_folder(spark, "prices")
    )


def import_raw_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import all fields of the current uploads as raw records for downstream analysis."""
    return loading.import_records(
        read_current_files(spark, data_dir), output or new_folder(spark, "records")
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the lines of the current uploads that the loader rejects, with the rejection reason."""
    return loading.quarantine_lines(
        read_current_files(spark, data_dir), output or new_folder(spark, "quarantine")
    )


def recover_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover prices from current uploads rejected for reordered, respelled, tab-separated or missing headers."""
    return recover_prices(read_current_files(spark, data_dir))


def read_lines_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of the current uploads by field position, ignoring header names."""
    records = parse_records_by_position(
        read_current_files(spark, data_dir), numbered=True
    )
    return records.select("file_name", "line_no", "n_fields", *PRICE_COLUMNS)


def load_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load prices from all downloaded files and archives into a single table."""
    return loading.load_downloads(
        read_table(spark, data_dir, "downloads"), output or new_folder(spark, "prices")
    )


def upsert_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw records, one delivery at a time, into a price table keyed by outlet, product and day."""
    table = corrections.backfill(
        read_records(spark, data_dir), output or new_folder(spark, "daily-prices")
    )
    return table.drop("loaded_at")


def curate_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated prices with spellings normalized, corrections applied and outliers flagged."""
    return curation.store_curated_prices(
        read_records(spark, data_dir), output or new_folder(spark, "curated")
    )


def export_price_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the parseable prices as normalized CSV files, then read them back and return the result."""
    return exporting.export_price_files(
        read_records(spark, data_dir), output or new_folder(spark, "export")
    )
