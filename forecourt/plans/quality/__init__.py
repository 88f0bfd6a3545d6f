"""Data quality checks for raw records and delivered files."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import filling, quality
from forecourt.collection import deliveries
from forecourt.sources.prices import read_dated_prices, read_records
from forecourt.sources.tables import read_tables


def profile_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing values, padding, cardinality and skew."""
    return quality.profile_columns(read_records(spark, data_dir))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants of each name to its canonical spelling."""
    return quality.find_spelling_variants(read_records(spark, data_dir))


def fill_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parseable prices with missing location and station names filled from the outlet's nearest observation."""
    return filling.fill_missing_names(read_records(spark, data_dir))


def compare_price_parsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices per file that a decimal-point-only parser drops, and measure the effect on the mean."""
    return quality.compare_price_readings(read_records(spark, data_dir))


def find_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were saved under a different name and are therefore double-counted."""
    return quality.find_duplicate_files(read_records(spark, data_dir))


def find_overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that overlap earlier files, with the number of double-counted rows in each."""
    return quality.overlapping_files(read_records(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers that are likely data entry errors."""
    return quality.find_price_outliers(read_dated_prices(spark, data_dir))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload can be loaded and count its valid lines."""
    return deliveries.validate_uploads(
        *read_tables(spark, data_dir, "uploads", "upload_lines")
    )


def replaced_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed by each reload of a file."""
    return deliveries.diff_reloaded_uploads(
        *read_tables(spark, data_dir, "uploads", "upload_lines")
    )
