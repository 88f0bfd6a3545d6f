"""Queries that publish results and reports.

The ``diesel-mean``, ``compact-report`` and ``detailed-report`` commands run the upload-based reports on a directory
of CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import publishing
from forecourt.reports import history
from forecourt.sources.prices import read_prices
from forecourt.sources.tables import read_tables
from forecourt.sources.uploads import read_current_files
from forecourt.workspace import new_folder


def diesel_mean_sp(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the mean diesel price in the state of SP from the current uploads."""
    files = read_current_files(spark, data_dir)
    return publishing.publish_diesel_mean_of_files(
        files, output or new_folder(spark, "diesel")
    )


def compact_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the compact report for the current uploads, parsed by position, and return its metrics."""
    return publishing.publish_compact_report(
        read_current_files(spark, data_dir), output or new_folder(spark, "report")
    )


def detailed_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the detailed report for the current uploads, parsed by header, and return its metrics."""
    return publishing.publish_detailed_report(
        read_current_files(spark, data_dir), output or _new_report_path(spark)
    )


def compact_report_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six report sections for the raw records in the compact layout, and return the lines."""
    return publishing.publish_compact_text(
        read_prices(spark, data_dir), output or _new_report_path(spark)
    )


def detailed_report_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six report sections for the raw records in the detailed layout, and return the lines."""
    return publishing.publish_detailed_text(
        read_prices(spark, data_dir), output or _new_report_path(spark)
    )


def state_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a short report for every state, and return the lines."""
    return publishing.publish_state_reports(
        read_prices(spark, data_dir), output or new_folder(spark, "reports")
    )


def answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time answers to all seven questions after each day's uploads."""
    return history.answer_history(
        *read_tables(spark, data_dir, "uploads", "upload_lines")
    )


def _new_report_path(spark: SparkSession) -> str:
    return f"{new_folder(spark, 'report')}/report.txt"
