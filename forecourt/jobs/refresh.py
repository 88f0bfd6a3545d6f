"""Run the end-to-end pipeline on newly collected data, from catalog pages to published reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from forecourt.collection.catalog import MOTOR_FUELS, ResourceFilter
from forecourt.functions import exact
from forecourt.functions.paths import name_of
from forecourt.jobs.acquisition import acquire
from forecourt.jobs.loading import load_files
from forecourt.jobs.publishing import (
    publish_compact_report,
    publish_detailed_report,
    publish_diesel_mean,
)
from forecourt.operators.ranking import aggregate_price_totals
from forecourt.sources.folders import CsvFolder

CSV_FOLDER = "csv"
PRICE_TABLE = "prices"
COMPACT_REPORT = "compact_report"
DETAILED_REPORT = "detailed_report.txt"


def refresh(
    pages: DataFrame,
    downloads: DataFrame,
    root: str,
    selection: ResourceFilter = MOTOR_FUELS,
) -> DataFrame:
    """Save the selected files to one folder, load them, and publish the diesel mean and both reports.

    All outputs are written under ``root`` and cover only the current collection: superseded or unselected files from
    earlier runs remain in the folder but are ignored. Every stage is idempotent, so an interrupted run can safely be
    restarted. Returns the loaded table's ``n_files``, ``n`` and ``mean_price`` per state and product.
    """
    report = acquire(
        pages.withColumn("folder", lit(f"/{CSV_FOLDER}")),
        downloads,
        root,
        selection=selection,
    )
    file_names = report.filter("path IS NOT NULL").select(
        name_of(col("path")).alias("file_name")
    )
    source = CsvFolder(pages.sparkSession, f"{root}/{CSV_FOLDER}", file_names)
    prices = load_files(source, f"{root}/{PRICE_TABLE}", keep_others=False)
    publish_diesel_mean(prices, root)
    publish_detailed_report(source, f"{root}/{DETAILED_REPORT}")
    publish_compact_report(source, f"{root}/{COMPACT_REPORT}", replace=True)

    file_totals = aggregate_price_totals(prices, ["state", "product", "file_name"])
    return file_totals.groupBy("state", "product").agg(
        count("*").alias("n_files"),
        F.sum("n").alias("n"),
        exact.pooled_mean().alias("mean_price"),
    )
