"""Streaming jobs that read the input tables. Rerunning with the same ``output`` processes only new part files.

The ``ingest`` command is the equivalent of ``stream_ingest_files`` for a watched directory of CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import stream_table, table_path
from forecourt.streaming import catalog, downloads, ingest, prices, replacement
from forecourt.streaming.records import run_record_stream
from forecourt.streaming.runner import StreamRunner
from forecourt.workspace import new_folder


def stream_product_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the mean, exact median and standard deviation for each product."""
    return run_record_stream(
        spark, data_dir, prices.keep_product_stats, *_target(spark, output)
    )


def stream_top_stations_sp(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a ranking of the three most expensive stations in SP for each fuel."""
    return run_record_stream(
        spark, data_dir, prices.keep_top_stations, *_target(spark, output)
    )


def stream_weekly_state_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly prices by state, updating past weeks with late-arriving rows."""
    return run_record_stream(
        spark, data_dir, prices.keep_weekly_state_prices, *_target(spark, output)
    )


def stream_latest_station_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest price for each outlet and product."""
    table = run_record_stream(
        spark, data_dir, prices.keep_latest_station_prices, *_target(spark, output)
    )
    return table.drop("loaded_at")


def stream_distinct_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream so that each observation is emitted once."""
    return run_record_stream(
        spark, data_dir, prices.keep_distinct_observations, *_target(spark, output)
    )


def stream_catalog_resources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of all resources ever listed on the portal, with first-seen and last-seen times."""
    return catalog.maintain_resource_table(
        stream_table(spark, data_dir, "catalog_pages"), *_target(spark, output)
    )


def stream_folder_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the status of each download directory."""
    return downloads.maintain_folder_status(
        stream_table(spark, data_dir, "landing_files"), *_target(spark, output)
    )


def stream_unpack_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the CSV files from each new download, and log the outcome once."""
    return downloads.unpack_downloads(
        stream_table(spark, data_dir, "downloads"), *_target(spark, output)
    )


def stream_load_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract each new download into a directory, and ingest that directory into a price table."""
    new_downloads = stream_table(spark, data_dir, "downloads")
    return downloads.unpack_and_ingest(
        new_downloads, output or new_folder(spark, "stream")
    )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the first upload of each CSV file name to a price table, exactly once."""
    # Part files may not be in upload order, so the entire backlog is sorted before it is split into batches.
    uploads = stream_table(spark, data_dir, "uploads", parts_per_batch=None)
    return ingest.ingest_uploads(
        uploads, table_path(data_dir, "upload_lines"), *_target(spark, output)
    )


def stream_means_with_replacement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain mean and maximum prices by state as files are added and replaced."""
    uploads = stream_table(spark, data_dir, "uploads")
    lines_path = table_path(data_dir, "upload_lines")
    return replacement.maintain_state_means(
        uploads, lines_path, *_target(spark, output)
    )


def _target(spark: SparkSession, output: str | None) -> tuple[str, StreamRunner]:
    output_dir = output or new_folder(spark, "stream")
    return f"{output_dir}/result", StreamRunner(f"{output_dir}/checkpoint")
