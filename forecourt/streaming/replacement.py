"""Maintain mean and maximum prices per state and product as files are added and replaced.

A maximum cannot be retracted, so each file's contribution is stored as partial aggregates per state and product. A new
upload replaces its file's contribution, and the contributions are re-aggregated. Unchanged files are never reread.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from forecourt.functions import exact
from forecourt.layout import PRICE_TYPE
from forecourt.operators.sequences import iter_ordered_batches
from forecourt.sinks.tables import FileTable, overwrite_table
from forecourt.sources.csv_files import parse_prices_with_lineage
from forecourt.sources.tables import read_table_or_empty
from forecourt.sources.uploads import arrival_sort_key, get_latest_uploads, open_uploads
from forecourt.streaming.runner import FILES_PER_BATCH, StreamRunner
from forecourt.workspace import materialize

CONTRIBUTIONS_TABLE = "contributions"
SUMMARY_TABLE = "summary"

_CONTRIBUTIONS_SCHEMA = (
    "file_name string, uploaded_at timestamp_ntz, upload_id bigint, state string, product string,"
    f" n bigint, total {exact.TOTAL_TYPE}, max_price {PRICE_TYPE}"
)
_SUMMARY_SCHEMA = (
    f"state string, product string, n bigint, mean_price double, max_price {PRICE_TYPE}"
)


def maintain_state_means(
    uploads: DataFrame, lines_table: str, output_dir: str, runner: StreamRunner
) -> DataFrame:
    """Maintain ``<output_dir>/summary`` from uploads that may arrive out of order, and return it when the run ends."""
    spark = uploads.sparkSession
    summary_path = f"{output_dir}/{SUMMARY_TABLE}"
    schema = StructType.fromDDL(_CONTRIBUTIONS_SCHEMA)
    contributions = FileTable(
        spark, f"{output_dir}/{CONTRIBUTIONS_TABLE}", schema, "file_name"
    )

    def process_batch(batch: DataFrame, _batch_no: int) -> None:
        current_uploads = _drop_stale_uploads(
            get_latest_uploads(batch), contributions.read()
        )
        for files in iter_ordered_batches(
            current_uploads, ["upload_id"], FILES_PER_BATCH
        ):
            contributions.replace(
                files, materialize(_compute_file_contributions(files, lines_table))
            )
        overwrite_table(_summarize_contributions(contributions.read()), summary_path)

    runner.for_each_batch(
        uploads.withColumn("uploaded_at", col("uploaded_at").cast("timestamp_ntz")),
        process_batch,
    )
    return read_table_or_empty(spark, summary_path, _SUMMARY_SCHEMA)


def _drop_stale_uploads(uploads: DataFrame, contributions: DataFrame) -> DataFrame:
    """Drop uploads older than the stored version. Equal versions are kept so an interrupted batch is fully replayed."""
    stored_versions = contributions.groupBy("file_name").agg(
        F.max(arrival_sort_key()).alias("known")
    )
    joined = uploads.join(stored_versions, "file_name", "left")
    return joined.filter(isnull("known") | (arrival_sort_key() >= col("known"))).drop(
        "known"
    )


def _compute_file_contributions(uploads: DataFrame, lines_table: str) -> DataFrame:
    """Compute per-file aggregates. An upload with no prices gets one row of null aggregates to supersede older ones."""
    file_aggregates = (
        parse_prices_with_lineage(open_uploads(lines_table, uploads))
        .groupBy("file_name", "state", "product")
        .agg(*exact.count_and_total(), F.max("price").alias("max_price"))
    )
    return uploads.join(file_aggregates, "file_name", "left")


def _summarize_contributions(contributions: DataFrame) -> DataFrame:
    return (
        contributions.filter("n > 0")
        .groupBy("state", "product")
        .agg(
            F.sum("n").alias("n"),
            exact.pooled_mean().alias("mean_price"),
            F.max("max_price").alias("max_price"),
        )
    )
