"""Parquet table readers. A data directory stores each input table as ``<name>.parquet``, one file or many part files."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.layout import FIELDS
from forecourt.locations import Location

# Maximum part files per micro-batch, so that an interruption during a backlog loses at most one batch of work.
PARTS_PER_BATCH = 10_000

_RECORD_FIELDS = ", ".join(f"{name} string" for name in FIELDS)

# Input table schemas. Timestamps are in UTC and are read as timestamp_ntz so the session time zone has no effect.
SCHEMAS = {
    "price_rows": f"source_file string, {_RECORD_FIELDS}, loaded_at timestamp_ntz",
    "uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "catalog_pages": "page_id bigint, url string, fetched_at timestamp_ntz, folder string, html string",
    "downloads": "download_id bigint, url string, file_name string, modified_at timestamp_ntz, payload binary",
    "landing_files": "file_path string, modified_at timestamp_ntz, size_bytes bigint",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    parts_per_batch: int | None = PARTS_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of new part files. ``parts_per_batch=None`` removes the batch size limit."""
    if not Location.of(spark, table_path(data_dir, table_name)).exists():
        raise FileNotFoundError(f"{data_dir} has no table {table_name}.")
    # Imported tables store part files in subdirectories, which must not be inferred as partition columns.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if parts_per_batch:
        reader = reader.option("maxFilesPerTrigger", parts_per_batch)
    # The file stream source accepts a single file only if its path is a glob.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output table at ``path``, or return an empty DataFrame if it does not exist yet."""
    location = Location.of(spark, path)
    if not location.exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(location.literal_glob)


def literal_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from literal column values, such as a query's list of products."""
    return spark.createDataFrame(pa.table(columns))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune joins and unions with it from the plan."""
    return spark.createDataFrame([], schema).limit(0)
