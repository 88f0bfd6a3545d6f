"""Text writers for reports and results. These contain only aggregates, so a single task can write each file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, left, lit, md5, regexp_replace, when

from forecourt.locations import Location, read_chunks
from forecourt.sinks.writers import is_complete, replacing
from forecourt.workspace import new_folder


def write_text_folder(
    lines: DataFrame, order_by: Sequence[str], folder: str, replace: bool = False
) -> None:
    """Write ``line_text``, sorted by ``order_by``, to a single part file. By default, fail if ``folder`` exists."""
    sorted_lines = (
        lines.repartition(1).sortWithinPartitions(*order_by).select("line_text")
    )
    writer = (
        replacing(sorted_lines, folder)
        if replace
        else sorted_lines.write.mode("errorifexists")
    )
    writer.text(folder)


def write_text_file(lines: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Write ``line_text``, sorted by ``order_by``, to one UTF-8 file. An existing file is replaced only on success."""
    staging_folder = Location.of(
        lines.sparkSession, new_folder(lines.sparkSession, "text")
    )
    write_text_folder(lines, order_by, staging_folder.uri, replace=True)
    merge_part_files(lines.sparkSession, staging_folder.uri, path)
    staging_folder.storage.delete_dir(staging_folder.path)


def merge_part_files(spark: SparkSession, folder: str, path: str) -> None:
    """Concatenate the part files of a completed output folder into a single file at ``path``."""
    location = Location.of(spark, folder)
    if not is_complete(location):
        raise FileNotFoundError(
            f"{folder} is not marked _SUCCESS, so it may be incomplete."
        )
    parts = [
        location / entry.base_name
        for entry in location.entries()
        if entry.base_name.startswith("part-")
    ]
    Location.of(spark, path).write(
        chunk for part in parts for chunk in read_chunks(part.open())
    )


def write_text_by_key(
    lines: DataFrame, key: str, order_by: Sequence[str], folder: str
) -> None:
    """Write one file of ``line_text`` per ``<key>=<value>`` partition, replacing all existing partitions."""
    partitioned = (
        lines.withColumn(key, _encode_partition_value(col(key)))
        .repartition(key)
        .sortWithinPartitions(key, *order_by)
    )
    replacing(partitioned.select(key, "line_text"), folder, partition_by=key).text(
        folder
    )


def _encode_partition_value(value: Column) -> Column:
    """Keep short uppercase codes as is. Encode other values as a slug and hash to avoid case-insensitive collisions."""
    slug = left(regexp_replace(value, "[^A-Za-z0-9]+", "_"), lit(32))
    return when(value.rlike(r"\A[A-Z]{1,32}\z"), value).otherwise(
        concat_ws("-", slug, md5(value))
    )
