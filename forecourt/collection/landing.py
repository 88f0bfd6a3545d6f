"""Derive landing folder status from a file listing. A folder containing a ``.part`` file is busy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, substring_index, when

from forecourt.functions.ordering import latest_first
from forecourt.functions.paths import (
    PARTIAL_SUFFIX,
    folder_of,
    is_finished_download,
    name_of,
)
from forecourt.operators.joins import join_lookup


def get_existing_file_names(landing_files: DataFrame) -> DataFrame:
    """Return the ``folder`` and ``file_name`` of every listed path of the form ``folder/name``."""
    path = col("file_path")
    files_in_folders = landing_files.filter(path.contains("/"))
    return files_in_folders.select(
        folder_of(path).alias("folder"), name_of(path).alias("file_name")
    )


def get_ready_files(landing_files: DataFrame) -> DataFrame:
    """Return CSV and ZIP files in folders with no download in progress. ``file_kind`` is the file extension."""
    path = col("file_path")
    files = landing_files.select(path, folder_of(path).alias("folder"))
    busy_folders = (
        files.filter(path.endswith(PARTIAL_SUFFIX)).select("folder").distinct()
    )
    ready_files = join_lookup(
        files.filter(is_finished_download(path)), busy_folders, ["folder"], "left_anti"
    )
    return ready_files.withColumn("file_kind", substring_index(path, ".", -1))


def get_folder_status(landing_files: DataFrame) -> DataFrame:
    """Return each folder's ``status`` (busy, ready or idle), file counts and, if ready, ``latest`` completed file.

    Uses a single aggregation, so it also works on a streaming DataFrame of file arrivals.
    """
    path = col("file_path")
    is_finished = is_finished_download(path)
    folder_stats = landing_files.groupBy(folder_of(path).alias("folder")).agg(
        count_if(path.endswith(PARTIAL_SUFFIX)).alias("n_unfinished"),
        count_if(is_finished).alias("n_finished"),
        F.min(
            when(
                is_finished,
                struct(latest_first("modified_at"), "file_path", "size_bytes"),
            )
        ).alias("latest"),
    )
    return folder_stats.selectExpr(
        "folder",
        "CASE WHEN n_unfinished > 0 THEN 'busy' WHEN n_finished > 0 THEN 'ready' ELSE 'idle' END AS status",
        "n_unfinished",
        "n_finished",
        "IF(n_unfinished = 0, latest, NULL) AS latest",
    )


def get_latest_ready_file(landing_files: DataFrame) -> DataFrame:
    """Return the latest completed download in each ready folder."""
    ready_folders = get_folder_status(landing_files).filter("status = 'ready'")
    return ready_folders.select("folder", "latest.file_path", "latest.size_bytes")
