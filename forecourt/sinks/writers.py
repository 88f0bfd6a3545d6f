"""Wrappers for Spark's overwrite and append modes that guard against wrong paths, failures and restarts after a crash.

The library itself deletes only the staging folders it has just created. Existing output is replaced through Spark's
overwrite mode, and only if the folder contains nothing but Spark output.
"""

import re
import secrets
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from forecourt.locations import Location

SUCCESS_MARKER = "_SUCCESS"
# Thread pool size for renames and other I/O-bound storage operations.
STORAGE_THREADS = 8

# Expected contents of a Spark output folder: part files, checksums, markers and temporary folders.
_SPARK_OUTPUT_PATTERN = r"part-\d+.*|\..*\.crc|_[^.]*|\.spark-staging-.*"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Set explicitly because the jobs rely on these options and the session may be configured differently.
_REPLACE_OPTIONS = {"partitionOverwriteMode": "static", _SUCCESS_MARKER_OPTION: "true"}


def replacing(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites ``folder`` with ``df`` and adds a ``_SUCCESS`` marker on completion.

    Overwrite mode deletes everything in the target, so a folder containing anything but Spark output is rejected.
    """
    _validate_overwrite_target(Location.of(df.sparkSession, folder), partition_by)
    writer = df.write.mode("overwrite").options(**_REPLACE_OPTIONS)
    return writer.partitionBy(partition_by) if partition_by else writer


def overwrite_output(
    df: DataFrame, folder: str, save: Callable[[DataFrameWriter, str], None]
) -> None:
    """Write ``df`` to ``folder`` using ``save``, preserving existing output until the new output is complete.

    The new output is staged in a sibling folder, and its files are then renamed into place rather than rewritten.
    """
    target = Location.of(df.sparkSession, folder)
    _validate_overwrite_target(target)
    if not target.entries():
        save(replacing(df, target.uri), target.uri)
        return

    staging_folder = target.beside(f"_staged-{secrets.token_hex(16)}")
    try:
        save(replacing(df, staging_folder.uri), staging_folder.uri)
    except Exception:
        if staging_folder.exists():
            staging_folder.storage.delete_dir(staging_folder.path)
        raise
    clear_result(df.sparkSession, target)
    move_files(staging_folder, target)
    staging_folder.storage.delete_dir(staging_folder.path)


def clear_result(spark: SparkSession, folder: Location) -> None:
    """Overwrite existing output, partitioned or not, with zero rows, leaving an empty folder without ``_SUCCESS``."""
    _validate_overwrite_target(folder, partition_by=r"\w+")
    writer = (
        spark.range(0)
        .selectExpr("id", "id AS part")
        .write.partitionBy("part")
        .mode("overwrite")
    )
    writer.options(**{**_REPLACE_OPTIONS, _SUCCESS_MARKER_OPTION: "false"}).parquet(
        folder.uri
    )


def move_files(staged: Location, target: Location) -> None:
    """Move staged files into ``target``. The ``_SUCCESS`` marker is moved last."""

    def move_file(name: str) -> None:
        staged.storage.move((staged / name).path, (target / name).path)

    target.make_folder()
    with ThreadPoolExecutor(STORAGE_THREADS) as pool:
        list(
            pool.map(
                move_file,
                [
                    entry.base_name
                    for entry in staged.entries()
                    if entry.base_name != SUCCESS_MARKER
                ],
            )
        )
    if is_complete(staged):
        move_file(SUCCESS_MARKER)


def is_complete(folder: Location) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return (folder / SUCCESS_MARKER).exists()


def appending(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends ``df`` to a table without committing leftover output from other jobs.

    Hadoop's output committer publishes all finished tasks under its attempt ID, including those of a job that was
    killed before it could clean up. A random attempt ID prevents this job from committing those rows too.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def _validate_overwrite_target(
    folder: Location, partition_by: str | None = None
) -> None:
    allowed_pattern = (
        f"{_SPARK_OUTPUT_PATTERN}|{partition_by}=.*"
        if partition_by
        else _SPARK_OUTPUT_PATTERN
    )
    if folder.info().is_file or not all(
        re.fullmatch(allowed_pattern, entry.base_name) for entry in folder.entries()
    ):
        raise FileExistsError(
            f"{folder.uri} holds something other than an earlier result, so it is not replaced."
        )
