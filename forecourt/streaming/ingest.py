"""Append each new price file to a table exactly once. Files redelivered under the same name are ignored.

New files are processed in bounded batches. Each batch writes its rows to its own partition, then records its files in
the ingest log. A batch is committed only once its log entry is complete; otherwise the next batch reuses its number
and overwrites its output. Because the log is stored with the table, neither a replayed batch nor a lost checkpoint
can ingest a file twice.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.layout import TRACED_PRICE_SCHEMA
from forecourt.locations import Location
from forecourt.operators.sequences import iter_ordered_batches
from forecourt.sinks.writers import is_complete, replacing
from forecourt.sources.csv_files import CsvFiles, parse_prices_with_lineage
from forecourt.sources.folders import CsvFolder, list_csv_names
from forecourt.sources.tables import read_table_or_empty
from forecourt.sources.uploads import (
    ARRIVAL_ORDER_COLUMNS,
    get_first_uploads,
    open_uploads,
)
from forecourt.streaming.runner import FILES_PER_BATCH, StreamRunner

# Log of ingested files and their header status. Stored in the table directory, under a name Spark's readers ignore.
INGEST_LOG_PATH = "_ingested/files"


def ingest_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    runner: StreamRunner,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new CSV files from a folder, regardless of their names, and return the table when the run ends.

    In-progress downloads end in ``.part`` and are ignored until renamed. Spark's file stream source would skip some
    names, so a rate stream serves only as a trigger: each micro-batch compares the folder listing with the ingest log.
    """
    listing = list_csv_names(spark, Location.of(spark, folder))

    def ingest_new_files(_trigger_batch: DataFrame, _batch_no: int) -> None:
        _append_new_files(
            listing,
            ["file_name"],
            partial(CsvFolder, spark, folder),
            table,
            files_per_batch,
        )

    runner.for_each_batch(
        spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
        ingest_new_files,
    )
    return _read(spark, table)


def ingest_uploads(
    uploads: DataFrame,
    lines_table: str,
    table: str,
    runner: StreamRunner,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the first upload of each CSV file name from a stream of uploads, and return the table when the run ends.

    Each micro-batch is sorted by arrival order, and its file contents are then read in bounded batches.
    """

    def ingest_new_files(batch: DataFrame, _batch_no: int) -> None:
        _append_new_files(
            get_first_uploads(batch),
            ARRIVAL_ORDER_COLUMNS,
            partial(open_uploads, lines_table),
            table,
            files_per_batch,
        )

    runner.for_each_batch(uploads, ingest_new_files)
    return _read(uploads.sparkSession, table)


def _append_new_files(
    files: DataFrame,
    order_by: Sequence[str],
    open_files: Callable[[DataFrame], CsvFiles],
    table: str,
    batch_size: int,
) -> None:
    ingest_log = Location.of(files.sparkSession, table) / INGEST_LOG_PATH
    start_batch_no = _next_batch_no(ingest_log)
    logged_files = read_table_or_empty(
        files.sparkSession, ingest_log.uri, "file_name string, batch_no bigint"
    )
    new_files = files.join(
        logged_files.filter(col("batch_no") < start_batch_no), "file_name", "left_anti"
    )
    for batch_no, batch in enumerate(
        iter_ordered_batches(new_files, order_by, batch_size), start_batch_no
    ):
        source = open_files(batch)
        data_path = f"{table}/batch_no={batch_no}"
        log_path = f"{ingest_log.uri}/batch_no={batch_no}"
        replacing(parse_prices_with_lineage(source), data_path).parquet(data_path)
        replacing(source.files(), log_path).parquet(log_path)


def _next_batch_no(ingest_log: Location) -> int:
    last_batch_no = max(
        (
            int(entry.base_name.removeprefix("batch_no="))
            for entry in ingest_log.entries()
        ),
        default=0,
    )
    return (
        last_batch_no + 1
        if is_complete(ingest_log / f"batch_no={last_batch_no}")
        else last_batch_no
    )


def _read(spark: SparkSession, table: str) -> DataFrame:
    return read_table_or_empty(spark, table, TRACED_PRICE_SCHEMA).drop("batch_no")
