"""Read directories of files on shared storage as DataFrames.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and fail on names containing a colon.
Such names do occur: the title "- Diesel 2021" is saved as ``_diesel_2021.csv``. Files are therefore listed and opened
directly in executor tasks, and listings are DataFrames that are never collected to the driver.
"""

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import cached_property, reduce
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.evaluation import evaluate_once
from forecourt.functions.parsing import split_quoted
from forecourt.functions.paths import CSV, ZIP, name_of
from forecourt.layout import HEADERS
from forecourt.locations import Location
from forecourt.operators.per_file import map_files
from forecourt.sources.csv_files import (
    EMPTY,
    CsvFiles,
    NoCsvFilesError,
    file_summary_aggregates,
    header_status,
)
from forecourt.sources.tables import literal_table
from forecourt.sources.text_blocks import (
    explode_blocks,
    read_first_line,
    open_line_range,
    text_blocks,
)
from forecourt.workspace import (
    get_conf_bytes,
    materialize,
    materialize_with_metric,
    materialize_with_metrics,
)

# Estimated cost of opening a file, in bytes read, and the minimum input size that justifies a separate task.
_OPEN_COST_BYTES = 32 << 10
_MIN_TASK_BYTES = 4 << 20
# Byte ranges are distributed by count, not by size. Assigning several per task balances the load.
_RANGES_PER_TASK = 8
_UNREADABLE_NAME_PATTERN = r"\A[_.]|:"
_FILE_SCHEMA = "file_name string, size_bytes bigint, arrived_at timestamp_ntz"


def list_csv_names(spark: SparkSession, folder: Location) -> DataFrame:
    """List each top-level CSV ``file_name``. Raise if the folder is missing, so a wrong path is not read as empty."""
    if not folder.exists():
        raise NoCsvFilesError(f"There is no folder {folder.uri}.")

    def list_names(**_row: object) -> Iterator[dict]:
        return (
            {"file_name": file.base_name}
            for file in folder.scan()
            if file.is_file and file.path.endswith(CSV)
        )

    return map_files(spark.range(1, numPartitions=1), list_names, "file_name string")


def repartition_file_names(file_names: DataFrame) -> DataFrame:
    """Select and repartition by ``file_name``. Spark would otherwise process such a small input in a single task."""
    return file_names.select("file_name").repartition(
        file_names.sparkSession.sparkContext.defaultParallelism, "file_name"
    )


class CsvFolder(CsvFiles):
    """CSV source for a folder's top-level files. If ``file_names`` is given, only the files it lists are opened.

    Files are split into fixed-size byte ranges that are read in parallel. Headers are validated per file from the first
    line only. Spark's CSV reader would either apply one file's header to all files or fail on the first mismatch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_names: DataFrame | None = None
    ):
        self.spark = spark
        self._folder = Location.of(spark, folder)
        file_names = (
            list_csv_names(spark, self._folder) if file_names is None else file_names
        )
        files = _inspect_files(self._folder, file_names)
        self._files, self._totals = materialize_with_metrics(
            files, largest_bytes=F.max("size_bytes"), **file_summary_aggregates()
        )
        task_bytes, self._n_tasks = _plan_scan_tasks(
            spark, self._totals["n_files"], self._totals["file_bytes"]
        )
        self._range_bytes = ceil(task_bytes / _RANGES_PER_TASK)

    def files(self) -> DataFrame:
        return self._files

    def totals(self) -> Mapping[str, int]:
        return self._totals

    def lines(self, checked: bool = True) -> DataFrame:
        return self._read(self._ranges().withColumn("lines_before", col("start"))).drop(
            "line_no"
        )

    def numbered_lines(self, checked: bool = True) -> DataFrame:
        return self._read(self._numbered_ranges).selectExpr(
            "*", "line_no = 1 AS is_first", "line_text AS stored_text"
        )

    def opening_line(self) -> str | None:
        first_file = (
            self.files().filter(col("status") != EMPTY).orderBy("file_name").first()
        )
        return (
            None
            if first_file is None
            else read_first_line((self._folder / first_file.file_name).open())
        )

    def _ranges(self) -> DataFrame:
        """Return one row per byte range, with its ``start`` and ``end`` offsets and the columns of ``files``."""
        start_offsets = expr(
            f"explode(sequence(0L, size_bytes - 1, {self._range_bytes}L))"
        )
        ranges = self._files.filter("size_bytes > 0").withColumn("start", start_offsets)
        return ranges.withColumn(
            "end", expr(f"least(start + {self._range_bytes}L, size_bytes)")
        )

    @cached_property
    def _numbered_ranges(self) -> DataFrame:
        """Byte ranges with their line offset, ``lines_before``. Each file's last range does not need to be counted."""
        if self._totals["largest_bytes"] <= self._range_bytes:
            return self._ranges().withColumn("lines_before", lit(0))
        folder = self._folder

        def count_lines(
            file_name: str, size_bytes: int, start: int, end: int
        ) -> Iterator[dict]:
            blocks = _read_range_blocks(
                folder / file_name, size_bytes, start, end, lines_before=0
            )
            n_lines = sum(block["block"].count("\n") + 1 for block in blocks)
            yield {"file_name": file_name, "start": end, "n_lines": n_lines}

        non_final_ranges = (
            self._ranges()
            .filter("end < size_bytes")
            .select("file_name", "size_bytes", "start", "end")
        )
        schema = "file_name string, start bigint, n_lines bigint"
        line_counts = map_files(
            non_final_ranges.repartition(self._n_tasks), count_lines, schema
        )
        running_total = F.sum("n_lines").over(
            Window.partitionBy("file_name").orderBy("start")
        )
        line_offsets = materialize(
            line_counts.select(
                "file_name", "start", running_total.alias("lines_before")
            )
        )
        return (
            self._ranges()
            .join(line_offsets, ["file_name", "start"], "left")
            .fillna(0, "lines_before")
        )

    def _read(self, ranges: DataFrame) -> DataFrame:
        """Read each range's lines, numbered from ``lines_before + 1``. Only a file's first range may have offset 0."""
        folder = self._folder

        def read_range(
            start: int, end: int, lines_before: int, **metadata: object
        ) -> Iterator[dict]:
            blocks = _read_range_blocks(
                folder / metadata["file_name"],
                metadata["size_bytes"],
                start,
                end,
                lines_before,
            )
            return ({**metadata, **block} for block in blocks)

        schema = f"{_FILE_SCHEMA}, status string, first_line_no bigint, block string"
        return explode_blocks(
            map_files(ranges.repartition(self._n_tasks), read_range, schema)
        )


def _read_range_blocks(
    file: Location, size_bytes: int, start: int, end: int, lines_before: int
) -> Iterator[dict]:
    with file.open_seekable() as source:
        if source.size() != size_bytes:
            raise OSError(f"{file.uri} changed while it was being read.")
        yield from text_blocks(
            open_line_range(source, start, end), line_no=lines_before + 1
        )


def _inspect_files(folder: Location, file_names: DataFrame) -> DataFrame:
    """Return file metadata in the ``CsvFiles.files`` schema. Tasks read only the first line of each file."""

    def inspect_file(file_name: str) -> Iterator[dict]:
        file = folder / file_name
        info = file.info()
        header = read_first_line(file.open())
        yield {
            "file_name": file_name,
            "size_bytes": info.size,
            "arrived_at": _get_modified_time(info),
            "header": header,
        }

    files = map_files(
        repartition_file_names(file_names),
        inspect_file,
        f"{_FILE_SCHEMA}, header string",
    )
    return files.withColumn("status", header_status(col("header"))).drop("header")


def _plan_scan_tasks(
    spark: SparkSession, n_files: int, file_bytes: int
) -> tuple[int, int]:
    """Return the bytes per task and the task count, using the same approach as Spark's file scans."""
    cost_bytes = file_bytes + n_files * _OPEN_COST_BYTES
    bytes_per_core = max(
        ceil(cost_bytes / spark.sparkContext.defaultParallelism), _MIN_TASK_BYTES
    )
    bytes_per_task = min(
        bytes_per_core, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    return bytes_per_task, ceil(cost_bytes / bytes_per_task) or 1


def _get_modified_time(info: FileInfo) -> datetime | None:
    """Return the modification time as a naive UTC datetime, or None if absent, as for object store directories."""
    return None if info.mtime is None else info.mtime.replace(tzinfo=None)


def read_uniform_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files that share one header, selecting fields by header name as string columns.

    Unlike ``CsvFolder``, this accepts any column order and fails the job if headers differ between files. It uses
    Spark's built-in CSV reader unless that would miss one of the files.
    """
    location = Location.of(spark, folder)
    if (
        list_csv_names(spark, location)
        .filter(col("file_name").rlike(_UNREADABLE_NAME_PATTERN))
        .isEmpty()
    ):
        reader = spark.read.options(
            sep=";",
            header=True,
            escape='"',
            enforceSchema=False,
            pathGlobFilter=f"*{CSV}",
        )
        raw_records = reader.csv(location.literal_glob)
        return raw_records.select(
            [col(header).alias(name) for name, header in HEADERS.items()]
        )

    lines = (
        CsvFolder(spark, folder)
        .numbered_lines()
        .withColumn("fields", evaluate_once(split_quoted(col("line_text"))))
    )
    headers = [
        row.fields
        for row in lines.filter("is_first").select("fields").distinct().take(2)
    ] or [HEADERS.values()]
    if len(headers) > 1 or not set(HEADERS.values()) <= set(headers[0]):
        raise ValueError(
            f"The files in {folder} do not share one header with all known fields."
        )
    field_indices = {
        name: list(headers[0]).index(header) for name, header in HEADERS.items()
    }
    records = lines.filter("NOT is_first AND trim(line_text) <> ''")
    return records.selectExpr(
        *[
            f"nullif(get(fields, {index}), '') AS {name}"
            for name, index in field_indices.items()
        ]
    )


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into the ``downloads`` schema, using each file's path as its ``url``.

    File contents are read only by jobs that use ``payload``, which is empty for anything but CSV files and archives.
    """
    location = Location.of(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"There is no folder {location.uri}.")

    @arrow_udf("binary")
    def read_payloads(paths: pa.Array) -> pa.Array:
        payloads = (
            (location / path[1:]).read() if path.endswith((CSV, ZIP)) else b""
            for path in paths.to_pylist()
        )
        return pa.array(payloads, pa.binary())

    listing = list_landing_files(spark, folder)
    _, n_tasks = _plan_scan_tasks(
        spark, *listing.select(count("*"), zeroifnull(F.sum("size_bytes"))).first()
    )
    url = concat(lit(location.uri), "file_path")
    return materialize(listing.repartition(n_tasks)).select(
        xxhash64(url).alias("download_id"),
        url.alias("url"),
        name_of(col("file_path")).alias("file_name"),
        "modified_at",
        read_payloads("file_path").alias("payload"),
    )


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively in the ``landing_files`` schema. Paths are relative to ``root``, with a leading ``/``.

    The directory tree is traversed breadth-first, and the folders at each level are listed in parallel.
    """
    location = Location.of(spark, root)

    def list_folder(file_path: str) -> Iterator[dict]:
        for entry in (location / file_path[1:] if file_path else location).scan():
            yield {
                "file_path": f"{file_path}/{entry.base_name}",
                "modified_at": _get_modified_time(entry),
                "size_bytes": entry.size if entry.is_file else None,
            }

    schema = "file_path string, modified_at timestamp_ntz, size_bytes bigint"
    is_folder = isnull("size_bytes")
    files_by_level = []
    folders = literal_table(spark, file_path=[""])
    n_folders = 1
    while n_folders:
        partitioned_folders = folders.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism), "file_path"
        )
        entries, n_folders = materialize_with_metric(
            map_files(partitioned_folders, list_folder, schema), count_if(is_folder)
        )
        files_by_level.append(entries.filter(~is_folder))
        folders = entries.filter(is_folder).select("file_path")
    return reduce(DataFrame.unionByName, files_by_level)
