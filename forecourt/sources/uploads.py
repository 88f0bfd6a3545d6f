"""Read price files from two tables: ``uploads`` logs files added to the input folder, ``upload_lines`` stores the text.

An upload supersedes earlier uploads with the same file name. Lines with no matching upload are ignored.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from forecourt.functions.parsing import is_valid_header
from forecourt.functions.paths import CSV
from forecourt.functions.text import BYTE_ORDER_MARK, strip_byte_order_mark
from forecourt.operators.joins import Lookup
from forecourt.sources.csv_files import (
    BAD_HEADER,
    OK,
    CsvFiles,
    file_summary_aggregates,
    header_status,
)
from forecourt.sources.tables import SCHEMAS, read_table

ARRIVAL_ORDER_COLUMNS = ("uploaded_at", "upload_id")

# File size is estimated from the line count to avoid scanning the text column.
_ESTIMATED_LINE_BYTES = 160


def arrival_sort_key() -> Column:
    """Return the sort key that orders uploads by arrival."""
    return struct(*ARRIVAL_ORDER_COLUMNS)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each CSV file name."""
    return _deduplicate_by_file_name(uploads, F.max(arrival_sort_key()))


def get_first_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest upload for each CSV file name."""
    return _deduplicate_by_file_name(uploads, F.min(arrival_sort_key()))


def _deduplicate_by_file_name(uploads: DataFrame, agg_expr: Column) -> DataFrame:
    deduplicated = (
        uploads.filter(col("file_name").endswith(CSV))
        .groupBy("file_name")
        .agg(agg_expr.alias("upload"))
    )
    return deduplicated.select("file_name", "upload.*")


def aggregate_header_status() -> Column:
    """Aggregate an upload's lines to ``ok`` if the first line is a valid header, otherwise ``bad_header``."""
    header_line_no = when(
        is_valid_header(strip_byte_order_mark(col("line_text"))), col("line_no")
    )
    return when(F.min(header_line_no) == F.min("line_no"), OK).otherwise(BAD_HEADER)


def line_text_without_bom() -> Column:
    """Return ``line_text`` with the byte order mark stripped from each file's first line. Requires ``first_line_no``."""
    text = col("line_text")
    return when(expr("line_no = first_line_no"), strip_byte_order_mark(text)).otherwise(
        text
    )


class UploadedFiles(CsvFiles):
    """CSV source backed by the given uploads, preserving any extra columns. Large files are read in parallel.

    Locating each file's first line does not scan the text column. Headers are validated lazily, from first lines only.
    """

    def __init__(self, uploads: DataFrame, upload_lines: DataFrame):
        line_stats = upload_lines.groupBy("upload_id").agg(
            expr("min(line_no) AS first_line_no"),
            expr(f"count(*) * {_ESTIMATED_LINE_BYTES} AS size_bytes"),
        )
        uploads_with_stats = uploads.withColumnRenamed(
            "uploaded_at", "arrived_at"
        ).join(line_stats, "upload_id", "left")
        self.spark = uploads.sparkSession
        self._uploads = Lookup(
            uploads_with_stats.fillna(0, "size_bytes"),
            latest_start=F.max("first_line_no"),
        )
        self._upload_lines = upload_lines

    def files(self) -> DataFrame:
        return self._checked_uploads.rows.drop("upload_id", "first_line_no")

    def totals(self) -> Mapping[str, int]:
        return self._checked_uploads.measured

    def lines(self, checked: bool = True) -> DataFrame:
        return self.numbered_lines(checked).drop("line_no", "is_first", "stored_text")

    def numbered_lines(self, checked: bool = True) -> DataFrame:
        uploads = self._checked_uploads if checked else self._uploads
        lines = uploads.join(self._upload_lines, ["upload_id"]).withColumns(
            {
                "is_first": expr("line_no = first_line_no"),
                "stored_text": col("line_text"),
                "line_text": line_text_without_bom(),
            }
        )
        return lines.drop("upload_id", "first_line_no")

    def opening_line(self) -> str | None:
        upload = (
            self._uploads.rows.filter("first_line_no IS NOT NULL")
            .orderBy("file_name")
            .first()
        )
        if upload is None:
            return None
        is_first_line = (col("upload_id") == upload.upload_id) & (
            col("line_no") == upload.first_line_no
        )
        return (
            self._upload_lines.filter(is_first_line)
            .first()
            .line_text.removeprefix(BYTE_ORDER_MARK)
        )

    @cached_property
    def _checked_uploads(self) -> Lookup:
        """Uploads with their header ``status``. The ``line_no`` filter lets the scan skip the rest of large files."""
        candidate_lines = self._upload_lines.filter(
            col("line_no") <= self._uploads.measured["latest_start"]
        )
        first_lines = self._uploads.join_unsalted(
            candidate_lines.withColumnRenamed("line_no", "first_line_no"),
            ["upload_id", "first_line_no"],
        )
        headers = first_lines.unionByName(
            self._uploads.rows.filter("first_line_no IS NULL"), allowMissingColumns=True
        )
        status = header_status(strip_byte_order_mark(col("line_text")))
        return Lookup(
            headers.withColumn("status", status).drop("line_text"),
            **file_summary_aggregates(),
        )


def open_uploads(lines_table: str, uploads: DataFrame) -> UploadedFiles:
    """Open a bounded batch of uploads against the current lines table, pushing their IDs down as a scan filter."""
    lines = uploads.sparkSession.read.schema(SCHEMAS["upload_lines"]).parquet(
        lines_table
    )
    # Build a single SQL string to avoid one JVM call per ID.
    upload_ids = ", ".join(
        f"{upload_id}L" for (upload_id,) in uploads.select("upload_id").collect()
    )
    return UploadedFiles(
        uploads, lines.filter(f"upload_id IN ({upload_ids or 'NULL'})")
    )


def read_current_files(spark: SparkSession, data_dir: str) -> UploadedFiles:
    """Read the latest version of each uploaded CSV file from a data directory."""
    uploads = get_latest_uploads(read_table(spark, data_dir, "uploads"))
    return UploadedFiles(uploads, read_table(spark, data_dir, "upload_lines"))
