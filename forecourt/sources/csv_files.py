"""A storage-independent interface for CSV price files, with header-based and positional parsers."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from forecourt.functions.parsing import is_valid_header, parse_price, split_plain
from forecourt.functions.text import is_blank
from forecourt.layout import FIELDS, PRICE_COLUMNS
from forecourt.sources.prices import PriceParser, parse_lines, split_lines

OK = "ok"
EMPTY = "empty"
BAD_HEADER = "bad_header"


class NoCsvFilesError(FileNotFoundError):
    """Raised when a job that requires input finds no CSV files."""


class CsvFiles(ABC):
    """A source of uniquely named price files. Jobs use this interface to read either a folder or the upload tables."""

    spark: SparkSession

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file: ``file_name``, ``size_bytes``, ``arrived_at`` and the header ``status``.

        The status is ``ok``, ``empty`` or ``bad_header``. The size is used for planning and may be an estimate.
        """

    @abstractmethod
    def totals(self) -> Mapping[str, int]:
        """Return the ``file_summary_aggregates`` of ``files``, computed when the files were inspected."""

    @abstractmethod
    def lines(self, checked: bool = True) -> DataFrame:
        """Return one row per line: the columns of ``files``, plus ``line_text`` without the file's byte order mark.

        If ``checked`` is false, header validation is optional and ``status`` may be omitted.
        """

    @abstractmethod
    def numbered_lines(self, checked: bool = True) -> DataFrame:
        """Return ``lines`` with ``line_no``, ``is_first`` and ``stored_text``. This may require an extra pass."""

    @abstractmethod
    def opening_line(self) -> str | None:
        """Return the first line of the input in file name order, or None if there are no lines."""

    def require_any(self) -> None:
        """Raise ``NoCsvFilesError`` unless there is at least one file. Empty and rejected files count."""
        if not self.totals()["n_files"]:
            raise NoCsvFilesError("The input holds no CSV file.")


def file_summary_aggregates() -> dict[str, Column]:
    """Return aggregates over ``CsvFiles.files``: ``n_files``, ``n_refused`` (rejected files) and ``file_bytes``."""
    return {
        "n_files": count("*"),
        "n_refused": count_if(col("status") != OK),
        "file_bytes": F.sum("size_bytes"),
    }


def header_status(first_line: Column) -> Column:
    """Derive a file's status from ``first_line``, which is null for an empty file."""
    return (
        when(first_line.isNull(), EMPTY)
        .when(is_valid_header(first_line), OK)
        .otherwise(BAD_HEADER)
    )


def parse_prices_by_header(
    source: CsvFiles,
    price_parser: PriceParser = parse_price,
    mentioning: Sequence[str] = (),
) -> DataFrame:
    """Parse prices from files with a valid header, honoring quotes. Header lines have no valid price and are dropped.

    Callers that later filter on specific names can list them in ``mentioning``. Lines missing any of these substrings
    are then filtered out before the expensive split.
    """
    lines = source.lines()
    for substring in mentioning:
        lines = lines.filter(col("line_text").contains(substring))
    return parse_valid_prices(lines, price_parser).select(*PRICE_COLUMNS)


def parse_prices_with_lineage(source: CsvFiles) -> DataFrame:
    """Parse prices like ``parse_prices_by_header``, adding each row's source ``file_name`` and ``line_no``."""
    return parse_valid_prices(source.numbered_lines()).select(
        "file_name", "line_no", *PRICE_COLUMNS
    )


def parse_raw_records(source: CsvFiles) -> DataFrame:
    """Parse files with a valid header into the ``price_rows`` schema, keeping all sixteen fields as strings.

    Headers and blank lines are dropped. Every other line becomes a record, even if its price cannot be parsed.
    """
    line_text = col("line_text")
    lines = source.lines().filter(
        (col("status") == OK) & ~is_valid_header(line_text) & ~is_blank(line_text)
    )
    return split_lines(lines, FIELDS).selectExpr(
        "file_name AS source_file", *FIELDS, "arrived_at AS loaded_at"
    )


def parse_records_by_position(source: CsvFiles, numbered: bool = False) -> DataFrame:
    """Split each line on every semicolon, without validating headers. ``price`` is null if it cannot be parsed.

    The first line of the input is treated as the header, and all lines equal to it are dropped.
    """
    lines = (
        source.numbered_lines(checked=False)
        if numbered
        else source.lines(checked=False)
    )
    return parse_lines(
        lines.filter(col("line_text") != lit(source.opening_line())), split=split_plain
    )


def parse_valid_prices(
    lines: DataFrame, price_parser: PriceParser = parse_price
) -> DataFrame:
    """Parse lines from files with a valid header into fields, dropping rows whose price cannot be parsed."""
    return parse_lines(
        lines.filter(col("status") == OK), read_price=price_parser
    ).filter("price IS NOT NULL")
