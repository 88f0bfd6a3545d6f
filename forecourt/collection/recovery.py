"""Recover prices from files that fail header validation.

Most of these files contain valid data in a different layout: reordered columns, header spelling variants, tab
delimiters or no header row. Each file's layout is inferred from its first line and joined back to its lines, so large
files are still parsed in parallel.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    get,
    isnotnull,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from forecourt.functions.evaluation import evaluate_once
from forecourt.functions.parsing import parse_price, split_quoted
from forecourt.functions.text import fold
from forecourt.layout import FIELDS, HEADERS, PRICE_COLUMNS
from forecourt.operators.joins import join_lookup
from forecourt.sources.csv_files import BAD_HEADER, CsvFiles
from forecourt.sources.prices import clean_price_records

BY_NAME = "by_name"
BY_POSITION = "by_position"

_IGNORED_IN_HEADERS = "[^a-z0-9]+"


def recover_prices(source: CsvFiles) -> DataFrame:
    """Return the parseable prices from rejected files, with ``file_name``, ``line_no`` and the ``read`` mode.

    The mode is ``by_name`` if the first line contains all expected headers in any order, ignoring case, accents,
    whitespace and punctuation, or ``by_position`` if that line is a data record with a price. Other files are skipped.
    """
    lines = source.numbered_lines().filter(col("status") == BAD_HEADER)
    layouts = _infer_layouts(lines.filter("is_first"))
    lines_with_layout = join_lookup(
        lines.select("file_name", "line_no", "line_text"), layouts, ["file_name"]
    )
    records = lines_with_layout.withColumn(
        "fields", evaluate_once(_split_fields(col("line_text")))
    ).selectExpr(
        "file_name",
        "line_no",
        "read",
        *[f"get(fields, {name}_at) AS {name}" for name in HEADERS],
    )
    return clean_price_records(records).select(
        "file_name", "line_no", "read", *PRICE_COLUMNS
    )


def _infer_layouts(first_lines: DataFrame) -> DataFrame:
    """Infer each recoverable file's read mode and the index ``<field>_at`` of every expected field."""
    line_text = col("line_text")
    headers = transform(
        _split_fields(fold(line_text)),
        lambda header: regexp_replace(header, _IGNORED_IN_HEADERS, ""),
    )
    price = parse_price(get(_split_fields(line_text), FIELDS.index("sale_price")))
    files = first_lines.withColumn("headers", evaluate_once(headers)).withColumn(
        "price", evaluate_once(price)
    )

    expected_headers = {
        name: re.sub(_IGNORED_IN_HEADERS, "", header.lower())
        for name, header in HEADERS.items()
    }
    has_all_headers = (
        size(array_except(lit(list(expected_headers.values())), "headers")) == 0
    )
    read_mode = when(has_all_headers, BY_NAME).when(isnotnull("price"), BY_POSITION)

    def resolve_field_index(name: str) -> Column:
        header_index = array_position("headers", expected_headers[name]).cast("int") - 1
        return (
            when(has_all_headers, header_index)
            .otherwise(FIELDS.index(name))
            .alias(f"{name}_at")
        )

    return files.select(
        "file_name", read_mode.alias("read"), *map(resolve_field_index, HEADERS)
    ).filter("read IS NOT NULL")


def _split_fields(line: Column) -> Column:
    """Split a line on tabs if they outnumber semicolons, otherwise on unquoted semicolons."""
    has_more_tabs = regexp_count(line, lit("\t")) > regexp_count(line, lit(";"))
    return when(has_more_tabs, split(line, "\t")).otherwise(split_quoted(line))
