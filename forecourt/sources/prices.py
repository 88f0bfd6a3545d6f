"""Parse and clean raw records into typed prices.

Cleaning drops rows without a parseable price and converts empty strings to null. Names keep their case, accents and
whitespace. Rows are not deduplicated: the data has no primary key, so each row is a separate observation.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.evaluation import evaluate_once
from forecourt.functions.parsing import (
    parse_date,
    parse_price,
    parse_price_dot_only,
    split_quoted,
)
from forecourt.layout import FIELDS, HEADERS
from forecourt.sources.tables import read_table

PriceParser = Callable[[Column], Column]


def empty_to_null(records: DataFrame) -> DataFrame:
    """Convert empty strings to null in all record fields."""
    select_exprs = [
        f"nullif({name}, '') AS {name}" if name in FIELDS else f"`{name}`"
        for name in records.columns
    ]
    return records.selectExpr(*select_exprs)


def with_price(records: DataFrame) -> DataFrame:
    """Add a decimal ``price`` column parsed from ``sale_price``. Unparseable rows are kept with a null price."""
    return empty_to_null(records).withColumn(
        "price", evaluate_once(parse_price(col("sale_price")))
    )


def clean_price_records(records: DataFrame) -> DataFrame:
    """Add ``price`` and drop records where it cannot be parsed."""
    return with_price(records).filter("price IS NOT NULL")


def with_date(records: DataFrame) -> DataFrame:
    """Add a ``collected_date`` column parsed from ``collected_on``. Unparseable rows are kept with a null date."""
    return records.withColumn(
        "collected_date", evaluate_once(parse_date(col("collected_on")))
    )


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Add ``collected_date`` and drop records where it cannot be parsed."""
    return with_date(records).filter("collected_date IS NOT NULL")


def with_standard_and_dot_prices(records: DataFrame) -> DataFrame:
    """Parse ``sale_price`` into nullable ``standard_price`` and ``dot_price`` columns, keeping all records."""
    raw_price = col("sale_price")
    parsed_records = empty_to_null(records).withColumn(
        "standard_price", evaluate_once(parse_price(raw_price))
    )
    return parsed_records.withColumn(
        "dot_price", evaluate_once(parse_price_dot_only(raw_price))
    )


def split_lines(
    lines: DataFrame, field_names: Iterable[str], split: PriceParser = split_quoted
) -> DataFrame:
    """Split ``line_text``, adding ``n_fields`` and the requested fields. Empty and missing fields are null."""
    field_exprs = [
        f"nullif(get(_fields, {FIELDS.index(name)}), '') AS {name}"
        for name in field_names
    ]
    with_fields = lines.withColumn("_fields", evaluate_once(split(col("line_text"))))
    return with_fields.selectExpr(
        *lines.columns, "size(_fields) AS n_fields", *field_exprs
    )


def parse_lines(
    lines: DataFrame,
    split: PriceParser = split_quoted,
    read_price: PriceParser = parse_price,
) -> DataFrame:
    """Split ``line_text`` into the fields in ``HEADERS`` and add ``price``, which is null if unparseable."""
    return split_lines(lines, HEADERS, split).withColumn(
        "price", evaluate_once(read_price(col("sale_price")))
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from a data directory, with all record fields as strings."""
    return read_table(spark, data_dir, "price_rows")


def read_prices(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read cleaned prices from a data directory. A ``predicate`` on name columns is pushed down to the Parquet scan."""
    records = read_records(spark, data_dir)
    return clean_price_records(
        records if predicate is None else records.filter(predicate)
    )


def read_dated_prices(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read cleaned prices from a data directory, keeping only rows with a valid date."""
    return filter_valid_dates(read_prices(spark, data_dir, predicate))
