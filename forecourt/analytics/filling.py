"""Imputation of missing names, which would otherwise cause prices to be filtered out or ranked under a null name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    datediff,
    desc,
    isnotnull,
    isnull,
    last,
    struct,
    when,
)

from forecourt.layout import PRICE_COLUMNS
from forecourt.operators.joins import join_lookup
from forecourt.sources.prices import (
    clean_price_records,
    filter_valid_dates,
    empty_to_null,
    with_date,
)

# A missing brand means the outlet is unbranded, so it is not filled.
FILLED_COLUMNS = ("state", "city", "station", "neighborhood")

_VISIT_KEY = ["tax_id", "collected_date"]


def fill_missing_names(records: DataFrame) -> DataFrame:
    """Return cleaned prices, filling missing location and station names from the outlet's nearest visit that has them.

    Any dated record of the outlet can supply a name. Ties are broken by earlier date, then by smallest name. Rows
    without an outlet or a date are unchanged, and ``n_filled`` counts the names filled in each row. Records are first
    aggregated to one row per outlet and day, so window partitions are bounded by the number of days despite skew.
    """
    distinct_names = (
        filter_valid_dates(empty_to_null(records).filter("tax_id IS NOT NULL"))
        .select(*_VISIT_KEY, *FILLED_COLUMNS)
        .distinct()
    )
    visits = distinct_names.groupBy(*_VISIT_KEY).agg(
        bool_or(_count_missing_names() > 0).alias("has_gap"),
        *[F.min(column).alias(column) for column in FILLED_COLUMNS],
    )
    nearest_names = visits.select(
        *_VISIT_KEY,
        "has_gap",
        *[
            _nearest_non_null(column).alias(f"nearest_{column}")
            for column in FILLED_COLUMNS
        ],
    )

    prices = with_date(clean_price_records(records)).select(
        "source_file", *_VISIT_KEY, *PRICE_COLUMNS
    )
    joined = join_lookup(
        prices, nearest_names.filter("has_gap"), _VISIT_KEY, "left"
    ).withColumn("n_missing", _count_missing_names())
    filled = joined.withColumns(
        {column: coalesce(column, f"nearest_{column}") for column in FILLED_COLUMNS}
    )
    return filled.select(
        *prices.columns, (col("n_missing") - _count_missing_names()).alias("n_filled")
    )


def _count_missing_names() -> Column:
    return sum(isnull(column).cast("int") for column in FILLED_COLUMNS)


def _nearest_non_null(column: str) -> Column:
    """Return the visit's value for ``column``, falling back to the outlet's nearest non-null value by date.

    Both directions use running windows, because an unbounded following frame takes quadratic time.
    """
    dated_value = when(isnotnull(column), struct("collected_date", column))
    preceding, following = (
        last(dated_value, ignorenulls=True).over(
            Window.partitionBy("tax_id").orderBy(order)
        )
        for order in (asc("collected_date"), desc("collected_date"))
    )
    days_back = datediff("collected_date", preceding["collected_date"])
    days_ahead = datediff(following["collected_date"], "collected_date")
    return when(days_ahead < days_back, following[column]).otherwise(
        coalesce(preceding[column], following[column])
    )
