"""Build a curated price table that fixes the issues found by the data quality checks.

The standard queries use the records as is: a misspelled name splits a group, a duplicate file is counted twice, and a
mistyped price distorts the maxima. Run the same analyses on this table to get results without those issues.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.analytics.quality import flag_outliers, normalize_spellings
from forecourt.functions.ordering import by_name
from forecourt.jobs.corrections import MERGE_KEY, correction_order
from forecourt.operators.quantiles import QUARTILES
from forecourt.operators.spreading import (
    deduplicate_by_partition,
    count_rows_by_partition,
)
from forecourt.sinks.tables import partition_by_month, overwrite_table
from forecourt.sources.prices import clean_price_records, filter_valid_dates
from forecourt.workspace import materialize

_NORMALIZED_NAME_COLUMNS = ("state", "city", "station", "neighborhood", "brand")


def store_curated_prices(records: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with one price per station, product and day, and return it.

    Name spellings are normalized, and rows are deduplicated by ``correction_order``. Likely mistyped prices are kept
    and flagged with ``is_outlier``. Rows missing a station tax ID, product, date or price are dropped.
    """
    prices = (
        filter_valid_dates(clean_price_records(records))
        .dropna(subset=MERGE_KEY)
        .select(
            *MERGE_KEY, *_NORMALIZED_NAME_COLUMNS, "price", "source_file", "loaded_at"
        )
    )
    month = partition_by_month("collected_date")
    partition_sizes = count_rows_by_partition(
        filter_valid_dates(records).withColumn(month.column, expr(month.value)),
        month.column,
    )
    normalized = normalize_spellings(prices, records).withColumn(
        month.column, expr(month.value)
    )
    order = [*correction_order(), *by_name(*_NORMALIZED_NAME_COLUMNS)]
    deduplicated = deduplicate_by_partition(
        normalized, MERGE_KEY, order, month.column, partition_sizes, together=["tax_id"]
    )
    flagged = flag_outliers(materialize(deduplicated.drop("loaded_at", month.column)))
    return overwrite_table(flagged.drop(*QUARTILES), table)
