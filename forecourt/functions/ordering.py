"""Sort keys for tie-breaking. Names always sort ascending by code point, with nulls last."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, expr, isnull


def by_name(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``orderBy``."""
    return [asc_nulls_last(column) for column in columns]


def name_sort_fields(*columns: str) -> list[Column]:
    """Return fields that order ``min(struct(...))`` ascending with nulls last. Each column stays accessible by name."""
    return [
        field
        for column in columns
        for field in (isnull(column).alias(f"no_{column}"), col(column))
    ]


def latest_first(time_col: str) -> Column:
    """Return a struct field that sorts the latest date or timestamp first."""
    return expr(f"TIMESTAMP_NTZ'1970-01-01' - CAST({time_col} AS TIMESTAMP_NTZ)").alias(
        f"{time_col}_age"
    )
