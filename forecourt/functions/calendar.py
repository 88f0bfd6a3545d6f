"""Truncate ``collected_date`` to calendar periods."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc


def month_start() -> Column:
    """Truncate ``collected_date`` to the first day of the month."""
    return trunc("collected_date", "month").alias("month_start")


def week_start() -> Column:
    """Truncate ``collected_date`` to the start of the week (Monday)."""
    return trunc("collected_date", "week").alias("week_start")
