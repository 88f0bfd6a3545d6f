"""Top-k rankings of groups by mean price.

Prices are partially aggregated before the first shuffle, and Spark keeps only the top ``k`` groups of each partition
before the second, so neither a skewed group nor a large candidate set ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number

from forecourt.functions import exact
from forecourt.functions.ordering import by_name

HIGHEST = "highest"
LOWEST = "lowest"


def aggregate_price_totals(
    prices: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Return one row per group, with the count ``n`` and exact sum ``total`` of its prices."""
    return prices.groupBy(*keys).agg(*exact.count_and_total())


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1).drop("rank")


def rank_highest_prices(
    totals: DataFrame,
    keys: Sequence[str],
    label_col: str,
    k: int,
    score: Column | None = None,
) -> DataFrame:
    """Return each group's top ``k`` rows from ``aggregate_price_totals`` by mean, with ``rank`` and ``mean_price``.

    If given, ``score`` replaces the exact mean as the sort key. Ties are broken by ascending ``label_col`` and do not
    add rows.
    """
    score = exact.mean_sort_key() if score is None else score
    return top_k_per_group(
        totals, keys, [score.desc(), *by_name(label_col)], k
    ).withColumn("mean_price", exact.mean())


def rank_price_extremes(
    totals: DataFrame,
    keys: Sequence[str],
    label_col: str,
    k: int,
    score: Column | None = None,
) -> DataFrame:
    """Like ``rank_highest_prices``, but also return the bottom ``k``. ``extreme`` identifies each row's ranking."""
    score = exact.mean_sort_key() if score is None else score
    exploded = totals.withColumn("_score", score).withColumn(
        "extreme", explode(lit([HIGHEST, LOWEST]))
    )
    signed_score = expr(f"IF(extreme = '{HIGHEST}', _score, -_score)")
    return rank_highest_prices(
        exploded, [*keys, "extreme"], label_col, k, signed_score
    ).drop("_score")
