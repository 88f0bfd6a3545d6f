"""The seven standard fuel price queries. Each aggregates across all dates and identifies groups by name only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, stddev_samp

from forecourt.functions import exact
from forecourt.functions.display import NO_BRAND, coalesce_label
from forecourt.layout import DIESEL, DIESEL_S10, ETHANOL, GASOLINE, MAIN_FUELS
from forecourt.operators.quantiles import summarize_histogram, build_price_histogram
from forecourt.operators.ranking import (
    rank_price_extremes,
    rank_highest_prices,
    aggregate_price_totals,
)
from forecourt.sources.tables import literal_table

TOP_K = 3


@dataclass(frozen=True)
class Scope:
    """Filter criteria for a query. Unset fields match all rows."""

    products: Sequence[str] = ()
    state: str | None = None
    city: str | None = None

    def condition(self) -> Column:
        """Return the filter predicate for this scope. It applies to both raw records and cleaned prices."""
        condition = col("product").isin(*self.products) if self.products else lit(True)
        for column, value in (("state", self.state), ("city", self.city)):
            if value:
                condition &= col(column) == value
        return condition


SP_DIESEL = Scope((DIESEL,), state="SP")
FUELS = Scope(MAIN_FUELS)
SP_STATIONS = Scope((GASOLINE, ETHANOL, DIESEL), state="SP")
BOTH_DIESELS = Scope((DIESEL, DIESEL_S10))
SP_BRANDS = Scope(state="SP")
PLAIN_DIESEL = Scope((DIESEL,))
RECIFE_DIESELS = Scope((DIESEL, DIESEL_S10), city="RECIFE")


def mean_price(prices: DataFrame, scope: Scope = SP_DIESEL) -> DataFrame:
    """Return one row with the count ``n`` of prices in scope and their ``mean_price`` (null if there are none)."""
    return aggregate_price_totals(prices.filter(scope.condition()), []).select(
        "n", exact.mean().alias("mean_price")
    )


def product_stats(prices: DataFrame, scope: Scope = FUELS) -> DataFrame:
    """Compute the mean, exact median and population standard deviation for each product.

    These statistics are null for products listed in ``scope`` that have no prices.
    """
    stats = product_stats_of_histogram(
        build_price_histogram(prices.filter(scope.condition()), ["product"])
    )
    return _with_listed_products(stats, scope).fillna(0, "n")


def product_stats_of_histogram(histogram: DataFrame) -> DataFrame:
    """Compute the same statistics as ``product_stats`` from a per-product price histogram."""
    return summarize_histogram(histogram, ["product"]).select(
        "product",
        "n",
        exact.mean().alias("mean_price"),
        col("median").cast("double").alias("median_price"),
        exact.stddev().alias("stddev_price"),
    )


def product_stats_approx(
    prices: DataFrame, scope: Scope = FUELS, accuracy: int = 20_000
) -> DataFrame:
    """Compute the mean, approximate median and sample standard deviation for each product in one shuffle.

    Undefined statistics are set to 0. The median is an observed price with rank error at most about ``n / accuracy``.
    """
    stats = (
        prices.filter(scope.condition())
        .groupBy("product")
        .agg(
            *exact.count_and_total(),
            percentile_approx(col("price").cast("double"), 0.5, accuracy).alias(
                "median_price"
            ),
            stddev_samp("price").alias("stddev_price"),
        )
        .select(
            "product",
            "n",
            exact.mean().alias("mean_price"),
            "median_price",
            "stddev_price",
        )
    )
    return _with_listed_products(stats, scope).fillna(0)


def top_by_mean(
    prices: DataFrame, scope: Scope, label_column: str, k: int
) -> DataFrame:
    """Return the ``k`` values of ``label_column`` with the highest mean price for each product."""
    totals = aggregate_price_totals(
        prices.filter(scope.condition()), ["product", label_column]
    )
    return rank_highest_prices(totals, ["product"], label_column, k).select(
        "product", "rank", label_column, "mean_price"
    )


def top_stations(
    prices: DataFrame, scope: Scope = SP_STATIONS, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` stations with the highest mean price for each product."""
    return top_by_mean(prices, scope, "station", k)


def top_state(prices: DataFrame, scope: Scope = BOTH_DIESELS) -> DataFrame:
    """Return the state with the highest mean price for each product."""
    return top_by_mean(prices, scope, "state", 1).drop("rank")


def top_neighborhoods(
    prices: DataFrame, scope: Scope = RECIFE_DIESELS, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` neighborhoods by mean price for each product. Nulls rank as one group labelled ``N/A``."""
    return top_by_mean(prices, scope, "neighborhood", k).withColumn(
        "neighborhood", coalesce_label(col("neighborhood"))
    )


def max_price_by_brand(prices: DataFrame, scope: Scope = SP_BRANDS) -> DataFrame:
    """Return the maximum price for each brand across all products in scope."""
    max_prices = (
        prices.filter(scope.condition())
        .groupBy("brand")
        .agg(F.max("price").alias("max_price"))
    )
    return max_prices.select(
        "brand",
        coalesce_label(col("brand"), NO_BRAND).alias("brand_label"),
        "max_price",
    )


def city_extremes(prices: DataFrame, scope: Scope = PLAIN_DIESEL) -> DataFrame:
    """Return the cities with the ``highest`` and ``lowest`` mean price, merging same-named cities across states."""
    totals = aggregate_price_totals(prices.filter(scope.condition()), ["city"])
    return rank_price_extremes(totals, [], "city", 1).select(
        "extreme", "city", "mean_price"
    )


def _with_listed_products(stats: DataFrame, scope: Scope) -> DataFrame:
    if not scope.products:
        return stats
    return literal_table(stats.sparkSession, product=list(scope.products)).join(
        stats, "product", "left"
    )
