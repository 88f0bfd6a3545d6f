"""Queries that compare fuels, brands and outlets within the same market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from forecourt.analytics import comparisons, markets
from forecourt.analytics.questions import BOTH_DIESELS
from forecourt.sources.prices import read_dated_prices


def ethanol_gasoline_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ethanol-to-gasoline price ratio by city and month."""
    return comparisons.compute_ethanol_gasoline_ratio(
        read_dated_prices(spark, data_dir, comparisons.FLEX_FUELS.condition())
    )


def diesel_s10_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium of diesel S10 over regular diesel at the same survey visit, by state and year."""
    return comparisons.diesel_s10_premium(
        read_dated_prices(spark, data_dir, BOTH_DIESELS.condition())
    )


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's price index relative to competitors in the same city and month."""
    return comparisons.brand_price_index(read_dated_prices(spark, data_dir))


def retail_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail margins over the purchase price by state, product and year."""
    return markets.compute_retail_margins(
        read_dated_prices(spark, data_dir, isnotnull("purchase_price"))
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index by state and product from outlets observed in consecutive months."""
    return markets.matched_price_index(read_dated_prices(spark, data_dir))


def uniform_pricing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive weeks in which a city's outlets charged nearly identical prices."""
    return markets.uniform_pricing_spells(read_dated_prices(spark, data_dir))
