"""Statistics by area and period."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import statistics
from forecourt.sources.prices import read_dated_prices, read_prices, read_records


def city_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full price statistics by city and product."""
    return statistics.city_product_stats(read_prices(spark, data_dir))


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each product's price statistics at the national, state, city and neighborhood levels."""
    return statistics.compute_price_rollup(read_prices(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles by state and product."""
    return statistics.approx_price_quantiles(read_prices(spark, data_dir))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct outlet counts per state, by month, by year and overall."""
    return statistics.approx_station_counts(read_records(spark, data_dir))


def clipped_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean and standard deviation for each product, excluding outliers."""
    return statistics.compute_clipped_monthly_stats(read_dated_prices(spark, data_dir))
