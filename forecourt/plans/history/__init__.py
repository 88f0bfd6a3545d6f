"""Queries for price trends and outlet history."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import outlets, trends
from forecourt.sources.prices import read_dated_prices, read_records


def monthly_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean prices and ranks by state, with month-over-month and year-over-year comparisons."""
    return trends.monthly_state_prices(read_dated_prices(spark, data_dir))


def weekly_city_moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a four-week moving average over a gap-free weekly series for each city and product."""
    return trends.weekly_city_moving_mean(read_dated_prices(spark, data_dir))


def city_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear price trend for each city and product."""
    return trends.fit_city_price_trends(read_dated_prices(spark, data_dir))


def station_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price changes between consecutive observations of each outlet."""
    return outlets.find_station_price_changes(read_dated_prices(spark, data_dir))


def station_brand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each outlet operated under each brand."""
    return outlets.build_station_brand_history(read_records(spark, data_dir))


def link_station_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link outlets that represent the same station across ownership and address changes."""
    return outlets.link_station_identities(read_records(spark, data_dir))


def outlet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing and returning outlets by state and month."""
    return outlets.outlet_turnover(read_records(spark, data_dir))
