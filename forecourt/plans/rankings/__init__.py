"""Price rankings by state, city and product."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import rankings
from forecourt.sources.prices import read_prices, read_records


def top_stations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive stations per state and product, with the state mean."""
    return rankings.top_stations_by_state(read_prices(spark, data_dir))


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by ascending and descending price for each product, with amounts formatted for display."""
    return rankings.state_ranking(read_prices(spark, data_dir))


def city_extremes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least expensive city per state and product."""
    return rankings.city_extremes_by_state(read_prices(spark, data_dir))


def top_neighborhoods_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most and three least expensive neighborhoods per city and product."""
    return rankings.top_neighborhoods_by_city(read_prices(spark, data_dir))


def brand_peaks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price per brand and state, with the corresponding product and station."""
    return rankings.brand_peaks_by_state(read_prices(spark, data_dir))


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations for each product, both nationally and within their city."""
    return rankings.station_ranking(read_prices(spark, data_dir))


def compare_ranking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the ranking rules of the two reports produce different top stations."""
    return rankings.compare_ranking_rules(read_records(spark, data_dir))
