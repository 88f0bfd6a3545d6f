"""Queries that answer the standard business questions from the raw records."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import questions
from forecourt.sources.prices import read_prices


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and population standard deviation for the four main fuels."""
    return questions.product_stats(
        read_prices(spark, data_dir, questions.FUELS.condition())
    )


def product_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, approximate median and sample standard deviation for the four main fuels (0 if undefined)."""
    return questions.product_stats_approx(
        read_prices(spark, data_dir, questions.FUELS.condition())
    )


def top_stations_sp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive stations in the state of SP for gasoline, ethanol and diesel."""
    return questions.top_stations(
        read_prices(spark, data_dir, questions.SP_STATIONS.condition())
    )


def top_state_diesel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive state for diesel and for diesel S10."""
    return questions.top_state(
        read_prices(spark, data_dir, questions.BOTH_DIESELS.condition())
    )


def brand_max_sp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price per brand in the state of SP."""
    return questions.max_price_by_brand(
        read_prices(spark, data_dir, questions.SP_BRANDS.condition())
    )


def city_extremes_diesel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities with the highest and lowest mean diesel price nationwide."""
    return questions.city_extremes(
        read_prices(spark, data_dir, questions.PLAIN_DIESEL.condition())
    )


def top_neighborhoods_recife(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive neighborhoods in Recife for diesel and for diesel S10."""
    return questions.top_neighborhoods(
        read_prices(spark, data_dir, questions.RECIFE_DIESELS.condition())
    )
