"""Queries that fit models to the raw records."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics.questions import BOTH_DIESELS, FUELS, SP_STATIONS
from forecourt.jobs.estimating import store_estimates
from forecourt.models import confidence, forecasting, station_levels, zones
from forecourt.sources.prices import read_dated_prices, read_prices, read_records
from forecourt.workspace import new_folder


def period_adjusted_station_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station price levels in SP, controlling for the months in which each station was surveyed."""
    return station_levels.period_adjusted_station_prices(
        read_dated_prices(spark, data_dir, SP_STATIONS.condition())
    )


def estimate_missing_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write estimates for unparseable and held-out prices, with their error compared to a monthly median baseline."""
    return store_estimates(
        read_records(spark, data_dir), output or new_folder(spark, "estimates")
    )


def forecast_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's mean price of each main fuel by state, with a backtest on the last twelve months."""
    return forecasting.forecast_state_prices(
        read_dated_prices(spark, data_dir, FUELS.condition())
    )


def cluster_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four price zones."""
    return zones.cluster_cities(
        read_prices(spark, data_dir, zones.ZONE_FUELS.condition())
    )


def top_state_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the outlet sample to estimate confidence in which state has the highest mean diesel price."""
    return confidence.bootstrap_state_means(
        read_prices(spark, data_dir, BOTH_DIESELS.condition())
    )
