"""Station prices adjusted for month effects so that they are comparable across time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from forecourt.analytics.questions import SP_STATIONS, Scope
from forecourt.functions import exact
from forecourt.operators.effects import fit_month_adjusted_levels


def period_adjusted_station_prices(
    dated_prices: DataFrame, scope: Scope = SP_STATIONS
) -> DataFrame:
    """Return each station's unadjusted mean price and its price level after removing month fixed effects.

    The unadjusted mean is biased upward for a station that was surveyed when prices were high across the market.
    """
    levels = fit_month_adjusted_levels(
        dated_prices.filter(scope.condition() & isnotnull("product")),
        "product",
        "station",
    )
    return levels.select(
        "product",
        "station",
        "n",
        exact.mean().alias("mean_price"),
        col("level").alias("adjusted_price"),
    )
