"""One-month-ahead forecasts of each state's mean fuel prices.

A series' latest relative change has two components: the market-wide change, which tends to persist, and the series'
deviation from it, which tends to revert. A ridge regression learns the weight of each component per product. It is
refitted for every month from running sums, so each forecast uses only data available before its target month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, greatest, isnotnull

from forecourt.analytics.questions import FUELS, Scope
from forecourt.functions import exact
from forecourt.functions.calendar import month_start
from forecourt.operators.ranking import aggregate_price_totals
from forecourt.workspace import materialize

# Cap monthly changes at this magnitude, since larger ones mostly come from mistyped prices.
MAX_CHANGE = 0.05
RIDGE_PENALTY = 0.01

_SERIES_WINDOW = "OVER (PARTITION BY state, product ORDER BY month_start)"


def forecast_state_prices(
    dated_prices: DataFrame, scope: Scope = FUELS, test_months: int = 12
) -> DataFrame:
    """Forecast the month after the data ends, and backtest on the last ``test_months`` months.

    Each row has ``forecast_mean``, the month's ``actual_mean`` if any, and the latest prior mean as ``last_mean``.
    """
    features = materialize(
        _build_monthly_features(
            dated_prices.filter(scope.condition() & isnotnull("state"))
        )
    )
    latest_month = features.select(F.max("month_start")).scalar()
    # A monthly mean serves as the base for every target month up to the next month with a mean.
    target_ranges = features.join(
        _fit_ridge_weights(features), ["product", "month_start"], "left"
    ).withColumns(
        {
            "first_target": greatest(
                add_months("month_start", 1), add_months(latest_month, 1 - test_months)
            ),
            "last_target": coalesce("next_month", add_months(latest_month, 1)),
        }
    )
    targets = target_ranges.filter("first_target <= last_target").selectExpr(
        "*", "explode(sequence(first_target, last_target, INTERVAL 1 MONTH)) AS target"
    )
    return targets.selectExpr(
        "state",
        "product",
        "target AS month_start",
        "IF(target = next_month, next_mean, NULL) AS actual_mean",
        "mean AS last_mean",
        "mean * (1 + coalesce(market_weight * market + own_weight * own, 0)) AS forecast_mean",
    )


def _build_monthly_features(dated_prices: DataFrame) -> DataFrame:
    """Compute each monthly ``mean``, the ``market`` and ``own`` components of its change, and the lead values."""
    means = aggregate_price_totals(
        dated_prices, ["state", "product", month_start()]
    ).withColumn("mean", exact.mean())
    has_valid_lag = f"add_months(lag(month_start) {_SERIES_WINDOW}, 1) = month_start AND lag(mean) {_SERIES_WINDOW} <> 0"
    capped_change = f"greatest(-{MAX_CHANGE}, least({MAX_CHANGE}, mean / lag(mean) {_SERIES_WINDOW} - 1))"
    return (
        means.selectExpr(
            "*",
            f"CAST(IF({has_valid_lag}, {capped_change}, NULL) AS DECIMAL(7,6)) AS change",
        )
        .selectExpr(
            "*",
            f"lead(month_start) {_SERIES_WINDOW} AS next_month",
            f"lead(mean) {_SERIES_WINDOW} AS next_mean",
            f"lead(change) {_SERIES_WINDOW} AS next_change",
            "coalesce(avg(change) OVER (PARTITION BY product, month_start), 0) AS market",
        )
        .selectExpr("*", "coalesce(change - market, 0) AS own")
    )


def _fit_ridge_weights(features: DataFrame) -> DataFrame:
    """Fit the two ridge regression weights for each product, as of the end of each month.

    With two features, the normal equations are solved in closed form from five sums of products. In their names, ``m``
    is the market change, ``o`` is the series' own deviation and ``y`` is the next change (the label). To avoid
    look-ahead bias, a row enters the sums only in the month its label becomes known.
    """
    terms = {
        "mm": "market * market",
        "mo": "market * own",
        "oo": "own * own",
        "my": "market * next_change",
        "oy": "own * next_change",
    }
    monthly_sums = (
        features.filter("next_change IS NOT NULL")
        .groupBy("product", col("next_month").alias("month_start"))
        .agg(*[expr(f"sum({term}) AS {name}") for name, term in terms.items()])
    )
    running_sums = monthly_sums.withColumns(
        {
            name: expr(
                f"double(sum({name}) OVER (PARTITION BY product ORDER BY month_start))"
            )
            for name in terms
        }
    )
    return running_sums.withColumns(
        {name: col(name) + RIDGE_PENALTY for name in ("mm", "oo")}
    ).selectExpr(
        "product",
        "month_start",
        "(oo * my - mo * oy) / (mm * oo - mo * mo) AS market_weight",
        "(mm * oy - mo * my) / (mm * oo - mo * mo) AS own_weight",
    )
