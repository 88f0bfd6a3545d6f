"""Price trends. Window functions run over monthly or weekly aggregates, which keeps partition sizes bounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, regr_slope, row_number, unix_date, when

from forecourt.functions import exact
from forecourt.functions.calendar import month_start, week_start
from forecourt.functions.ordering import by_name
from forecourt.operators.ranking import aggregate_price_totals

CITY_SERIES_KEY = ("state", "city", "product")


def monthly_state_prices(dated_prices: DataFrame) -> DataFrame:
    """Compute each state's monthly mean price and rank per product, with the prior-month and prior-year means."""
    monthly_prices = aggregate_price_totals(
        dated_prices, ["state", "product", month_start()]
    ).withColumn("mean_price", exact.mean())
    series_window = Window.partitionBy("state", "product").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    rank_window = Window.partitionBy("product", "month_start").orderBy(
        exact.mean_sort_key().desc(), *by_name("state")
    )

    def lagged_mean(months: int) -> Column:
        return F.max("mean_price").over(series_window.rangeBetween(-months, -months))

    return monthly_prices.withColumns(
        {
            "previous_month_mean": lagged_mean(1),
            "previous_year_mean": lagged_mean(12),
            "state_rank": row_number().over(rank_window),
        }
    ).drop("total")


def weekly_city_moving_mean(dated_prices: DataFrame, weeks: int = 4) -> DataFrame:
    """Build a gap-filled weekly time series per city and product, from its first observed week to its last.

    ``moving_mean`` averages all prices in the trailing ``weeks`` calendar weeks. ``last_mean`` is forward-filled from
    the latest week with prices.
    """
    series_window = f"PARTITION BY {', '.join(CITY_SERIES_KEY)} ORDER BY week_start"
    observed_weeks = aggregate_price_totals(
        dated_prices, [*CITY_SERIES_KEY, week_start()]
    ).withColumns(
        {
            "last_mean": exact.mean(),
            "days_covered": expr(
                f"coalesce(datediff(lead(week_start) OVER ({series_window}), week_start), 7)"
            ),
        }
    )
    gap_filled = observed_weeks.selectExpr(
        "*", "explode(sequence(0, days_covered - 7, 7)) AS days_after"
    ).selectExpr(
        *CITY_SERIES_KEY,
        "date_add(week_start, days_after) AS week_start",
        "IF(days_after = 0, n, 0) AS n",
        "IF(days_after = 0, double(total), NULL) AS total",
        "last_mean",
    )
    rolling_window = f"OVER ({series_window} ROWS {weeks - 1} PRECEDING)"
    moving_mean = expr(
        f"try_divide(sum(total) {rolling_window}, sum(n) {rolling_window}) AS moving_mean"
    )
    return gap_filled.select(
        *CITY_SERIES_KEY, "week_start", "n", moving_mean, "last_mean"
    )


def fit_city_price_trends(dated_prices: DataFrame) -> DataFrame:
    """Fit a least-squares trend line for each city and product with prices on at least two distinct dates."""
    epoch_day = unix_date("collected_date")
    regression_stats = dated_prices.groupBy(*CITY_SERIES_KEY).agg(
        *exact.count_and_total(),
        F.min("collected_date").alias("first_date"),
        F.max("collected_date").alias("last_date"),
        avg(epoch_day).alias("mean_day"),
        when(F.min("price") == F.max("price"), 0.0)
        .otherwise(regr_slope("price", epoch_day))
        .alias("slope"),
    )

    def predict_price(date_col: str) -> Column:
        return exact.mean() + expr(f"slope * (unix_date({date_col}) - mean_day)")

    return regression_stats.filter("first_date < last_date").select(
        *CITY_SERIES_KEY,
        "n",
        "first_date",
        "last_date",
        predict_price("first_date").alias("start_price"),
        predict_price("last_date").alias("end_price"),
    )
