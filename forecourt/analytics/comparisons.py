"""Like-for-like comparisons of fuels and brands. Both sides are computed in one aggregation to avoid a self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, try_divide

from forecourt.analytics.outlets import latest_price
from forecourt.analytics.questions import BOTH_DIESELS, Scope
from forecourt.functions import exact
from forecourt.functions.calendar import month_start
from forecourt.layout import DIESEL, DIESEL_S10, ETHANOL, GASOLINE
from forecourt.operators.quantiles import summarize_histogram, build_price_histogram
from forecourt.operators.ranking import aggregate_price_totals

FLEX_FUELS = Scope((ETHANOL, GASOLINE))


def compute_ethanol_gasoline_ratio(dated_prices: DataFrame) -> DataFrame:
    """Compute the ratio of mean ethanol price to mean gasoline price for each city and month that has both."""
    ethanol_expr, gasoline_expr = (
        f"IF(product = '{product}', price, NULL)" for product in (ETHANOL, GASOLINE)
    )
    return (
        dated_prices.filter(FLEX_FUELS.condition())
        .groupBy("state", "city", month_start())
        .agg(
            count(expr(ethanol_expr)).alias("n_ethanol"),
            count(expr(gasoline_expr)).alias("n_gasoline"),
            exact.mean_of(ethanol_expr).alias("ethanol_mean"),
            exact.mean_of(gasoline_expr).alias("gasoline_mean"),
        )
        .filter("n_ethanol > 0 AND n_gasoline > 0")
        .withColumn("price_ratio", try_divide("ethanol_mean", "gasoline_mean"))
    )


def diesel_s10_premium(dated_prices: DataFrame) -> DataFrame:
    """Compute the same-outlet, same-day premium of diesel S10 over regular diesel, by state and year."""
    keys = ["state", "survey_year"]
    price_pairs = (
        dated_prices.filter(BOTH_DIESELS.condition() & isnotnull("tax_id"))
        .groupBy("state", "tax_id", "collected_date")
        .agg(
            latest_price(DIESEL).alias("diesel"), latest_price(DIESEL_S10).alias("s10")
        )
        .filter("diesel IS NOT NULL AND s10 IS NOT NULL")
        .selectExpr(
            "state",
            "year(collected_date) AS survey_year",
            "diesel",
            "s10",
            "s10 - diesel AS price",
        )
    )
    fuel_columns = ["diesel", "s10"]
    return summarize_histogram(
        build_price_histogram(price_pairs, keys, summing=fuel_columns),
        keys,
        summing=fuel_columns,
    ).select(
        *keys,
        col("n").alias("n_pairs"),
        exact.mean("diesel").alias("diesel_mean"),
        exact.mean("s10").alias("s10_mean"),
        col("median").cast("decimal(14,5)").alias("median_premium"),
    )


def brand_price_index(dated_prices: DataFrame) -> DataFrame:
    """Compute each brand's price index against competitors in the same city and month. Above 1 means more expensive.

    Competitor totals are the market totals minus the brand's own, so one sum per market replaces a pairwise brand join.
    """
    keys = ["state", "city", "product", "brand"]
    market_window = "OVER (PARTITION BY state, city, product, month_start)"
    with_competitors = (
        aggregate_price_totals(dated_prices.dropna(subset=keys), [*keys, month_start()])
        .selectExpr(
            "*",
            f"sum(n) {market_window} - n AS rival_n",
            f"sum(total) {market_window} - total AS rival_total",
        )
        .filter("rival_n > 0")
    )
    brand_stats = with_competitors.groupBy("brand", "product").agg(
        F.sum("n").alias("n"),
        exact.pooled_mean().alias("mean_price"),
        (F.sum(col("n") * exact.mean("rival_total", "rival_n")) / F.sum("n")).alias(
            "rival_mean"
        ),
    )
    return brand_stats.withColumn("price_index", try_divide("mean_price", "rival_mean"))
