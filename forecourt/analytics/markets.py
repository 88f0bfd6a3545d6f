"""Fuel market analyses: retail margins, matched-outlet price indices and periods of uniform pricing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    date_sub,
    exp,
    expm1,
    expr,
    lag,
    lit,
    ln,
    when,
    zeroifnull,
)

from forecourt.functions import exact
from forecourt.functions.calendar import month_start, week_start
from forecourt.functions.evaluation import evaluate_once
from forecourt.functions.parsing import parse_price
from forecourt.operators.quantiles import summarize_histogram, build_price_histogram
from forecourt.operators.ranking import aggregate_price_totals
from forecourt.workspace import materialize


def compute_retail_margins(dated_prices: DataFrame) -> DataFrame:
    """Compute retail margins by state, product and year, using rows that have both a sale and a purchase price."""
    keys = ["state", "product", "collected_year"]
    margins = (
        dated_prices.withColumn(
            "cost", evaluate_once(parse_price(col("purchase_price")))
        )
        .filter("cost IS NOT NULL")
        .selectExpr(
            "state",
            "product",
            "year(collected_date) AS collected_year",
            "cost",
            "price - cost AS price",
        )
    )
    histogram = materialize(build_price_histogram(margins, keys, summing=["cost"]))
    with_losses = histogram.withColumn("n_below_cost", expr("IF(price < 0, weight, 0)"))
    return summarize_histogram(
        with_losses, keys, summing=["cost", "n_below_cost"]
    ).select(
        *keys,
        "n",
        "n_below_cost",
        exact.mean("cost").alias("mean_cost"),
        exact.mean().alias("mean_margin"),
        col("median").cast("double").alias("median_margin"),
    )


def matched_price_index(
    dated_prices: DataFrame, max_ratio: float | None = None
) -> DataFrame:
    """Compute a chained monthly matched-outlet price index per state and product, with base 100 in the first month.

    Monthly means are affected by changes in the outlet sample, so ``monthly_change`` is the geometric mean change at
    the ``n_matched`` outlets observed in both the current and the previous month. If no outlets match, it is null and
    the index is carried forward.

    To guard against data entry errors, ``max_ratio`` excludes outlets whose price rose or fell by more than that
    factor. They are counted in an additional ``n_excluded`` column instead of ``n_matched``.
    """
    series_keys = ["state", "product"]
    outlet_window = Window.partitionBy(*series_keys, "tax_id").orderBy("month_start")
    monthly_totals = aggregate_price_totals(
        _filter_positive_outlet_prices(dated_prices),
        [*series_keys, "tax_id", month_start()],
    )
    is_consecutive_month = add_months(lag("month_start").over(outlet_window), 1) == col(
        "month_start"
    )
    ratios = monthly_totals.withColumn("mean_price", exact.mean()).withColumn(
        "ratio",
        when(
            is_consecutive_month,
            col("mean_price") / lag("mean_price").over(outlet_window),
        ),
    )

    is_plausible = (
        lit(True)
        if max_ratio is None
        else col("ratio").between(1 / max_ratio, max_ratio)
    )
    log_ratio = when(is_plausible, ln("ratio"))
    monthly_changes = ratios.groupBy(*series_keys, "month_start").agg(
        count("*").alias("n_outlets"),
        count(log_ratio).alias("n_matched"),
        *([] if max_ratio is None else [count_if(~is_plausible).alias("n_excluded")]),
        avg(log_ratio).alias("log_change"),
    )
    cumulative_log_change = F.sum(zeroifnull("log_change")).over(
        Window.partitionBy(*series_keys).orderBy("month_start")
    )
    index_columns = {
        "monthly_change": expm1("log_change"),
        "price_index": 100 * exp(cumulative_log_change),
    }
    return monthly_changes.withColumns(index_columns).drop("log_change")


def uniform_pricing_spells(
    dated_prices: DataFrame, min_outlets: int = 3, max_variation: float = 0.01
) -> DataFrame:
    """Find periods of consecutive weeks in which a city's outlets charged nearly the same price for a product.

    Weekly variation is the coefficient of variation of the outlets' mean prices. A long period may indicate weak
    competition. It warrants investigation but is not proof, since outlets with the same owner also price alike.
    """
    market_keys = ["state", "city", "product"]
    prices_with_city = _filter_positive_outlet_prices(dated_prices).filter(
        "city IS NOT NULL"
    )
    outlet_means = aggregate_price_totals(
        prices_with_city, [*market_keys, "tax_id", week_start()]
    ).withColumn("mean_price", exact.mean())
    weekly_stats = outlet_means.groupBy(*market_keys, "week_start").agg(
        expr("count(*) AS n_outlets"),
        expr("stddev_pop(mean_price) / avg(mean_price) AS variation"),
    )
    uniform_weeks = weekly_stats.filter(
        (col("n_outlets") >= min_outlets) & (col("variation") <= max_variation)
    )

    # Gaps and islands: subtracting the row number in weeks maps consecutive weeks to the same date.
    row_number = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy("week_start")
    )
    periods = uniform_weeks.withColumn(
        "spell", date_sub("week_start", 7 * row_number)
    ).groupBy(*market_keys, "spell")
    return periods.agg(
        expr("min(week_start) AS first_week"),
        expr("max(week_start) AS last_week"),
        expr("count(*) AS n_weeks"),
        expr("min(n_outlets) AS fewest_outlets"),
        expr("avg(variation) AS mean_variation"),
    ).drop("spell")


def _filter_positive_outlet_prices(dated_prices: DataFrame) -> DataFrame:
    """Keep rows with a known outlet and a positive price, as required for relative metrics."""
    return dated_prices.filter("tax_id IS NOT NULL AND price > 0")
