"""Impute prices for the observations that cleaning drops because their price cannot be parsed.

An estimate is the median for the product and month, adjusted by the location's markup. The markup is the mean relative
deviation of the location's prices from those medians, shrunk toward the markup of its parent area: outlet toward city,
city toward state, state toward zero. An unseen outlet therefore falls back to its city's markup, and so on.

Every fifth day of the month is held out of training and also estimated, to evaluate the model.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    day,
    desc,
    expr,
    last,
    lit,
    when,
    zeroifnull,
)

from forecourt.functions.calendar import month_start
from forecourt.operators.joins import join_lookup, join_on
from forecourt.operators.quantiles import summarize_histogram, build_price_histogram
from forecourt.sources.prices import filter_valid_dates, with_price
from forecourt.workspace import materialize

OBSERVATION_KEYS = ("state", "city", "tax_id", "product", "collected_date")
ESTIMATE_COLUMNS = (*OBSERVATION_KEYS, "n_rows", "estimated_price")
HOLDOUT_MODULUS = 5
# Cap the relative deviation from the median to limit the impact of mistyped prices.
MAX_MARKUP = 0.3
# Shrinkage strength: the parent area's markup carries the weight of this many local observations.
AREA_WEIGHT = 2

_STATE_KEYS = ("product", "state")
_CITY_KEYS = (*_STATE_KEYS, "city")
_OUTLET_KEYS = (*_CITY_KEYS, "tax_id")
# Markups are summed as integer millionths so that the sums do not depend on row order.
_MILLION = 1_000_000


def estimate_prices(records: DataFrame) -> DataFrame:
    """Return one row per holdout or missing-price observation, with ``ESTIMATE_COLUMNS`` and error metrics.

    ``n_scored`` counts the observation's holdout prices whose product and month have a training median. ``model_miss``
    and ``baseline_miss`` sum their absolute errors against the estimate and that median, respectively.
    """
    outlet_stats = materialize(_aggregate_outlet_rows(_split_train_holdout(records)))
    targets = join_lookup(
        outlet_stats.filter("collected_date IS NOT NULL"),
        _compute_outlet_markups(outlet_stats),
        _OUTLET_KEYS,
    )
    estimates = targets.withColumns(
        {
            "estimate": expr("level * (1 + markup)"),
            "n_scored": expr("IF(held_out_price IS NULL OR median IS NULL, 0, n_rows)"),
        }
    )
    return estimates.groupBy(*OBSERVATION_KEYS).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("max(estimate) AS estimated_price"),
        expr("sum(n_scored) AS n_scored"),
        expr("sum(n_scored * abs(held_out_price - estimate)) AS model_miss"),
        expr("sum(n_scored * abs(held_out_price - median)) AS baseline_miss"),
    )


def compute_holdout_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the mean absolute ``model_error`` and ``baseline_error`` over the ``n`` scored prices."""
    return estimates.selectExpr(
        "coalesce(sum(n_scored), 0) AS n",
        "try_divide(sum(model_miss), sum(n_scored)) AS model_error",
        "try_divide(sum(baseline_miss), sum(n_scored)) AS baseline_error",
    )


def _split_train_holdout(records: DataFrame) -> DataFrame:
    """Return the valid rows, with training prices in ``price`` and holdout prices in ``held_out_price``."""
    is_held_out = day("collected_date") % HOLDOUT_MODULUS == 0
    return filter_valid_dates(with_price(records.filter("product <> ''"))).select(
        *OBSERVATION_KEYS,
        month_start(),
        when(~is_held_out, col("price")).alias("price"),
        when(is_held_out, col("price")).alias("held_out_price"),
    )


def _aggregate_outlet_rows(df: DataFrame) -> DataFrame:
    """Aggregate training rows into one null-date row per outlet and product, and count rows to estimate by date."""
    markup = f"greatest(-{MAX_MARKUP}, least({MAX_MARKUP}, double(price) / level - 1))"
    scaled_markup = expr(
        f"IF(price IS NOT NULL AND level <> 0, bigint(rint({markup} * {_MILLION})), NULL)"
    )
    return (
        join_lookup(df, _compute_monthly_levels(df), ["product", "month_start"])
        .groupBy(
            *_OUTLET_KEYS,
            expr("IF(price IS NULL, collected_date, NULL) AS collected_date"),
            "held_out_price",
        )
        .agg(
            count("*").alias("n_rows"),
            count(scaled_markup).alias("n_markups"),
            F.sum(scaled_markup).alias("markups"),
            F.max("level").alias("level"),
            F.max("median").alias("median"),
        )
    )


def _compute_monthly_levels(df: DataFrame) -> DataFrame:
    """Compute the training ``median`` and price ``level`` for each product and month in the data.

    For a month without training prices, the level is forward-filled, then backward-filled, and finally defaults to the
    mean training price across all products.
    """
    keys = ["product", "month_start"]
    histogram = materialize(build_price_histogram(df, keys))
    medians = summarize_histogram(
        histogram.filter("price IS NOT NULL"), keys
    ).selectExpr(*keys, "double(median) AS median")
    global_mean = histogram.filter("price IS NOT NULL").selectExpr(
        "double(sum(price * weight)) / sum(weight)"
    )
    product_window = Window.partitionBy("product")
    filled_median = coalesce(
        last("median", ignorenulls=True).over(product_window.orderBy("month_start")),
        last("median", ignorenulls=True).over(
            product_window.orderBy(desc("month_start"))
        ),
    )
    levels = join_on(
        histogram.select(*keys).distinct(), medians, keys, "left"
    ).withColumn("level", filled_median)
    return levels.withColumn("level", coalesce("level", global_mean.scalar()))


def _compute_outlet_markups(outlet_stats: DataFrame) -> DataFrame:
    """Compute the ``markup`` for each outlet and product, applying shrinkage top-down from the state level."""

    def sum_markups_by(keys: tuple[str, ...], df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n_markups").alias("n_markups"), F.sum("markups").alias("markups")
        )

    outlets = materialize(sum_markups_by(_OUTLET_KEYS, outlet_stats))
    states = sum_markups_by(_STATE_KEYS, outlets).select(
        *_STATE_KEYS, _shrink_markup(lit(0.0))
    )
    cities = join_lookup(
        sum_markups_by(_CITY_KEYS, outlets), states, _STATE_KEYS
    ).select(*_CITY_KEYS, _shrink_markup(col("markup")))
    return join_lookup(outlets, cities, _CITY_KEYS).select(
        *_OUTLET_KEYS, _shrink_markup(col("markup"))
    )


def _shrink_markup(parent_markup: Column) -> Column:
    markup_sum = zeroifnull("markups") / _MILLION
    return (
        (markup_sum + AREA_WEIGHT * parent_markup) / (col("n_markups") + AREA_WEIGHT)
    ).alias("markup")
