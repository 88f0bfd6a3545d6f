"""Price statistics by area and period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    trunc,
)

from forecourt.functions import exact
from forecourt.functions.calendar import month_start
from forecourt.operators.clipping import clip
from forecourt.operators.joins import join_on
from forecourt.operators.quantiles import summarize_histogram, build_price_histogram
from forecourt.sources.prices import filter_valid_dates, empty_to_null
from forecourt.workspace import materialize

PRICE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
AREA_COLUMNS = ("state", "city", "neighborhood")


def city_product_stats(prices: DataFrame) -> DataFrame:
    """Compute the range, mean, exact median, and population and sample standard deviations per city and product."""
    keys = ["state", "city", "product"]
    return summarize_histogram(build_price_histogram(prices, keys), keys).select(
        *keys,
        "n",
        "min_price",
        "max_price",
        exact.mean().alias("mean_price"),
        col("median").cast("double").alias("median_price"),
        exact.stddev().alias("population_stddev"),
        exact.stddev(sample=True).alias("sample_stddev"),
    )


def compute_price_rollup(prices: DataFrame) -> DataFrame:
    """Roll up each product's price statistics at the country, state, city and neighborhood levels.

    A single scan counts each neighborhood's rows by price and by outlet. Only these pre-aggregated counts are exploded
    to the higher levels.
    """
    keys = ["product", "area_level", *AREA_COLUMNS]
    base_keys = ["product", *AREA_COLUMNS]
    by_price_or_outlet = prices.groupingSets(
        [[*base_keys, "price"], [*base_keys, "tax_id"]], *base_keys, "price", "tax_id"
    )
    counts = _explode_area_levels(
        materialize(by_price_or_outlet.agg(count("*").alias("weight")))
    )
    histogram = (
        counts.filter("price IS NOT NULL")
        .groupBy(*keys, "price")
        .agg(F.sum("weight").alias("weight"))
    )
    outlet_counts = (
        counts.filter("price IS NULL")
        .groupBy(*keys)
        .agg(count_distinct("tax_id").alias("n_outlets"))
    )
    return join_on(summarize_histogram(histogram, keys), outlet_counts, keys).select(
        *keys,
        "n",
        "n_outlets",
        exact.mean().alias("mean_price"),
        col("median").cast("double").alias("median_price"),
        "max_price",
    )


def _explode_area_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one per ``area_level``, setting the area columns below that level to null."""
    exploded = df.select(
        "*", posexplode(lit(["country", *AREA_COLUMNS])).alias("depth", "area_level")
    )
    return exploded.withColumns(
        {
            column: expr(f"IF(depth > {i}, {column}, NULL)")
            for i, column in enumerate(AREA_COLUMNS)
        }
    )


def approx_price_quantiles(prices: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute five approximate price quantiles per state and product.

    Each quantile is an observed price with rank error at most about ``n / accuracy``.
    """
    quantiles = prices.groupBy("state", "product").agg(
        count("*").alias("n"),
        percentile_approx("price", list(PRICE_QUANTILES.values()), accuracy).alias(
            "bands"
        ),
    )
    return quantiles.withColumns(
        {name: col("bands")[i] for i, name in enumerate(PRICE_QUANTILES)}
    ).drop("bands")


def approx_station_counts(records: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate the number of distinct outlets in each state by month, by year and overall.

    Monthly HyperLogLog sketches are merged for the longer periods. The default size has a relative error of about 0.6%.
    """
    visits = filter_valid_dates(empty_to_null(records).filter("tax_id IS NOT NULL"))
    monthly_sketches = visits.groupBy("state", month_start()).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("tax_id", sketch_bits).alias("sketch"),
    )
    period_sketches = monthly_sketches.withColumn(
        "year_start", trunc("month_start", "year")
    ).selectExpr(
        "*",
        "stack(3, 'month', month_start, 'year', year_start, 'all', NULL) AS (period_kind, period_start)",
    )
    return period_sketches.groupBy("state", "period_kind", "period_start").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_outlets"),
    )


def compute_clipped_monthly_stats(dated_prices: DataFrame) -> DataFrame:
    """Compute each product's monthly mean and standard deviation after iterative three-sigma clipping."""
    return clip(
        build_price_histogram(dated_prices, ["product", month_start()]),
        ["product", "month_start"],
    )
