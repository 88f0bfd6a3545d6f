"""Exact medians and quartiles for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in the memory of one task. Here prices are first
aggregated into a histogram, which is split into price buckets that are sorted independently. A bucket spans about a
million ticks, so regardless of the data it is bounded at about a million rows, and a group at two million buckets.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright

from forecourt.functions import exact
from forecourt.operators.sequences import add_totals_across_blocks

MEDIAN = {"median": Decimal("0.5")}
QUARTILES = {"lower_quartile": Decimal("0.25"), "upper_quartile": Decimal("0.75")}

_BAND_BITS = 20


def build_price_histogram(
    prices: DataFrame, keys: Sequence[str | Column], summing: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct ``price``, with the row count as ``weight``.

    Additional columns listed in ``summing`` are summed and keep their names.
    """
    sums = [exact.sum_of(name).alias(name) for name in summing]
    return prices.groupBy(*keys, "price").agg(expr("count(*) AS weight"), *sums)


def summarize_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Decimal] = MEDIAN,
    summing: Sequence[str] = (),
) -> DataFrame:
    """Compute summary statistics for each group of a histogram from ``build_price_histogram``.

    The result has the moments ``n``, ``total`` and ``squares``, then ``min_price``, ``max_price`` and the sums named
    in ``summing``. Each quantile is a named exact decimal column, interpolated at position ``(n - 1) * fraction``
    between the observed prices ``<name>_below`` and ``<name>_above``. Spark prunes any columns that the caller drops.
    """
    bucketed = histogram.withColumn("block", shiftright(exact.to_ticks(), _BAND_BITS))
    cumulative = add_totals_across_blocks(bucketed, keys, ["price"], col("weight"))

    agg_exprs = [
        "min(price) AS min_price",
        "max(price) AS max_price",
        *[f"sum({name}) AS {name}" for name in summing],
    ]
    interpolations = {}
    for name, fraction in quantiles.items():
        # Multiply both sides of each comparison by the denominator to stay in integer arithmetic.
        numerator, denominator = fraction.as_integer_ratio()
        position = f"(group_total - 1) * {numerator}"
        agg_exprs += [
            f"min(price) FILTER (WHERE running_total * {denominator} > {position}) AS {name}_below",
            f"min(price) FILTER (WHERE (running_total - 1) * {denominator} >= {position}) AS {name}_above",
        ]
        interpolations[name] = expr(
            f"{name}_below + ({name}_above - {name}_below) * ((n - 1) * {fraction} % 1)"
        )
    return (
        cumulative.groupBy(*keys)
        .agg(*exact.weighted_moments(), *map(expr, agg_exprs))
        .withColumns(interpolations)
    )
