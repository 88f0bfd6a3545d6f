"""Estimate how sensitive a ranking by mean price is to which outlets were sampled.

The ranking is repeated many times with a random weight on each outlet; see Rubin, "The Bayesian bootstrap" (1981).
Weights are assigned per outlet because prices from the same outlet are strongly correlated. Each weight is derived from
a hash of the outlet and the replicate number, so it needs no shuffle and is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from forecourt.analytics.questions import BOTH_DIESELS, Scope
from forecourt.functions.ordering import by_name
from forecourt.operators.ranking import aggregate_price_totals

_HASH_RANGE = 1 << 52


def bootstrap_state_means(
    prices: DataFrame, scope: Scope = BOTH_DIESELS, n_replicates: int = 200
) -> DataFrame:
    """Return each state's ``mean_price`` per product, with a bootstrap interval and rank probability.

    ``share_dearest`` is the fraction of replicates in which the state is the most expensive. ``low_mean`` and
    ``high_mean`` bound the central 90% of its replicate means. The interval is too narrow with few outlets and has zero
    width with one, so interpret it alongside ``n_outlets``. Rows with an unknown outlet are treated as a single outlet.
    """
    outlet_totals = aggregate_price_totals(
        prices.filter(scope.condition()), ["product", "state", "tax_id"]
    )
    # Replicate 0 weights all outlets equally, so it gives the observed mean.
    replicates = outlet_totals.withColumn(
        "total", col("total").cast("double")
    ).withColumn("replicate", explode(sequence(lit(0), lit(n_replicates))))
    replicate_means = (
        replicates.withColumn(
            "weight", when(col("replicate") == 0, 1.0).otherwise(_exponential_weight())
        )
        .groupBy("product", "state", "replicate")
        .agg(
            expr("count(*) AS n_outlets"),
            expr("sum(weight * total) / sum(weight * n) AS mean_price"),
        )
    )
    rank_window = Window.partitionBy("product", "replicate").orderBy(
        desc("mean_price"), *by_name("state")
    )
    return (
        replicate_means.withColumn("rank", row_number().over(rank_window))
        .groupBy("product", "state")
        .agg(
            expr("max(n_outlets) AS n_outlets"),
            expr("max(mean_price) FILTER (WHERE replicate = 0) AS mean_price"),
            expr(
                "percentile(mean_price, 0.05) FILTER (WHERE replicate > 0) AS low_mean"
            ),
            expr(
                "percentile(mean_price, 0.95) FILTER (WHERE replicate > 0) AS high_mean"
            ),
            expr(
                f"count_if(replicate > 0 AND rank = 1) / {n_replicates} AS share_dearest"
            ),
        )
    )


def _exponential_weight() -> Column:
    uniform = (pmod(xxhash64("tax_id", "replicate"), _HASH_RANGE) + 0.5) / _HASH_RANGE
    return -ln(uniform)
