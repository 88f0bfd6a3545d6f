"""Sigma clipping: iteratively remove price outliers from each group until none remain.

Clipping only removes values from the tails of a distribution. Each pass over the histogram therefore aggregates a
group's moments and collects a bounded number of its lowest and highest prices. Using only those, a task runs clipping
rounds while the bounds stay within the collected tails. A group whose bounds move past them is filtered to its current
bounds and processed in another pass.
"""

from collections import deque
from collections.abc import Sequence
from functools import reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, explode, expr, lit
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.functions import exact
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import top_k_per_group
from forecourt.workspace import materialize, materialize_with_metric

CLIP_SIGMAS = 3
# The largest top-k for which Spark still applies a per-partition limit before the shuffle.
TAIL_LENGTH = 1000

_PASS_RESULT_TYPE = pa.struct(
    [
        ("low", pa.int64()),
        ("high", pa.int64()),
        ("n_rounds", pa.int32()),
        ("settled", pa.bool_()),
        ("n_kept", pa.int64()),
        ("mean_price", pa.float64()),
        ("stddev_price", pa.float64()),
    ]
)


def clip(
    histogram: DataFrame, keys: Sequence[str], tail_length: int = TAIL_LENGTH
) -> DataFrame:
    """Clip each group from ``build_price_histogram`` at three population standard deviations, using exact comparisons.

    Returns each group's original count ``n``, the retained count ``n_kept`` with its ``mean_price`` and
    ``stddev_price``, and ``n_rounds``, the number of rounds that removed outliers.
    """
    pass_results = []
    retained = materialize(histogram.withColumn("ticks", exact.to_ticks()))
    while True:
        result, n_unconverged = materialize_with_metric(
            _run_clipping_pass(retained, keys, tail_length), count_if(~col("settled"))
        )
        pass_results.append(result)
        if n_unconverged == 0:
            break
        bounds = result.where("NOT settled").select(*keys, "low", "high")
        retained = materialize(
            join_lookup(retained, bounds, keys)
            .where("ticks BETWEEN low AND high")
            .drop("low", "high")
        )

    # A group's first pass has its largest n, and only its last pass has statistics for the retained prices.
    stats = [
        F.max(name).alias(name)
        for name in ("n", "n_kept", "mean_price", "stddev_price")
    ]
    n_rounds = F.sum("n_rounds").cast("int").alias("n_rounds")
    return (
        reduce(DataFrame.unionByName, pass_results).groupBy(*keys).agg(*stats, n_rounds)
    )


def _run_clipping_pass(
    histogram: DataFrame, keys: Sequence[str], tail_length: int
) -> DataFrame:
    """Return each group's ``n`` and ``_PASS_RESULT_TYPE`` fields: final statistics if converged, else new bounds."""
    moments = histogram.groupBy(*keys).agg(*exact.weighted_moments())
    exploded = histogram.select(
        *keys, "ticks", "weight", explode(lit([1, -1])).alias("side")
    )
    tails = top_k_per_group(
        exploded, [*keys, "side"], [expr("side * ticks")], tail_length
    )
    groups = (
        moments.unionByName(tails, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in ("n", "total", "squares")],
            expr(
                "sort_array(collect_list(struct(ticks, weight)) FILTER (WHERE side = 1)) AS lowest"
            ),
            expr(
                "sort_array(collect_list(struct(ticks, weight)) FILTER (WHERE side = -1), false) AS highest"
            ),
        )
    )
    group_struct = expr(
        "struct(n, total, squares, lowest.ticks AS lowest_ticks, lowest.weight AS lowest_weight,"
        " highest.ticks AS highest_ticks, highest.weight AS highest_weight)"
    )
    return groups.withColumn("result", _clip_groups(group_struct)).select(
        *keys, "n", "result.*"
    )


@arrow_udf(from_arrow_type(_PASS_RESULT_TYPE))
def _clip_groups(groups: pa.Array) -> pa.Array:
    return pa.array([_clip_tails(group.as_py()) for group in groups], _PASS_RESULT_TYPE)


def _clip_tails(group: dict) -> dict:
    """Clip one group using arbitrary-precision integers, until it converges or a collected tail is exhausted."""
    n = group["n"]
    total = int(group["total"] * exact.TICKS_PER_UNIT)
    sum_squares = int(group["squares"])
    lower_tail = deque(zip(group["lowest_ticks"], group["lowest_weight"]))
    upper_tail = deque(zip(group["highest_ticks"], group["highest_weight"]))
    n_rounds = 0
    while True:
        # Keep a price if |n * price - total| <= 3 * sqrt(scaled_variance), where scaled_variance = n^2 * variance.
        scaled_variance = n * sum_squares - total**2
        threshold = isqrt(CLIP_SIGMAS**2 * scaled_variance)
        low = -((threshold - total) // n)
        high = (total + threshold) // n
        if lower_tail[-1][0] < low or upper_tail[-1][0] > high:
            return {
                "settled": False,
                "n_rounds": n_rounds + 1,
                "low": low,
                "high": high,
            }

        outliers = []
        while lower_tail[0][0] < low:
            outliers.append(lower_tail.popleft())
        while upper_tail[0][0] > high:
            outliers.append(upper_tail.popleft())
        if not outliers:
            scale = n * exact.TICKS_PER_UNIT
            stats = {
                "n_kept": n,
                "mean_price": total / scale,
                "stddev_price": scaled_variance**0.5 / scale,
            }
            return {"settled": True, "n_rounds": n_rounds, **stats}

        n_rounds += 1
        for ticks, weight in outliers:
            n = n - weight
            total = total - ticks * weight
            sum_squares = sum_squares - ticks**2 * weight
