"""Two-way fixed effects: least-squares decomposition of prices into entity (member) levels and month effects.

Entities have high cardinality, but the calendar has only 2,400 months. Entities are therefore eliminated from the
normal equations in parallel, leaving one small linear system per group whose size is bounded regardless of data volume.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from forecourt.functions import exact
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import aggregate_price_totals
from forecourt.workspace import materialize

_MEMBERS_PER_BLOCK = 2048


def fit_month_adjusted_levels(
    prices: DataFrame, group_col: str, entity_col: str
) -> DataFrame:
    """Fit ``price = entity level + month effect`` for each value of the non-null string column ``group_col``.

    Returns each entity's ``n``, ``total`` and ``level``. Within each connected component of entities and months, the
    month effects have a row-weighted mean of zero, so levels are on the same scale as the unadjusted means.
    """
    month = expr("year(collected_date) * 12 + month(collected_date)").alias("month")
    monthly_totals = materialize(
        aggregate_price_totals(
            prices, [col(group_col).alias("group"), entity_col, month]
        )
    )
    entities = monthly_totals.groupBy("group", entity_col).agg(
        collect_list(
            struct("month", "n", col("total").cast("double").alias("total"))
        ).alias("cells")
    )
    equations = (
        entities.select("group", "cells.month", "cells.n", "cells.total")
        .mapInPandas(
            _eliminate_members,
            "group string, month int, other int, link double, n bigint, excess double",
        )
        .groupBy("group", "month", "other")
        .agg(*[F.sum(name).alias(name) for name in ("link", "n", "excess")])
    )
    effects = equations.groupBy("group").applyInPandas(
        _solve_month_effects, "group string, month int, effect double"
    )
    entity_totals = (
        join_lookup(monthly_totals, effects, ["group", "month"])
        .groupBy(col("group").alias(group_col), entity_col)
        .agg(
            expr("sum(n * effect) AS shift"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
    )
    return entity_totals.withColumn("level", exact.mean() - expr("shift / n")).drop(
        "shift"
    )


def _eliminate_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce per-entity arrays of monthly totals to partial sums of the normal equations for the month effects."""
    for batch in batches:
        for group, entities in batch.groupby("group"):
            for start in range(0, len(entities), _MEMBERS_PER_BLOCK):
                yield _build_month_equations(
                    entities.iloc[start : start + _MEMBERS_PER_BLOCK]
                ).assign(group=group)


def _build_month_equations(entities: pd.DataFrame) -> pd.DataFrame:
    """Compute the contribution of a block of entities to the normal equations for the month effects.

    ``link`` is the coupling weight between two months. Diagonal entries also carry the month's price count ``n`` and
    ``excess``, the sum of those prices' deviations from their entity means.
    """
    months, col_idx = np.unique(
        np.concatenate(entities["month"].to_list()), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(entities)), entities["month"].map(len))
    counts, totals = np.zeros((2, len(entities), len(months)))
    counts[row_idx, col_idx] = np.concatenate(entities["n"].to_list())
    totals[row_idx, col_idx] = np.concatenate(entities["total"].to_list())

    shares = counts / counts.sum(axis=1, keepdims=True)
    adjacency = counts.T @ shares
    demeaned_totals = (totals - shares * totals.sum(axis=1, keepdims=True)).sum(axis=0)
    i, j = np.nonzero(adjacency)
    return pd.DataFrame(
        {
            "month": months[i],
            "other": months[j],
            "link": adjacency[i, j],
            "n": np.where(i == j, counts.sum(axis=0)[i], 0).astype(np.int64),
            "excess": np.where(i == j, demeaned_totals[i], 0),
        }
    )


def _solve_month_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one group's normal equations for the month effects. The input has at most one row per pair of months."""
    diagonal = equations[equations["month"] == equations["other"]].sort_values("month")
    months, n, demeaned_totals = (
        diagonal[name].to_numpy() for name in ("month", "n", "excess")
    )
    adjacency = np.zeros((len(months), len(months)))
    adjacency[
        months.searchsorted(equations["month"]), months.searchsorted(equations["other"])
    ] = equations["link"]
    np.fill_diagonal(adjacency, 0)
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency

    effects = np.zeros(len(months))
    for mask in _iter_component_masks(adjacency):
        # The constraint term vanishes exactly when the weighted effects sum to zero, which makes the solution unique.
        constraint = np.outer(n[mask] / n[mask].sum(), n[mask])
        effects[mask] = np.linalg.solve(
            laplacian[np.ix_(mask, mask)] + constraint, demeaned_totals[mask]
        )
    return diagonal[["group", "month"]].assign(effect=effects)


def _iter_component_masks(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a boolean mask for each connected component of months, using breadth-first search."""
    unvisited = np.ones(len(adjacency), dtype=bool)
    while unvisited.any():
        visited = frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~visited
            visited = visited | frontier
        unvisited &= ~visited
        yield visited
