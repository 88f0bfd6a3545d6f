"""Row numbers, running totals and lag values for groups too large for a single window partition.

The input is counted first. Up to ``MAX_WINDOW_ROWS`` rows use a regular window. Larger inputs are range-partitioned
into blocks of similar size, so a skewed group is distributed across many tasks. Windows then run within each block,
and only per-group boundary values are exchanged between blocks. ``order`` must be unique within each group.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from forecourt.workspace import materialize, materialize_with_count

MAX_WINDOW_ROWS = 100_000

SortOrder = Sequence[str | Column]


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``output_col``."""
    return add_running_total(df, keys, order, lit(1), output_col)


def iter_ordered_batches(
    df: DataFrame, order: SortOrder, batch_size: int
) -> Iterator[DataFrame]:
    """Yield checkpointed batches of at most ``batch_size`` rows in ``order``. Empty input yields no batches."""
    df, n_rows = materialize_with_count(df)
    if n_rows > batch_size:
        numbered_df = materialize(add_row_number(df, [], order, "_place"))
        for start in range(0, n_rows, batch_size):
            yield materialize(
                numbered_df.filter(
                    col("_place").between(start + 1, start + batch_size)
                ).drop("_place")
            )
    elif n_rows:
        yield df


def add_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row, as ``output_col``."""
    df, n_rows = materialize_with_count(df)
    if n_rows <= MAX_WINDOW_ROWS:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(output_col, F.sum(value).over(running_window))
    totals_df = add_totals_across_blocks(
        _assign_range_blocks(df, keys, order), keys, order, value
    )
    return totals_df.select(*df.columns, col("running_total").alias(output_col))


def add_totals_across_blocks(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value`` to rows already assigned to blocks.

    The ``block`` column must be non-decreasing in ``order``. A temporary offset row at the start of each block holds
    the sum of the preceding blocks and the group total, which avoids a join.
    """
    group_window = Window.partitionBy(*keys)
    block_totals_df = df.groupBy(*keys, "block").agg(
        coalesce(F.sum(value), lit(0)).alias("block_total")
    )
    offsets_df = block_totals_df.select(
        *keys,
        "block",
        (
            F.sum("block_total").over(group_window.orderBy("block"))
            - col("block_total")
        ).alias("carried"),
        F.sum("block_total").over(group_window).alias("group_total"),
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(isnull("carried"), *order)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    totals_df = df.unionByName(offsets_df, allowMissingColumns=True).withColumns(
        {
            "running_total": F.sum(coalesce("carried", value)).over(running_window),
            "group_total": F.max("group_total").over(running_window),
        }
    )
    return totals_df.filter("carried IS NULL").drop("block", "carried")


def add_lag_column(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the lag of the non-null column ``input_col`` as ``output_col``, which is null in each group's first row."""
    df, n_rows = materialize_with_count(df)
    group_lag = lag(input_col).over(Window.partitionBy(*keys).orderBy(*order))
    if n_rows <= MAX_WINDOW_ROWS:
        return df.withColumn(output_col, group_lag)

    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    lagged_df = _assign_range_blocks(df, keys, order).withColumns(
        {
            output_col: lag(input_col).over(block_window),
            "opens_block": lag(input_col).over(block_window).isNull(),
            "closes_block": lead(input_col).over(block_window).isNull(),
        }
    )
    first_rows_df = (
        lagged_df.filter("opens_block OR closes_block")
        .withColumn(output_col, group_lag)
        .filter("opens_block")
    )
    return (
        lagged_df.filter("NOT opens_block")
        .unionByName(first_rows_df)
        .select(*df.columns, output_col)
    )


def pair_consecutive_versions(
    df: DataFrame, key: str, time_col: str, version_col: str
) -> DataFrame:
    """Pair each version of a ``key`` with the previous version, ordered by ``time_col`` and then ``version_col``.

    Each (``later_id``, ``previous_id``) pair produces one row per version, with that version's ID in ``version_col``
    and ``is_later`` marking the later one. A single join on ``version_col`` then retrieves the contents of both.
    """
    pairs_df = add_lag_column(
        df.select(key, time_col, version_col),
        [key],
        [time_col, version_col],
        version_col,
        "previous_id",
    )
    exploded_df = pairs_df.filter("previous_id IS NOT NULL").select(
        key,
        col(version_col).alias("later_id"),
        "previous_id",
        explode(lit([False, True])).alias("is_later"),
    )
    return exploded_df.withColumn(
        version_col, expr("IF(is_later, later_id, previous_id)")
    )


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add the range partition ID as ``block``. Checkpoint it, as the sampled boundaries vary between evaluations."""
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn("block", spark_partition_id())
    )
