"""Repartitioning by row count, for stages that sort or group nearly all of their input.

Spark sizes tasks by compressed bytes. Price records compress so well that a task can receive millions of rows, which
it cannot sort without spilling. Counting rows first lets the task count grow with the input instead of the task size.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from forecourt.operators.ranking import first_row_per_group

ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_CORE = 20_000


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that caps tasks at about ``ROWS_PER_TASK`` rows and uses all cores given enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_CORE
    )
    return max(ceil(n_rows / ROWS_PER_TASK), parallelism, 1)


def count_rows_by_partition(df: DataFrame, partition_col: str) -> Counter[int]:
    """Count rows per value of ``partition_col``, a non-null, low-cardinality int column such as a month."""
    return Counter(dict(df.groupBy(partition_col).count().collect()))


def repartition_evenly(
    df: DataFrame,
    partition_col: str,
    counts: Mapping[int, int],
    together: Sequence[str],
) -> DataFrame:
    """Repartition rows into equally sized tasks and add the task index as ``_task``.

    ``counts`` holds the result of ``count_rows_by_partition``, or upper bounds on it. Partitions are concatenated and
    split into equal ranges, so a large partition spans many tasks and small ones share a task. Rows of a partition
    with equal ``together`` values are co-located, which keeps repeated names close and improves compression.
    """
    n_rows = sum(counts.values())
    n_tasks = choose_task_count(df.sparkSession, n_rows)
    task_expr = "0"
    if n_tasks > 1:
        partition_keys = sorted(counts)
        offsets = accumulate((counts[key] for key in partition_keys), initial=0)
        spans = ", ".join(
            f"{key}, array({offset}L, {counts[key]}L)"
            for key, offset in zip(partition_keys, offsets)
        )
        df = df.withColumn("_span", expr(f"map({spans})[{partition_col}]"))
        task_expr = f"int((_span[0] + pmod(xxhash64({', '.join(together)}), _span[1])) * {n_tasks} DIV {n_rows})"
    return (
        df.withColumn("_task", expr(task_expr))
        .drop("_span")
        .repartitionById(n_tasks, col("_task"))
    )


def deduplicate_by_partition(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
    counts: Mapping[int, int],
    together: Sequence[str],
) -> DataFrame:
    """Keep the first row per key, for inputs with too few duplicates to benefit from map-side deduplication.

    The only shuffle is in ``repartition_evenly``. The key must determine both ``partition_col`` and ``together``.
    """
    # Put the hash first because it is fast to sort on.
    balanced_df = repartition_evenly(df, partition_col, counts, together).withColumn(
        "_hash", xxhash64(partition_col, *together)
    )
    return first_row_per_group(balanced_df, ["_hash", *keys, "_task"], order).drop(
        "_hash", "_task"
    )
