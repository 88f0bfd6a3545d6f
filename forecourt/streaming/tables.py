"""Write streaming aggregates to tables, either by upsert or by full overwrite."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.sinks.tables import KeyedTable, LayeredTable, overwrite_table
from forecourt.sinks.writers import replacing
from forecourt.sources.tables import empty_table, read_table_or_empty
from forecourt.streaming.runner import StreamRunner


def upsert_stream(
    agg_df: DataFrame, target_table: KeyedTable | LayeredTable, runner: StreamRunner
) -> DataFrame:
    """Upsert the groups updated by each micro-batch and return the table once the query terminates."""
    _for_each_materialized_batch(agg_df, target_table.upsert, "update", runner)
    return target_table.read()


def maintain_derived_table(
    agg_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
    runner: StreamRunner,
    reads_groups_once: bool = False,
) -> DataFrame:
    """Overwrite a small table after each micro-batch with ``transform`` applied to the complete aggregate.

    Intended for medians and ranks, which an update to any group can change. Set ``reads_groups_once`` if ``transform``
    scans its input only once; the groups are then read directly from streaming state without being materialized.
    Returns the table once the query terminates.
    """
    spark = agg_df.sparkSession
    if reads_groups_once:
        runner.for_each_batch(
            agg_df,
            lambda df, _batch_id: overwrite_table(transform(df), table),
            "complete",
        )
    else:
        _for_each_materialized_batch(
            agg_df, lambda df: overwrite_table(transform(df), table), "complete", runner
        )
    return read_table_or_empty(
        spark, table, transform(empty_table(spark, agg_df.schema)).schema
    )


def _for_each_materialized_batch(
    agg_df: DataFrame,
    handler: Callable[[DataFrame], object],
    output_mode: str,
    runner: StreamRunner,
) -> None:
    """Stage each micro-batch as Parquet, then read it back and pass it to ``handler``.

    The stateful plan runs only once, however many times ``handler`` scans its input. Downstream queries also get
    adaptive query execution and accurate size statistics, which Spark does not provide inside a stateful stream.
    """
    spark = agg_df.sparkSession
    staging_dir = f"{runner.checkpoint}/batch"

    def stage_and_process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replacing(batch_df, staging_dir).parquet(staging_dir)
        handler(read_table_or_empty(spark, staging_dir, batch_df.schema))

    runner.for_each_batch(agg_df, stage_and_process_batch, output_mode)
