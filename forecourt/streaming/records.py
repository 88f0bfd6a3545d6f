"""Run a streaming job on a data directory's raw records, handling imports that replace files.

A file stream treats every new part file as new rows. This is correct for append-only imports, which do not rewrite
unchanged files. Replacing a file, however, rewrites part files and increments the table revision. Streaming state is
valid for one revision only, and is rebuilt from the full table when the revision changes.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from forecourt.locations import Location
from forecourt.sinks.partitions import get_table_revision
from forecourt.sinks.writers import clear_result
from forecourt.sources.tables import stream_table, table_path
from forecourt.streaming.runner import StreamRunner


def run_record_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, StreamRunner], DataFrame],
    table: str,
    runner: StreamRunner,
) -> DataFrame:
    """Run ``job`` to maintain ``table`` and return its result. Rows that have been replaced are never counted.

    If a file is replaced while the stream is running, the stream fails before its next batch and rebuilds on restart.
    """
    source = Location.of(spark, table_path(data_dir, "price_rows"))
    revision = get_table_revision(source)

    def require_same_revision() -> None:
        if get_table_revision(source) != revision:
            raise ValueError(
                f"A file in {source.uri} was replaced. Start the stream again to rebuild its table."
            )

    if revision:
        has_checkpoint = Location.of(spark, runner.checkpoint).exists()
        runner = replace(runner, checkpoint=f"{runner.checkpoint}/revision-{revision}")
        if has_checkpoint and not Location.of(spark, runner.checkpoint).exists():
            clear_result(spark, Location.of(spark, table))
    return job(
        stream_table(spark, data_dir, "price_rows"),
        table,
        replace(runner, before_batch=require_same_revision),
    )
