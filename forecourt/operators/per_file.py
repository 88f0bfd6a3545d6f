"""Parallel processing of DataFrames with one row per file, archive or page."""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.locations import Location

_STORED_BYTES_PER_TASK = 1 << 19
_BATCH_ROWS = 10_000
_BATCH_CHARACTERS = 1 << 23


def repartition_files(files: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to increase parallelism when the table has fewer part files than cores.

    Spark sizes its tasks for ordinary rows, but a megabyte of stored archives or pages takes seconds to process. Tables
    with at least one part file per core, which includes all large tables, are returned without a shuffle.
    """
    spark = files.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    part_files = [] if files.isStreaming else files.inputFiles()
    if len(part_files) >= n_cores:
        return files
    total_bytes = sum(
        Location.of(spark, unquote(path)).info().size for path in part_files
    )
    n_partitions = min(n_cores, total_bytes // _STORED_BYTES_PER_TASK)
    return (
        files.repartition(n_partitions, key)
        if n_partitions > len(part_files)
        else files
    )


def map_files(
    files: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing columns as keyword arguments. Missing output columns are null.

    Output is emitted in Arrow batches of bounded size, regardless of how much a single file expands.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inputs = (file.as_py() for batch in batches for file in batch.to_struct_array())
        buffer, n_chars = [], 0
        for row in (row for file in inputs for row in func(**file)):
            buffer.append(row)
            n_chars += sum(
                len(value) for value in row.values() if isinstance(value, str)
            )
            if len(buffer) == _BATCH_ROWS or n_chars >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.mapInArrow(process_partition, spark_schema)
