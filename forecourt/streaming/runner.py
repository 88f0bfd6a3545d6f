"""Run streaming queries and pass their micro-batches to the table writers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# State grows with the number of stations and folders, so keep it on disk in RocksDB unless the session overrides this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Limit the price files per micro-batch so that an interruption during a backlog loses only one batch of work.
FILES_PER_BATCH = 10_000

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming query with the given checkpoint location and trigger.

    Without ``every``, the query processes all available data and stops; the next run resumes from the same
    ``checkpoint``. With a trigger interval such as ``"5 minutes"``, it runs indefinitely. The ``before_batch`` hook
    can stop the query by raising an exception.
    """

    checkpoint: str
    every: str | None = None
    before_batch: Callable[[], None] | None = None

    def write(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        """Start the query and block until it terminates, propagating any failure."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _use_rocksdb_state_store(spark):
            query = (
                writer.option("checkpointLocation", f"{self.checkpoint}/progress")
                .trigger(**trigger)
                .start()
            )
        query.awaitTermination()

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Run the query, calling ``handler`` with each micro-batch and its batch ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.before_batch:
                self.before_batch()
            handler(batch_df, batch_id)

        self.write(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the session has not set.

    A query copies the session config when it starts, so the config can be restored afterwards.
    """
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
