"""Crash-safe partition overwrites for Parquet tables.

Spark's dynamic partition overwrite swaps partitions one at a time, so an interruption could lose the rows that the
new data was computed from. The new data is therefore staged first. The old partitions are then cleared and the staged
files renamed into them, while a metadata file records which of the two steps is in progress. The next user of the
table reads this metadata and completes any interrupted swap. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from forecourt.locations import Location
from forecourt.sinks.writers import (
    STORAGE_THREADS,
    appending,
    clear_result,
    move_files,
    replacing,
)
from forecourt.sources.tables import read_table_or_empty

_METADATA_FILE = "_note"
_STAGING_FOLDER = "_staged"


def get_table_revision(table: Location) -> int:
    """Return the table's revision number, which is incremented by rewrites but not by appends."""
    metadata = _read_metadata(table)
    if "step" in metadata:
        raise ValueError(
            f"A change to {table.uri} is unfinished. Wait for it, or run its job again."
        )
    return metadata["revision"]


def _read_metadata(table: Location) -> dict:
    return (
        json.loads((table / _METADATA_FILE).read())
        if (table / _METADATA_FILE).exists()
        else {"revision": 0}
    )


class PartitionStore:
    """Reads and writes a table partitioned by the integer ``column``. Input rows must include that column.

    With ``shuffle``, a write rebalances the data so that a small partition gets a single file and a large one is split
    across tasks. Without it, each task writes one file per partition it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Location.of(spark, path)
        self._schema = StructType([*schema, StructField(column, IntegerType())])
        self._column = column
        self._sort_by = sort_by

    def stored(self) -> set[int]:
        """Return the existing partition values, after completing any interrupted swap."""
        self._finish_swap()
        return self._listed_in(self._root)

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return {
            partition for (partition,) in df.select(self._column).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        self._finish_swap()
        df = read_table_or_empty(self._spark, self._root.uri, self._schema)
        return (
            df if partitions is None else df.filter(col(self._column).isin(*partitions))
        )

    def append(self, df: DataFrame, shuffle: bool = True) -> None:
        """Append ``df`` without modifying existing rows."""
        appending(self._arranged(df, shuffle)).partitionBy(self._column).parquet(
            self._root.uri
        )

    def rewrite(
        self, partitions: Collection[int], df: DataFrame, shuffle: bool = True
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Rows that belong to other partitions are appended."""
        self._finish_swap()
        staging_folder = self._root / _STAGING_FOLDER
        replacing(
            self._arranged(df, shuffle), staging_folder.uri, self._column
        ).parquet(staging_folder.uri)
        self._write_note(
            revision=get_table_revision(self._root) + 1,
            step="clear",
            partitions=sorted(partitions),
        )
        self._finish_swap()
        staging_folder.storage.delete_dir(staging_folder.path)

    def _finish_swap(self) -> None:
        metadata = _read_metadata(self._root)
        if metadata.get("step") == "clear":
            stale_folders = [
                self._root / f"{self._column}={partition}"
                for partition in metadata["partitions"]
            ]
            with ThreadPoolExecutor(STORAGE_THREADS) as pool:
                list(pool.map(partial(clear_result, self._spark), stale_folders))
            self._write_note(revision=metadata["revision"], step="move")
        if "step" in metadata:
            for partition in self._listed_in(self._root / _STAGING_FOLDER):
                folder_name = f"{self._column}={partition}"
                move_files(
                    self._root / _STAGING_FOLDER / folder_name, self._root / folder_name
                )
            self._write_note(revision=metadata["revision"])

    def _write_note(self, **metadata: object) -> None:
        (self._root / _METADATA_FILE).write([json.dumps(metadata).encode()])

    def _listed_in(self, table: Location) -> set[int]:
        names = [
            entry.base_name
            for entry in table.entries()
            if not entry.base_name.startswith(("_", "."))
        ]
        prefix = f"{self._column}="
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{table.uri} is in use, and is not partitioned by {self._column}."
            )
        return {int(name.removeprefix(prefix)) for name in names}

    def _arranged(self, df: DataFrame, shuffle: bool) -> DataFrame:
        df = df.select(*self._schema.names)
        if shuffle:
            df = df.hint("rebalance", self._column)
        return df.sortWithinPartitions(self._column, *self._sort_by)
