"""Tables stored as Parquet folders that any Spark job can read.

A table is fully overwritten, upserted by key (``KeyedTable``, ``LayeredTable``) or updated by source file
(``FileTable``). Updates write only the affected data and are idempotent, so they can be rerun after an interruption.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from forecourt.operators.joins import Lookup
from forecourt.operators.ranking import first_row_per_group
from forecourt.operators.spreading import (
    deduplicate_by_partition,
    count_rows_by_partition,
)
from forecourt.sinks.partitions import PartitionStore
from forecourt.sinks.writers import overwrite_output
from forecourt.sources.tables import read_table_or_empty
from forecourt.workspace import materialize

MAX_LAYERS = 32


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back. A failed write leaves the existing table intact."""
    overwrite_output(df, path, DataFrameWriter.parquet)
    return read_table_or_empty(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its SQL expression, which must yield a non-null int determined by the row's key."""

    column: str
    value: str


def partition_by_month(date_expr: str) -> Partitioning:
    """Partition by calendar month, so that loading recent prices does not rewrite historical partitions."""
    return Partitioning(
        "year_month", f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)"
    )


def partition_by_year(date_expr: str) -> Partitioning:
    """Partition by calendar year, for summaries too small to partition by month."""
    return Partitioning("year", f"coalesce(year({date_expr}), 0)")


class KeyedTable:
    """A copy-on-write table with one row per combination of ``keys``, compared with null-safe equality.

    An upsert rewrites the affected partitions, so this suits updates concentrated in a few, such as recent dates.
    Rows that share the key columns in ``together`` are co-located in the shuffle and on disk to improve compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partitioning: Partitioning,
        together: Sequence[str] = (),
    ):
        self._partitions = PartitionStore(spark, path, schema, partitioning.column)
        self._keys = keys
        self._partitioning = partitioning
        self._together = together or keys

    def read(self) -> DataFrame:
        """Read the table without its partition column."""
        return self._partitions.read().drop(self._partitioning.column)

    def upsert(self, df: DataFrame, precedence: Sequence[Column] = ()) -> None:
        """Insert rows with new keys and update rows with existing keys.

        For each key, keep the first of the existing and incoming rows when ordered by ``precedence``. Ties go to the
        incoming row, so by default it replaces the existing one.
        """
        affected_partitions, merged = self._merged(df, [*precedence, col("_is_stored")])
        if affected_partitions:
            self._partitions.rewrite(affected_partitions, merged, shuffle=False)
        else:
            self._partitions.append(merged, shuffle=False)

    def insert_unseen(self, df: DataFrame) -> None:
        """Append one row for each key not already in the table. Existing files are not rewritten."""
        _, merged = self._merged(df, [desc("_is_stored")])
        self._partitions.append(merged.filter("NOT _is_stored"), shuffle=False)

    def _merged(
        self, df: DataFrame, order_by: Sequence[Column]
    ) -> tuple[set[int], DataFrame]:
        """Return the existing partitions affected by ``df``, and the first row per key with an ``_is_stored`` flag.

        ``df`` is scanned twice and shuffled once. The result is clustered by partition and ready to write.
        """
        partition_column = self._partitioning.column
        existing_partitions = self._partitions.stored()
        candidates = self._placed(df).withColumn("_is_stored", lit(False))
        row_counts = count_rows_by_partition(candidates, partition_column)
        if affected_partitions := row_counts.keys() & existing_partitions:
            existing_rows = self._partitions.read(affected_partitions).withColumn(
                "_is_stored", lit(True)
            )
            row_counts += count_rows_by_partition(existing_rows, partition_column)
            candidates = existing_rows.unionByName(
                candidates.select(*existing_rows.columns)
            )
        return affected_partitions, deduplicate_by_partition(
            candidates,
            self._keys,
            order_by,
            partition_column,
            row_counts,
            self._together,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._partitioning.column, expr(self._partitioning.value))


class LayeredTable:
    """A merge-on-read table with one current row per combination of ``keys``, for updates spread across all keys.

    Each upsert appends a new ``layer``, and ``read`` deduplicates by key. Delta layers are compacted into the base
    layer once they hold more rows than it does, so the amortized cost of an upsert is proportional to its size. For
    each key, the first row in ``precedence`` order is kept, with ties going to the latest layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
    ):
        self._layers = PartitionStore(spark, path, schema, "layer")
        self._keys = keys
        self._order = [*precedence, desc("layer")]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._layers.read()).drop("layer")

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and update rows with existing keys."""
        row_counts = (
            dict(self._layers.read().groupBy("layer").count().collect())
            if self._layers.stored()
            else {}
        )
        incoming_rows = df.withColumn("layer", lit(max(row_counts, default=-1) + 1))
        if layers_to_compact := self._due_for_merging(row_counts):
            compacted = self._current(
                self._layers.read(layers_to_compact).unionByName(incoming_rows)
            )
            self._layers.rewrite(
                layers_to_compact,
                compacted.withColumn("layer", lit(layers_to_compact[0])),
                shuffle=False,
            )
        else:
            self._layers.append(self._current(incoming_rows), shuffle=False)

    def _current(self, df: DataFrame) -> DataFrame:
        return first_row_per_group(df, self._keys, self._order)

    @staticmethod
    def _due_for_merging(row_counts: dict[int, int]) -> list[int]:
        """Return the layers to compact: all if delta rows outnumber base rows, or just the deltas at ``MAX_LAYERS``."""
        layers = sorted(row_counts)
        if layers and sum(row_counts.values()) > 2 * row_counts[layers[0]]:
            return layers
        return layers[1:] if len(layers) >= MAX_LAYERS else []


class FileTable:
    """A table whose rows are inserted and replaced by source file, identified by ``file_column``.

    One partition per file would create too many small partitions, and a fixed bucket count would make reloads more
    expensive as the table grows. Files are therefore grouped into partitions called *packs*. Each load creates new
    packs for its new files, and a file never changes pack. A reload scans one column to find the file's pack, and
    rewrites it only if the file's rows have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_column: str,
        sort_by: Sequence[str] = (),
    ):
        self._packs = PartitionStore(spark, path, schema, "pack", sort_by)
        self._file = [file_column]

    def read(self) -> DataFrame:
        """Read the table without its partition column."""
        return self._packs.read().drop("pack")

    def replace(
        self, files: DataFrame, df: DataFrame, n_packs: int = 1, shuffle: bool = True
    ) -> None:
        """Replace all existing rows for ``files`` with ``df``. New files are hash-partitioned into ``n_packs`` packs.

        ``shuffle`` rebalances the rows by pack first, which only helps if a task would otherwise write to many packs.
        """
        existing_packs = self._packs.stored()
        new_pack = (
            pmod(xxhash64(*self._file), n_packs) + max(existing_packs, default=-1) + 1
        ).cast("int")
        reloaded_files = self._compare(files, df) if existing_packs else None
        if reloaded_files is None:
            self._packs.append(df.withColumn("pack", new_pack), shuffle)
            return

        new_or_changed = reloaded_files.join(df, self._file, "left").filter(
            "is_changed IS NOT FALSE"
        )
        incoming_rows = new_or_changed.withColumn(
            "pack", coalesce("pack", new_pack)
        ).drop("is_changed")
        changed_files = Lookup(reloaded_files.rows.filter("is_changed"))
        if affected_packs := self._packs.touched_by(changed_files.rows):
            unchanged_rows = changed_files.join(
                self._packs.read(affected_packs), self._file, "left_anti"
            )
            self._packs.rewrite(
                affected_packs, unchanged_rows.unionByName(incoming_rows), shuffle
            )
        else:
            self._packs.append(incoming_rows, shuffle)

    def _compare(self, files: DataFrame, df: DataFrame) -> Lookup | None:
        """Return ``pack`` and ``is_changed`` for each of ``files`` already in the table, or None if there are none."""
        file_packs = self._packs.read().select(*self._file, "pack").distinct()
        reloaded_files = materialize(file_packs.join(files, self._file, "left_semi"))
        if not (packs := self._packs.touched_by(reloaded_files)):
            return None
        existing_digests = self._digests(
            self._packs.read(packs).select(*df.columns), "before"
        )
        comparison = reloaded_files.join(existing_digests, self._file).join(
            self._digests(df, "after"), self._file, "left"
        )
        return Lookup(
            comparison.selectExpr(
                *reloaded_files.columns, "before IS DISTINCT FROM after AS is_changed"
            )
        )

    def _digests(self, df: DataFrame, output_column: str) -> DataFrame:
        """Compute each file's row count and sum of row hashes. Spark's hash skips nulls, so null flags are hashed too."""
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
        return df.groupBy(*self._file).agg(
            array(count("*"), F.sum(row_hash)).alias(output_column)
        )
