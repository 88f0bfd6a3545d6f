"""Maintain a table with one price per station, product and day as new, late-arriving and corrected rows come in."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct

from forecourt.operators.sequences import add_row_number
from forecourt.sinks.tables import KeyedTable, partition_by_month
from forecourt.sources.prices import clean_price_records, filter_valid_dates
from forecourt.workspace import materialize_with_count

MERGE_KEY = ("tax_id", "product", "collected_date")

_LOAD_ORDER_COLUMNS = ("loaded_at", "source_file")


def correction_order() -> list[Column]:
    """Return the precedence for rows with the same key: latest load time, greatest file name, then highest price."""
    return [desc("loaded_at"), desc("source_file"), desc("price")]


def upsert_batch(records: DataFrame, table: str) -> DataFrame:
    """Upsert a batch of raw records into ``table`` and return the full table. Only affected months are rewritten.

    The table stores each row's ``loaded_at``, so an older row never overwrites a newer one. The upsert is therefore
    idempotent, and the result does not depend on batch boundaries or batch order.
    """
    target_table = _open_keyed_table(records, table)
    target_table.upsert(_to_daily_prices(records), correction_order())
    return target_table.read()


def backfill(records: DataFrame, table: str, n_batches: int = 2) -> DataFrame:
    """Upsert historical records in ``n_batches`` batches to limit the size of each merge."""
    target_table = _open_keyed_table(records, table)
    for batch in split_into_batches(records, n_batches):
        target_table.upsert(_to_daily_prices(batch), correction_order())
    return target_table.read()


def split_into_batches(records: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split records into batches with evenly balanced file counts, ordered by load time and then file name.

    Each batch has a ``loaded_at`` range filter that can be pushed down to the scan.
    """
    files, n_files = materialize_with_count(
        add_row_number(
            records.select(*_LOAD_ORDER_COLUMNS).distinct(),
            [],
            _LOAD_ORDER_COLUMNS,
            "place",
        )
    )
    load_order = struct(*_LOAD_ORDER_COLUMNS)
    batch_ranges = files.groupBy(
        expr(f"(place - 1) * {n_batches} DIV {n_files or 1} AS delivery_no")
    ).agg(F.min(load_order).alias("first"), F.max(load_order).alias("last"))
    bounds = batch_ranges.selectExpr(
        "delivery_no",
        "string(first.loaded_at)",
        "first.source_file",
        "string(last.loaded_at)",
        "last.source_file",
    )
    time_type = records.schema["loaded_at"].dataType
    for _, first_time, first_file, last_time, last_file in sorted(bounds.collect()):
        start_time = lit(first_time).cast(time_type)
        end_time = lit(last_time).cast(time_type)
        in_batch = load_order.between(
            struct(start_time, lit(first_file)), struct(end_time, lit(last_file))
        )
        yield records.filter(col("loaded_at").between(start_time, end_time) & in_batch)


def _to_daily_prices(records: DataFrame) -> DataFrame:
    return (
        filter_valid_dates(clean_price_records(records))
        .dropna(subset=MERGE_KEY)
        .select(*MERGE_KEY, "price", "source_file", "loaded_at")
    )


def _open_keyed_table(records: DataFrame, table: str) -> KeyedTable:
    schema = _to_daily_prices(records).schema
    return KeyedTable(
        records.sparkSession,
        table,
        schema,
        MERGE_KEY,
        partition_by_month("collected_date"),
        together=["tax_id"],
    )
