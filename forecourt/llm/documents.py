"""Helpers for selecting ids and texts from a documents DataFrame and applying keep/drop decisions to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    struct,
    xxhash64,
)

from forecourt.llm.sieve import flag_candidate_matches
from forecourt.operators.joins import Lookup

# Join key between decisions and documents. It includes the text hash because ids may be null or non-unique.
ROW_KEY = ("doc_id", "text_key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_key() -> Column:
    """Return the text hash used in ``ROW_KEY``."""
    return xxhash64(text_or_empty()).alias("text_key")


def ids_and_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the documents whose ``ROW_KEY`` is in ``exclusions``, preserving all columns."""
    _, unmatched = _split_by_row_key(
        docs, Lookup(exclusions.select(*ROW_KEY).distinct())
    )
    return unmatched.select("row.*")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by the ``kept`` flag in ``decisions``, preserving all columns.

    Rows that share a ``ROW_KEY`` are duplicates, of which at most one may be kept. It is selected by a hash of the
    whole row, so the result does not depend on row order.
    """
    by_key = decisions.groupBy(*ROW_KEY).agg(
        bool_and("kept").alias("all_kept"), bool_or("kept").alias("one_kept")
    )
    affected_keys = Lookup(by_key.filter("NOT all_kept").drop("all_kept"))
    _, retained = _split_by_row_key(docs, affected_keys)
    duplicate_keys = affected_keys.rows.filter("one_kept")
    if not duplicate_keys.isEmpty():
        duplicates, _ = _split_by_row_key(docs, Lookup(duplicate_keys))
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        retained = retained.union(duplicates.groupBy(*ROW_KEY).agg(canonical_row))
    return retained.select("row.*")


def _split_by_row_key(docs: DataFrame, lookup: Lookup) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``ROW_KEY`` is in ``lookup`` and the rest.

    Each document is wrapped in a ``row`` struct to avoid column name collisions. If the lookup is too large to
    broadcast, a Bloom filter is applied first so that only candidate matches are shuffled.
    """
    keyed = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_key(),
        struct("*").alias("row"),
    )
    candidates, unmatched = keyed, keyed.limit(0)
    if not lookup.fits_broadcast:
        flagged = flag_candidate_matches(keyed, lookup.rows.select(*ROW_KEY))
        candidates = flagged.filter("passes").drop("passes")
        unmatched = flagged.filter("NOT passes").drop("passes")
    return lookup.join_unsalted(candidates, ROW_KEY, "semi"), unmatched.union(
        lookup.join_unsalted(candidates, ROW_KEY, "anti")
    )
