"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full-text hashes.

Each step only considers groups that still have more than one member. Text is never shuffled: candidate documents are
selected with a Bloom filter, and a false positive only costs one unnecessary full-text hash.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from forecourt.llm.documents import ids_and_texts, filter_kept_documents, text_key
from forecourt.llm.sieve import BLOOM_FILTER_WORDS, flag_candidate_matches
from forecourt.operators.joins import join_lookup
from forecourt.workspace import materialize

PREFIX_BYTES = 256


def find_exact_duplicates(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    bloom_filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Group documents with identical text and mark the one with the largest ``doc_id`` in each group as kept.

    Returns one row per document: ``doc_id``, its group's ``keep_id`` and ``group_size``, the ``kept`` flag,
    ``text_key`` (only for fully hashed texts), and the passthrough columns from ``docs`` given in ``carry``.

    Null text is treated as empty, and long texts are compared in full. Null ids sort lowest. If several rows share the
    largest id, as duplicate rows do, exactly one is kept. Other columns are ignored, and empty input produces an empty
    result.
    """
    passthrough = (
        [
            struct(*[column.alias(name) for name, column in carry.items()]).alias(
                "carried"
            )
        ]
        if carry
        else []
    )
    texts = ids_and_texts(docs, *passthrough).withColumns(
        {
            "length": octet_length("text"),
            "prefix": xxhash64(col("text").cast("binary").substr(1, PREFIX_BYTES)),
        }
    )
    blocking_keys = materialize(texts.select("length", "prefix"))
    same_length = join_lookup(
        blocking_keys, _find_duplicate_keys(blocking_keys, "length"), ["length"], "semi"
    )
    flagged = flag_candidate_matches(
        texts, _find_duplicate_keys(same_length, "length", "prefix"), bloom_filter_words
    )
    hashed = flagged.withColumns(
        {
            "digest": when(col("passes"), unhex(sha2("text", 256))),
            "text_key": when(col("passes"), text_key()),
            "row_no": monotonically_increasing_id(),
        }
    )
    rows = materialize(hashed.drop("text", "length", "prefix", "passes"))

    candidates = rows.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max(struct("doc_id", "row_no")).alias("last"), count("*").alias("n")
    )
    canonical = groups.selectExpr(
        "digest", "last.doc_id AS keep_id", "last.row_no AS keep_row", "n AS group_size"
    )
    unique = rows.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "row_no AS keep_row", "1L AS group_size"
    )
    decisions = join_lookup(candidates, canonical, ["digest"]).unionByName(unique)
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        "row_no = keep_row AS kept",
        "text_key",
    ]
    return decisions.selectExpr(*columns, *["carried.*"] * len(passthrough))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per distinct text, as selected by ``find_exact_duplicates``, preserving all columns."""
    return filter_kept_documents(
        docs, find_exact_duplicates(docs).filter("group_size > 1")
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)
