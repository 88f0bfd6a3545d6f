"""Tests for exact deduplication against a reference implementation that groups by the full text."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from forecourt.llm.exact_dedup import (
    PREFIX_BYTES,
    BLOOM_FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import to_sorted_tuples, documents, generate_edge_case_documents

PREFIX = "p" * PREFIX_BYTES


def group_duplicates(rows):
    """Group rows by text, with the row that deduplication retains first in each group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        groups[row[1] or ""].append(row)
    return groups.values()


@pytest.mark.parametrize(
    "sieve_words", [BLOOM_FILTER_WORDS, 1], ids=["roomy sieve", "crowded sieve"]
)
def test_finds_duplicates_in_edge_case_documents(spark, as_on_a_cluster, sieve_words):
    rows = generate_edge_case_documents() + [
        (300 + i, PREFIX + suffix) for i, suffix in enumerate("aab")
    ]
    expected = [
        (doc_id, group[0][0], len(group), rank == 0, text)
        for group in group_duplicates(rows)
        for rank, (doc_id, text) in enumerate(group)
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows), {"length": col("text")}, sieve_words
    )
    assert to_sorted_tuples(result_df.drop("text_key")) == to_sorted_tuples(expected)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    rows = [
        (1, "length of its own"),
        (2, "ab"),
        (3, "cd"),
        (4, PREFIX + "a"),
        (5, PREFIX + "b"),
        (6, PREFIX + "cc"),
    ]
    hashed_df = find_exact_duplicates(documents(spark, rows)).filter(
        "text_key IS NOT NULL"
    )
    assert to_sorted_tuples(hashed_df.select("doc_id", "group_size")) == [
        (4, 1),
        (5, 1),
    ]


def test_keeps_one_row_per_text_and_preserves_schema(spark, as_on_a_cluster):
    rows = generate_edge_case_documents() + [
        (300 + i, "a third of all rows") for i in range(30)
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        [group[0] for group in group_duplicates(rows)]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
