"""Tests for substring deduplication, checked against brute-force n-gram counting."""

from collections import Counter

import pytest

from forecourt.llm.batches import BATCH_BYTES
from forecourt.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    generate_edge_case_documents,
    positions_to_spans,
    split_words,
)


def brute_force_dedup(rows, window_size):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), positions_to_spans(
            removed_positions
        ), deduplicated_text


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(35, BATCH_BYTES), (35, 1), (3, 3000), (1, 3000)]
)
def test_edge_case_documents_match_brute_force(spark, window, block_bytes):
    rows = generate_edge_case_documents()
    actual_df = remove_repeated_passages(documents(spark, rows), window, block_bytes)
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        list(brute_force_dedup(rows, window))
    )


def test_adjacent_windows_merge_and_remaining_text_is_not_rescanned(spark):
    rows = [
        (1, "p a b c d q"),
        (2, "a b"),
        (3, "c d"),
        (4, "p q"),
        (5, "x y z x y"),
        (6, "A B"),
    ]
    assert to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), 2).select(
            "doc_id", "removed", "text"
        )
    ) == [
        (1, [{"start": 1, "end": 5}], "p q"),
        (2, [{"start": 0, "end": 2}], ""),
        (3, [{"start": 0, "end": 2}], ""),
        (4, [], "p q"),
        (5, [{"start": 0, "end": 2}, {"start": 3, "end": 5}], "z"),
        (6, [], "A B"),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_input_without_a_full_window(spark, rows):
    assert to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows))
    ) == to_sorted_tuples(list(brute_force_dedup(rows, 35)))
