"""Tests for the batching, word splitting and corpus-wide counting shared by several operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.batches import bounded_batches
from forecourt.llm.counting import MAX_FAN_OUT, DocumentBlocks
from forecourt.llm.documents import ids_and_texts
from forecourt.llm.words import Words, rolling_hashes
from tests.llm.support import (
    documents,
    generate_edge_case_documents,
    positions_to_spans,
    split_words,
)

TEXTS = st.lists(
    st.text("aAbÉ \t\n\r\v\f\x1c\xa0", max_size=12), min_size=1, max_size=6
)


def test_batch_size_is_bounded_regardless_of_input_batching():
    texts = ["x" * size for size in (0, 5000, 10, 10, 700, 700, 700, 0, 0, 0, 0, 0, 1)]
    single_batch = [pa.record_batch({"text": texts})]
    per_row_batches = [pa.record_batch({"text": [text]}) for text in texts]
    for input_batches in (single_batch, per_row_batches):
        batches = [
            batch["text"].to_pylist() for batch in bounded_batches(input_batches, 1000)
        ]
        assert sum(batches, []) == texts
        assert list(map(len, batches)) == [2, 3, 2, 4, 2]


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_word_splitting_matches_regex(texts, lower):
    words = Words.of(pa.array(["before", *texts])[1:], lower=lower)
    values = [word.decode() for word in words.values.to_pylist()]
    actual = [values[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [split_words(text, lower=lower) for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_spans_do_not_cross_document_boundaries(texts):
    words = Words.of(pa.array(texts))
    mask = np.array([b"b" not in word for word in words.values.to_pylist()], bool)
    expected = [
        positions_to_spans(
            {pos for pos, word in enumerate(split_words(text)) if "b" not in word}
        )
        for text in texts
    ]
    assert words.spans(mask).to_pylist() == expected


def test_both_rolling_hashes_match_iff_windows_are_equal():
    # The Thue-Morse sequence is the worst known input for polynomial hashes modulo a power of two.
    tokens = ["ab"[i.bit_count() % 2] for i in range(3000)]
    words = Words.of(pa.array([" ".join(tokens)]))
    starts = words.window_starts(35)
    windows = [tuple(tokens[start : start + 35]) for start in starts]
    for hashes in rolling_hashes(words.hashes(), starts, 35):
        assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@pytest.mark.parametrize(
    "max_fan_out", [MAX_FAN_OUT, 4, 2], ids=["direct", "one relay", "several relays"]
)
def test_counts_are_correct_per_position_and_hot_keys_are_sent_once_per_block(
    spark, monkeypatch, max_fan_out
):
    def extract_word_keys(block):
        words = Words.of(block["text"])
        return words.hashes(), np.ones(len(words.values), bool)

    def look_up_word_counts(block, counts):
        words = Words.of(block["text"])
        return pa.table(
            {"word": words.values.cast(pa.string()), "n": counts[0].of(words.hashes())}
        )

    monkeypatch.setattr("forecourt.llm.counting.MAX_FAN_OUT", max_fan_out)
    rows = generate_edge_case_documents() + [
        (doc_id, "hot " * 2000) for doc_id in range(10)
    ]
    expected = Counter(word for _, text in rows for word in split_words(text))
    blocks = DocumentBlocks(ids_and_texts(documents(spark, rows)), block_bytes=8000)
    counts = blocks.count(extract_word_keys)

    assert set(
        blocks.map(look_up_word_counts, [counts], "word string, n bigint")
        .distinct()
        .collect()
    ) == set(expected.items())
    assert counts.totals() == (expected.total(), len(expected))
    assert counts.answers.selectExpr("sum(length(counts))").first()[0] < expected["hot"]
    assert (
        counts.answers.groupBy("asker").count().groupBy().max("count").first()[0]
        <= max_fan_out
    )
