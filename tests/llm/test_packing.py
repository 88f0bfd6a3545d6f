"""Tests for sequence packing: the differencing algorithm, padding bounds and packing each token exactly once."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.packing import (
    MAX_PADDING,
    Piece,
    partition_by_differencing,
    fill_windows,
    pack_documents,
    explode_pieces,
)
from forecourt.llm.tokenizing import Encoder
from tests.llm.support import (
    WORD_BPE,
    to_sorted_tuples,
    documents,
    encode_with_end_token,
    generate_edge_case_documents,
)
from tests.support import get_physical_plan, read_table_rows


@pytest.mark.parametrize(
    ("lengths", "n_windows", "loads"),
    [
        ([8, 7, 6, 5, 4], 2, [14, 16]),
        ([8, 7, 6, 5, 4], 3, [8, 11, 11]),
        ([5, 5, 5, 4, 4, 3, 3, 1], 3, [9, 10, 11]),
    ],
)
def test_differencing_loads_match_textbook_examples(lengths, n_windows, loads):
    pieces = [Piece(document, 0, length) for document, length in enumerate(lengths)]
    assert [
        window.load for window in partition_by_differencing(pieces, n_windows)
    ] == loads


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(fill_windows([8, 7, 6, 5, 4], capacity=16, max_padding=1)) == 2
    assert len(fill_windows([8, 7, 6, 5, 4], capacity=15, max_padding=1)) == 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 300), max_size=60), st.integers(1, 128))
def test_pieces_cover_every_document_with_bounded_padding(lengths, capacity):
    windows = fill_windows(lengths, capacity)
    assert all(
        0 < window.load == sum(piece.length for piece in window.pieces) <= capacity
        for window in windows
    )
    assert capacity * len(windows) - sum(lengths) < capacity * (
        1 + MAX_PADDING * len(windows)
    )
    positions = [
        (doc, start + i)
        for _, pieces in windows
        for doc, start, length in pieces
        for i in range(length)
    ]
    assert sorted(positions) == [
        (doc, position)
        for doc, length in enumerate(lengths)
        for position in range(length)
    ]


def test_mixed_lengths_require_few_splits():
    rng = random.Random(5)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(2000)]
    windows = fill_windows(lengths)
    assert sum(lengths) > 0.99 * 2048 * len(windows)
    assert sum(len(window.pieces) for window in windows) < 1.05 * len(lengths)


@pytest.mark.parametrize("length", [683, 1025, 1100, 1900])
def test_equal_lengths_pack_densely_with_fewer_splits_than_documents(length):
    windows = fill_windows([length] * 1500)
    assert length * 1500 > 0.99 * 2048 * len(windows)
    assert sum(len(window.pieces) for window in windows) < 2 * 1500


def test_edge_case_documents_can_be_reconstructed(spark):
    rows = generate_edge_case_documents()
    sequences_df = pack_documents(
        documents(spark, rows), Encoder(WORD_BPE, 1), capacity=96, pad_id=9
    )
    sequences = sequences_df.collect()
    packed_tokens = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (
            0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        )
        end_offsets = [piece.offset + piece.length for piece in sequence.pieces]
        assert [0, *end_offsets] == [
            *[piece.offset for piece in sequence.pieces],
            sequence.n_tokens,
        ]
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            packed_tokens += [
                (doc_id, doc_tokens, start + i, ids[offset + i]) for i in range(length)
            ]

    encoded = [
        (doc_id, encode_with_end_token(WORD_BPE, text, 1)) for doc_id, text in rows
    ]
    assert to_sorted_tuples(packed_tokens) == to_sorted_tuples(
        [(doc, len(ids), *pair) for doc, ids in encoded for pair in enumerate(ids)]
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packing_is_independent_of_row_order_within_a_partition(spark):
    def pack(rows):
        return explode_pieces(
            pack_documents(documents(spark, rows, partitions=1), Encoder(WORD_BPE, 1))
        )

    assert to_sorted_tuples(pack(generate_edge_case_documents())) == to_sorted_tuples(
        pack(generate_edge_case_documents()[::-1])
    )
    assert pack([]).isEmpty()


def test_power_of_two_length_is_not_padded(spark):
    (sequence,) = pack_documents(
        documents(spark, [(1, "a b c")]), Encoder(WORD_BPE, 1)
    ).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (4, 16)


def test_sample_data_is_packed_without_a_shuffle(spark, sample_dir):
    ids_by_doc = {
        row["doc_id"]: encode_with_end_token(WORD_BPE, row["text"], 1)
        for row in read_table_rows(sample_dir, "documents")
    }
    pieces_df = queries.packed_pieces(spark, sample_dir)
    token_counts = defaultdict(int)
    for piece in pieces_df.collect():
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
        token_counts[piece.sequence_id] += piece.length
    assert (
        sum(token_counts.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 2048 * len(token_counts)
    )
    assert "Exchange" not in get_physical_plan(pieces_df)
