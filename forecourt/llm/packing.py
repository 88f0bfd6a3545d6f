"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each task packs its own documents, a few thousand at a time, so there is no shuffle and no key skew.
"""

import heapq
from collections.abc import Iterator
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from forecourt.llm.batches import (
    bounded_batches,
    lists_of,
    offsets_of,
    share,
    slices_of,
)
from forecourt.llm.documents import ROW_KEY, ids_and_texts, text_key
from forecourt.llm.tokenizing import Encoder

CAPACITY = 2048
MAX_PADDING = 0.02

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECE_TYPE = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
_SEQUENCES_SCHEMA = f"n_tokens bigint, ids binary, pieces array<struct<{_PIECE_TYPE}>>"


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with index ``document``."""

    document: int
    start: int
    length: int


class Window(NamedTuple):
    """The pieces assigned to one sequence, and their total length."""

    load: int
    pieces: tuple[Piece, ...]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    pad_id: int = 0,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize the documents and pack all token ids into sequences of at most ``capacity``, using ``fill_windows``.

    Returns one row per sequence: a unique ``sequence_id``, its ``n_tokens`` excluding padding, its ``ids`` as
    little-endian unsigned 32-bit integers, and its ``pieces`` in order. A piece has its ``doc_id``, its ``start`` in
    the document, its ``length``, the document's ``doc_tokens`` and its ``offset`` in the sequence. Sequences are padded
    to ``capacity`` with ``pad_id``, unless their length is a power of two. Each partition is sorted first, so task
    retries produce the same sequences.

    A null or empty text yields only the end token, and a long one spans several sequences. Duplicate rows are all
    packed, document ids may be null or duplicated, other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one id.")
    get_encoder = share(docs.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            windows = fill_windows(np.diff(offsets).tolist(), capacity, max_padding)
            yield _build_sequences(
                windows, batch["doc_id"], ids, offsets, capacity, pad_id
            )

    sequences = (
        ids_and_texts(docs, text_key())
        .sortWithinPartitions(*ROW_KEY)
        .mapInArrow(pack_partition, _SEQUENCES_SCHEMA)
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its fields, ``sequence_id`` and slice of ``ids``."""
    ids_expr = "substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    exploded = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece, {ids_expr} AS ids)))",
    )
    return exploded.select("piece.*", "sequence_id", "ids")


def fill_windows(
    lengths: list[int], capacity: int = CAPACITY, max_padding: float = MAX_PADDING
) -> list[Window]:
    """Bin-pack documents of the given lengths into windows, with few splits.

    Only documents longer than a window are split before differencing. Lengths that pack poorly, as can happen with many
    duplicates, leave windows whose unused fraction exceeds ``max_padding``. The emptiest of those are then split up to
    fill the others, until their total padding is less than one window.
    """
    pieces = [
        Piece(doc_index, start, min(capacity, length - start))
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    filled = [
        Window(capacity, (piece,)) for piece in pieces if piece.length == capacity
    ]
    underfilled = []
    for window in _partition_within_capacity(
        [piece for piece in pieces if piece.length < capacity], capacity
    ):
        (
            underfilled if capacity - window.load > max_padding * capacity else filled
        ).append(window)
    return filled + list(_consolidate_windows(underfilled, capacity))


def partition_by_differencing(pieces: list[Piece], n_windows: int) -> list[Window]:
    """Partition the pieces into ``n_windows`` windows of nearly equal load, using the largest differencing method.

    Every piece starts as its own partial partition. The two partitions with the widest spread of loads are merged so
    that their imbalances offset each other: the least loaded window of one is paired with the most loaded of the other.
    A partition stores only its non-empty windows, in ascending order of load.
    """
    partitions = [
        (-piece.length, tiebreaker, [Window(piece.length, (piece,))])
        for tiebreaker, piece in enumerate(pieces)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        n_pairs = max(len(first) + len(second) - n_windows, 0)
        pairs = zip(first[:n_pairs], reversed(second[:n_pairs]))
        combined = [
            Window(left.load + right.load, left.pieces + right.pieces)
            for left, right in pairs
        ]
        merged = sorted(
            first[n_pairs:] + second[n_pairs:] + combined, key=attrgetter("load")
        )
        min_load = merged[0].load if len(merged) == n_windows else 0
        heapq.heappush(partitions, (min_load - merged[-1].load, tiebreaker, merged))
    return partitions[0][2]


def _partition_within_capacity(pieces: list[Piece], capacity: int) -> Iterator[Window]:
    """Partition into the fewest windows that could fit, then repack any overfull ones into more windows.

    The number of extra windows grows exponentially while nearly all windows overflow.
    """
    n_extra = 0
    while pieces:
        windows = partition_by_differencing(
            pieces, ceil(sum(piece.length for piece in pieces) / capacity) + n_extra
        )
        yield from (window for window in windows if window.load <= capacity)
        overfull = [window for window in windows if window.load > capacity]
        n_extra = 2 * n_extra + 1 if len(overfull) > 0.8 * len(windows) else 0
        pieces = [piece for window in overfull for piece in window.pieces]


def _consolidate_windows(underfilled: list[Window], capacity: int) -> Iterator[Window]:
    """Keep the fewest windows that can hold all pieces, and fill them from the rest with at most one split each."""
    sorted_windows = sorted(underfilled, reverse=True)
    n_required = ceil(sum(window.load for window in underfilled) / capacity)
    unassigned = [
        piece for window in sorted_windows[n_required:] for piece in window.pieces
    ]
    for load, pieces in sorted_windows[:n_required]:
        while unassigned and load < capacity:
            doc_index, start, length = unassigned.pop()
            n_moved = min(length, capacity - load)
            load = load + n_moved
            pieces = (*pieces, Piece(doc_index, start, n_moved))
            if n_moved < length:
                unassigned.append(Piece(doc_index, start + n_moved, length - n_moved))
        yield Window(load, pieces)


def _build_sequences(
    windows: list[Window],
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    """Build one sequence per window by copying in the token ids of its pieces."""
    loads = np.array([window.load for window in windows])
    n_pieces = np.array([len(window.pieces) for window in windows])
    doc_indices, starts, lengths = np.array(
        [piece for window in windows for piece in sorted(window.pieces)]
    ).T
    offsets = offsets_of(lengths)[:-1] - np.repeat(offsets_of(loads)[:-1], n_pieces)

    bounds = offsets_of(np.where(np.bitwise_count(loads) == 1, loads, capacity))
    packed = np.full(bounds[-1], pad_id, "<u4")
    sources = doc_offsets[doc_indices] + starts
    targets = np.repeat(bounds[:-1], n_pieces) + offsets
    for source, target, length in zip(sources, targets, lengths):
        packed[target : target + length] = ids[source : source + length]
    fields = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        np.diff(doc_offsets)[doc_indices],
        offsets,
    ]
    pieces = lists_of(
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS), offsets_of(n_pieces)
    )
    return pa.record_batch(
        {"n_tokens": loads, "ids": slices_of(packed, 4 * bounds), "pieces": pieces}
    )
