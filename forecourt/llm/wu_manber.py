"""Multi-pattern search, based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).

Symbols are integers, in this case word ids. To vectorize the scan, the text is split into lanes whose cursors all
advance together.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.batches import ranges

MAX_BLOCK_LENGTH = 3
LANE_LENGTH = 128

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BlockHash:
    """Hashes the blocks of patterns with ``length`` symbols into a table of ``2 ** slot_bits`` slots."""

    length: int
    slot_bits: int

    @property
    def block(self) -> int:
        """The number of symbols in a block."""
        return min(MAX_BLOCK_LENGTH, (self.length + 1) // 2)

    @property
    def longest_shift(self) -> int:
        """The shift for a block that does not occur in any pattern."""
        return self.length - self.block + 1

    def enter(self, patterns: np.ndarray, shifts: np.ndarray) -> None:
        """Update ``shifts`` in place, lowering each block's shift to its minimum distance from the end of a pattern."""
        for end in range(self.block, self.length + 1):
            slots = self._slots(patterns[:, end - self.block : end])
            shifts[slots] = np.minimum(shifts[slots], np.int64(self.length - end))

    def stops(self, windows: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        """Return the indices of candidate windows: those whose last block has a zero shift and so may end a pattern."""
        cursors = np.arange(0, len(windows), LANE_LENGTH)
        lane_ends = np.minimum(cursors + LANE_LENGTH, len(windows))
        candidates = []
        while len(cursors):
            steps = shifts[self._slots(windows[cursors, -self.block :])].astype(
                np.int64
            )
            candidates.append(cursors[steps == 0])
            cursors = cursors + steps.clip(1, self.longest_shift)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)

    def bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Return keys made of the suffix bucket and a prefix hash, which narrows the lookup for common suffixes."""
        buckets = self._slots(windows[:, -self.block :]) << (64 - self.slot_bits)
        return buckets | (hash_rows(windows[:, : -self.block]) >> self.slot_bits)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return hash_rows(blocks) >> (64 - self.slot_bits)


class WuManber:
    """A Wu-Manber matcher for equal-length patterns, one per row of ``patterns``."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._hash = BlockHash(self.length, max(len(patterns).bit_length() + 4, 16))

        max_shift = self._hash.longest_shift
        self._shifts = np.full(
            1 << self._hash.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        self._hash.enter(patterns, self._shifts)

        keys = self._hash.bucket_keys(patterns)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(symbols, self.length)
        candidates = self._hash.stops(windows, self._shifts)
        keys = self._hash.bucket_keys(windows[candidates])
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = np.repeat(candidates, bucket_sizes)
        pattern_indices = self._order[ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[starts] == self._patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of symbols. The high bits are the best mixed."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_FACTOR
    return hashes
