"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance search.

Neighbors in Gray code order share most of their leading bits. Each internal node stores the bits common to its subtree
as a mask and a pattern. Masks only gain bits with depth, so the distance between two nodes never decreases on the way
down. Once it exceeds the threshold, all pairs across the two subtrees are pruned. See Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from dataclasses import dataclass

import numpy as np

FAN_OUT = 4
PAIRS_PER_STEP = 1 << 15

_MIXED = -1


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one tree level. The children of node ``i`` span ``children[i]:children[i + 1]``."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None = None

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the Hamming distance between the fingerprints of each pair of subtrees."""
        return np.bitwise_count(
            (self.pattern[left] ^ self.pattern[right])
            & self.mask[left]
            & self.mask[right]
        )

    def child_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand node pairs into all distinct pairs of their children."""
        left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        lefts = self.children[left, None] + left_offsets
        rights = self.children[right, None] + right_offsets
        valid = (
            (lefts < self.children[left + 1, None])
            & (rights < self.children[right + 1, None])
            & (lefts <= rights)
        )
        return lefts[valid], rights[valid]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """Index of unsigned ``fingerprints`` with one tree per cell. All trees are built and searched together."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort([gray_rank(fingerprints), cells])
        cells = cells[order]
        self.fingerprints = fingerprints[order]
        self._levels = [_TreeLevel(~np.zeros_like(fingerprints), self.fingerprints)]
        while np.any(cells[1:] == cells[:-1]):
            child_level = self._levels[-1]
            starts = np.flatnonzero(
                (np.arange(len(cells)) - np.searchsorted(cells, cells)) % FAN_OUT == 0
            )
            set_in_all = np.bitwise_and.reduceat(child_level.pattern, starts)
            set_in_any = np.bitwise_or.reduceat(child_level.pattern, starts)
            mask = np.bitwise_and.reduceat(child_level.mask, starts) & ~(
                set_in_all ^ set_in_any
            )
            self._levels.append(
                _TreeLevel(mask, set_in_all & mask, np.append(starts, len(cells)))
            )
            cells = cells[starts]

    def representatives(self, max_distance: int) -> np.ndarray:
        """Map each of ``fingerprints`` to the first fingerprint in its connected component.

        Two fingerprints are connected if they share a cell and differ in at most ``max_distance`` bits. Pairs are
        merged as they are found, and node pairs already in the same group are skipped, which avoids enumerating every
        pair in a dense cluster.
        """
        groups = self._groups_by_level(np.arange(len(self.fingerprints)))
        roots = np.arange(len(self._levels[-1].mask))
        stack = [(len(self._levels) - 1, roots, roots)]
        while stack:
            height, left, right = stack.pop()
            if len(left) > PAIRS_PER_STEP:
                stack.append((height, left[PAIRS_PER_STEP:], right[PAIRS_PER_STEP:]))
                left = left[:PAIRS_PER_STEP]
                right = right[:PAIRS_PER_STEP]
            level = self._levels[height]
            group_ids = groups[height]
            within_distance = level.differences(left, right) <= max_distance
            left = left[within_distance]
            right = right[within_distance]
            unmerged = (group_ids[left] != group_ids[right]) | (
                group_ids[left] == _MIXED
            )
            if not unmerged.any():
                continue
            if height:
                stack.append(
                    (height - 1, *level.child_pairs(left[unmerged], right[unmerged]))
                )
            else:
                groups = self._groups_by_level(
                    _union_groups(group_ids, left[unmerged], right[unmerged])
                )
        return self.fingerprints[groups[0]]

    def _groups_by_level(self, leaf_groups: np.ndarray) -> list[np.ndarray]:
        """Return each node's group id by level, or ``_MIXED`` where its subtree spans several groups."""
        groups = [leaf_groups]
        for level in self._levels[1:]:
            min_ids = np.minimum.reduceat(groups[-1], level.children[:-1])
            groups.append(
                np.where(
                    min_ids == np.maximum.reduceat(groups[-1], level.children[:-1]),
                    min_ids,
                    _MIXED,
                )
            )
        return groups


def _union_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of each pair using union-find. A group's id is the index of its first member."""
    while np.any(groups[left] != groups[right]):
        np.minimum.at(
            groups,
            np.maximum(groups[left], groups[right]),
            np.minimum(groups[left], groups[right]),
        )
        while np.any(groups[groups] != groups):
            groups = groups[groups]
    return groups
