"""Vectorized word splitting, rolling hashes and word spans for a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from forecourt.llm.batches import lists_of, offsets_of, ranges, slices_of, utf8_bytes

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Zero-based word positions within a text; ``end`` is exclusive.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# The bases of two independent rolling hashes. They are odd, and therefore invertible modulo 2^64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array. Text ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: pa.BinaryArray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts on runs of the ASCII ``separators``. ``lower`` lowercases ASCII letters only."""
        text_bytes = list(utf8_bytes(texts))
        data = separators[:1].join(text_bytes)
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        word_bytes = data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        text_starts = offsets_of([len(text) + 1 for text in text_bytes])
        return cls(
            slices_of(word_bytes, offsets_of(ends - starts)),
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all n-grams of ``length`` words that do not cross a text boundary."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def windows_up_to(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(length, starts)`` for n-grams of ``max_length`` words. A shorter non-empty text is one n-gram."""
        lengths = np.minimum(self.counts, max_length)
        for length in np.unique(lengths[lengths > 0]).tolist():
            yield length, ranges(
                self.offsets[:-1],
                np.where(lengths == length, self.counts - length + 1, 0),
            )

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape ``(2, n_words)``."""
        encoded = self.values.dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any ``[start, end)`` range. Ranges may overlap."""
        size = len(self.values) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words selected by ``mask``, as a ``SPANS_TYPE`` column."""
        continues_span = np.append(False, mask) & np.append(mask, False)
        continues_span[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_span[:-1])
        ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
        text_offsets = self.offsets[self.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return lists_of(spans, np.searchsorted(starts, self.offsets))


def rolling_hashes(
    token_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return two Rabin-Karp hashes of the ``length`` tokens from each start position, with shape ``(2, len(starts))``.

    A window's hash is the polynomial ``sum(token[start + i] * base^i)`` modulo 2^64. It is computed as the difference
    of two prefix sums divided by ``base^start``, so the cost is independent of the window length.
    """
    size = token_hashes.shape[1]
    hashes = np.empty((2, len(starts)), np.uint64)
    for row, base in enumerate(HASH_BASES):
        cumsum = np.append(
            np.uint64(0), np.cumsum(token_hashes[row] * _powers(base, size))
        )
        hashes[row] = (cumsum[starts + length] - cumsum[starts]) * _powers(
            pow(base, -1, 1 << 64), size
        )[starts]
    return hashes


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64))
