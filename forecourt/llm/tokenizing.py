"""Tokenization with a ``tokenizers`` file, cached so that a worker encodes each distinct word only once.

A subword tokenizer pre-tokenizes text into words before applying any merges. A text can therefore be split at
guaranteed word boundaries, and concatenating the token ids of the fragments gives the token ids of the whole text.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forecourt.llm.batches import lists_of, offsets_of, slices_of, utf8_bytes
from forecourt.llm.words import WHITE_SPACE

# A worker clears its cache of encoded fragments once it exceeds this size.
MEMO_BYTES = 64 << 20

_FRAGMENTS_PER_CALL = 500
_PUNCTUATION = b",.:;!?"
# Code points outside ``WHITE_SPACE`` that are whitespace in some version of Unicode.
_RARE_SPACES = (
    *(0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, 0x180E),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
# Covers every kind of split point. If splitting changes its token ids, the encoder falls back to whole texts.
_PROBE_TEXT = " It's 12.5, of the:  é;\xa0 b!?\n\nNew line.\r\n\tx.y.com, a... (z) 中 \N{COMBINING ACUTE ACCENT}e \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes texts without truncating or adding special tokens, and appends ``end_id`` to each.

    The tokenizer file is loaded at construction, so executors do not need a copy. Invalid UTF-8 is decoded as U+FFFD.
    A special token that appears literally in a text maps to its special id, as it does in the library, unless
    ``special_as_text`` is set, in which case it is encoded as plain text.
    """

    def __init__(self, path: str, end_id: int, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._special_as_text = special_as_text
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._forget()
        self._cuts_texts = True
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._cuts_texts = (
            probe_ids[:-1].tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat uint32 array, and each text's offsets into it."""
        text_bytes = list(utf8_bytes(texts))
        data = b"".join(text_bytes)
        text_bounds = offsets_of([len(text) for text in text_bytes])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._cuts_texts:
            is_boundary[_find_word_boundaries(data)] = True
        bounds = np.flatnonzero(is_boundary)

        fragments = slices_of(data, bounds).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(bounds, text_bounds)].astype(
            np.int64
        )
        return np.insert(
            ids.flatten().to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, fragments: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of distinct fragments, tokenizing and caching any that are not yet cached."""
        if self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            self._forget()
        hits = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(
            hits.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        uncached = fragments.take(misses)
        chunks = [
            uncached[start : start + _FRAGMENTS_PER_CALL]
            for start in range(0, len(misses), _FRAGMENTS_PER_CALL)
        ]
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._tokenize, chunks)]
        )
        self._known = pa.concat_arrays([self._known, uncached])
        # Otherwise Arrow's memory pool would retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(cache_indices)

    def _tokenize(self, fragments: pa.BinaryArray) -> pa.ListArray:
        words = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        # This setting is lost when the tokenizer is serialized for a task, so reapply it.
        self._tokenizer.encode_special_tokens = self._special_as_text
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return lists_of(
            np.array(encoding.ids, np.uint32),
            np.searchsorted(encoding.word_ids, range(len(words) + 1)),
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return the byte offsets where ASCII whitespace starts a whitespace run or punctuation follows an ASCII letter."""
    is_space = np.array([code in WHITE_SPACE for code in range(256)])
    is_letter = np.array([bytes([code]).isalpha() for code in range(256)])
    ends_in_space = np.tile(is_space, (256, 1))
    for space in (chr(code).encode() for code in _RARE_SPACES):
        ends_in_space[space[-2] if len(space) > 1 else slice(None), space[-1]] = True

    is_delimiter = bytes(code in WHITE_SPACE + _PUNCTUATION for code in range(256))
    candidates = np.flatnonzero(np.frombuffer(data.translate(is_delimiter), bool))
    padded = np.frombuffer(b"  " + data, np.uint8)
    before_previous = padded[candidates]
    previous = padded[candidates + 1]
    current = padded[candidates + 2]
    return candidates[
        np.where(
            is_space[current],
            ~ends_in_space[before_previous, previous],
            is_letter[previous],
        )
    ]
