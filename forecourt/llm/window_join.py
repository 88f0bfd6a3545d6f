"""Wu-Manber search for the n-grams of an item set that is too large to broadcast, in one scan of the documents.

Tasks build a shift table and a Bloom filter of the n-grams, and only those two are broadcast. The few candidate
positions in a document that pass both are then joined to the items' n-grams, using the words as the join key to verify
each match. As the tables saturate, more candidates are shuffled, but the result stays the same.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    sort_array,
    struct,
)

from forecourt.llm.batches import bounded_batches, lists_of, offsets_of, ranges, share
from forecourt.llm.documents import ROW_KEY
from forecourt.llm.words import Words
from forecourt.llm.wu_manber import BlockHash, hash_rows
from forecourt.operators.joins import join_lookup
from forecourt.workspace import materialize

# Each slot takes five bytes, so the broadcast tables never exceed 40 MB.
MAX_SLOT_BITS = 23

_WINDOWS_PER_BATCH = 1 << 15
_NO_BLOCK = np.iinfo(np.int8).max

WordSplitter = Callable[[pa.Array], Words]


def search_by_join(
    docs: DataFrame, items: DataFrame, item_bytes: int, window: int, split: WordSplitter
) -> DataFrame:
    """Return each document's ``ROW_KEY``, ``n_words``, matched ``spans`` and sorted matching ``item_ids``."""
    ngram_index = materialize(_build_ngram_index(items, window, split))
    lengths = [
        length for (length,) in ngram_index.select("length").distinct().collect()
    ]
    tables = _Tables.of(
        items, window, split, slot_bits=min(item_bytes.bit_length(), MAX_SLOT_BITS)
    )
    scan_results = materialize(_scan_for_candidates(docs, tables, lengths, split))

    hits = join_lookup(scan_results.filter("words IS NOT NULL"), ngram_index, ["words"])
    doc_hits = _merge_hits_by_document(
        hits.selectExpr(
            *ROW_KEY, "start", "start + length AS end", "item_ids"
        ).distinct()
    )
    word_counts = scan_results.filter("words IS NULL").select(*ROW_KEY, "n_words")
    empty_array_defaults = {
        name: coalesce(name, array()) for name in ("spans", "item_ids")
    }
    return join_lookup(word_counts, doc_hits, ROW_KEY, "left").withColumns(
        empty_array_defaults
    )


class _Tables:
    """A shift table shared by all n-gram lengths, and a blocked Bloom filter (``sieve``) with three bits per n-gram."""

    def __init__(self, slot_bits: int):
        self._slot_bits = slot_bits
        self.shifts = np.full(1 << slot_bits, _NO_BLOCK, np.int8)
        self.sieve = np.zeros(1 << slot_bits, np.int32)

    @classmethod
    def of(
        cls, items: DataFrame, window: int, split: WordSplitter, slot_bits: int
    ) -> "_Tables":
        """Build partial tables for each partition of ``items`` and merge them by slot."""

        def build_partial(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial = cls(slot_bits)
            for batch in bounded_batches(batches):
                partial.enter(split(batch["text"]), window)
            slots = np.flatnonzero(
                (partial.shifts != _NO_BLOCK) | (partial.sieve != 0)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "slot": slots,
                    "shift": partial.shifts[slots],
                    "bits": partial.sieve[slots],
                }
            )

        by_slot = (
            items.select("text")
            .mapInArrow(build_partial, "slot int, shift tinyint, bits int")
            .groupBy("slot")
        )
        merged = by_slot.agg(F.min("shift"), bit_or("bits")).toArrow()
        slots, shifts, bits = (column.to_numpy() for column in merged.columns)
        tables = cls(slot_bits)
        tables.shifts[slots], tables.sieve[slots] = shifts, bits
        return tables

    def enter(self, words: Words, window: int) -> None:
        """Add the n-grams of a batch of items to the shift table and the Bloom filter."""
        symbols = words.hashes()[0]
        for length, starts in words.windows_up_to(window):
            for batch_starts in _iter_batches(starts):
                patterns = sliding_window_view(symbols, length)[batch_starts]
                BlockHash(length, self._slot_bits).enter(patterns, self.shifts)
                np.bitwise_or.at(self.sieve, *self._sieve_bits(patterns))

    def candidates(
        self, words: Words, lengths: list[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield batches of candidate matches as pairs of n-gram length and start positions."""
        symbols = words.hashes()[0]
        for length in (length for length in lengths if length <= len(symbols)):
            ngrams = sliding_window_view(symbols, length)
            for starts in _iter_batches(
                BlockHash(length, self._slot_bits).stops(ngrams, self.shifts)
            ):
                slots, bits = self._sieve_bits(ngrams[starts])
                in_same_text = words.text_of(starts) == words.text_of(
                    starts + length - 1
                )
                yield length, starts[in_same_text & (self.sieve[slots] & bits == bits)]

    def _sieve_bits(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_rows(ngrams)
        bits = np.bitwise_or.reduce(
            [1 << (hashes >> bit_offset & 31) for bit_offset in (26, 31, 36)]
        )
        return hashes >> (64 - self._slot_bits), bits.astype(np.int32)


def _build_ngram_index(items: DataFrame, window: int, split: WordSplitter) -> DataFrame:
    """Return one row per distinct n-gram, with its ``words``, its ``length`` and the ``item_ids`` that contain it."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            words = split(batch["text"])
            for length, starts in words.windows_up_to(window):
                for batch_starts in _iter_batches(starts):
                    yield pa.record_batch(
                        {
                            "words": _build_ngram_text(words, batch_starts, length),
                            "length": np.full(len(batch_starts), length),
                            "item_id": batch["item_id"].take(
                                words.text_of(batch_starts)
                            ),
                        }
                    )

    ngrams = items.mapInArrow(
        extract_ngrams, "words binary, length bigint, item_id string"
    )
    return ngrams.groupBy("words", "length").agg(
        collect_set("item_id").alias("item_ids")
    )


def _scan_for_candidates(
    docs: DataFrame, tables: _Tables, lengths: list[int], split: WordSplitter
) -> DataFrame:
    """Return one row per document with its ``n_words``, plus one per candidate with its ``start`` and ``words``."""
    get_tables = share(docs.sparkSession, tables)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            words = split(batch["text"])
            doc_rows = batch.select(ROW_KEY).append_column(
                "n_words", pa.array(words.counts)
            )
            null_starts = pa.nulls(len(batch), pa.int64())
            null_words = pa.nulls(len(batch), pa.binary())
            yield doc_rows.append_column("start", null_starts).append_column(
                "words", null_words
            )
            for length, starts in get_tables().candidates(words, lengths):
                doc_idx = words.text_of(starts)
                candidates = doc_rows.take(doc_idx).append_column(
                    "start", pa.array(starts - words.offsets[doc_idx])
                )
                yield candidates.append_column(
                    "words", _build_ngram_text(words, starts, length)
                )

    return docs.mapInArrow(
        scan_partition,
        "doc_id bigint, text_key bigint, n_words bigint, start bigint, words binary",
    )


def _merge_hits_by_document(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into maximal ``spans``, and union their ``item_ids``."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_hits = hits.withColumn(
        "after_gap", col("start") > previous_max_end
    ).withColumn("span_no", count_if("after_gap").over(doc_window))
    distinct_item_ids = array_sort(
        array_distinct(flatten(collect_set("item_ids")))
    ).alias("item_ids")
    span = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    spans = numbered_hits.groupBy(*ROW_KEY, "span_no").agg(span, distinct_item_ids)
    return spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("span")).alias("spans"), distinct_item_ids
    )


def _build_ngram_text(words: Words, starts: np.ndarray, length: int) -> pa.BinaryArray:
    """Return the ``length`` words from each start position, joined by spaces."""
    lengths = np.full(len(starts), length)
    return pc.binary_join(
        lists_of(words.values.take(ranges(starts, lengths)), offsets_of(lengths)), b" "
    )


def _iter_batches(starts: np.ndarray) -> Iterator[np.ndarray]:
    return (
        starts[offset : offset + _WINDOWS_PER_BATCH]
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH)
    )
