"""Detect benchmark contamination in training documents using word-level Wu-Manber search.

Documents are scanned once, without being shuffled. The strategy depends on the size of the benchmark: a small one is
broadcast with its lookup tables. For a larger one, only bounded-size tables are broadcast and the windows stay
distributed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, octet_length

from forecourt.llm.batches import bounded_batches, lists_of, ranges, share
from forecourt.llm.documents import (
    ROW_KEY,
    ids_and_texts,
    text_key,
    text_or_empty,
    exclude_documents,
)
from forecourt.llm.window_join import search_by_join
from forecourt.llm.words import ASCII_NON_ALPHANUMERIC, SPANS_TYPE, Words
from forecourt.llm.wu_manber import WuManber
from forecourt.workspace import materialize_with_metric

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# A benchmark with more text than this is not broadcast.
BROADCAST_BYTES = 8 << 20

_MATCHES_SCHEMA = f"doc_id bigint, text_key bigint, n_words bigint, spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words from a ``benchmark`` item (``item_id``, ``text``).

    Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. Items shorter than the window are matched
    in full. Returns one row per document: ``doc_id``, ``text_key``, ``n_words``, the maximal ``spans`` of matched
    words, the matched ``item_ids`` sorted as strings, the matched word count ``n_hit``, and a ``contaminated`` flag
    that is set when ``n_hit`` is positive and at least ``contaminated_percent`` percent of the words.

    Null and empty texts have no words in either input, and long texts are not truncated. A duplicate ``item_id`` is
    listed once; an item with a null id still matches but is not listed. Duplicate documents each get a row, ids may be
    null or non-unique, and other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` produce
    an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = ids_and_texts(docs, text_key())
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    items, item_bytes = materialize_with_metric(
        items, F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)
    )
    if item_bytes <= broadcast_bytes:
        matches = _find_matches(texts, items.toArrow(), window)
    else:
        matches = search_by_join(texts, items, item_bytes, window, _tokenize)
    with_counts = matches.withColumn(
        "n_hit", expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)")
    )
    meets_threshold = 100 * col("n_hit") >= contaminated_percent * col("n_words")
    return with_counts.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, window, contaminated_percent).filter(
            "contaminated"
        ),
    )


def _find_matches(texts: DataFrame, items: pa.Table, window: int) -> DataFrame:
    get_index = share(texts.sparkSession, _ItemIndex(items, window))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            yield pa.record_batch(
                {key: batch[key] for key in ROW_KEY} | get_index().search(batch["text"])
            )

    return texts.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the ``(left, right)`` pairs. Values must be below 2^31."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


class _ItemIndex:
    """Search index over the windows of the benchmark items.

    Each window length has its own Wu-Manber tables, so short items do not reduce the shift distance for longer ones.
    """

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize(items["text"])
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = pc.unique(items["item_id"]).cast(pa.string()).sort()
        item_id_indices = pc.index_in(
            items["item_id"].cast(pa.string()), self._item_ids
        ).to_numpy()

        self._searches = []
        for length, starts in words.windows_up_to(window):
            windows = sliding_window_view(encoded.indices.to_numpy(), length)[starts]
            patterns, window_to_pattern = np.unique(
                windows, axis=0, return_inverse=True
            )
            pattern_idx, item_idx = _distinct_pairs(
                window_to_pattern.ravel(), item_id_indices[words.text_of(starts)]
            )
            self._searches.append(
                (
                    WuManber(patterns),
                    np.searchsorted(pattern_idx, np.arange(len(patterns) + 1)),
                    item_idx,
                )
            )

    def search(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Match ``texts`` against the index and return the ``n_words``, ``spans`` and ``item_ids`` columns."""
        words = _tokenize(texts)
        token_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        is_matched = np.zeros(len(token_ids), bool)
        matched_docs = matched_items = np.empty(0, np.int64)
        for matcher, item_offsets, item_idx in self._searches:
            starts, pattern_idx = matcher.find(token_ids)
            in_same_doc = words.text_of(starts) == words.text_of(
                starts + matcher.length - 1
            )
            starts = starts[in_same_doc]
            pattern_idx = pattern_idx[in_same_doc]
            is_matched |= words.covered(starts, starts + matcher.length)
            doc_idx, pattern_idx = _distinct_pairs(words.text_of(starts), pattern_idx)
            n_items = item_offsets[pattern_idx + 1] - item_offsets[pattern_idx]
            matched_docs, matched_items = _distinct_pairs(
                np.append(matched_docs, np.repeat(doc_idx, n_items)),
                np.append(
                    matched_items, item_idx[ranges(item_offsets[pattern_idx], n_items)]
                ),
            )
        item_ids = self._item_ids.take(matched_items)
        matched_docs = matched_docs[item_ids.is_valid().to_numpy(zero_copy_only=False)]
        item_ids_per_doc = lists_of(
            item_ids.drop_null(),
            np.searchsorted(matched_docs, np.arange(len(texts) + 1)),
        )
        return {
            "n_words": pa.array(words.counts),
            "spans": words.spans(is_matched),
            "item_ids": item_ids_per_doc,
        }
