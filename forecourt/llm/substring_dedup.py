"""Substring deduplication: find repeated passages by counting the Rabin-Karp hashes of all fixed-length n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.llm.batches import BATCH_BYTES, lists_of, offsets_of
from forecourt.llm.counting import BlockCounts, DocumentBlocks
from forecourt.llm.documents import ids_and_texts
from forecourt.llm.words import SPANS_TYPE, Words, rolling_hashes

_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, text binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and all occurrences are removed, including repeats within one document. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` word spans, and ``text``, the remaining words joined
    by single spaces.

    A null or empty text has no words, and no words are removed from a text shorter than ``window``. Long texts are not
    truncated. Repeated rows count as duplicates, ids may be null or non-unique, other columns are ignored, and empty
    input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def hash_ngrams(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(block["text"])
        starts = words.window_starts(window)
        return rolling_hashes(words.hashes(), starts, window), np.ones(
            len(starts), bool
        )

    def deduplicate_block(block: pa.RecordBatch, counts: list[BlockCounts]) -> pa.Table:
        words = Words.of(block["text"])
        starts = words.window_starts(window)
        duplicate_starts = starts[
            counts[0].of(rolling_hashes(words.hashes(), starts, window)) > 1
        ]
        is_removed = words.covered(duplicate_starts, duplicate_starts + window)
        output_offsets = offsets_of(~is_removed)[words.offsets]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(output_offsets),
                "removed": words.spans(is_removed),
                "text": pc.binary_join(
                    lists_of(words.values.filter(~is_removed), output_offsets), b" "
                ),
            }
        )

    blocks = DocumentBlocks(ids_and_texts(docs), block_bytes)
    return blocks.map(
        deduplicate_block, [blocks.count(hash_ngrams)], _RESULT_SCHEMA
    ).withColumn("text", col("text").cast("string"))
