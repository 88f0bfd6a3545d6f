"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate of each order. The
weights are bucketed by the length of the longest context seen in training and the log2 bin of that context's count.
They are fitted by expectation-maximisation on leave-one-out counts: each training document in turn is removed from
the counts and predicted from all the others.

The n-gram counts are unpruned and stay distributed. Only the weights, a few hundred numbers, are sent to every task.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from forecourt.llm.batches import BATCH_BYTES, lists_of
from forecourt.llm.counting import (
    BlockCounts,
    DocumentBlocks,
    Counts,
    materialize_and_free_shuffle,
)
from forecourt.llm.documents import ids_and_texts
from forecourt.llm.words import HASH_BASES, Words

MAX_ORDER = 5
EM_ITERATIONS = 100

_OCTAVES = 64
# Sentinel hash for the end token, and an odd multiplier that distinguishes identical n-grams in different texts.
_END_HASH = np.uint64(0xA0761D6478BD642F)
_TEXT_FACTOR = np.uint64(0xE7037ED1A0B428DB)

_EVENTS_SCHEMA = "bucket bigint, cell bigint, n bigint, sums array<double>"
_WEIGHTS_SCHEMA = "bucket bigint, weights array<double>"
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


class InterpolatedModel:
    """An n-gram model that trains on the documents where ``held_out`` is not true and scores all documents.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. All out-of-vocabulary
    words map to a single unknown token. ``weights`` has one row per bucket, with a column for the uniform
    distribution followed by one per order.

    A null or empty text yields only the end token, and long texts are not truncated. Duplicate rows are all counted,
    ids may be null or duplicated, and other columns are ignored. Without training documents, every token is unknown
    and so has probability 1. Empty input produces no scores.
    """

    def __init__(
        self,
        docs: DataFrame,
        held_out: Column,
        order: int = 3,
        block_bytes: int = BATCH_BYTES,
    ):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        texts = ids_and_texts(docs, held_out.eqNullSafe(True).alias("held_out"))
        self._blocks = DocumentBlocks(texts, block_bytes, prepare=_split_into_words)
        # Count the highest order first: it has the largest shuffle, so run it while storage use is lowest.
        self._counts = [
            self._blocks.count(partial(_training_ngrams, n))
            for n in range(order, 0, -1)
        ][::-1]
        self._corpus = _CorpusStats(*self._counts[0].totals())
        self.weights = _fit_weights(self._blocks, self._counts, self._corpus)

    def scores(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``held_out`` and the following metrics.

        ``n_tokens`` counts its tokens, ``n_known`` those seen in training, and ``train_tokens`` all training tokens.
        ``score`` is the text's log10 probability under this model, and ``base_score`` under an add-one unigram model.
        """
        return self._blocks.map(
            partial(_score_block, self._corpus, self.weights),
            self._counts,
            _SCORES_SCHEMA,
        )


@dataclass(frozen=True)
class _CorpusStats:
    """Total and distinct token counts of the training corpus."""

    n_tokens: int
    n_types: int


def _split_into_words(block: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``text`` with its ``words`` so that later passes over the block do not have to tokenize it again."""
    words = Words.of(block["text"], lower=True)
    return block.drop_columns("text").append_column(
        "words", lists_of(words.values.dictionary_encode(), words.offsets)
    )


class _Tokens:
    """The hashed tokens of a block of texts."""

    def __init__(self, block: pa.RecordBatch):
        words = Words(block["words"].values, block["words"].offsets.to_numpy())
        self.offsets = words.offsets + np.arange(len(block) + 1)
        self.text = np.repeat(np.arange(len(block)), np.diff(self.offsets))
        self.in_training = ~block["held_out"].to_numpy(zero_copy_only=False)[self.text]
        self._hashes = np.stack(
            [
                np.insert(hashes, words.offsets[1:], _END_HASH)
                for hashes in words.hashes()
            ]
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash key of the n-gram ending at each token. Context before the start of a text is zero-padded."""
        keys = self._hashes
        for _ in range(n - 1):
            keys = np.roll(keys, 1, axis=1)
            keys[:, self.offsets[:-1]] = 0
            keys *= np.array(HASH_BASES, np.uint64)[:, None]
            keys += self._hashes
        return keys

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


def _training_ngrams(n: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(block)
    return tokens.ngrams(n), tokens.in_training


def _estimate_probabilities(
    tokens: _Tokens, counts: list[np.ndarray], n_train_tokens: np.ndarray, n_types: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probabilities under the uniform distribution and each order.

    A token's context is the n-gram ending at the previous token, so its count is already available. The context of a
    text's first token occurs once per training text, so it has the same count as the end token.
    """
    n_texts = counts[0][tokens.offsets[1:] - 1]
    buckets = np.zeros(len(tokens.text), np.int64)
    estimates = [np.full(len(tokens.text), 1 / (n_types + 1))]
    context_count = n_train_tokens
    for n, count in enumerate(counts, 1):
        buckets = np.where(
            context_count > 0, n * _OCTAVES + np.frexp(context_count)[1], buckets
        )
        estimates.append(count / np.maximum(context_count, 1))
        context_count = np.roll(count, 1)
        context_count[tokens.offsets[:-1]] = n_texts
    return buckets, estimates


def _aggregate_leave_one_out_events(
    corpus: _CorpusStats, block: pa.RecordBatch, answers: list[BlockCounts]
) -> pa.Table:
    """Compute leave-one-document-out probability estimates for each training token and sum them by histogram cell.

    Tokens share a cell if they share a bucket and each of their estimates falls in the same log2 bin. This bounds the
    number of cells regardless of the token count.
    """
    tokens = _Tokens(block)
    counts = []
    for n, block_counts in enumerate(answers, 1):
        ngrams = tokens.ngrams(n)
        doc_ngram_ids, _ = pd.factorize(
            ngrams[0] + tokens.text.astype(np.uint64) * _TEXT_FACTOR
        )
        counts.append(
            block_counts.of(ngrams)
            - np.bincount(doc_ngram_ids)[doc_ngram_ids] * tokens.in_training
        )
    n_train_tokens = (
        corpus.n_tokens - np.diff(tokens.offsets)[tokens.text] * tokens.in_training
    )
    buckets, estimates = _estimate_probabilities(
        tokens, counts, n_train_tokens, corpus.n_types
    )

    cells = buckets
    for estimate in estimates[1:]:
        cells = cells * _OCTAVES + np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
    cell_indices, cells = pd.factorize(cells[tokens.in_training])
    sums = np.column_stack(
        [
            np.bincount(cell_indices, estimate[tokens.in_training])
            for estimate in estimates
        ]
    )
    return pa.table(
        {
            "bucket": cells // _OCTAVES ** len(answers),
            "cell": cells,
            "n": np.bincount(cell_indices),
            "sums": lists_of(
                sums.ravel().astype(float), np.arange(len(cells) + 1) * len(estimates)
            ),
        }
    )


def _fit_weights(
    blocks: DocumentBlocks, counts: list[Counts], corpus: _CorpusStats
) -> np.ndarray:
    """Fit each bucket's weights on the executors. Buckets without held-out tokens weight usable orders equally."""
    n_components = len(counts) + 1
    events = blocks.map(
        partial(_aggregate_leave_one_out_events, corpus), counts, _EVENTS_SCHEMA
    )
    means = array(*[F.sum(col("sums")[i]) / F.sum("n") for i in range(n_components)])
    cells = events.groupBy("bucket", "cell").agg(
        F.sum("n").alias("n"), means.alias("estimates")
    )
    fitted = materialize_and_free_shuffle(
        cells.groupBy("bucket").applyInArrow(
            _run_expectation_maximization, _WEIGHTS_SCHEMA
        )
    )

    weights = np.repeat(
        np.tri(n_components) / np.arange(1, n_components + 1)[:, None], _OCTAVES, axis=0
    )
    for bucket, bucket_weights in fitted.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _run_expectation_maximization(cells: pa.Table) -> pa.Table:
    """Fit one bucket's mixture weights. Each usable component gets a pseudocount of one so no weight reaches zero."""
    bucket = cells["bucket"][0].as_py()
    n_usable = bucket // _OCTAVES + 1
    cells = cells.sort_by("cell")
    n_tokens = cells["n"].to_numpy()
    estimates = (
        pc.list_flatten(cells["estimates"])
        .to_numpy()
        .reshape(len(cells), -1)[:, :n_usable]
    )
    weights = np.full(n_usable, 1 / n_usable)
    for _ in range(EM_ITERATIONS):
        expected_counts = weights * ((n_tokens / (estimates @ weights)) @ estimates) + 1
        weights = expected_counts / expected_counts.sum()
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    corpus: _CorpusStats,
    weights: np.ndarray,
    block: pa.RecordBatch,
    answers: list[BlockCounts],
) -> pa.Table:
    tokens = _Tokens(block)
    counts = [
        block_counts.of(tokens.ngrams(n)) for n, block_counts in enumerate(answers, 1)
    ]
    buckets, estimates = _estimate_probabilities(
        tokens, counts, np.full(len(tokens.text), corpus.n_tokens), corpus.n_types
    )
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    add_one_probs = (counts[0] + 1) / (corpus.n_tokens + corpus.n_types + 1)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": tokens.sum_by_text(np.sign(counts[0])),
            "train_tokens": np.full(len(block), corpus.n_tokens),
            "base_score": tokens.sum_by_text(np.log10(add_one_probs)),
            "score": tokens.sum_by_text(np.log10(interpolated_probs)),
        }
    )
