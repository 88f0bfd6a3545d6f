"""Corpus-wide frequency counts for the key, such as an n-gram, at each token position.

Joining one row per token to a table of counts would shuffle many times the size of the corpus. Instead, documents are
packed into compressed blocks, and the counts are fetched in two shuffles that carry neither ids nor positions:

1. Each block sends its distinct keys, with their local counts, to the shards that own them.
2. Each shard sums the counts and responds to each block with only the totals, in request order.

A block sends each key at most once, so hot keys and large groups of duplicates cause little skew. When there are too
many shards for a block to address directly, requests are routed through relay nodes. A relay merges incoming requests,
forwards them as a block would, and passes the totals back. This bounds the number of keys and peers for every block,
relay and shard, regardless of corpus size.

A key is a pair of independent 64-bit hashes. One selects the first destination node, and the other identifies the key
from then on. Even with 10^13 keys, the collision probability per key is below 10^-9.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from forecourt.llm.batches import (
    BATCH_BYTES,
    bounded_batches,
    lists_of,
    offsets_of,
    slices_of,
)
from forecourt.workspace import materialize, materialize_with_count

BLOCKS_PER_SHARD = 2
# A higher fan-out would leave too few keys in each request. This limit is reached at about 130 GB of text.
MAX_FAN_OUT = 1 << 14

_COUNTS_SCHEMA = "counts binary, large_counts array<bigint>"
_REQUEST_SCHEMA = f"asked bigint, asker bigint, keys array<bigint>, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = (
    f"asked bigint, asker bigint, {_COUNTS_SCHEMA}, n_keys bigint, total bigint"
)
_ROUTING_FACTOR = 0x9FB21C651E98DF25
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Most counts are small and are encoded in one byte. This sentinel means the count is the next value in large_counts.
_LARGE_COUNT_THRESHOLD = 255

# Maps a block of documents to the key at each position (two rows of hashes) and a mask of the positions to count.
BlockKeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Counts:
    """Count responses for all blocks."""

    answers: DataFrame

    def totals(self) -> tuple[int, int]:
        """Return the number of counted positions and the number of distinct keys among them."""
        total, n_keys = self.answers.agg(F.sum("total"), F.sum("n_keys")).first()
        return total or 0, n_keys or 0


@dataclass(frozen=True)
class BlockCounts:
    """Count responses for a single block or relay."""

    answers: pa.Table
    fan_out: int

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count at each position. ``keys`` must exactly match the requested keys."""
        key_indices, _, buckets = _factorize_keys(keys, self.fan_out)
        key_counts = np.empty(len(buckets), np.int64)
        key_counts[np.argsort(buckets, kind="stable")] = _unpack_counts(
            self.answers.sort_by("asked")
        )
        return key_counts[key_indices]


class DocumentBlocks:
    """Documents packed into blocks of about ``block_bytes`` of ``text``, each preprocessed by ``prepare``.

    The blocks are checkpointed, so a task retried after an executor failure sees the same block as before.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BATCH_BYTES,
        prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda block: block,
    ):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded_batches(batches, block_bytes):
                yield pa.record_batch({"payload": [_compress(prepare(batch))]})

        blocks = docs.mapInArrow(pack_blocks, "payload binary").withColumn(
            "block", monotonically_increasing_id()
        )
        self._rows, n_blocks = materialize_with_count(blocks)
        n_shards = n_blocks // BLOCKS_PER_SHARD + 1
        self._n_hops = 1
        while MAX_FAN_OUT**self._n_hops < n_shards:
            self._n_hops += 1
        self._fan_out = ceil(n_shards ** (1 / self._n_hops))

    def count(self, extract_keys: BlockKeyExtractor) -> Counts:
        """Count keys across all blocks. Positions excluded from counting still receive their key's total."""
        first_hop = _RoutingHop(0, self._fan_out)

        def to_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, node, payload in zip(
                    batch["block"], batch["node"], batch["payload"]
                ):
                    yield first_hop.requests(
                        block.as_py(), node.as_py(), *extract_keys(_decompress(payload))
                    )

        blocks = self._rows.withColumn(
            "node", pmod(xxhash64("block"), lit(self._fan_out**self._n_hops))
        )
        return Counts(
            materialize_and_free_shuffle(
                self._answer(
                    blocks.mapInArrow(to_requests, _REQUEST_SCHEMA), hops_made=1
                )
            )
        )

    def map(
        self,
        func: Callable[[pa.RecordBatch, list[BlockCounts]], pa.Table],
        counts: Sequence[Counts],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block of documents and that block's responses from each of ``counts``."""
        fan_out, n_kinds = self._fan_out, len(counts)

        def map_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block_counts = [
                BlockCounts(responses.filter(pc.equal(responses["kind"], i)), fan_out)
                for i in range(n_kinds)
            ]
            return func(_decompress(blocks["payload"][0]), block_counts)

        tagged_dfs = [
            c.answers.drop("n_keys", "total").withColumn("kind", lit(i))
            for i, c in enumerate(counts)
        ]
        responses_by_block = reduce(DataFrame.unionByName, tagged_dfs).groupBy("asker")
        return (
            self._rows.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(map_block, schema)
        )

    def _answer(self, requests: DataFrame, hops_made: int) -> DataFrame:
        """Return responses to ``requests``, aggregating at the final hop and forwarding through relays before it."""
        requests_by_node = requests.groupBy("asked")
        if hops_made == self._n_hops:
            return requests_by_node.applyInArrow(_aggregate_requests, _RESPONSE_SCHEMA)
        hop = _RoutingHop(hops_made, self._fan_out)

        def relay_requests(incoming: pa.Table) -> pa.Table:
            incoming, node = incoming.sort_by("asker"), incoming["asked"][0].as_py()
            return pa.table(
                hop.requests(
                    node, node, hop.keys_in(incoming), _unpack_counts(incoming)
                )
            )

        def relay_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
            incoming = incoming.sort_by("asker")
            totals = BlockCounts(responses, hop.fan_out).of(hop.keys_in(incoming))
            return _build_responses(
                incoming,
                totals,
                pc.sum(responses["n_keys"]).as_py(),
                pc.sum(responses["total"]).as_py(),
            )

        responses_df = self._answer(
            requests_by_node.applyInArrow(relay_requests, _REQUEST_SCHEMA),
            hops_made + 1,
        )
        return requests_by_node.cogroup(responses_df.groupBy("asker")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )


@dataclass(frozen=True)
class _RoutingHop:
    """A single routing hop. Node ids are numbers in base ``fan_out``, and the key determines one digit per hop."""

    number: int
    fan_out: int

    def requests(
        self, sender: int, node: int, keys: np.ndarray, weights: np.ndarray
    ) -> pa.RecordBatch:
        """Build one request per destination with keys. Destinations differ from ``node`` only in this hop's digit."""
        key_indices, hashes, buckets = _factorize_keys(keys, self.fan_out)
        counts = np.bincount(key_indices, weights).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        digits, n_keys = np.unique(buckets[order], return_counts=True)
        offsets = offsets_of(n_keys)
        place_value = self.fan_out**self.number
        return pa.record_batch(
            {
                "asked": node
                + (digits.astype(np.int64) - node // place_value % self.fan_out)
                * place_value,
                "asker": np.full(len(digits), sender),
                "keys": lists_of(hashes[order], offsets),
                **_pack_counts(counts[order], offsets),
            }
        )

    def keys_in(self, requests: pa.Table) -> np.ndarray:
        """Extract the keys from a relay's incoming requests, deriving a new routing hash for this hop."""
        hashes = pc.list_flatten(requests["keys"]).to_numpy().view(np.uint64)
        return np.stack(
            [hashes, hashes * np.uint64(pow(_ROUTING_FACTOR, self.number, 1 << 64))]
        )


def _factorize_keys(
    keys: np.ndarray, fan_out: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys by first occurrence. Return each position's key index, and each key's hash and routing bucket."""
    key_indices, hashes = pd.factorize(keys[0].view(np.int64))
    buckets = np.empty(len(hashes), np.min_scalar_type(fan_out))
    buckets[key_indices] = (keys[1] >> 32) % fan_out
    return key_indices, hashes, buckets


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    key_indices, _ = pd.factorize(pc.list_flatten(requests["keys"]).to_numpy())
    totals = np.bincount(key_indices, _unpack_counts(requests)).astype(np.int64)
    return _build_responses(
        requests, totals[key_indices], np.count_nonzero(totals), totals.sum()
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_keys: int, total: int
) -> pa.Table:
    """Split ``totals`` into one response per request. Only the first response carries ``n_keys`` and ``total``."""
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "asked": requests["asked"],
            "asker": requests["asker"],
            **_pack_counts(
                totals, offsets_of(pc.list_value_length(requests["keys"]).to_numpy())
            ),
            "n_keys": is_first * n_keys,
            "total": is_first * total,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "counts": slices_of(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large_counts": lists_of(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = np.frombuffer(b"".join(table["counts"].to_numpy()), np.uint8).astype(
        np.int64
    )
    counts[counts == _LARGE_COUNT_THRESHOLD] = pc.list_flatten(
        table["large_counts"]
    ).to_numpy()
    return counts


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its shuffle files immediately instead of at garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
