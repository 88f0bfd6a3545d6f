"""Near-duplicate detection with SimHash, using an exact search within a Hamming distance threshold.

Fingerprints are deduplicated first, then assigned to LSH buckets (cells) of bounded size, such that any pair within the
threshold shares at least one bucket. Tasks search the buckets with a Gray-order index and emit only enough edges to
connect the matches, and those edges are contracted into connected components.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    xxhash64,
)

from forecourt.llm.batches import utf8_bytes
from forecourt.llm.documents import ids_and_texts, filter_kept_documents, text_key
from forecourt.llm.gray_index import GrayIndex
from forecourt.operators.components import connected_components
from forecourt.operators.joins import Lookup, join_lookup
from forecourt.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CELL_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: the bits that are set in over half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, ``text_key``, ``fingerprint``, the smallest id in its component as
    ``component_id``, the ``component_size``, and a ``kept`` flag marking the component's one canonical row.

    Null and empty texts have fingerprint zero, which is matched like any other, and long texts are not truncated. Null
    ids sort last, so ``component_id`` is null only if all ids in the component are. If the smallest id is duplicated,
    exactly one of its rows is kept. Other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in utf8_bytes(texts)],
            pa.int64(),
        )

    fingerprinted = ids_and_texts(docs).select(
        "doc_id", text_key(), simhash_udf("text").alias("fingerprint")
    )
    rows = materialize(
        fingerprinted.withColumn("row_no", monotonically_increasing_id())
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key", "row_no")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )

    components = fingerprint_components(
        distinct.select("fingerprint"), max_distance, cell_size
    )
    duplicates = distinct.join(components, "fingerprint", "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_stats = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n").alias("size")
    )
    canonical = component_stats.selectExpr(
        "component", "first.doc_id AS keep_id", "first.row_no AS keep_row", "size"
    )
    by_fingerprint = join_lookup(
        duplicates.select("fingerprint", "component"), canonical, ["component"]
    ).drop("component")
    return join_lookup(rows, by_fingerprint, ["fingerprint"], "left").selectExpr(
        "doc_id",
        "text_key",
        "fingerprint",
        "coalesce(keep_id, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
        "coalesce(keep_row = row_no, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per component found by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).filter(
            "component_size > 1"
        ),
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Map each distinct ``fingerprint`` that has a neighbour to its ``component``, labelled by a member fingerprint."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            index = GrayIndex(
                batch["cell"].to_numpy(),
                batch["fingerprint"].to_numpy().view(np.uint64),
            )
            endpoints = np.stack(
                [index.fingerprints, index.representatives(max_distance)]
            ).view(np.int64)
            yield pa.record_batch(
                list(endpoints[:, endpoints[0] != endpoints[1]]), ["node", "other"]
            )

    bucketed = reduce(
        DataFrame.unionByName,
        _assign_lsh_buckets(fingerprints, max_distance, cell_size),
    )
    edges = (
        bucketed.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "node bigint, other bigint")
    )
    components = connected_components(
        edges.selectExpr("string(node) AS node", "string(other) AS other")
    )
    return components.selectExpr(
        "bigint(node) AS fingerprint", "bigint(component) AS component"
    )


def _assign_lsh_buckets(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> Iterator[DataFrame]:
    """Assign each ``fingerprint`` to several buckets, so that any pair within ``max_distance`` shares a ``cell``.

    The bits are split into ``max_distance + 1`` bands, so such a pair matches on at least one whole band. Oversized
    buckets are split again in the same way, on the bits where their members still differ, until all are small enough.
    """
    band_masks = fingerprints.sparkSession.range(1).select(
        _explode_band_masks(lit(-1).cast("bigint"), max_distance)
    )
    initial_masks = explode(
        array(*[lit(mask).cast("bigint") for (mask,) in band_masks.collect()])
    )
    members = fingerprints.select(
        "fingerprint", lit(0).alias("cell"), initial_masks.alias("mask")
    )
    while True:
        bucket_id = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
        bucketed = members.select("fingerprint", bucket_id.alias("cell"))
        differing_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy("cell").agg(
            count("*").alias("n"), differing_bits.alias("differing")
        )
        oversized = bucket_stats.filter(
            (col("n") > cell_size) & (bit_count("differing") > max_distance)
        )
        oversized_lookup = Lookup(
            oversized.select(
                "cell", _explode_band_masks(col("differing"), max_distance)
            )
        )
        if oversized_lookup.rows.isEmpty():
            yield bucketed
            return
        yield oversized_lookup.join(bucketed, ["cell"], "anti")
        members = materialize(oversized_lookup.join(bucketed, ["cell"]))


def _explode_band_masks(bits: Column, max_distance: int) -> Column:
    """Distribute the set ``bits`` round-robin across ``max_distance + 1`` band masks and emit one row per mask."""
    single_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % (max_distance + 1) == band)
        return aggregate(
            band_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return explode(transform(sequence(lit(0), lit(max_distance)), build_mask)).alias(
        "mask"
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``cell`` so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bucket_ids = rows["cell"].to_numpy()
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        if last_bucket_start:
            yield rows[:last_bucket_start]
        pending = [rows[last_bucket_start:]]
    yield from pending
