"""Tests for SimHash fingerprinting and clustering, checked against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from forecourt.llm import queries
from forecourt.llm.gray_index import GrayIndex, gray_rank
from forecourt.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_simhash,
    fingerprint_components,
)
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    generate_edge_case_documents,
    split_words,
)
from tests.support import read_table_rows


def find_connected_components(fingerprints, max_distance):
    """Return the connected components of unsigned fingerprints linked by Hamming distance <= ``max_distance``."""
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for fingerprint in component:
            neighbors = {
                other
                for other in unvisited
                if (fingerprint ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


def group_by_label(pairs):
    groups = {}
    for fingerprint, label in pairs:
        groups.setdefault(label, set()).add(fingerprint % 2**64)
    return set(map(frozenset, groups.values()))


def generate_clustered_fingerprints(seed, n_fingerprints):
    """Generate chains and clusters of fingerprints with Hamming distances above and below the threshold."""
    rng = random.Random(seed)
    fingerprints = [
        0,
        2**64 - 1,
        *[rng.getrandbits(64) for _ in range(n_fingerprints // 10)],
    ]
    while len(fingerprints) < n_fingerprints:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(fingerprints))


def unsigned_fingerprint(text):
    return compute_simhash((text or "").encode()) % 2**64


def test_fingerprints_match_spark_xxhash64_reference(spark):
    for text in [
        "",
        "One",
        "a B c",
        "a b c d",
        "a b c d e",
        "É\xa0é  x\ty\nz z z z z z " * 3,
    ]:
        words = split_words(text, lower=True)
        shingles = [
            " ".join(words[start : start + 4])
            for start in range(max(len(words) - 3, bool(words)))
        ]
        hashes = (
            spark.range(1)
            .select(*[xxhash64(lit(shingle)) for shingle in shingles])
            .first()
        )
        expected = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        assert unsigned_fingerprint(text) == expected


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize(
    ("n_codes", "max_distance"), [(2, 4), (700, 0), (700, 4), (2000, 3), (300, 20)]
)
def test_index_components_match_brute_force(n_codes, max_distance):
    fingerprints = generate_clustered_fingerprints(n_codes, n_codes)
    index = GrayIndex(
        np.zeros(len(fingerprints), int), np.array(fingerprints, np.uint64)
    )
    actual = zip(
        index.fingerprints.tolist(), index.representatives(max_distance).tolist()
    )
    assert group_by_label(actual) == find_connected_components(
        fingerprints, max_distance
    )


def test_dense_cluster_forms_one_component_per_cell():
    fingerprints = np.arange(1 << 16, dtype=np.uint64)
    assert len(set(GrayIndex(fingerprints % 2, fingerprints).representatives(4))) == 2


def test_splitting_oversized_cells_preserves_components(spark, as_on_a_cluster):
    rng = random.Random(3)
    # These fingerprints share every fifth bit, so they all map to the same initial cell.
    fingerprints = {
        fingerprint & ~sum(1 << bit for bit in range(0, 64, 5))
        for fingerprint in generate_clustered_fingerprints(1, 600)
    }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(64), 5)) ^ 0xF0F0 << 48
        for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    expected = {
        component
        for component in find_connected_components(fingerprints, 4)
        if len(component) > 1
    }
    assert (
        group_by_label(
            fingerprint_components(fingerprints_df, 4, cell_size=25).collect()
        )
        == expected
    )


def test_edge_case_documents_match_brute_force(spark, as_on_a_cluster):
    rows = sorted(
        generate_edge_case_documents(), key=lambda row: (row[0] is None, row[0])
    )
    fingerprints = [unsigned_fingerprint(text) for _, text in rows]
    expected, retained_ids = [], []
    for component in find_connected_components(fingerprints, 4):
        members = [
            (doc_id, fingerprint)
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if fingerprint in component
        ]
        expected += [
            (*member, members[0][0], len(members), position == 0)
            for position, member in enumerate(members)
        ]
        retained_ids.append(members[0][:1])
    assert len(retained_ids) < len(set(fingerprints))

    docs_df = documents(spark, rows)
    actual = find_near_duplicates(docs_df).drop("text_key").collect()
    assert to_sorted_tuples(
        [(doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual]
    ) == to_sorted_tuples(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and to_sorted_tuples(
        deduplicated_df.select("doc_id")
    ) == to_sorted_tuples(retained_ids)


def test_sample_data_matches_brute_force(spark, larger_sample_dir):
    fingerprints = {
        row["doc_id"]: unsigned_fingerprint(row["text"])
        for row in read_table_rows(larger_sample_dir, "documents")
    }
    expected = []
    for component in find_connected_components(fingerprints.values(), 4):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert to_sorted_tuples(
        queries.near_duplicates(spark, larger_sample_dir)
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
