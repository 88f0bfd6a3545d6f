"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import udf

from forecourt.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from forecourt.llm.wu_manber import WuManber
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    generate_edge_case_documents,
    generate_text,
    positions_to_spans,
    split_words,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)


def split(text):
    return split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower=True)


def brute_force_contamination(rows, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), positions_to_spans(hit_positions), sorted(
            map(str, matched_ids)
        ), len(hit_positions), 0 < len(words) <= 20 * len(hit_positions)


def create_benchmark_df(spark, items):
    return documents(spark, items, ("item_id", "text"))


@pytest.mark.parametrize(
    ("length", "n_symbols"),
    [(1, 50), (2, 9), (3, 4), (5, 3), (13, 2), (13, 1000), (300, 2)],
)
def test_wu_manber_finds_all_pattern_occurrences(length, n_symbols):
    rng = np.random.default_rng(length)
    symbols = rng.integers(n_symbols, size=3000)
    windows = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    patterns = np.unique(
        [*windows[::97], windows[-1], *rng.integers(n_symbols, size=(20, length))],
        axis=0,
    )
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}

    matcher = WuManber(patterns)
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert sorted(zip(*matcher.find(symbols))) == expected
    assert not len(matcher.find(symbols[: length - 1])[0])


@parametrize_join_strategies
def test_edge_case_documents_and_items_match_brute_force(spark, broadcast_bytes):
    rows = generate_edge_case_documents()
    rng = random.Random(4)
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (10, "w1, w2"),
        (None, "no id"),
        (3, "é\xa0x"),
        (5, "again " * 14),
    ]
    for _, text in [row for row in rows if len(split(row[1])) > 95]:
        start = rng.randrange(60)
        items += [
            (
                rng.randrange(12),
                "-".join(split(text)[start + offset : start + offset + 15]),
            )
            for offset in (0, 9)
        ]
    items += items[-3:]

    result_df = find_contamination(
        documents(spark, rows),
        create_benchmark_df(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert to_sorted_tuples(result_df.drop("text_key")) == to_sorted_tuples(
        list(brute_force_contamination(rows, items))
    )


@pytest.mark.parametrize(("window", "slot_bits"), [(13, 1), (4, 23), (200, 23)])
def test_large_benchmark_scans_corpus_once_even_with_saturated_hash_tables(
    spark, as_on_a_cluster, monkeypatch, window, slot_bits
):
    monkeypatch.setattr("forecourt.llm.window_join.MAX_SLOT_BITS", slot_bits)
    rng = random.Random(window)
    rows = [(doc_id, generate_text(rng, rng.randrange(400))) for doc_id in range(60)]
    items = [
        (doc_id, " ".join(text.split()[5 : 5 + doc_id**2 // 9]))
        for doc_id, text in rows
    ]
    n_rows_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        n_rows_read.add(1)
        return text

    docs_df = documents(spark, rows).withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, items), window, broadcast_bytes=600
    )
    assert to_sorted_tuples(result_df.drop("text_key")) == to_sorted_tuples(
        list(brute_force_contamination(rows, items, window))
    )
    assert n_rows_read.value == len(rows)


def test_drops_at_five_percent_overlap_without_matching_across_documents(
    spark, as_on_a_cluster
):
    rows = [
        (1, "a b" + " x" * 38),
        (1, "a b" + " x" * 39),
        (None, "a b"),
        (None, "b a"),
        (None, "b a"),
        (4, None),
    ]
    docs_df = documents(spark, rows, partitions=1)
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, "A, b.")]))
    assert clean_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        [rows[1], *rows[3:]]
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a"), (2, None)], []), ([(1, "")], [(None, "a")])],
)
@parametrize_join_strategies
def test_handles_empty_input(spark, rows, items, broadcast_bytes):
    result_df = find_contamination(
        documents(spark, rows),
        create_benchmark_df(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert to_sorted_tuples(result_df.drop("text_key")) == to_sorted_tuples(
        list(brute_force_contamination(rows, items))
    )
