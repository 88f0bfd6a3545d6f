"""Test generic operators against brute-force results, covering the code paths for large and skewed input."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from forecourt.operators.clipping import clip
from forecourt.operators.components import connected_components
from forecourt.operators.joins import join_lookup, join_on, join_salted
from forecourt.operators.naming import assign_unique_file_names
from forecourt.operators.per_file import repartition_files
from forecourt.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    summarize_histogram,
    build_price_histogram,
)
from forecourt.operators.sequences import (
    iter_ordered_batches,
    add_row_number,
    add_lag_column,
)
from forecourt.sources.tables import read_table
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    get_physical_plan,
    settings,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def build_histogram(spark, groups):
    rows = [(key, price) for key, prices in groups.items() for price in prices]
    return build_price_histogram(
        spark.createDataFrame(rows, "key string, price decimal(12,4)"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 300 + [None] * 100 + ["unknown"] * 50 + ["rare"]
    facts = spark.createDataFrame(
        [(key, i % 7) for i, key in enumerate(keys)], "key string, value int"
    )
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("rare", 4), ("unused", 5)],
        "key string, x int",
    )
    assert_same_rows(
        join_salted(facts, lookup, ["key"], how, rows_per_salt=10),
        join_on(facts, lookup, ["key"], how),
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    facts = spark.range(0, 32_000, numPartitions=32).selectExpr("id DIV 1000000 AS key")
    joined = join_salted(facts, spark.range(3).toDF("key"), ["key"], rows_per_salt=100)
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) <= 10_000


@pytest.mark.parametrize(("n_rows", "sizes"), [(0, []), (4, [4]), (9, [4, 4, 1])])
def test_batches_are_bounded_and_ordered(spark, n_rows, sizes):
    df = spark.range(n_rows).repartition(3)
    batches = [
        sorted(row.id for row in batch.collect())
        for batch in iter_ordered_batches(df, ["id"], 4)
    ]
    assert list(map(len, batches)) == sizes and sum(batches, []) == list(range(n_rows))


@pytest.mark.parametrize(
    "limit", ["autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold"]
)
@pytest.mark.parametrize(("width", "is_salted"), [(1, False), (2_000, True)])
def test_lookup_is_broadcast_only_within_size_threshold(spark, limit, width, is_salted):
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    lookup = spark.range(100).selectExpr("id", f"repeat(string(id), {width}) AS text")
    with settings(spark, {f"spark.sql.{limit}": "100KB"}):
        joined = join_lookup(spark.range(1000), lookup, ["id"])
    assert ("_salt" in get_physical_plan(joined)) == is_salted


@pytest.mark.parametrize(("n_downloads", "n_tasks"), [(3, 1), (20, 2)])
def test_single_part_file_is_repartitioned_only_when_large(
    spark, tmp_path, n_downloads, n_tasks
):
    rng = random.Random(1)
    downloads = [
        (i, "u", "a.zip", BASE_TIMESTAMP, rng.randbytes(1 << 16))
        for i in range(n_downloads)
    ]
    df = read_table(
        spark, write_tables(tmp_path / "a b%", downloads=downloads), "downloads"
    )
    partition_sizes = (
        repartition_files(df, "download_id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_sizes) == min(n_tasks, spark.sparkContext.defaultParallelism)
    assert sum(size for _, size in partition_sizes) == n_downloads


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    spans = {None: 10, "narrow": 3, "wide": 10**6, "widest": 10**12 - 1}
    groups = {
        key: [Decimal(rng.randint(-span, span)).scaleb(-4) for _ in range(402)]
        for key, span in spans.items()
    }
    groups |= {
        f"{size} prices": [Decimal(3**i) for i in range(size)] for size in range(1, 7)
    }

    def compute_quantile(prices, fraction):
        lower_index, weight = divmod((len(prices) - 1) * fraction, 1)
        neighbors = sorted(prices)[int(lower_index) :][:2]
        return neighbors[0] + (neighbors[-1] - neighbors[0]) * weight

    levels = {**MEDIAN, **QUARTILES}
    summary = summarize_histogram(build_histogram(spark, groups), ["key"], levels)
    expected = [
        (
            key,
            len(vals),
            sum(vals),
            min(vals),
            max(vals),
            *[compute_quantile(vals, q) for q in levels.values()],
        )
        for key, vals in groups.items()
    ]
    assert_same_rows(
        summary.select("key", "n", "total", "min_price", "max_price", *levels), expected
    )


@pytest.mark.parametrize("tail_length", [1, 4, 1000])
def test_sigma_clipping_is_independent_of_tail_length(spark, tail_length):
    rng = random.Random(3)
    groups = {
        "heavy tails": [
            Decimal(round(1000 * rng.gauss() / rng.gauss())).scaleb(-4)
            for _ in range(120)
        ],
        "one by one": [Decimal(0)] * 30 + [Decimal(10**power) for power in range(5)],
        "on the limit": [Decimal("5.1")] * 9 + [Decimal("7.3")],
        "beyond the limit": [Decimal("5.1")] * 10 + [Decimal("7.3")],
        None: [Decimal("99999999.9999")],
    }
    expected = [
        (key, *brute_force.sigma_clipped_stats(prices))
        for key, prices in groups.items()
    ]
    assert_same_rows(
        clip(build_histogram(spark, groups), ["key"], tail_length), expected
    )


@pytest.mark.parametrize(
    "max_window_rows", [0, 1000], ids=["in blocks", "in one window"]
)
def test_row_number_and_lag(spark, monkeypatch, max_window_rows):
    monkeypatch.setattr(
        "forecourt.operators.sequences.MAX_WINDOW_ROWS", max_window_rows
    )
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), time) for time in range(500)
    ] + [("single", 1)]
    counts = Counter()
    previous_times = {}
    expected = []
    for key, time in rows:
        counts[key] += 1
        expected.append((key, time, counts[key], previous_times.get(key)))
        previous_times[key] = time

    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key string, time int")
    numbered = add_row_number(df, ["key"], ["time"], "number")
    assert_same_rows(
        add_lag_column(numbered, ["key"], ["time"], "time", "before"), expected
    )


@pytest.mark.parametrize("links_per_task", [0, 40, 10_000])
def test_connected_components_of_chains_stars_and_rings(spark, links_per_task):
    rng = random.Random(5)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 165)]
    chain = nodes[:100]
    star = nodes[100:160]
    ring = nodes[160:163]
    pair = nodes[163:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(ring, ring[1:] + ring),
        pair,
        pair[::-1],
    ]

    result = connected_components(
        spark.createDataFrame(edges, "node string, other string"), links_per_task
    )
    components = (
        result.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == sorted(
        map(sorted, [chain, star, ring, pair])
    )


def assign_file_names(spark, requests, existing_paths):
    numbered = [(i, *request) for i, request in enumerate(requests)]
    requests_df = spark.createDataFrame(numbered, "id int, folder string, slug string")
    existing_df = spark.createDataFrame(
        [p.rsplit("/", 1) for p in existing_paths], "folder string, file_name string"
    )
    return [
        row.file_name
        for row in assign_unique_file_names(requests_df, existing_df, ["id"])
        .orderBy("id")
        .collect()
    ]


def test_file_names_fill_suffix_gaps_and_resolve_cascading_collisions(spark):
    requests = [
        ("a", "x"),
        ("a", "x"),
        ("a", "x_1"),
        ("b", "x"),
        ("b", "x"),
        ("c", "x_1"),
        ("c", "x"),
        ("c", "x"),
    ]
    assert assign_file_names(spark, requests, ["b/x.csv", "b/x_2.csv", "a/x.zip"]) == [
        *("x.csv", "x_1.csv", "x_1_1.csv"),
        *("x_1.csv", "x_3.csv"),
        *("x_1.csv", "x.csv", "x_2.csv"),
    ]


@pytest.mark.parametrize("n_folders", [1, 400])
def test_file_names_match_sequential_assignment(spark, n_folders):
    rng = random.Random(6)
    suffixes = ["_1", "_1", "_2", "_3", "_10", "_0", "_01", "_", "1"]

    def generate_folder_and_stem():
        numeric_suffixes = [f"_{rng.randrange(1, 1500 // n_folders)}"] * 3
        stem = rng.choice(["x", "x", "x", ""])
        stem += "".join(
            rng.choices(suffixes + numeric_suffixes, k=rng.choice([0, 0, 1, 1, 2, 3]))
        )
        return str(rng.randrange(n_folders)), stem

    requests = [generate_folder_and_stem() for _ in range(8000)]
    existing_paths = {
        "{}/{}.csv".format(*generate_folder_and_stem()) for _ in range(1000)
    }
    names = assign_file_names(spark, requests, existing_paths)
    assert names == [
        brute_force.reserve_unique_name(*request, existing_paths)
        for request in requests
    ]


def test_file_names_are_unique_for_heavily_repeated_slug(spark):
    names = assign_file_names(spark, [("a", "x")] * 25_000, ["a/x_10000.csv"])
    assert names == [
        "x.csv",
        *[f"x_{number}.csv" for number in range(1, 25_001) if number != 10_000],
    ]
