"""Jobs over all price rows minimize shuffles and never sort an entire scan partition."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.analytics import quality
from forecourt.jobs import curation
from forecourt.operators.spreading import count_rows_by_partition, repartition_evenly
from forecourt.plans import sql
from forecourt.plans.registry import QUERIES
from forecourt.sinks import partitions, writers
from forecourt.workspace import materialize
from tests.support import (
    assert_same_rows,
    append_part_file,
    create_input_df,
    get_physical_plan,
    make_record,
    run_sql,
    settings,
    read_table_rows,
)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("forecourt.operators.spreading.ROWS_PER_TASK", 100)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table write."""
    plans = []

    def capture_plans(writer):
        return lambda df, *args: plans.append(get_physical_plan(df)) or writer(
            df, *args
        )

    for module, name in (
        (partitions, "appending"),
        (partitions, "replacing"),
        (writers, "replacing"),
    ):
        monkeypatch.setattr(module, name, capture_plans(getattr(module, name)))
    return plans


def n_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def holds_scanned_rows(plan):
    """Return whether the plan sorts or aggregates rows before the first shuffle."""
    return bool(re.search("Sort|Aggregate", re.split(r"\bExchange ", plan)[-1]))


@pytest.mark.parametrize("n_rows", [1_000, 4_000])
def test_task_count_scales_with_row_count_despite_partition_skew(
    spark, small_tasks, n_rows
):
    df = spark.range(n_rows).selectExpr(
        "id DIV 2 AS outlet", "int(IF(id < 200, id DIV 20, 10)) AS part"
    )
    partition_sizes = count_rows_by_partition(df, "part")
    assignments = (
        repartition_evenly(df, "part", partition_sizes, ["outlet"])
        .select("outlet", spark_partition_id())
        .collect()
    )
    rows_per_task = Counter(partition_id for _, partition_id in assignments)

    assert len(assignments) == 2 * len(set(assignments)) == n_rows
    assert len(rows_per_task) == n_rows // 100 and max(rows_per_task.values()) < 160


def test_streaming_deduplication_shuffles_once_per_batch(
    spark, odd_dir, tmp_path, small_tasks, written_plans
):
    query_name = "stream_distinct_observations"
    records = read_table_rows(odd_dir, "price_rows")
    for batch in (records[::2], records):
        append_part_file(tmp_path / "in", "price_rows", batch)
        result_df = QUERIES[query_name](
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    assert_same_rows(result_df, run_sql(odd_dir, sql.load_statement(query_name)))
    assert list(map(n_shuffles, written_plans)) == [1, 1]
    assert not any(map(holds_scanned_rows, written_plans))


@pytest.mark.parametrize(("n_misspelled", "n_joins"), [(1, 0), (100, 1)])
def test_only_columns_with_many_misspellings_require_a_shuffle(
    spark, as_on_a_cluster, n_misspelled, n_joins
):
    names = [
        (f"POSTO {number}", state)
        for number in range(100)
        for state in ("SP", "SP", "sp")
    ]
    names += [(f"posto {number}", "SP") for number in range(n_misspelled)]
    input_df = create_input_df(
        spark,
        "price_rows",
        [make_record(station=station, state=state) for station, state in names],
    )
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1k"}):
        normalized_df = quality.normalize_spellings(input_df, input_df)
        joins = re.findall("SortMergeJoin", get_physical_plan(normalized_df))
        assert len(joins) == n_joins and "struct(state" not in get_physical_plan(
            normalized_df
        )
        assert_same_rows(
            normalized_df.select("station", "state"),
            [(station.upper(), "SP") for station, _ in names],
        )


def test_curated_prices_are_sorted_only_after_shuffle(
    spark, odd_dir, monkeypatch, small_tasks
):
    plans = []
    monkeypatch.setattr(
        curation,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    curated_df = QUERIES["curate_prices"](spark, odd_dir)

    assert (
        curated_df.count()
        == curated_df.select(*curation.MERGE_KEY).distinct().count()
        > 0
    )
    assert list(map(n_shuffles, plans)) == [1] and not holds_scanned_rows(plans[0])


def test_only_peak_rows_are_sorted(spark, odd_dir):
    peaks_df = QUERIES["brand_peaks_by_state"](spark, odd_dir)
    assert "BroadcastHashJoin" in get_physical_plan(peaks_df).rpartition("Sort ")[2]
    assert_same_rows(
        peaks_df, run_sql(odd_dir, sql.load_statement("brand_peaks_by_state"))
    )


def test_overlap_detection_shuffles_records_once(
    spark, odd_dir, monkeypatch, small_tasks, as_on_a_cluster
):
    plans = []
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    overlaps_df = QUERIES["find_overlapping_files"](spark, odd_dir)

    assert "".join(plans).count(
        "hashpartitioning(hash_1"
    ) == 1 and "hash_1" not in get_physical_plan(overlaps_df)
    assert not any(map(holds_scanned_rows, plans))
    assert_same_rows(
        overlaps_df, run_sql(odd_dir, sql.load_statement("find_overlapping_files"))
    )


def test_latest_prices_are_selected_in_tasks_of_bounded_size(
    spark, odd_dir, small_tasks, written_plans
):
    query_name = "stream_latest_station_prices"
    assert_same_rows(
        QUERIES[query_name](spark, odd_dir),
        run_sql(odd_dir, sql.load_statement(query_name)),
    )

    (plan,) = written_plans
    assert not holds_scanned_rows(plan)
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])
        >= len(read_table_rows(odd_dir, "price_rows")) / 100
    )


def test_corrections_upsert_shuffles_once_per_batch(
    spark, odd_dir, small_tasks, written_plans
):
    query_name = "upsert_corrections"
    assert_same_rows(
        QUERIES[query_name](spark, odd_dir),
        run_sql(odd_dir, sql.load_statement(query_name)),
    )
    assert list(map(n_shuffles, written_plans)) == [1, 1]
    assert not any(map(holds_scanned_rows, written_plans))
