"""Test table writes: only affected partitions change, failures never lose or duplicate rows, unrelated files remain."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, left, lit

from forecourt.jobs.corrections import split_into_batches, upsert_batch
from forecourt.locations import Location
from forecourt.plans import loading, sql
from forecourt.sinks import partitions
from forecourt.sinks.tables import (
    FileTable,
    KeyedTable,
    LayeredTable,
    Partitioning,
    overwrite_table,
)
from forecourt.sinks.text import write_text_by_key
from forecourt.sources.prices import read_records
from tests.support import (
    assert_same_rows,
    create_input_df,
    list_part_files,
    get_physical_plan,
    make_record,
    run_sql,
    settings,
    stop,
    get_folder_size,
    read_table_rows,
    write_files,
    write_tables,
)

RANGE_PARTITIONING = Partitioning("ten", "CAST(coalesce(key, 0) DIV 10 AS INT)")


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key int, value string")


@pytest.fixture
def table(spark, rows, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), rows().schema, ["key"], RANGE_PARTITIONING
    )
    keyed_table.upsert(rows((1, "old"), (2, "old"), (11, "old")))
    return keyed_table


def test_upsert_rewrites_only_affected_partitions(table, rows, tmp_path):
    unaffected_files = list_part_files(tmp_path / "ten=1")
    table.upsert(rows((1, "new"), (21, "new")))

    assert_same_rows(table.read(), [(1, "new"), (2, "old"), (11, "old"), (21, "new")])
    assert list_part_files(tmp_path / "ten=1") == unaffected_files
    assert not list(tmp_path.glob("_staged*"))


def test_upsert_keeps_highest_precedence_row_per_key(table, rows):
    table.upsert(
        rows((1, "a"), (2, "y"), (2, "z"), (None, "a"), (None, "b")), [desc("value")]
    )
    assert_same_rows(table.read(), [(1, "old"), (2, "z"), (11, "old"), (None, "b")])


def test_new_keys_are_appended_without_rewriting_files(table, rows, tmp_path):
    files_before = list_part_files(tmp_path)
    for _ in range(2):
        table.insert_unseen(rows((1, "new"), (3, "new"), (3, "new"), (None, "new")))

    assert_same_rows(
        table.read(), [(1, "old"), (2, "old"), (11, "old"), (3, "new"), (None, "new")]
    )
    assert files_before < list_part_files(tmp_path)


def test_failure_before_partition_swap_leaves_table_unchanged(table, rows, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "write", stop)
        table.upsert(rows((1, "new")))
    assert_same_rows(table.read(), [(1, "old"), (2, "old"), (11, "old")])


def test_recovers_from_failure_during_partition_swap(
    spark, table, rows, tmp_path, monkeypatch
):
    original_write = Location.write

    def clear_partition_and_fail(*args):
        original_write(*args)
        rows().write.mode("overwrite").parquet(f"{tmp_path}/ten=0")
        stop()

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "write", clear_partition_and_fail)
        table.upsert(rows((1, "new")))

    reopened = KeyedTable(
        spark, str(tmp_path), rows().schema, ["key"], RANGE_PARTITIONING
    )
    assert_same_rows(reopened.read(), [(1, "new"), (2, "old"), (11, "old")])


def test_recovery_renames_staged_files_after_partial_swap(
    table, rows, tmp_path, monkeypatch
):
    move_files = partitions.move_files
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            partitions, "move_files", lambda *folders: stop(move_files(*folders))
        )
        table.upsert(rows((1, "new"), (11, "new")))
    written_inodes = {path.stat().st_ino for path in list_part_files(tmp_path)}

    assert_same_rows(table.read(), [(1, "new"), (2, "old"), (11, "new")])
    assert {
        path.stat().st_ino for path in tmp_path.glob("ten=*/part-*")
    } == written_inodes
    table.upsert(rows((2, "new")))
    assert not list(tmp_path.glob("_staged*"))


def test_sparse_updates_do_not_rewrite_existing_files(spark, tmp_path):
    def make_batch(value, step):
        return spark.range(0, 20_000, step).selectExpr(
            "id AS key", f"concat('{value}', md5(string(id))) AS value"
        )

    table = LayeredTable(spark, str(tmp_path), make_batch("old", 1).schema, ["key"])
    table.upsert(make_batch("old", 1))
    files_before = list_part_files(tmp_path)
    size_before = get_folder_size(tmp_path)
    table.upsert(make_batch("new", 200))

    assert (
        files_before < list_part_files(tmp_path)
        and get_folder_size(tmp_path) < 1.02 * size_before
    )
    assert_same_rows(
        table.read().groupBy(left("value", lit(3))).count(),
        [("new", 100), ("old", 19_900)],
    )


def test_layers_are_compacted_when_count_or_size_exceeds_limit(
    spark, rows, tmp_path, monkeypatch
):
    def upsert(*pairs):
        table.upsert(rows(*pairs))
        expected.update(pairs)
        assert dict(table.read().collect()) == expected
        return sorted(
            {
                int(path.parent.name.removeprefix("layer="))
                for path in list_part_files(tmp_path)
            }
        )

    monkeypatch.setattr("forecourt.sinks.tables.MAX_LAYERS", 3)
    table = LayeredTable(spark, str(tmp_path), rows().schema, ["key"])
    expected = {}
    assert upsert(*[(key, "z") for key in (None, 1, 2, 3)]) == [0]
    base_layer_files = list_part_files(tmp_path)
    assert [upsert((None, value)) for value in "cba"] == [[0, 1], [0, 1, 2], [0, 1]]
    assert upsert(*[(key, "y") for key in range(3, 9)]) == [
        0,
        1,
        2,
    ] and base_layer_files < list_part_files(tmp_path)
    assert upsert((1, "x")) == [0]


def test_uncommitted_output_of_killed_job_is_not_published(table, rows, tmp_path):
    # Task output is staged here until the job commits.
    task_output_dir = tmp_path / "_temporary/0/task_202601010000_0001_m_000000/ten=0"
    task_output_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"key": pa.array([3], pa.int32()), "value": ["new"]}),
        task_output_dir / "part-0.parquet",
    )

    table.insert_unseen(rows((3, "new")))
    assert_same_rows(table.read(), [(1, "old"), (2, "old"), (11, "old"), (3, "new")])


def test_rejects_mismatched_partitioning(spark, table, rows, tmp_path):
    with pytest.raises(ValueError, match="not partitioned by parity"):
        KeyedTable(
            spark,
            str(tmp_path),
            rows().schema,
            ["key"],
            Partitioning("parity", "key % 2"),
        ).upsert(rows())


def test_reload_rewrites_only_partition_containing_source_file(
    spark, rows, tmp_path, as_on_a_cluster
):
    def load(*pairs):
        files_before = list_part_files(tmp_path)
        table.replace(rows(*pairs), rows(*pairs))
        return {path.parent.name for path in files_before - list_part_files(tmp_path)}

    table = FileTable(spark, str(tmp_path), rows().schema, "value")
    assert load((1, "a.csv"), (2, "a.csv"), (3, "b.csv")) == set()
    assert load((4, "c.csv")) == set()
    assert load((5, "a.csv"), (6, "d.csv")) == {"pack=0"}
    assert load((7, "d.csv")) == {"pack=2"}
    assert load((5, "a.csv"), (7, "d.csv")) == set()
    assert_same_rows(
        table.read(), [(5, "a.csv"), (3, "b.csv"), (4, "c.csv"), (7, "d.csv")]
    )


@pytest.mark.parametrize(
    "name", ["notes.txt", "_diesel_2021.csv", ".profile", "year=2020"]
)
def test_overwrite_rejects_folder_with_unrelated_files(rows, tmp_path, name):
    folder = write_files(tmp_path, {name: b"keep"})
    with pytest.raises(FileExistsError):
        overwrite_table(rows((1, "new")), folder)
    with pytest.raises(FileExistsError):
        overwrite_table(rows((1, "new")), f"{folder}/{name}")
    with pytest.raises(FileExistsError):
        write_text_by_key(
            rows((1, "SP")).selectExpr("value", "'new' AS line_text"),
            "value",
            ["line_text"],
            folder,
        )
    assert (tmp_path / name).read_bytes() == b"keep"


def test_overwrite_replaces_existing_table(rows, tmp_path):
    overwrite_table(rows((1, "old"), (2, "old")), str(tmp_path))
    assert_same_rows(overwrite_table(rows((3, "new")), str(tmp_path)), [(3, "new")])


def test_failed_rerun_preserves_existing_table(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", price_rows=[make_record("5")])
    table_path = tmp_path / "out/table"
    loading.clean_prices(spark, data_dir, str(table_path))
    # A deliberately corrupted part file.
    write_files(
        tmp_path / "in/price_rows.parquet", {"part-9.parquet": b"no Parquet file"}
    )

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loading.clean_prices(spark, data_dir, str(table_path))
    assert_same_rows(spark.read.parquet(str(table_path)).select("price"), [(5,)])
    assert (
        list(table_path.parent.iterdir()) == [table_path]
        and (table_path / "_SUCCESS").exists()
    )


def test_files_with_same_timestamp_split_into_batches_with_filter_pushdown(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        price_rows=[make_record(source_file=f"{number}.csv") for number in range(9)],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        batches = list(split_into_batches(read_records(spark, data_dir), 3))
        assert all(
            "GreaterThanOrEqual(loaded_at"
            in get_physical_plan(df).partition("PushedFilters")[2]
            for df in batches
        )
    assert [
        "".join(sorted(row.source_file[0] for row in df.collect())) for df in batches
    ] == ["012", "345", "678"]


def test_corrections_are_independent_of_batching(spark, odd_dir, tmp_path):
    records = read_table_rows(odd_dir, "price_rows")
    random.Random(9).shuffle(records)
    for batch in (records[1000:], [], records[:600], records[500:1000], records[:600]):
        result = upsert_batch(
            create_input_df(spark, "price_rows", batch), str(tmp_path)
        )
    assert_same_rows(
        result.drop("loaded_at"),
        run_sql(odd_dir, sql.load_statement("upsert_corrections")),
    )
