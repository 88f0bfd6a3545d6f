"""Tests for reading folders of price files and loading them into the price table."""

import os
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id, substring_index

from forecourt.collection.deliveries import find_rejected_lines
from forecourt.collection.landing import get_latest_ready_file
from forecourt.jobs.loading import (
    PACK_BYTES,
    REJECTED_FILES_TABLE,
    load_downloads,
    load_files,
)
from forecourt.jobs.publishing import (
    REJECTED_SUFFIX,
    publish_detailed_report,
    publish_diesel_mean_of_files,
)
from forecourt.sources.csv_files import (
    NoCsvFilesError,
    parse_prices_by_header,
    parse_records_by_position,
    parse_prices_with_lineage,
)
from forecourt.sources.folders import (
    CsvFolder,
    list_landing_files,
    read_download_folder,
    read_uniform_csv,
)
from forecourt.sources.tables import literal_table
from forecourt.sources.text_blocks import open_line_range
from tests import brute_force
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_bytes,
    make_csv_line,
    settings,
    get_folder_size,
    read_table_rows,
    write_files,
    zip_bytes,
)


def test_reads_files_with_special_names_and_arbitrary_bytes(
    spark, odd_dir, as_on_a_cluster, tmp_path
):
    contents = [
        content
        for row in read_table_rows(odd_dir, "downloads")
        for _, content in brute_force.extract_csv_files(row)
    ]
    name_templates = [
        "_{}.csv",
        ".{}.csv",
        "cópia {}+50%.csv",
        "[{}]{{a,b}}*.csv",
        "k={}#?.csv",
        "{} 10:30.csv",
    ]
    files = {
        name_templates[i % len(name_templates)].format(i): content
        for i, content in enumerate(contents)
    }
    folder = tmp_path / "in [1] 5%"
    write_files(
        folder,
        {**files, **dict.fromkeys(["a.CSV", "a.csv.part"], csv_bytes(make_csv_line()))},
    )
    write_files(folder / "year=2020", dict.fromkeys(files, csv_bytes(make_csv_line())))

    source = CsvFolder(spark, str(folder))
    expected = [
        (name, *row)
        for name, content in files.items()
        for row in brute_force.parse_price_file(content)
    ]
    assert_same_rows(parse_prices_with_lineage(source), expected)
    assert_same_rows(parse_prices_by_header(source), [row[2:] for row in expected])


@pytest.mark.parametrize(
    ("name", "end"), [("long.csv", "\n"), ("_long.csv", "\r\n"), (".csv", "\r")]
)
def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, name, end):
    content = csv_bytes(
        *[make_csv_line(str(line_no)) for line_no in range(2, 3000)], end=end
    )
    initial_checkpoint_size = get_folder_size(spark.conf.get("spark.checkpoint.dir"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7001"}):
        prices_df = parse_prices_with_lineage(
            CsvFolder(spark, write_files(tmp_path, {name: content}))
        )
    assert prices_df.select(spark_partition_id()).distinct().count() > 10
    assert_same_rows(
        prices_df.select("line_no", "price"),
        [(line_no, line_no) for line_no in range(2, 3000)],
    )
    assert (
        get_folder_size(spark.conf.get("spark.checkpoint.dir"))
        - initial_checkpoint_size
        < len(content) / 4
    )


def test_byte_ranges_of_any_size_yield_each_line_once(monkeypatch):
    monkeypatch.setattr("forecourt.sources.text_blocks._PEEK_BYTES", 2)
    rng = random.Random(11)
    for _ in range(2000):
        content, size = bytes(
            rng.choices(b"ab\r\n", k=rng.randint(1, 14))
        ), rng.randint(1, 5)
        starts = range(0, len(content), size)
        chunks = [
            open_line_range(pa.BufferReader(content), start, start + size).read()
            for start in starts
        ]
        assert [
            line for chunk in chunks for line in chunk.splitlines(True)
        ] == content.splitlines(True)


def test_unselected_files_are_not_read(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "d'água.csv": csv_bytes(make_csv_line("1")),
            "other.csv": csv_bytes(make_csv_line("2")),
        },
    )
    prices_df = parse_prices_by_header(
        CsvFolder(spark, folder, literal_table(spark, file_name=["d'água.csv"]))
    )
    # Delete the unselected file so that the read fails if it was included in the file listing.
    (tmp_path / "other.csv").unlink()
    assert_same_rows(prices_df.select("price"), [(1,)])


def test_job_fails_if_file_is_modified_after_listing(spark, tmp_path):
    prices_df = parse_prices_by_header(
        CsvFolder(
            spark, write_files(tmp_path, {"a.csv": csv_bytes(make_csv_line("1"))})
        )
    )
    write_files(tmp_path, {"a.csv": csv_bytes(make_csv_line("1"), make_csv_line("2"))})
    with pytest.raises(PythonException, match="changed while"):
        prices_df.collect()


@pytest.mark.parametrize(
    "names", [["a.csv", "b.csv"], ["a.csv", "_a.csv", ".csv", "b 10:30.csv"]]
)
def test_read_uniform_csv_resolves_columns_by_header_for_any_file_name(
    spark, tmp_path, names
):
    def reverse_fields(line):
        return ";".join(reversed(line.split(";")))

    files = {
        name: csv_bytes(
            reverse_fields(make_csv_line("1", station=name)),
            "",
            header=reverse_fields(HEADER),
        )
        for name in names
    }
    records_df = read_uniform_csv(spark, write_files(tmp_path, files))
    assert_same_rows(
        records_df, [("SP", None, name, None, "DIESEL", "1", None) for name in names]
    )

    with pytest.raises(Exception, match="header"):
        read_uniform_csv(
            spark, write_files(tmp_path, {"other.csv": csv_bytes(make_csv_line())})
        ).collect()


def test_positional_parsing_ignores_headers_and_quotes(spark, tmp_path):
    files = {
        "0.csv": b"",
        "a.csv": csv_bytes(
            make_csv_line("1"), "first", header="\N{BYTE ORDER MARK}first"
        ),
        "b.csv": csv_bytes(
            make_csv_line("2", station='"X; Y"'), make_csv_line("3"), "first"
        ),
    }
    records_df = parse_records_by_position(
        CsvFolder(spark, write_files(tmp_path, files))
    )
    assert_same_rows(
        records_df.select("n_fields", "station", "price"),
        [(16, None, 1), (16, "Revenda", None), (17, '"X', None), (16, None, 3)],
    )


def test_every_rejected_line_has_a_reason(spark, tmp_path):
    files = {
        "a.csv": csv_bytes(
            make_csv_line(),
            "\xa0",
            "a;b",
            HEADER,
            make_csv_line(" "),
            make_csv_line("x"),
        ),
        "b.csv": csv_bytes(header=make_csv_line()),
    }
    rejected_df = find_rejected_lines(
        CsvFolder(spark, write_files(tmp_path, files))
    ).select("line_no", "reason")
    assert_same_rows(
        rejected_df,
        [
            (3, "blank"),
            (4, "short"),
            (5, "repeated_header"),
            (6, "no_price"),
            (7, "bad_price"),
            (1, "bad_header"),
        ],
    )


@pytest.mark.parametrize("pack_bytes", [PACK_BYTES, 10], ids=["one pack", "many packs"])
def test_reloading_file_replaces_only_its_rows(spark, tmp_path, pack_bytes):
    def write_and_load(folder, files):
        source = CsvFolder(spark, write_files(tmp_path / folder, files))
        return load_files(source, str(tmp_path / "table"), pack_bytes).select(
            "file_name", "price"
        )

    names = ["kept.csv", "revised.csv", "emptied.csv", "spoiled.csv"]
    write_and_load(
        "first", dict.fromkeys(names, csv_bytes(make_csv_line("1"), make_csv_line("1")))
    )
    second_batch = {
        "revised.csv": csv_bytes(make_csv_line("2")),
        "emptied.csv": b"",
        "spoiled.csv": csv_bytes(make_csv_line("2"), header="x"),
        "new.csv": csv_bytes(make_csv_line("3")),
    }
    expected = [("kept.csv", 1), ("kept.csv", 1), ("revised.csv", 2), ("new.csv", 3)]
    assert_same_rows(write_and_load("second", second_batch), expected)
    assert_same_rows(write_and_load("second", second_batch), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table").select("file_name", "price"), expected
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/table/{REJECTED_FILES_TABLE}")
    assert_same_rows(
        rejected_df, [("emptied.csv", "empty"), ("spoiled.csv", "bad_header")]
    )


def test_header_based_jobs_report_rejected_files(spark, tmp_path, caplog):
    source = CsvFolder(
        spark,
        write_files(
            tmp_path / "in",
            {"a.csv": csv_bytes(make_csv_line(), header="other;columns")},
        ),
    )
    publish_diesel_mean_of_files(source, f"{tmp_path}/diesel")
    publish_detailed_report(source, f"{tmp_path}/report.txt")
    for path in (
        f"{tmp_path}/diesel/{REJECTED_FILES_TABLE}",
        f"{tmp_path}/report.txt{REJECTED_SUFFIX}",
    ):
        assert_same_rows(spark.read.parquet(path), [("a.csv", "bad_header")])
        assert path in caplog.text


def test_load_fails_without_csv_files(spark, tmp_path):
    with pytest.raises(NoCsvFilesError):
        load_files(
            CsvFolder(spark, write_files(tmp_path, {"a.txt": b"x"})),
            str(tmp_path / "table"),
        )
    assert not (tmp_path / "table").exists()


def test_load_rejects_output_folder_with_unrelated_files(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": csv_bytes(make_csv_line())})
    with pytest.raises(ValueError, match="is in use"):
        load_files(CsvFolder(spark, folder), folder)
    assert [path.name for path in tmp_path.iterdir()] == ["a.csv"]


def test_loads_downloads_from_folder(spark, tmp_path):
    files = {
        **dict.fromkeys(
            ["a.csv", "_a.csv", ".csv", "b 10:30.csv"], csv_bytes(make_csv_line("1,5"))
        ),
        **dict.fromkeys(
            ["b.zip", "_x.zip"], zip_bytes(("b.csv", csv_bytes(make_csv_line("2"))))
        ),
        "c.zip": b"cut",
        "empty.zip": b"",
    }
    loaded_df = load_downloads(
        read_download_folder(spark, write_files(tmp_path / "in", files)),
        str(tmp_path / "table"),
    )
    assert_same_rows(
        loaded_df.select("member_no", "price"), [(0, Decimal("1.5"))] * 4 + [(1, 2)] * 2
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/table/{REJECTED_FILES_TABLE}").select(
        substring_index("url", "/", -1), "status"
    )
    assert_same_rows(
        rejected_df, [("c.zip", "bad_archive"), ("empty.zip", "bad_archive")]
    )


def test_lists_landing_files_and_finds_latest_ready_file(spark, tmp_path):
    write_files(tmp_path / "busy", {"a.csv": b"", "b.csv.part": b""})
    write_files(tmp_path / "busy/ready", {"a.csv": b"", "b.zip": b"abc", "c.txt": b""})
    os.utime(tmp_path / "busy/ready/a.csv", (0, 0))

    listing_df = list_landing_files(spark, str(tmp_path))
    assert listing_df.count() == 5
    assert_same_rows(
        get_latest_ready_file(listing_df), [("/busy/ready", "/busy/ready/b.zip", 3)]
    )
