"""Tests that CLI commands pass their arguments to the jobs and return a non-zero exit code on failure."""

import pytest

from forecourt.cli import main
from tests.support import csv_bytes, read_csv_files, make_csv_line, write_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (
            "load --input {in_} --table {out}/table --quarantine {out}/bad --recovered {out}/rescued",
            "5.2500",
        ),
        ("merge --input {in_} --table {out}/table", "5.2500"),
        ("load-downloads --input {in_} --table {out}/table", "5.2500"),
        (
            "ingest --input {in_} --table {out}/table --checkpoint {out}/progress",
            "5.2500",
        ),
        ("latest-files --input {in_}", "/a.csv"),
        ("diesel-mean --source {in_} --input {out}/input --output {out}", "5.25"),
        ("compact-report --input {in_} --output {out}", "5.25"),
        ("detailed-report --input {in_} --output {out}/report.txt", "5.25"),
    ],
)
def test_directory_commands_print_expected_output(tmp_path, capsys, arguments, shown):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": csv_bytes(make_csv_line("5.25", tax_id="1"), "short")},
    )
    assert main(arguments.format(in_=input_dir, out=tmp_path / "out").split()) == 0
    assert shown in capsys.readouterr().out


def test_query_writes_result_as_parquet(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "top_stations_sp",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 9


def test_imported_files_can_be_queried(tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    for price in ("9,99", "5,25"):
        input_dir = write_files(
            tmp_path / "in", {"a.csv": csv_bytes(make_csv_line(price, brand="ALFA"))}
        )
        assert (
            main(["--show", "0", "import", "--input", input_dir, "--data", data_dir])
            == 0
        )
    assert main(["query", "brand_max_sp", "--data", data_dir]) == 0
    assert "|ALFA |ALFA       |5.2500" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["acquire --output {out}", "sync --folder {out}/csv --table {out}/table"]
)
def test_filters_files_by_keyword_and_year(odd_dir, tmp_path, command):
    filter_args = ["--keywords", "diesel", "--years", "2021"]
    assert (
        main([*command.format(out=tmp_path).split(), "--data", odd_dir, *filter_args])
        == 0
    )
    saved_files = read_csv_files(tmp_path)
    assert saved_files and all("diesel_2021" in path for path in saved_files)


@pytest.mark.parametrize(
    "arguments",
    [
        "load --input {empty} --table {out}",
        "diesel-mean --source {empty} --input {out}/input --output {out}",
        "compact-report --input {empty} --output {empty}",
        "compact-report --input {out}/mistyped --output {out}",
        "detailed-report --input {out}/mistyped --output {out}",
        "refresh --data {empty} --output {out}",
        "query product_stats --data {out}",
        "query product_stats --data {empty} --output {empty}",
        "query stream_product_stats --data {out}",
    ],
)
def test_failures_return_exit_code_one(empty_dir, tmp_path, arguments):
    assert main(arguments.format(empty=empty_dir, out=tmp_path / "out").split()) == 1
