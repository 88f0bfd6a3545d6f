"""Test syncing a folder and a price table with the portal across repeated runs and failures."""

from statistics import mean

import pytest

from forecourt.jobs import sync
from forecourt.jobs.loading import REJECTED_FILES_TABLE
from forecourt.plans import collection
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    csv_bytes,
    read_csv_files,
    create_input_df,
    make_csv_line,
    list_part_files,
    make_catalog_entry,
    stop,
    read_table_rows,
    write_files,
    zip_bytes,
)

DOWNLOADS = [
    (1, "a", "a.csv", BASE_TIMESTAMP, csv_bytes(make_csv_line("5"))),
    (2, "b", "b.csv", BASE_TIMESTAMP, csv_bytes(make_csv_line("6"))),
    (
        3,
        "a",
        "a.zip",
        BASE_TIMESTAMP,
        zip_bytes(
            ("x.csv", csv_bytes(make_csv_line("7"), make_csv_line("8"))), ("y.csv", b"")
        ),
    ),
    (4, "b", "b.zip", BASE_TIMESTAMP, b""),
    (5, "unwanted", "c.csv", BASE_TIMESTAMP, csv_bytes(make_csv_line("9"))),
]
FINAL_REPORT = [
    (1, 1, "a", "_diesel_2020.csv", "superseded", 0, None),
    (2, 1, "b", "diesel_2021_1.csv", "loaded", 1, 6.0),
    (3, 1, "a", "_diesel_2020_1.csv", "loaded", 2, 7.5),
    (3, 2, "a", "_diesel_2020_2.csv", "refused", 0, None),
]


@pytest.fixture
def run(spark, tmp_path):
    html = (
        make_catalog_entry("- Diesel 2020", "a")
        + make_catalog_entry("Diesel 2021", "b")
        + make_catalog_entry("GLP 2020", "unwanted")
    )
    pages = create_input_df(
        spark, "catalog_pages", [(1, "page", BASE_TIMESTAMP, "", html)]
    )
    folder = write_files(
        tmp_path / "csv", {"diesel_2021.csv": csv_bytes(make_csv_line("99"))}
    )
    return lambda downloads: sync.sync_prices(
        pages,
        create_input_df(spark, "downloads", downloads),
        folder,
        f"{tmp_path}/table",
    )


def test_saves_all_matching_downloads_and_loads_only_latest(spark, data_dir, tmp_path):
    entries = [
        row
        for row in brute_force.parse_headings(data_dir)
        if brute_force.matches_title_filter(row["title"])
    ]
    slugs = {
        row["download_url"]: brute_force.slug(row["title"]) for row in reversed(entries)
    }
    all_downloads = sorted(
        read_table_rows(data_dir, "downloads"), key=lambda row: row["download_id"]
    )
    downloads = [
        row
        for row in all_downloads
        if row["url"] in slugs and brute_force.extract_csv_files(row)
    ]
    latest_by_url = {row["url"]: row for row in downloads}

    expected_report = []
    expected_files = {}
    expected_rows = []
    reserved_paths = set()
    for download in downloads:
        url = download["url"]
        for file_no, (_, content) in enumerate(
            brute_force.extract_csv_files(download), start=1
        ):
            name = brute_force.reserve_unique_name("", slugs[url], reserved_paths)
            has_header = brute_force.parse_price_file(
                content + b"\n" + make_csv_line().encode()
            )
            status = (
                "superseded"
                if download is not latest_by_url[url]
                else "loaded" if has_header else "refused"
            )
            rows = brute_force.parse_price_file(content) if status == "loaded" else []
            mean_price = float(mean(row[6] for row in rows)) if rows else None
            expected_report.append(
                (
                    download["download_id"],
                    file_no,
                    url,
                    name,
                    status,
                    len(rows),
                    mean_price,
                )
            )
            expected_files[name] = content
            expected_rows += [(name, *row) for row in rows]

    assert_same_rows(
        collection.sync_portal_prices(spark, data_dir, str(tmp_path)), expected_report
    )
    assert read_csv_files(tmp_path / "csv") == expected_files
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/prices").drop("pack"), expected_rows
    )


def test_incremental_sync_removes_superseded_rows_and_is_idempotent(
    spark, run, tmp_path
):
    run(DOWNLOADS[:2])
    assert_same_rows(run(DOWNLOADS), FINAL_REPORT)
    part_files = {
        path
        for partition in (tmp_path / "table").glob("pack=*")
        for path in list_part_files(partition)
    }

    assert_same_rows(run(DOWNLOADS[:1]), FINAL_REPORT)
    assert (
        all(path.exists() for path in part_files)
        and len(read_csv_files(tmp_path / "csv")) == 5
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table").select("price"), [(6,), (7,), (8,)]
    )
    rejected = spark.read.parquet(f"{tmp_path}/table/{REJECTED_FILES_TABLE}")
    assert_same_rows(rejected, [(3, 2, "a", "empty"), (4, 0, "b", "bad_archive")])


@pytest.mark.parametrize("step", ["save_under_free_names", "replace_files"])
def test_failure_before_step_is_recorded_creates_no_duplicates(
    spark, run, tmp_path, monkeypatch, step
):
    original_step = getattr(sync, step)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            sync, step, lambda *args, **kwargs: stop(original_step(*args, **kwargs))
        )
        run(DOWNLOADS[:2])

    assert_same_rows(run(DOWNLOADS), FINAL_REPORT)
    assert len(read_csv_files(tmp_path / "csv")) == 5
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table").select("price"), [(6,), (7,), (8,)]
    )
