"""Tests for extracting, loading and saving downloads, and for the end-to-end refresh job."""

import io
import random
from collections import Counter
from pathlib import Path
from statistics import mean
from uuid import uuid4

import pytest
from pyspark import TaskContext

from forecourt.collection.catalog import ResourceFilter, find_pending_downloads
from forecourt.jobs import refresh
from forecourt.jobs.acquisition import REPORT_TABLE, acquire
from forecourt.jobs.loading import REJECTED_FILES_TABLE, load_downloads, load_files
from forecourt.plans import collection, loading
from forecourt.sinks.files import sanitize_file_name, save_new_file
from forecourt.sources.archives import archive_members
from forecourt.sources.csv_files import NoCsvFilesError
from forecourt.sources.folders import CsvFolder, list_landing_files
from forecourt.sources.text_blocks import text_blocks
from forecourt.streaming.ingest import ingest_folder
from forecourt.streaming.runner import StreamRunner
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    csv_bytes,
    read_csv_files,
    create_input_df,
    make_csv_line,
    make_catalog_entry,
    to_sorted_rows,
    stop,
    read_table_rows,
    write_files,
    zip_bytes,
)


def test_text_blocks_yield_same_lines_for_any_block_size():
    rng = random.Random(8)
    tokens = [b"a", b"\n", b"\r", b"\r\n", "é".encode(), b"\xe9"]
    tokens += ["\N{BYTE ORDER MARK}".encode(), "\N{LINE SEPARATOR}".encode(), b"\x0c"]
    for _ in range(2000):
        content = b"".join(rng.choices(tokens, k=rng.randrange(12)))
        blocks = text_blocks(io.BytesIO(content), size=rng.randint(1, 6))
        lines = [
            pair
            for block in blocks
            for pair in enumerate(block["block"].split("\n"), block["first_line_no"])
        ]
        assert lines == list(enumerate(brute_force.decode_lines(content), start=1))


def test_corrupt_archives_do_not_raise():
    # Truncate and corrupt a synthetic archive at every byte offset.
    archive = zip_bytes(("é.csv", csv_bytes(make_csv_line())), ("b.csv", b"x"))
    for offset in range(len(archive)):
        assert archive_members(archive[:offset]) is None
        for bitmask in (1, 4, 6, 0x80, 0xFF):
            members = archive_members(
                archive[:offset]
                + bytes([archive[offset] ^ bitmask])
                + archive[offset + 1 :]
            )
            assert all(
                member.open().read() in (csv_bytes(make_csv_line()), b"x")
                for member in members or []
            )


def test_expand_archives_matches_reference(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "downloads"):
        members = (
            brute_force.read_archive_members(row["payload"])
            if row["file_name"].endswith(".zip")
            else []
        )
        if members is None:
            expected.append((row["download_id"], 0, 0, None, None, True))
        for member_no, (name, content) in enumerate(members or [], start=1):
            lines = enumerate(brute_force.decode_lines(content), start=1)
            expected += [
                (row["download_id"], member_no, line_no, name, text, False)
                for line_no, text in lines
            ]
    assert_same_rows(collection.expand_archives(spark, data_dir), expected)


def test_load_downloads_matches_reference(spark, data_dir):
    expected = [
        (download["download_id"], member_no, *row)
        for download in brute_force.get_latest_downloads(data_dir).values()
        for member_no, content in brute_force.extract_csv_files(download)
        for row in brute_force.parse_price_file(content)
    ]
    assert_same_rows(loading.load_downloads(spark, data_dir), expected)


def test_rejected_downloads_are_reported(spark, tmp_path):
    mixed_archive = zip_bytes(
        ("ok.csv", csv_bytes(make_csv_line())),
        ("odd.csv", csv_bytes(make_csv_line(), header="x")),
        ("empty.csv", b""),
    )
    downloads = [
        (1, "a", "a.zip", BASE_TIMESTAMP, mixed_archive),
        (2, "b", "b.zip", BASE_TIMESTAMP, b"no archive"),
        (3, "c", "c.csv", BASE_TIMESTAMP, None),
    ]

    assert (
        load_downloads(
            create_input_df(spark, "downloads", downloads), str(tmp_path / "t")
        ).count()
        == 1
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/t/{REJECTED_FILES_TABLE}"),
        [
            (1, 2, "bad_header", "a"),
            (1, 3, "empty", "a"),
            (2, None, "bad_archive", "b"),
            (3, None, "no_download", "c"),
        ],
    )


def test_load_verifies_each_archive_once(spark, tmp_path, monkeypatch):
    def spy_archive_members(payload, verify=True):
        if verify:
            (tmp_path / f"verified-{uuid4()}").touch()
        return archive_members(payload, verify)

    monkeypatch.setattr(
        "forecourt.sources.archives.archive_members", spy_archive_members
    )
    downloads = [
        (
            i,
            str(i),
            "a.zip",
            BASE_TIMESTAMP,
            zip_bytes(("a.csv", csv_bytes(make_csv_line()))),
        )
        for i in range(3)
    ]
    assert (
        load_downloads(
            create_input_df(spark, "downloads", downloads), str(tmp_path / "t")
        ).count()
        == 3
    )
    assert len(list(tmp_path.glob("verified-*"))) == 3


def get_selected_downloads(data_dir):
    latest_downloads = brute_force.get_latest_downloads(data_dir)
    selected_headings = [
        row
        for row in brute_force.parse_headings(data_dir)
        if brute_force.matches_title_filter(row["title"])
    ]
    return [
        (row, latest_downloads.get(row["download_url"])) for row in selected_headings
    ]


def get_failure_reason(heading, download):
    if not heading["has_download"]:
        return "no_button"
    if download is None or download["payload"] is None:
        return "no_download"
    is_corrupt = (
        download["file_name"].endswith(".zip")
        and brute_force.read_archive_members(download["payload"]) is None
    )
    return "bad_archive" if is_corrupt else "no_csv"


def test_acquire_datasets_matches_reference(spark, data_dir, tmp_path):
    used_paths = {
        row["file_path"] for row in read_table_rows(data_dir, "landing_files")
    }
    expected_report, expected_files = [], Counter()
    for heading, download in get_selected_downloads(data_dir):
        key = (heading["page_id"], heading["heading_no"])
        title = heading["title"]
        folder = heading["folder"]
        files = brute_force.extract_csv_files(download)
        if not files:
            expected_report.append(
                (
                    *key,
                    0,
                    title,
                    get_failure_reason(heading, download),
                    folder,
                    None,
                    None,
                )
            )
        for file_no, (_, content) in enumerate(files, start=1):
            name = brute_force.reserve_unique_name(
                folder, brute_force.slug(title), used_paths
            )
            expected_report.append(
                (*key, file_no, title, "saved", folder, name, len(content))
            )
            expected_files[name, content] += 1

    assert_same_rows(
        collection.acquire_datasets(spark, data_dir, str(tmp_path / "root")),
        expected_report,
    )
    assert (
        Counter(
            (Path(path).name, content)
            for path, content in read_csv_files(tmp_path / "root").items()
        )
        == expected_files
    )


def test_pending_downloads_match_reference(spark, data_dir):
    latest_page_ids = {visits[-1] for visits in brute_force.visits_by_url(data_dir)}
    pending = [
        {
            **heading,
            "reason": (
                get_failure_reason(heading, download) if download else "never_fetched"
            ),
        }
        for heading, download in get_selected_downloads(data_dir)
        if heading["page_id"] in latest_page_ids
        and heading["download_url"] is not None
        and not brute_force.extract_csv_files(download)
    ]
    resources = brute_force.group_values(pending, ["download_url", "reason"], "title")
    expected = [
        (url, min(titles), len(titles), reason)
        for (url, reason), titles in resources.items()
    ]
    assert_same_rows(collection.pending_downloads(spark, data_dir), expected)


def test_pending_status_depends_only_on_latest_download(spark):
    html = "".join(
        make_catalog_entry("Diesel 2020", url)
        for url in ("new", "mended", "failed", "cut", "notes")
    )
    downloads = [
        (1, "mended", "a.zip", BASE_TIMESTAMP, b"cut"),
        (2, "mended", "a.csv", BASE_TIMESTAMP, b""),
        (3, "failed", "a.csv", BASE_TIMESTAMP, csv_bytes()),
        (4, "failed", "a.csv", BASE_TIMESTAMP, None),
        (5, "cut", "a.zip", BASE_TIMESTAMP, b"cut"),
        (6, "notes", "a.zip", BASE_TIMESTAMP, zip_bytes(("a.txt", b""))),
    ]
    pages_df = create_input_df(
        spark, "catalog_pages", [(1, "page", BASE_TIMESTAMP, "", html)]
    )
    assert_same_rows(
        find_pending_downloads(
            pages_df, create_input_df(spark, "downloads", downloads)
        ).select("download_url", "reason"),
        [
            ("new", "never_fetched"),
            ("failed", "no_download"),
            ("cut", "bad_archive"),
            ("notes", "no_csv"),
        ],
    )


@pytest.fixture
def portal(spark):
    catalog_entries = [
        ("Diesel 2020", "a"),
        ("Diesel 2020", "b"),
        ("- Álcool 2021", "a"),
        ("GLP 2019", "a"),
    ]
    html = "".join(make_catalog_entry(title, url) for title, url in catalog_entries)
    archive = zip_bytes(
        ("x.csv", csv_bytes(make_csv_line("6.00"))),
        ("y.csv", csv_bytes(make_csv_line("8.00"), end="\r\n")),
    )
    downloads = [
        (1, "a", "a.csv", BASE_TIMESTAMP, csv_bytes(make_csv_line("5,00"))),
        (2, "b", "b.zip", BASE_TIMESTAMP, archive),
    ]
    return create_input_df(
        spark, "catalog_pages", [(1, "page", BASE_TIMESTAMP, "/in", html)]
    ), create_input_df(spark, "downloads", downloads)


def test_acquire_saves_only_missing_files_on_restart(
    spark, portal, tmp_path, monkeypatch
):
    def fail_on_second_file(target, source):
        if target.path.endswith("_1.csv"):
            raise ConnectionError("stopped")
        return save_new_file(target, source)

    root = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr("forecourt.jobs.saving.save_new_file", fail_on_second_file)
        acquire(portal[0], portal[1].coalesce(1), root)
    first_file_stat = (tmp_path / "in/diesel_2020.csv").stat()

    report_df = acquire(*portal, root, list_landing_files(spark, root))
    assert {row.status for row in report_df.collect()} == {"saved"}
    stems = ["_alcool_2021", "diesel_2020", "diesel_2020_1", "diesel_2020_2"]
    assert sorted(read_csv_files(tmp_path)) == [f"in/{stem}.csv" for stem in stems]
    assert (
        tmp_path / "in/diesel_2020.csv"
    ).stat().st_mtime_ns == first_file_stat.st_mtime_ns


def test_acquire_preserves_unlisted_file_and_uses_next_available_name(portal, tmp_path):
    write_files(tmp_path / "in", {"glp_2019.csv": b"someone else's"})
    report_df = acquire(
        *portal,
        str(tmp_path),
        selection=ResourceFilter(["GLP", "Álcool"], [2019, 2021]),
    )

    assert {row.saved_name: row.status for row in report_df.collect()} == {
        "_alcool_2021.csv": "saved",
        "glp_2019_1.csv": "saved",
    }
    assert (tmp_path / "in/glp_2019.csv").read_bytes() == b"someone else's"
    assert (tmp_path / "in/glp_2019_1.csv").read_bytes() == csv_bytes(
        make_csv_line("5,00")
    )


def test_acquire_picks_new_name_on_collision_after_reservation(
    portal, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("forecourt.jobs.saving._save", stop)
        acquire(*portal, str(tmp_path), selection=ResourceFilter(["GLP"], [2019]))
    write_files(tmp_path / "in", {"glp_2019.csv": b"someone else's"})

    for _ in range(2):
        report_df = acquire(
            *portal, str(tmp_path), selection=ResourceFilter(["GLP"], [2019])
        )
        assert to_sorted_rows(report_df.select("status", "saved_name")) == [
            ("saved", "glp_2019_1.csv")
        ]
    assert read_csv_files(tmp_path / "in") == {
        "glp_2019.csv": b"someone else's",
        "glp_2019_1.csv": csv_bytes(make_csv_line()),
    }


def test_stored_report_contains_actual_file_paths(spark, portal, tmp_path):
    visits = [
        (
            1,
            "page",
            BASE_TIMESTAMP,
            "relative/..",
            make_catalog_entry("Diesel 2020", "a")
            + make_catalog_entry("Diesel 2020 " * 30, "a"),
        )
    ]
    acquire(create_input_df(spark, "catalog_pages", visits), portal[1], str(tmp_path))
    paths = [
        row.path for row in spark.read.parquet(f"{tmp_path}/{REPORT_TABLE}").collect()
    ]
    assert len(paths) == 2 and sorted(paths) == sorted(read_csv_files(tmp_path))


def test_acquire_repartitions_only_skewed_downloads(spark, tmp_path, monkeypatch):
    def write_partition_id(target, _source):
        target.write([str(TaskContext.get().partitionId()).encode()])
        return True

    monkeypatch.setattr("forecourt.jobs.saving.save_new_file", write_partition_id)
    html = "".join(
        make_catalog_entry(f"Diesel 2020 {url}", url)
        for url in ["a", "b", "c", *["hot"] * 640]
    )
    downloads_df = create_input_df(
        spark,
        "downloads",
        [
            (i, url, "x.csv", BASE_TIMESTAMP, b"")
            for i, url in enumerate([*"abc", "hot"])
        ],
    )
    acquire(
        create_input_df(
            spark, "catalog_pages", [(1, "page", BASE_TIMESTAMP, "/in", html)]
        ),
        downloads_df.coalesce(1),
        str(tmp_path),
    )

    partition_by_file = read_csv_files(tmp_path / "in")
    assert {
        partition_id
        for name, partition_id in partition_by_file.items()
        if "hot" not in name
    } == {b"0"}
    assert (
        len(partition_by_file) == 643
        and max(Counter(partition_by_file.values()).values()) <= 400
    )


def test_streaming_ingest_and_batch_load_read_all_acquired_files(
    spark, portal, tmp_path
):
    acquire(*portal, str(tmp_path))
    loaded_df = load_files(CsvFolder(spark, f"{tmp_path}/in"), f"{tmp_path}/loaded")
    assert loaded_df.count() == 4
    assert_same_rows(
        ingest_folder(
            spark,
            f"{tmp_path}/in",
            f"{tmp_path}/ingested",
            StreamRunner(f"{tmp_path}/state"),
        ),
        loaded_df,
    )


def test_sanitized_file_names_are_unique_and_valid(tmp_path):
    names = [
        "a.csv",
        "",
        ".",
        "..",
        "%2E",
        "%",
        "a/b",
        "a%2Fb",
        "a\0",
        "😀" * 300,
        "😀" * 301,
    ]
    write_files(tmp_path, {sanitize_file_name(name): b"" for name in names})
    assert (
        len(list(tmp_path.iterdir())) == len(names)
        and sanitize_file_name("cópia 2.csv") == "cópia 2.csv"
    )


def test_refresh_loads_every_saved_file(spark, data_dir, tmp_path):
    files = [
        content
        for _, download in get_selected_downloads(data_dir)
        for _, content in brute_force.extract_csv_files(download)
    ]
    rows = [
        {"file": file_no, "state": state, "product": product, "price": price}
        for file_no, content in enumerate(files)
        for _, state, _, _, _, product, price, _ in brute_force.parse_price_file(
            content
        )
    ]
    expected = {
        key: (
            len({row["file"] for row in group}),
            len(group),
            float(mean(row["price"] for row in group)),
        )
        for key, group in brute_force.group_values(
            rows, ["state", "product"], None
        ).items()
    }

    summary_df = collection.full_refresh(spark, data_dir, str(tmp_path))
    assert_same_rows(
        summary_df, [(*key, *metrics) for key, metrics in expected.items()]
    )
    published = (tmp_path / "resultado.txt").read_text().split()
    assert tuple(map(float, published)) == pytest.approx(expected["SP", "DIESEL"][1:])


def test_interrupted_refresh_recovers_on_rerun(portal, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "publish_detailed_report", stop)
        refresh.refresh(*portal, str(tmp_path))

    assert to_sorted_rows(refresh.refresh(*portal, str(tmp_path))) == [
        ("SP", "DIESEL", 4, 4, 6.0)
    ]
    assert len(read_csv_files(tmp_path / "csv")) == 4
    assert (tmp_path / "resultado.txt").read_text() == "4\t6.0\n"
    assert "  DIESEL: SP - R$7.00\n" in (tmp_path / "detailed_report.txt").read_text(
        "utf-8"
    )
    assert "\nDIESEL: SP (R$6.00)\n" in next(
        (tmp_path / "compact_report").glob("part-*")
    ).read_text("utf-8")


def test_second_refresh_uses_only_latest_download(spark, tmp_path):
    pages_df = create_input_df(
        spark,
        "catalog_pages",
        [(1, "page", BASE_TIMESTAMP, "", make_catalog_entry("Diesel 2020", "a"))],
    )
    downloads = [
        (1, "a", "a.csv", BASE_TIMESTAMP, csv_bytes(make_csv_line("5"))),
        (2, "a", "a.csv", BASE_TIMESTAMP, csv_bytes(make_csv_line("7"))),
    ]
    refresh.refresh(
        pages_df, create_input_df(spark, "downloads", downloads[:1]), str(tmp_path)
    )
    summary_df = refresh.refresh(
        pages_df, create_input_df(spark, "downloads", downloads), str(tmp_path)
    )

    assert to_sorted_rows(summary_df) == [("SP", "DIESEL", 1, 1, 7.0)]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/prices").select("price")) == [
        (7,)
    ]
    assert (tmp_path / "resultado.txt").read_text() == "1\t7.0\n"
    assert "  DIESEL: SP - R$7.00\n" in (tmp_path / "detailed_report.txt").read_text(
        "utf-8"
    )
    assert "\nDIESEL: SP (R$7.00)\n" in next(
        (tmp_path / "compact_report").glob("part-*")
    ).read_text("utf-8")
    assert len(read_csv_files(tmp_path / "csv")) == 2


def test_refresh_fails_without_files(portal, tmp_path):
    with pytest.raises(NoCsvFilesError):
        refresh.refresh(*portal, str(tmp_path), ResourceFilter(["Querosene"], [2020]))
