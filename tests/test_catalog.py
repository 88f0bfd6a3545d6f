"""Tests for parsing the portal's catalog pages, checked against Python's built-in HTML parser."""

from itertools import pairwise

from forecourt.collection.catalog import extract_headings
from forecourt.plans import collection
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    create_input_df,
    make_catalog_entry,
    read_table_rows,
)


def select_columns(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def test_extracts_titles_and_download_buttons(spark, data_dir):
    actual_df = collection.catalog_titles(spark, data_dir)
    assert_same_rows(
        actual_df,
        select_columns(brute_force.parse_headings(data_dir), *actual_df.columns),
    )


def test_parses_malformed_and_large_pages(spark):
    # The markup is synthetic and deliberately malformed.
    expected_by_html = {
        "<h4>open<h4>next</h3>rest": [("open", None), ("next", None)],
        "<h4>a</h4><!-- never closed <h4>b</h4>": [("a", None)],
        "<h4>a</h4><script>never closed <h4>b</h4>": [("a", None)],
        "<h4 title='>'>a<script>b</script></h4 ><button id=btnDownloadUrl data-url=/x?a&amp;b>": [
            ("a", "/x?a&b")
        ],
        """<h4>a</h4><button alt=" data-url='no'" id="btnDownloadUrl" data-url="$1's">""": [
            ("a", "$1's")
        ],
        "<p>x<br>" * 100_000
        + make_catalog_entry("<i>a</i>" * 20_000, "u")
        + "<a " * 50_000: [("a" * 20_000, "u")],
    }
    pages_df = create_input_df(
        spark,
        "catalog_pages",
        [(i, "u", BASE_TIMESTAMP, "", html) for i, html in enumerate(expected_by_html)],
    )
    expected = [
        (i, heading_no, *heading)
        for i, headings in enumerate(expected_by_html.values())
        for heading_no, heading in enumerate(headings, 1)
    ]
    assert_same_rows(extract_headings(pages_df).drop("has_download"), expected)


def test_flags_matching_titles_and_generates_slugs(spark, data_dir):
    titles = select_columns(
        brute_force.parse_headings(data_dir), "page_id", "heading_no", "title"
    )
    expected = [
        (*row, brute_force.matches_title_filter(row[2]), brute_force.slug(row[2]))
        for row in titles
    ]
    assert_same_rows(collection.select_catalog_titles(spark, data_dir), expected)


def test_assigns_unique_file_names(spark, data_dir):
    reserved_paths = {
        row["file_path"] for row in read_table_rows(data_dir, "landing_files")
    }
    requests = [
        (
            row["page_id"],
            row["heading_no"],
            row["folder"],
            brute_force.slug(row["title"]),
        )
        for row in brute_force.parse_headings(data_dir)
        if row["has_download"]
    ]
    expected = [
        (*request, brute_force.reserve_unique_name(*request[2:], reserved_paths))
        for request in requests
    ]
    assert_same_rows(collection.assign_file_names(spark, data_dir), expected)


def test_detects_changes_between_consecutive_visits(spark, data_dir):
    linked_headings = [
        row
        for row in brute_force.parse_headings(data_dir)
        if row["download_url"] is not None
    ]
    titles = {
        key: values[0]
        for key, values in brute_force.group_values(
            linked_headings, ["page_id", "download_url"], "title"
        ).items()
    }
    expected = []
    for previous_page_id, page_id in (
        pair
        for visits in brute_force.visits_by_url(data_dir)
        for pair in pairwise(visits)
    ):
        for url in {url for _, url in titles}:
            old_title = titles.get((previous_page_id, url))
            new_title = titles.get((page_id, url))
            if old_title != new_title:
                change_type = (
                    "added"
                    if old_title is None
                    else "removed" if new_title is None else "retitled"
                )
                expected.append(
                    (page_id, url, previous_page_id, change_type, old_title, new_title)
                )
    assert_same_rows(collection.catalog_changes(spark, data_dir), expected)


def test_computes_coverage_by_keyword_and_year(spark, data_dir):
    latest_page_ids = {visits[-1] for visits in brute_force.visits_by_url(data_dir)}
    latest_headings = [
        row
        for row in brute_force.parse_headings(data_dir)
        if row["page_id"] in latest_page_ids
    ]
    fetched_urls = {
        row["url"]
        for row in read_table_rows(data_dir, "downloads")
        if row["payload"] is not None
    }
    expected = []
    for keyword in brute_force.KEYWORDS:
        for year in brute_force.YEARS:
            rows = [
                row
                for row in latest_headings
                if keyword in row["title"] and str(year) in row["title"]
            ]
            n_with_button = sum(row["has_download"] for row in rows)
            n_fetched = sum(row["download_url"] in fetched_urls for row in rows)
            expected.append((keyword, year, len(rows), n_with_button, n_fetched))
    assert_same_rows(collection.catalog_coverage(spark, data_dir), expected)
