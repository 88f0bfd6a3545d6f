"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

import io
import re
import statistics
import unicodedata
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from html.parser import HTMLParser
from itertools import count

from forecourt.layout import FIELDS, HEADERS, PRICE_COLUMNS
from tests.support import read_table_rows

ASCII_WHITESPACE = " \t\n\v\f\r"
UNICODE_WHITESPACE = (
    ASCII_WHITESPACE
    + "\x85"
    + "".join(
        c for c in map(chr, range(0xA0, 0x3001)) if unicodedata.category(c)[0] == "Z"
    )
)
KEYWORDS = ("Álcool", "Diesel", "Combustíveis Automotivos")
YEARS = range(2020, 2026)


def number(text):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if Decimal(text).copy_abs() >= Decimal("99999999.99995"):
        return None
    return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def price(text):
    return number(
        (text or "").replace("R$", "").replace(",", ".").strip(UNICODE_WHITESPACE)
    )


def dot_price(text):
    return number(
        (text or "").replace("R", "").replace("$", "").strip(ASCII_WHITESPACE)
    )


def day(text):
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}", text or ""):
        return None
    try:
        return datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def slug(text):
    valid_chars = [
        c
        for c in unicodedata.normalize("NFKD", text)
        if c.isascii() and (c.isalnum() or c in ASCII_WHITESPACE + "_-")
    ]
    return re.sub(f"[{ASCII_WHITESPACE}-]+", "_", "".join(valid_chars).strip().lower())


def records(data_dir):
    """Read all raw records, converting empty strings to None and adding parsed ``price``, ``date`` and ``month``."""
    rows = [
        {name: value or None for name, value in row.items()}
        for row in read_table_rows(data_dir, "price_rows")
    ]
    for row in rows:
        row["price"], row["date"] = price(row["sale_price"]), day(row["collected_on"])
        row["month"] = row["date"] and row["date"].replace(day=1)
    return rows


def read_priced_records(data_dir, dated=False):
    return [
        row
        for row in records(data_dir)
        if row["price"] is not None and (row["date"] or not dated)
    ]


def group_values(rows, key_columns, value_column="price"):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in key_columns)].append(
            row[value_column] if value_column else row
        )
    return groups


def sigma_clipped_stats(values):
    """Apply iterative 3-sigma clipping.

    Return the input count, the inliers' count, mean and standard deviation, and how many iterations removed outliers.
    """
    remaining = list(map(Fraction, values))
    for n_iterations in count():
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            return (
                len(values),
                len(remaining),
                float(mean),
                float(variance) ** 0.5,
                n_iterations,
            )
        remaining = inliers


class _HeadingParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.in_heading = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "h4":
            self.found.append(
                {"title": "", "has_download": False, "download_url": None}
            )
            self.in_heading = True
        is_download_button = tag == "button" and ("id", "btnDownloadUrl") in attrs
        if is_download_button and self.found and not self.found[-1]["has_download"]:
            self.found[-1].update(
                has_download=True, download_url=dict(attrs).get("data-url")
            )

    def handle_endtag(self, tag):
        self.in_heading &= tag != "h4"

    def handle_data(self, data):
        if self.in_heading:
            self.found[-1]["title"] += data


def parse_headings(data_dir):
    """Return the headings of all catalog pages in order, each merged with its page's columns."""
    headings = []
    for page in sorted(
        read_table_rows(data_dir, "catalog_pages"), key=lambda page: page["page_id"]
    ):
        parser = _HeadingParser()
        # Unlike a browser, this parser would decode the "&reg" in "&region=1" as an HTML entity.
        parser.feed((page["html"] or "").replace("&region=", "&amp;region="))
        parser.close()
        for heading_no, heading in enumerate(parser.found, start=1):
            title = re.sub(f"[{UNICODE_WHITESPACE}]+", " ", heading["title"]).strip(" ")
            headings.append(
                {**page, **heading, "heading_no": heading_no, "title": title}
            )
    return headings


def visits_by_url(data_dir):
    """Return the page IDs of successful fetches, grouped by URL and ordered by fetch time."""
    pages = [
        page
        for page in read_table_rows(data_dir, "catalog_pages")
        if page["html"] is not None
    ]
    pages.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
    return group_values(pages, ["url"], "page_id").values()


def matches_title_filter(title):
    return any(
        keyword in title and str(year) in title
        for keyword in KEYWORDS
        for year in YEARS
    )


def reserve_unique_name(folder, stem, reserved_paths):
    """Return the first unused file name and add its path to ``reserved_paths``."""
    candidates = (f"{stem}_{n}.csv" if n else f"{stem}.csv" for n in count())
    name = next(name for name in candidates if f"{folder}/{name}" not in reserved_paths)
    reserved_paths.add(f"{folder}/{name}")
    return name


def read_archive_members(payload):
    """Return the name and bytes of each file in a ZIP archive, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        return [
            (entry.filename, archive.read(entry))
            for entry in archive.infolist()
            if not entry.is_dir()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def extract_csv_files(download):
    """Return the member number and bytes of each CSV file in a download."""
    if download is None or download["payload"] is None:
        return []
    if download["file_name"].endswith(".csv"):
        return [(0, download["payload"])]
    members = (
        read_archive_members(download["payload"])
        if download["file_name"].endswith(".zip")
        else None
    )
    return [
        (member_no, content)
        for member_no, (name, content) in enumerate(members or [], start=1)
        if name.endswith(".csv")
    ]


def get_latest_downloads(data_dir):
    return {
        row["url"]: row
        for row in sorted(
            read_table_rows(data_dir, "downloads"), key=lambda row: row["download_id"]
        )
    }


def decode_lines(content):
    lines = [line.decode("utf-8", "replace") for line in content.splitlines()]
    return [line.removeprefix("﻿") for line in lines[:1]] + lines[1:]


def fields(line):
    matches = re.findall(r'(?:"([^"]*)"|([^;]*));', line + ";")
    return {
        name: quoted or unquoted or None
        for name, (quoted, unquoted) in zip(FIELDS, matches)
    }


def parse_price_file(content):
    """Return the line number and price columns of each row with a valid price."""
    rows = [fields(line) for line in decode_lines(content)]
    if not rows or not HEADERS.items() <= rows[0].items():
        return []
    parsed_rows = [{**row, "price": price(row.get("sale_price"))} for row in rows]
    return [
        (line_no, *map(row.get, PRICE_COLUMNS))
        for line_no, row in enumerate(parsed_rows, start=1)
        if row["price"] is not None
    ]
