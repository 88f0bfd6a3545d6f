"""Extract files from downloads. A download is a plain CSV file or a ZIP archive.

Archives are not splittable, so work is parallelized per download, and members are streamed rather than fully extracted.
An archive is valid only if all its members decompress with the correct checksum. A corrupt one does not fail the others.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from forecourt.functions.paths import CSV, ZIP
from forecourt.locations import read_chunks
from forecourt.operators.joins import Lookup
from forecourt.operators.per_file import map_files, repartition_files
from forecourt.sources.text_blocks import explode_blocks, read_first_line, text_blocks

# Exceptions raised by truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class ArchiveMember:
    """A file in a download. ``number`` is its 1-based position in the archive, or 0 for a plain CSV download."""

    number: int
    name: str
    size: int
    open: Callable[[], BinaryIO]


def archive_members(
    payload: bytes | None, verify: bool = True
) -> list[ArchiveMember] | None:
    """Return an archive's files in listed order, excluding directories, or None if it is unreadable.

    If ``verify`` is true, decompress each member once to validate its checksum.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
        entries = [
            entry for entry in archive.infolist() if not entry.filename.endswith("/")
        ]
        sizes = [
            (
                sum(map(len, read_chunks(archive.open(entry))))
                if verify
                else entry.file_size
            )
            for entry in entries
        ]
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return [
        ArchiveMember(member_no, entry.filename, size, partial(archive.open, entry))
        for member_no, (entry, size) in enumerate(zip(entries, sizes), start=1)
    ]


def get_csv_members(
    file_name: str, payload: bytes, verify: bool = True
) -> list[ArchiveMember] | None:
    """Return the CSV files in a download, or None if it is an unreadable archive."""
    if file_name.endswith(CSV):
        return [ArchiveMember(0, file_name, len(payload), partial(io.BytesIO, payload))]
    members = archive_members(payload, verify) if file_name.endswith(ZIP) else []
    return (
        None
        if members is None
        else [member for member in members if member.name.endswith(CSV)]
    )


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the highest ``download_id`` for each ``url``, without reading payloads."""
    return downloads.groupBy("url").agg(F.max("download_id").alias("download_id"))


def filter_downloads_by_id(downloads: DataFrame, download_ids: DataFrame) -> DataFrame:
    """Return the downloads listed in ``download_ids``. Payloads are not shuffled if the IDs can be broadcast."""
    return Lookup(download_ids.select("download_id").distinct()).join_unsalted(
        downloads, ["download_id"], "left_semi"
    )


def list_csv_members(downloads: DataFrame) -> DataFrame:
    """Return one row per CSV file in each download: ``member_no``, 1-based ``file_no``, ``size_bytes`` and ``header``.

    A download that yields no CSV files gets one row with ``file_no`` 0 and a ``problem`` code: ``no_download`` (null
    payload), ``bad_archive`` or ``no_csv``.
    """

    def list_members(
        download_id: int, file_name: str, payload: bytes | None
    ) -> Iterator[dict]:
        error_row = {"download_id": download_id, "file_no": 0}
        if payload is None:
            yield {**error_row, "problem": "no_download"}
        elif (members := get_csv_members(file_name, payload)) is None:
            yield {**error_row, "problem": "bad_archive"}
        elif not members:
            yield {**error_row, "problem": "no_csv"}
        else:
            for file_no, member in enumerate(members, start=1):
                member_fields = {
                    "download_id": download_id,
                    "member_no": member.number,
                    "file_no": file_no,
                }
                yield {
                    **member_fields,
                    "size_bytes": member.size,
                    "header": read_first_line(member.open()),
                }

    return map_files(
        _repartition_payloads(downloads),
        list_members,
        "download_id bigint, member_no int, file_no int, size_bytes bigint, header string, problem string",
    )


def read_csv_member_blocks(downloads: DataFrame, members: DataFrame) -> DataFrame:
    """Read ``members`` already verified by ``list_csv_members`` as text blocks for ``explode_blocks``."""

    def read_members(
        download_id: int, file_name: str, payload: bytes, file_nos: list[int]
    ) -> Iterator[dict]:
        csv_members = get_csv_members(file_name, payload, verify=False)
        for member in (csv_members[file_no - 1] for file_no in file_nos):
            member_fields = {"download_id": download_id, "member_no": member.number}
            yield from (
                {**member_fields, **block} for block in text_blocks(member.open())
            )

    # Each collected list is bounded by the number of files in a single archive.
    files_by_download = Lookup(
        members.groupBy("download_id").agg(collect_list("file_no").alias("file_nos"))
    )
    return map_files(
        files_by_download.join_unsalted(
            _repartition_payloads(downloads), ["download_id"]
        ),
        read_members,
        "download_id bigint, member_no int, first_line_no bigint, block string",
    )


def expand_archives(downloads: DataFrame) -> DataFrame:
    """Return one row per line of each ZIP member. An unreadable archive yields a single row with ``is_error`` set."""

    def extract_blocks(download_id: int, payload: bytes | None) -> Iterator[dict]:
        members = archive_members(payload)
        if members is None:
            yield {"download_id": download_id, "member_no": 0}
        for member in members or []:
            member_fields = {
                "download_id": download_id,
                "member_no": member.number,
                "member_name": member.name,
            }
            yield from (
                {**member_fields, **block} for block in text_blocks(member.open())
            )

    blocks = map_files(
        _repartition_payloads(downloads.filter(col("file_name").endswith(ZIP))).drop(
            "file_name"
        ),
        extract_blocks,
        "download_id bigint, member_no int, member_name string, first_line_no bigint, block string",
    )
    return explode_blocks(blocks).selectExpr(
        "download_id",
        "member_no",
        "coalesce(line_no, 0) AS line_no",
        "member_name",
        "line_text",
        "member_no = 0 AS is_error",
    )


def _repartition_payloads(downloads: DataFrame) -> DataFrame:
    return repartition_files(
        downloads.select("download_id", "file_name", "payload"), "download_id"
    )
