"""Save files byte for byte. Folder and file names come from the data, so paths are confined to the output root."""

import hashlib
from collections.abc import Callable
from typing import BinaryIO

from pyspark.sql import SparkSession

from forecourt.locations import Location, read_chunks
from forecourt.operators.per_file import map_files
from forecourt.sources.csv_files import NoCsvFilesError
from forecourt.sources.folders import list_csv_names, repartition_file_names

_MAX_NAME_BYTES = 255
_ESCAPES = str.maketrans({"%": "%25", "/": "%2F", ":": "%3A", "\0": "%00"})
_RESERVED_NAMES = {"": "%", ".": "%2E", "..": "%2E%2E"}


def sanitize_file_name(name: str) -> str:
    """Escape a file name to make it portable and prevent path traversal. Ordinary names are unchanged.

    Distinct names stay distinct. If a name is too long, its middle is replaced with a SHA-256 digest.
    """
    escaped = _RESERVED_NAMES.get(name) or name.translate(_ESCAPES)
    if len(escaped.encode()) <= _MAX_NAME_BYTES:
        return escaped
    return f"{escaped[:32]}%{hashlib.sha256(name.encode()).hexdigest()}{escaped[-12:]}"


def resolve_folder_under_root(root: Location, folder: str) -> Location:
    """Resolve a folder under ``root``: ``/a/b`` maps to ``root/a/b``, and the relative ``a/b`` to ``root/%~/a/b``."""
    first_segment, *segments = folder.split("/")
    if first_segment:
        root = root / "%~" / sanitize_file_name(first_segment)
    for segment in segments:
        root = root / sanitize_file_name(segment)
    return root


def save_new_file(target: Location, open_source: Callable[[], BinaryIO]) -> bool:
    """Save a stream unless ``target`` exists, and return whether ``target`` now matches the source content.

    This makes task retries and job restarts idempotent, and never overwrites an existing file.
    """
    if target.exists():
        return _compute_digest(target.open()) == _compute_digest(open_source())
    target.write(read_chunks(open_source()))
    return True


def _compute_digest(stream: BinaryIO) -> bytes:
    digest = hashlib.sha256()
    for chunk in read_chunks(stream):
        digest.update(chunk)
    return digest.digest()


def copy_csv_files(spark: SparkSession, source_folder: str, target_folder: str) -> int:
    """Copy CSV files between folders in parallel, overwriting files with the same name. Return the number copied."""
    source = Location.of(spark, source_folder)
    target = Location.of(spark, target_folder)

    def copy_file(file_name: str) -> list[dict]:
        (target / file_name).write(read_chunks((source / file_name).open()))
        return [{"file_name": file_name}]

    n_files = map_files(
        repartition_file_names(list_csv_names(spark, source)),
        copy_file,
        "file_name string",
    ).count()
    if not n_files:
        raise NoCsvFilesError(f"{source_folder} holds no CSV file.")
    return n_files
