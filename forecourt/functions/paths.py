"""File path components and suffixes. Suffix matching is case-sensitive, so ``.CSV`` is not treated as CSV."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, substring_index

CSV = ".csv"
ZIP = ".zip"
PARTIAL_SUFFIX = ".part"


def name_of(path: Column) -> Column:
    """Return the base name of the path (the part after the last slash)."""
    return substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Return the parent folder, or an empty string if the path has no slash."""
    return left(path, length(path) - length(name_of(path)) - 1)


def is_finished_download(path: Column) -> Column:
    """Return whether the path has a CSV or ZIP suffix."""
    return path.endswith(CSV) | path.endswith(ZIP)
