"""Access to individual files on shared storage that Spark's readers and writers cannot address by name."""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3"}


def read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Read a stream to EOF in chunks of at most ``CHUNK_BYTES``, then close it."""
    with stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


@dataclass(frozen=True)
class Location:
    """A file or folder, addressed by ``uri`` in Spark and by ``path`` in Arrow. Serializable for use in tasks."""

    uri: str
    storage: fs.FileSystem
    path: str

    @classmethod
    def of(cls, spark: SparkSession, uri: str) -> "Location":
        """Resolve ``uri`` as Spark does: a path without a scheme uses the session's default file system."""
        if not _URI.fullmatch(uri):
            default_fs = spark.sql("SET fs.defaultFS").first().value
            if default_fs.startswith("file:"):
                uri = "file:" + os.path.abspath(uri)
            elif uri.startswith("/"):
                uri = default_fs.rstrip("/") + uri
            else:
                raise ValueError(f"Paths on {default_fs} must be absolute: {uri}")
        scheme, authority, path = _URI.fullmatch(uri).groups("")
        filesystem, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return cls(uri.rstrip("/"), filesystem, root.rstrip("/") + path.rstrip("/"))

    def __truediv__(self, name: str) -> "Location":
        return Location(f"{self.uri}/{name}", self.storage, f"{self.path}/{name}")

    def beside(self, name: str) -> "Location":
        """Return the sibling location with the given name."""
        return (
            Location(
                self.uri.rpartition("/")[0], self.storage, self.path.rpartition("/")[0]
            )
            / name
        )

    @property
    def literal_glob(self) -> str:
        """``uri`` escaped for Spark's readers, which treat every path as a glob pattern."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    def info(self) -> fs.FileInfo:
        """Return the file type, size and modification time of this path."""
        return self.storage.get_file_info(self.path)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.info().type != fs.FileType.NotFound

    def entries(self) -> list[fs.FileInfo]:
        """List this folder's entries, sorted by path. A missing folder is treated as empty."""
        selector = fs.FileSelector(self.path, allow_not_found=True)
        return sorted(
            self.storage.get_file_info(selector), key=lambda entry: entry.path
        )

    def scan(self) -> Iterator[fs.FileInfo]:
        """Yield this folder's entries in any order. Local listings are streamed; Arrow loads remote ones in full."""
        if not isinstance(self.storage, fs.LocalFileSystem) or not self.exists():
            yield from self.entries()
            return
        with os.scandir(self.path or "/") as dir_entries:
            entries = (self.storage.get_file_info(entry.path) for entry in dir_entries)
            yield from (
                entry for entry in entries if entry.type != fs.FileType.NotFound
            )

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        self.storage.create_dir(self.path)

    def open(self) -> BinaryIO:
        """Open this file for reading raw bytes, without decompression."""
        return self.storage.open_input_stream(self.path, compression=None)

    def open_seekable(self) -> pa.NativeFile:
        """Open this file for random-access reads."""
        return self.storage.open_input_file(self.path)

    def open_mapped(self) -> pa.NativeFile:
        """Like ``open_seekable``, but memory-map local files for zero-copy reads."""
        return (
            pa.memory_map(self.path)
            if isinstance(self.storage, fs.LocalFileSystem)
            else self.open_seekable()
        )

    def read(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        return b"".join(read_chunks(self.open()))

    @contextmanager
    def writing(self) -> Iterator[BinaryIO]:
        """Yield a stream that creates or overwrites this file via a temporary file, moved into place on success."""
        folder = self.path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        self.storage.create_dir(folder)
        with self.storage.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self.storage.move(temp_path, self.path)

    def write(self, chunks: Iterable[bytes]) -> None:
        """Create or overwrite this file with the given bytes."""
        with self.writing() as stream:
            for chunk in chunks:
                stream.write(chunk)
