"""Read text that Spark cannot read natively as blocks of complete lines, then split the blocks on the JVM."""

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode_outer, split

from forecourt.functions.text import BYTE_ORDER_MARK

BLOCK_CHARACTERS = 1 << 20

_LINE_END = re.compile(rb"\r\n?|\n")
_PEEK_BYTES = 1 << 16


def _reader(stream: BinaryIO) -> io.TextIOWrapper:
    return io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline=None)


def read_first_line(stream: BinaryIO) -> str | None:
    """Return the first line without its byte order mark or line terminator, or None if the stream is empty."""
    with _reader(stream) as reader:
        line = reader.readline()
    return line.removeprefix(BYTE_ORDER_MARK).removesuffix("\n") if line else None


def open_line_range(file: pa.NativeFile, start: int, end: int) -> BinaryIO:
    """Open a stream over the complete lines that start in a byte range. Each line belongs to exactly one range."""
    aligned_start = _find_next_line_start(file, start)
    aligned_end = _find_next_line_start(file, end)
    return file.get_stream(aligned_start, aligned_end - aligned_start)


def _find_next_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size if there is none."""
    if position == 0:
        return 0
    for offset in range(position - 1, file.size(), _PEEK_BYTES):
        # Read one extra byte to detect a CRLF that spans the buffer boundary.
        line_end = _LINE_END.search(file.read_at(_PEEK_BYTES + 1, offset))
        if line_end and line_end.start() < _PEEK_BYTES:
            return offset + line_end.end()
    return file.size()


def text_blocks(
    stream: BinaryIO, size: int = BLOCK_CHARACTERS, line_no: int = 1
) -> Iterator[dict]:
    """Yield rows of ``first_line_no`` and ``block`` (complete lines joined by LF) from a UTF-8 stream.

    Lines are numbered from ``line_no``. LF, CRLF and CR are all line terminators. Invalid bytes are replaced with
    U+FFFD, and the byte order mark is stripped from line 1.
    """
    with _reader(stream) as reader:
        while text := reader.read(size) + reader.readline():
            block = (
                text.removeprefix(BYTE_ORDER_MARK) if line_no == 1 else text
            ).removesuffix("\n")
            yield {"first_line_no": line_no, "block": block}
            line_no += block.count("\n") + 1


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode ``first_line_no`` and ``block`` into ``line_no`` and ``line_text``. Rows with a null block are kept."""
    lines = blocks.select(
        "*", posexplode_outer(split("block", "\n")).alias("_offset", "line_text")
    )
    return lines.withColumn("line_no", expr("first_line_no + _offset")).drop(
        "first_line_no", "block", "_offset"
    )
