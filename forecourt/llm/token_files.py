"""Token ids stored as Arrow IPC files, with zero-copy random access to fixed-length sequences and their masks.

A token folder contains the files and a Parquet ``manifest``, which is written last and lists them in order. Each row of
a file is one sequence:

* ``input_ids``: a fixed-size list of unsigned 16-bit ids, or 32-bit ids if the vocabulary requires them;
* ``attention_mask``: a fixed-size list of booleans, false only for the padding in a file's last sequence;
* ``documents``: the ``doc_id``, ``offset`` and ``n_tokens`` of each document that starts in the sequence.

Documents can span sequences, but never files. All record batches in a file except the last have the same number of
rows, so any sequence can be located directly from the file footer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.llm.batches import (
    bounded_batches,
    lists_of,
    offsets_of,
    share,
    slices_of,
)
from forecourt.llm.documents import ROW_KEY, ids_and_texts, text_key
from forecourt.llm.tokenizing import Encoder
from forecourt.locations import Location
from forecourt.operators.sequences import add_running_total

MANIFEST = "manifest"

_MANIFEST_SCHEMA = "part bigint, file_name string, n_tokens bigint, n_sequences bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class BatchShape:
    """The number of tokens per sequence and of sequences per record batch."""

    sequence_length: int = 2048
    batch_sequences: int = 512


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, shape: BatchShape = BatchShape()
) -> None:
    """Tokenize the documents and write their token ids to a new token folder, in ascending ``doc_id`` order.

    Each range partition becomes one file, written one batch at a time. Task retries are idempotent: they rewrite the
    same file. Raises ``FileExistsError`` if the folder is not empty.

    A null or empty text encodes to just the end-of-text id, and long texts are not truncated. Null ids sort first. Rows
    with duplicate ids are all stored, ordered by text hash. Other columns are ignored, and empty input produces no
    token files.
    """
    location = Location.of(docs.sparkSession, folder)
    if location.entries():
        raise FileExistsError(f"{folder} is not empty.")
    get_encoder = share(docs.sparkSession, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_batches = _iter_sequence_batches(batches, get_encoder(), shape)
        if (first_batch := next(sequence_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        entry = {
            "part": partition_id,
            "file_name": f"part-{partition_id:07}.arrow",
            "n_tokens": 0,
            "n_sequences": 0,
        }
        with (location / entry["file_name"]).writing() as stream, pa.ipc.new_file(
            stream, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], sequence_batches):
                writer.write_batch(batch)
                entry["n_tokens"] += batch["attention_mask"].values.true_count
                entry["n_sequences"] += len(batch)
        yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        ids_and_texts(docs, text_key())
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    files = add_running_total(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA),
        [],
        ["part"],
        col("n_tokens"),
        "end",
    )
    manifest = files.selectExpr(
        "file_name", "end - n_tokens AS first_token", "n_tokens", "n_sequences"
    )
    manifest.write.parquet((location / MANIFEST).uri)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the number of tokens in all preceding documents), ``n_tokens``, and ``ids``
    (the token ids as little-endian unsigned 32-bit integers). Padding is not counted.
    """
    location = Location.of(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with (location / entry["file_name"]).open_mapped() as source:
                yield from TokenFile(source).documents(entry["first_token"])

    manifest = spark.read.parquet((location / MANIFEST).literal_glob)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random-access reader for one token file. Sequences are zero-copy views if ``source`` is memory-mapped."""

    def __init__(self, source: pa.NativeFile):
        self._reader = pa.ipc.open_file(source)
        self.shape = BatchShape(
            self._reader.schema.field("input_ids").type.list_size,
            len(self._reader.get_batch(0)),
        )

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self.shape.batch_sequences + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence."""
        batch_index, row_index = divmod(
            range(len(self))[index], self.shape.batch_sequences
        )
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return a copy of the file's token ids in the range ``[start, end)``, which may span sequences and batches."""
        batch_tokens = self.shape.sequence_length * self.shape.batch_sequences
        chunks = []
        for batch_index in range(start // batch_tokens, (end - 1) // batch_tokens + 1):
            batch_ids = self._reader.get_batch(batch_index)[
                "input_ids"
            ].values.to_numpy()
            chunks.append(
                batch_ids[
                    max(start - batch_index * batch_tokens, 0) : end
                    - batch_index * batch_tokens
                ]
            )
        return np.concatenate(chunks, dtype="<u4")

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents as record batches with the output schema of ``read_token_files``."""
        for batch_index in range(self._reader.num_record_batches):
            doc_lists = self._reader.get_batch(batch_index)["documents"]
            doc_ids, offsets, lengths = doc_lists.flatten().flatten()
            if len(doc_ids):
                seq_indices = (
                    batch_index * self.shape.batch_sequences
                    + doc_lists.value_parent_indices().to_numpy()
                )
                starts = seq_indices * self.shape.sequence_length + offsets.to_numpy()
                bounds = offsets_of(lengths.to_numpy())
                ids = slices_of(self.ids(starts[0], starts[0] + bounds[-1]), 4 * bounds)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": first_token + starts,
                        "n_tokens": lengths,
                        "ids": ids,
                    }
                )


def _iter_sequence_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shape: BatchShape
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack the token stream into full record batches, plus a final batch for any remainder."""
    batch_tokens = shape.sequence_length * shape.batch_sequences
    ids = np.empty(0, np.uint16 if encoder.largest_id < 1 << 16 else np.uint32)
    doc_ids = pa.array([], pa.int64())
    bounds = np.zeros(1, np.int64)
    for batch in bounded_batches(batches):
        new_ids, offsets = encoder.encode(batch["text"])
        bounds = np.append(bounds, len(ids) + offsets[1:])
        ids = np.append(ids, new_ids.astype(ids.dtype))
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(bounds[:-1], batch_tokens)
            yield _build_sequence_batch(
                ids[:batch_tokens],
                doc_ids[:n_docs],
                bounds[: n_docs + 1],
                shape.sequence_length,
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[n_docs:]
            bounds = bounds[n_docs:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, bounds, shape.sequence_length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, bounds: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    """Build one record batch of padded sequences. Consecutive ``bounds`` delimit the documents that start in it."""
    padded_ids = np.pad(ids, (0, -len(ids) % seq_len))
    seq_indices, offsets = np.divmod(bounds[:-1], seq_len)
    documents = pa.StructArray.from_arrays(
        [doc_ids, offsets, np.diff(bounds)], ["doc_id", "offset", "n_tokens"]
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded_ids)) < len(ids), seq_len
            ),
            "documents": lists_of(
                documents,
                np.searchsorted(seq_indices, np.arange(len(padded_ids) // seq_len + 1)),
            ),
        }
    )
