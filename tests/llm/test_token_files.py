"""Tests that token IDs match full-text encoding by the tokenizers library and round-trip through Arrow files."""

import pickle
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from forecourt.llm import queries
from forecourt.llm.token_files import (
    BatchShape,
    TokenFile,
    read_token_files,
    write_token_files,
)
from forecourt.llm.tokenizing import Encoder
from tests.llm.support import (
    BYTE_BPE,
    WORD_BPE,
    to_sorted_tuples,
    documents,
    encode_with_end_token,
    generate_edge_case_documents,
)
from tests.support import read_table_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x85\xa0,.!?'sStaZ19éßΣİ中😀",
    "\N{EM SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
]
get_encoder = cache(Encoder)


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_fragment_encoding_matches_full_text_encoding(path, texts):
    assert encode(get_encoder(path, 7), texts) == [
        encode_with_end_token(path, text, 7) for text in texts
    ]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
def test_token_ids_match_for_any_character_before_a_fragment_boundary(
    path, monkeypatch
):
    monkeypatch.setattr("forecourt.llm.tokenizing.MEMO_BYTES", 0)
    texts = [
        f"a {chr(codepoint)} \n {chr(codepoint)}{chr(codepoint)}  b{chr(codepoint)}, c.{chr(codepoint)}"
        for codepoint in range(0x3100)
    ]
    assert encode(get_encoder(path, 7), texts) == [
        encode_with_end_token(path, text, 7) for text in texts
    ]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
def test_special_tokens_can_be_encoded_as_text_after_pickling(path):
    tokenizer = Tokenizer.from_file(path)
    text = "One<|endoftext|>two, <|endoftext|> three"
    tokenizer.encode_special_tokens = True
    (ids,) = encode(
        pickle.loads(pickle.dumps(Encoder(path, 7, special_as_text=True))), [text]
    )
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
    assert tokenizer.token_to_id("<|endoftext|>") not in ids


def test_falls_back_to_full_text_when_tokenizer_does_not_support_fragments(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    path = str(tmp_path / "prefixing.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    texts = ["One, two.\nThree", ""]
    assert encode(Encoder(path, 0), texts) == [
        encode_with_end_token(path, text, 0) for text in texts
    ]


@pytest.mark.parametrize(
    ("shape", "end_id"),
    [(BatchShape(), 0), (BatchShape(7, 3), 70_000)],
    ids=["usual", "tiny and wide"],
)
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, as_on_a_cluster, tmp_path, shape, end_id
):
    rows = generate_edge_case_documents()
    write_token_files(
        documents(spark, rows), str(tmp_path), get_encoder(BYTE_BPE, end_id), shape
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [
            (doc_id, encode_with_end_token(BYTE_BPE, text, end_id))
            for doc_id, text in rows
        ]
    )
    assert actual == sorted(actual, key=lambda row: (row[0] is not None, row[0]))
    assert [row.start for row in stored_rows] == list(
        accumulate((len(ids) for _, ids in actual[:-1]), initial=0)
    )
    assert len(list(tmp_path.glob("*.arrow"))) > 1


def test_sequences_are_zero_copy_views_of_the_file(spark, tmp_path):
    rows = [(doc_id, "some words " * doc_id) for doc_id in range(12)]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        get_encoder(BYTE_BPE, 0),
        BatchShape(16, 4),
    )
    ids = [
        token for _, text in rows for token in encode_with_end_token(BYTE_BPE, text, 0)
    ]
    (path,) = tmp_path.glob("*.arrow")

    with pa.memory_map(str(path)) as source:
        mapped_buffer = source.read_buffer()
        token_file = TokenFile(source)
        assert len(token_file) == -(-len(ids) // 16)
        for index in reversed(range(len(token_file))):
            sequence, mask = token_file[index]
            unpadded_ids = ids[16 * index : 16 * index + 16]
            assert sequence.tolist() == unpadded_ids + [0] * (16 - len(unpadded_ids))
            assert mask.to_pylist() == [
                position < len(unpadded_ids) for position in range(16)
            ]
            for address in (sequence.ctypes.data, mask.buffers()[1].address):
                assert (
                    mapped_buffer.address
                    <= address
                    < mapped_buffer.address + mapped_buffer.size
                )
        with pytest.raises(IndexError):
            token_file[len(token_file)]


def test_empty_input_writes_no_token_files_and_reusing_output_dir_raises(
    spark, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), get_encoder(BYTE_BPE, 0))
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.arrow")
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(1, "a")]), str(tmp_path), get_encoder(BYTE_BPE, 0)
        )


def test_sample_data_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode_with_end_token(BYTE_BPE, row["text"], 0), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(
        queries.stored_token_ids(spark, sample_dir)
    ) == to_sorted_tuples(expected)
