"""Synthetic documents and helpers for the text operator tests."""

import random
import re
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from forecourt.llm.tokenizing import resolve_tokenizer_path

BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
# Column names that the operators use internally, added to inputs to expose name collisions.
CLASHING_COLUMNS = (
    "block component count digest fingerprint held_out ids kept length n_words prediction prefix row row_no score"
    " sequence spans start text_key word _key_hash _right_doc_id _salt a.b"
).split()

load_tokenizer = cache(Tokenizer.from_file)


def generate_text(rng, n_words, vocabulary_size=300):
    """Generate synthetic text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocabulary_size ** rng.random())}" for _ in range(n_words))


def generate_edge_case_documents(seed=1):
    """Return (ID, text) pairs with nulls, duplicates, ties, shared passages, unusual whitespace and a very long text."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    dup_text = generate_text(rng, 400)
    rows = [(100 + i, generate_text(rng, rng.randrange(1, 120))) for i in range(40)]
    rows += [
        (200 + i, f"{generate_text(rng, 20)} {passage}\n{generate_text(rng, 20)}")
        for i in range(3)
    ]
    rows += [
        (1, dup_text),
        (2, dup_text),
        (2, dup_text),
        (None, dup_text),
        (3, f"{dup_text} more"),
        (4, dup_text.upper()),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, " \t\r\n\v\f"),
        (None, None),
        (None, "no id"),
        (None, "no id"),
        (-8, "one"),
    ]
    rows += [
        (9, "same id"),
        (9, "same id, other text"),
        (10, "É é\xa0x \x1c y\0z 中文 😀\N{EM SPACE}a  B"),
    ]
    rows += [
        (11, "again " * 90),
        (12, "x" * 5000),
        (2**62, generate_text(rng, 30_000, 20_000)),
    ]
    rng.shuffle(rows)
    return rows


def documents(spark, rows, columns=("doc_id", "text"), partitions=3):
    """Create a DataFrame with a bigint first column, plus an extra column for each name in ``CLASHING_COLUMNS``."""
    schema = pa.schema(
        [(name, pa.string() if i else pa.int64()) for i, name in enumerate(columns)]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    extra_columns = [
        f"map('a', {i}) AS `{name}`" for i, name in enumerate(CLASHING_COLUMNS)
    ]
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def split_words(text, pattern=r"[^\x20\x09-\x0D]+", lower=False):
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def encode_with_end_token(tokenizer_path, text, end_token_id):
    """Encode the full text with the tokenizers library and append the end token ID."""
    return [
        *load_tokenizer(tokenizer_path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        end_token_id,
    ]


def positions_to_spans(positions):
    """Merge consecutive positions into half-open spans, matching the operators' output format."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def to_sorted_tuples(result):
    """Convert a DataFrame or list of tuples to a sorted list of tuples. Supports array and struct values."""
    if hasattr(result, "toArrow"):
        result = [tuple(row.values()) for row in result.toArrow().to_pylist()]
    return sorted(result, key=repr)
