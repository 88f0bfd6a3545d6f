"""End-to-end pipeline tests: each stage drops exactly the test rows designed to trigger it."""

import random

import numpy as np

import corpus_pipeline
from tests.llm.support import (
    WORD_BPE,
    to_sorted_tuples,
    documents,
    encode_with_end_token,
)

COLUMNS = ("doc_id", "text", "lang")


def generate_text(rng, n_words):
    syllables = "ka ki ku ta to na mi ro sa be do lu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def run_pipeline(spark, data_dir, document_rows, benchmark_rows):
    documents(spark, document_rows, COLUMNS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, benchmark_rows, ("item_id", "text")).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(11)
    clean_rows = [
        (doc_id, generate_text(rng, 1500), "one")
        for doc_id in [*range(100, 130), 129, None]
    ]
    clean_rows[5] = (*clean_rows[5][:2], None)
    benchmark_text = generate_text(rng, 100)
    rejects_by_stage = {
        "language_id": [
            (1, None, "one"),
            (2, "", None),
            (3, "4 8 15", "one"),
            (4, "ξένη γλώσσα εδώ " * 300, None),
        ],
        "exact_dedup": [
            (5, *clean_rows[0][1:]),
            (None, *clean_rows[0][1:]),
            clean_rows[1],
        ],
        "simhash_near_dedup": [
            (206, clean_rows[2][1] + " ka", "one"),
            (207, clean_rows[3][1].upper(), "one"),
        ],
        "decontamination": [(8, f"{generate_text(rng, 1400)} {benchmark_text}", "one")],
    }
    pieces_df = run_pipeline(
        spark,
        tmp_path,
        clean_rows + sum(rejects_by_stage.values(), []),
        [(1, benchmark_text), (2, None)],
    )

    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        del rejects_by_stage[stage_name]
        output_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert output_df.dtypes == input_dtypes
        assert to_sorted_tuples(output_df.select(*COLUMNS)) == to_sorted_tuples(
            clean_rows + sum(rejects_by_stage.values(), [])
        )

    encoded = [
        (doc_id, encode_with_end_token(WORD_BPE, text, 1))
        for doc_id, text, _ in clean_rows
    ]
    packed_tokens = [
        (piece.doc_id, piece.doc_tokens, *pair)
        for piece in pieces_df.collect()
        for pair in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ]
    assert to_sorted_tuples(packed_tokens) == to_sorted_tuples(
        [(doc, len(ids), *pair) for doc, ids in encoded for pair in enumerate(ids)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()


def test_every_stage_accepts_invalid_utf8(spark, sample_dir):
    # Deliberately invalid UTF-8: a letter, a lone continuation byte and a truncated sequence.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'618020E282' AS STRING) AS text, 'one' AS lang"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, sample_dir).count() == 1
