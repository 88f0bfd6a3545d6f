"""Queries that run the operators on a data directory, reducing texts and token ids to digests for easy comparison.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``) and ``benchmark.parquet`` (``item_id``,
``text``). Tokenizer files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.documents import is_in_fold, text_or_empty
from forecourt.llm.exact_dedup import find_exact_duplicates
from forecourt.llm.language_id import LanguageClassifier
from forecourt.llm.language_model import InterpolatedModel
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.packing import pack_documents, explode_pieces
from forecourt.llm.simhash import find_near_duplicates
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.tokenizing import Encoder, resolve_tokenizer_path
from forecourt.sources.tables import table_path
from forecourt.workspace import new_folder


def read_text_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an interpolated trigram model trained on six of seven folds."""
    return InterpolatedModel(
        read_text_table(spark, data_dir), held_out=is_in_fold(7, 2), order=3
    ).scores()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_text_table(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write byte-level BPE token ids to Arrow files, read them back and return each document's offset and checksum."""
    output_dir = output or new_folder(spark, "tokens")
    encoder = Encoder(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    write_token_files(read_text_table(spark, data_dir), output_dir, encoder)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the smallest id in its component (Hamming distance <= 4)."""
    groups = find_near_duplicates(
        read_text_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category, and the matched sentence identifiers."""
    return scan_licenses(read_text_table(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "category",
        array_join("sentences", " ").alias("sentences"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the largest id among documents with identical text."""
    digest = {"text_sha256": sha2(text_or_empty(), 256)}
    return find_exact_duplicates(read_text_table(spark, data_dir), carry=digest).drop(
        "text_key"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    docs = read_text_table(spark, data_dir)
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return find_contamination(
        docs, benchmark, window=13, contaminated_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return packing_list(read_text_table(spark, data_dir), tokenizer_dir).drop("ids")


def packing_list(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents' word-level BPE token ids and return each piece with its position, checksum and ids."""
    encoder = Encoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    pieces = explode_pieces(pack_documents(docs, encoder, capacity=2048)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained on four of five folds."""
    docs = read_text_table(spark, data_dir)
    held_out = is_in_fold(5, 0)
    prediction = LanguageClassifier.learn(docs.filter(~held_out)).prediction(spark)
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    ).select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
        "prediction.rejected",
    )
