"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. The first four stages only filter
rows, preserving the schema and values. The first stage drops null and empty texts, since they have no language. IDs
may be null or non-unique, identical rows are treated like any other duplicates, and empty input yields empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.language_id import LanguageClassifier, drop_unidentified
from forecourt.llm.queries import packing_list, read_text_table
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.session import build_session
from forecourt.workspace import new_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents, then drop documents with no letters or no close match."""
    return drop_unidentified(docs, LanguageClassifier.learn(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest ID. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents by SimHash fingerprint, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark in ``sf_dir``."""
    return drop_contaminated(
        docs,
        read_text_table(spark, sf_dir, "benchmark"),
        window=13,
        contaminated_percent=5,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its position and token IDs."""
    return packing_list(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to a subdirectory named after the stage, then read back for the next
    stage. Results go under ``output``, a new directory, or under the session's shared directory by default.
    """
    output_dir = output or new_folder(spark, "corpus")
    docs = read_text_table(spark, sf_dir)
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
