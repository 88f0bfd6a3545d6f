"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language has several
centroids, fitted with spherical k-means, and a text is assigned the language of the centroid with the highest cosine
similarity. It is rejected if it is much farther from that centroid than training texts of the same size are.

Document frequencies and rejection thresholds are computed from all training documents. Only k-means runs on a bounded
sample.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    create_map,
    greatest,
    least,
    lit,
    stddev_pop,
    xxhash64,
)

from forecourt.llm.batches import share, utf8_bytes
from forecourt.llm.documents import text_or_empty

UNDETERMINED = "und"
# Caps the size of the broadcast model, which takes half a megabyte per centroid.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
# All letters are in the first four Unicode planes.
_N_CODE_POINTS = 0x40000
_K_MEANS_ITERATIONS = 10
_MIN_TEXTS_PER_CENTROID = 25
# Lower and upper bounds on the rejection threshold, as fractions of the mean cosine similarity.
_THRESHOLD_RANGE = (0.1, 0.5)

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "size": pa.int64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    k-means uses at most ``sample_size`` distinct texts per language, sampled by hash. A text is rejected if its
    distance is more than ``max_deviations`` standard deviations above the mean for its language and size.
    """

    centroids_per_language: int = 4
    sample_size: int = 2000
    max_deviations: float = 4.0


@dataclass(frozen=True)
class Vectorizer:
    """TF-IDF vectorizer for hashed character n-grams.

    ``folding`` lowercases letters and marks and maps all other characters to a space. ``idf`` holds feature weights.
    """

    folding: np.ndarray
    idf: np.ndarray

    @classmethod
    def unweighted(cls) -> "Vectorizer":
        """Create a vectorizer with uniform IDF weights."""
        characters = map(chr, range(_N_CODE_POINTS))
        folded = [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
            for char in characters
        ]
        return cls(np.array(folded, np.uint32), np.ones(_N_FEATURES, np.float32))

    def count(self, text_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and their counts. A text without letters has no features."""
        text = text_bytes.decode(errors="replace")
        if not any(map(str.isalpha, text)):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        codes = self.folding.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
        )
        in_word = codes != _SPACE
        codes = codes[in_word | np.append(True, in_word[:-1])]
        ngrams = [codes * _HASH_FACTOR]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append((ngrams[-1][:-1] + codes[offset:]) * _HASH_FACTOR)
        # Drop space unigrams: they carry no language signal and would inflate the similarity between all texts.
        ngrams[0] = ngrams[0][codes != _SPACE]
        return np.unique(
            np.concatenate(ngrams) >> (32 - _FEATURE_BITS), return_counts=True
        )

    def vector(self, text_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and their L2-normalized TF-IDF weights."""
        features, counts = self.count(text_bytes)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageClassifier:
    """Nearest-centroid classifier. ``centroids`` has one column per centroid, and ``languages`` holds their labels.

    ``limits`` holds the cosine similarity threshold by language and size (the bit length of a text's feature count).
    """

    vectorizer: Vectorizer
    languages: tuple[str, ...]
    centroids: np.ndarray
    limits: dict[str, dict[int, float]]

    @classmethod
    def learn(
        cls, train_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageClassifier":
        """Train a classifier on the ``text`` of rows with a non-null ``lang``. Other columns are ignored.

        Texts without letters are skipped. Duplicate rows count toward the statistics but are deduplicated for k-means.
        """
        spark = train_df.sparkSession
        docs = train_df.select(
            col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
        )
        docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        stats = docs.groupBy("lang").agg(
            F.count("*").alias("n"), approx_count_distinct("text").alias("n_different")
        )
        stats = stats.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
        if len(stats) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

        vectorizer = _fit_idf(docs, sum(row.n for row in stats))
        sample = _sample_per_language(
            docs, {row.lang: row.n_different for row in stats}, config.sample_size
        )
        uncalibrated = cls(
            vectorizer, *_fit_centroids(sample, vectorizer, config), limits={}
        )
        predictions = docs.select(
            uncalibrated.prediction(spark).alias("prediction")
        ).select("prediction.*")
        return replace(
            uncalibrated, limits=_fit_thresholds(predictions, config.max_deviations)
        )

    def prediction(self, spark: SparkSession) -> Column:
        """Classify the ``text`` column into a struct of ``lang``, cosine ``score``, ``size`` and ``rejected``.

        A text that is null or has no letters is labeled ``und``, scores 0 and is rejected. Long texts are not
        truncated, and ties go to the first language by name. If the model has no languages, a text with letters is
        labeled ``und`` but not rejected.
        """
        get_classifier = share(spark, self)

        @arrow_udf("lang string, score double, size bigint, rejected boolean")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(get_classifier().predict, utf8_bytes(texts)), _PREDICTION_TYPE
            )

        return predict(text_or_empty())

    def predict(self, text_bytes: bytes) -> tuple[str, float, int, bool]:
        """Return the ``prediction`` fields for one text. Unseen sizes use the threshold of the next smaller size."""
        features, weights = self.vectorizer.vector(text_bytes)
        size = len(features).bit_length()
        if not size or not self.languages:
            return UNDETERMINED, 0.0, size, not size
        similarities = weights @ self.centroids.take(features, axis=0)
        nearest = similarities.argmax()
        language = self.languages[nearest]
        score = min(float(similarities[nearest]), 1.0)
        thresholds = self.limits.get(language, {})
        threshold = next(
            (
                thresholds[bucket]
                for bucket in range(size, 0, -1)
                if bucket in thresholds
            ),
            0.0,
        )
        return language, score, size, score <= threshold


def drop_unidentified(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Drop the documents that the classifier rejects, preserving all columns. Rows are classified independently."""
    return docs.filter(~classifier.prediction(docs.sparkSession)["rejected"])


def _fit_idf(docs: DataFrame, n_docs: int) -> Vectorizer:
    """Fit IDF weights from document frequencies. Each task emits at most one row per feature."""
    unweighted = Vectorizer.unweighted()
    get_vectorizer = share(docs.sparkSession, unweighted)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_N_FEATURES, np.int64)
        for batch in batches:
            for features, _ in map(get_vectorizer().count, utf8_bytes(batch["text"])):
                frequencies[features] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(frequencies), "n": frequencies[frequencies > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), _N_FEATURES
    )
    return replace(
        unweighted,
        idf=(1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32),
    )


def _sample_per_language(
    docs: DataFrame, n_distinct: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample each language's distinct texts with the lowest ``draw``, a normalized hash of the text.

    Returns somewhat more than ``sample_size`` texts per language, or all of them if there are too few.
    """
    normalized_hash = xxhash64("text") / 2.0**64 + 0.5
    fractions = [
        lit(value)
        for lang, n in n_distinct.items()
        for value in (lang, (1.25 * sample_size + 50) / n)
    ]
    cutoffs = create_map(*fractions).cast("map<string, double>")
    return (
        docs.withColumn("draw", normalized_hash)
        .filter(col("draw") <= cutoffs[col("lang")])
        .distinct()
    )


def _fit_centroids(
    sample: DataFrame, vectorizer: Vectorizer, config: TrainingConfig
) -> tuple[tuple[str, ...], np.ndarray]:
    """Cluster each language's sample in a single task. Return the language labels and the centroids as columns."""
    get_vectorizer = share(sample.sparkSession, vectorizer)

    def cluster_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"][: config.sample_size]
        vectors = [get_vectorizer().vector(text) for text in utf8_bytes(texts)]
        k = min(
            config.centroids_per_language,
            max(len(vectors) // _MIN_TEXTS_PER_CENTROID, 1),
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "centroids": [_spherical_k_means(vectors, k).tobytes()],
            }
        )

    fitted = sorted(
        sample.groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroids binary")
        .collect()
    )
    languages = tuple(
        lang
        for lang, centroids in fitted
        for _ in range(len(centroids) // (4 * _N_FEATURES))
    )
    centroids = np.frombuffer(
        b"".join(centroids for _, centroids in fitted), np.float32
    )
    return languages, centroids.reshape(-1, _N_FEATURES).T.copy()


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Return up to ``k`` unit-length centroids as rows, seeded from the first vectors. Empty clusters are dropped."""
    assignments = range(k)
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros((k, _N_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            (centroids.take(features, axis=1) @ weights).argmax()
            for features, weights in vectors
        ]
    return centroids


def _fit_thresholds(
    predictions: DataFrame, max_deviations: float
) -> dict[str, dict[int, float]]:
    """Compute rejection thresholds by language and size, since short texts score low against every centroid."""
    mean_score = avg("score")
    lower_bound, upper_bound = (fraction * mean_score for fraction in _THRESHOLD_RANGE)
    threshold = greatest(
        lower_bound,
        least(upper_bound, mean_score - max_deviations * stddev_pop("score")),
    )
    thresholds = {}
    for lang, size, value in (
        predictions.groupBy("lang", "size").agg(threshold).collect()
    ):
        thresholds.setdefault(lang, {})[size] = value
    return thresholds
