"""Tests for language identification: held-out accuracy, rejection and edge cases. All languages are synthetic."""

import random
import zlib

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.language_id import (
    MAX_LANGUAGES,
    LanguageClassifier,
    TrainingConfig,
    drop_unidentified,
)
from tests.llm.support import to_sorted_tuples, documents
from tests.support import read_table_rows

COLUMNS = ("doc_id", "text", "lang")
# The language "two" is written in two scripts.
SYLLABLES = {
    "one": ["ka ki ku ta to na mi ro".split()],
    "two": ["sch ung ver ber eit lich".split(), "ша ни во ст ра пр".split()],
}


def generate_text(rng, syllables, n_words=60):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(6)
    rows = [
        (None, generate_text(rng, rng.choice(SYLLABLES[lang])), lang)
        for lang in [*SYLLABLES] * 120
    ]
    return [
        *rows,
        *rows[:1] * 100,
        (1, None, "one"),
        (2, "123", "digits"),
        (3, "zzz zzz", None),
    ]


@pytest.fixture(scope="module")
def classifier(spark, labelled):
    return LanguageClassifier.learn(documents(spark, labelled, COLUMNS))


def predict_languages(spark, classifier, texts):
    docs_df = documents(spark, list(enumerate(texts))).orderBy("doc_id")
    return [row[0] for row in docs_df.select(classifier.prediction(spark)).collect()]


def test_learns_separate_centroids_per_script(spark, classifier):
    rng = random.Random(7)
    cases = [
        (lang, generate_text(rng, script))
        for lang, scripts in SYLLABLES.items()
        for script in scripts * 10
    ]
    cases += [
        ("one", cases[0][1].upper()),
        ("one", "kaki"),
        ("one", generate_text(rng, SYLLABLES["one"][0], 200_000)),
    ]
    predictions = predict_languages(spark, classifier, [text for _, text in cases])

    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.75 < row.score <= 1 for row in predictions[:30])
    assert (
        set(classifier.languages) == set(SYLLABLES)
        and classifier.languages.count("two") > 1
    )
    assert np.allclose(np.linalg.norm(classifier.centroids, axis=0), 1, atol=1e-4)


def test_long_text_is_not_truncated(spark, classifier):
    rng = random.Random(8)
    text = "ka " * 50_000 + generate_text(rng, SYLLABLES["two"][0], 5000)
    assert predict_languages(spark, classifier, [text])[0].lang == "two"


def test_rejects_unknown_languages_and_non_alphabetic_texts(
    spark, classifier, labelled
):
    rng = random.Random(9)
    unknown_lang_texts = [
        generate_text(rng, "λα με πο ξι".split()),
        generate_text(rng, "qwy xz pfj dow gyp".split()),
    ]
    non_alpha_texts = [None, "", " \n", "12 + 3 = 15 😀", "\N{COMBINING ACUTE ACCENT}"]
    predictions = predict_languages(
        spark, classifier, unknown_lang_texts + non_alpha_texts
    )
    assert all(row.lang in SYLLABLES and row.rejected for row in predictions[:2])
    assert {(row.lang, row.score, row.rejected) for row in predictions[2:]} == {
        ("und", 0, True)
    }

    valid_rows = [(None, labelled[0][1]), (None, labelled[0][1]), (1, labelled[1][1])]
    docs_df = documents(
        spark, valid_rows + [(1, text) for text in unknown_lang_texts + non_alpha_texts]
    )
    identified_df = drop_unidentified(docs_df, classifier)
    assert identified_df.dtypes == docs_df.dtypes and to_sorted_tuples(
        identified_df.select("doc_id", "text")
    ) == to_sorted_tuples(valid_rows)


def test_model_is_independent_of_row_order_ids_and_partitioning(spark, labelled):
    renumbered_rows = [
        (doc_id, *row[1:]) for doc_id, row in enumerate(reversed(labelled))
    ]
    first_model = LanguageClassifier.learn(
        documents(spark, labelled, COLUMNS), TrainingConfig(sample_size=50)
    )
    second_model = LanguageClassifier.learn(
        documents(spark, renumbered_rows, COLUMNS, partitions=7),
        TrainingConfig(sample_size=50),
    )
    assert np.array_equal(first_model.centroids, second_model.centroids)
    assert len(first_model.languages) == 4


def test_breaks_ties_alphabetically_by_language(spark):
    classifier = LanguageClassifier.learn(
        documents(spark, [(1, "same", "b"), (2, "same", "a")], COLUMNS)
    )
    assert predict_languages(spark, classifier, ["same"])[0].lang == "a"


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled", None)]])
def test_model_without_labels_rejects_only_non_alphabetic_texts(spark, rows):
    predictions = predict_languages(
        spark, LanguageClassifier.learn(documents(spark, rows, COLUMNS)), ["words", "1"]
    )
    assert [(row.lang, row.score, row.rejected) for row in predictions] == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_raises_on_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        LanguageClassifier.learn(
            documents(
                spark,
                [(1, "a", str(lang)) for lang in range(MAX_LANGUAGES + 1)],
                COLUMNS,
            )
        )


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(larger_sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, larger_sample_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == sorted(
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in docs_by_id
    )
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01
