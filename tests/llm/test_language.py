"""Test the string kernel, kernel ridge regression, and accuracy on held-out documents."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from widelogit.llm.language import (
    LanguageModel,
    NgramVectorizer,
    fit_language_model,
    filter_by_language,
)
from widelogit.llm.queries.classifiers import language_id
from widelogit.llm.reports import reporting
from widelogit.llm.sampling import draw_sample, text_summary_columns

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ba de fi go", "bb": "ku la me ni", "cc": "да не то ми"}


def make_labelled_rows(rows_per_language):
    languages = list(SYLLABLES) * rows_per_language
    return [
        (i, generate_text(i, 40, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def generate_large_alphabet_text(start_code_point, length, seed):
    """Generate synthetic text from a 3,000-letter alphabet with Zipf-distributed frequencies."""
    letters, weights = zip(
        *((chr(start_code_point + rank), 1 / (rank + 1)) for rank in range(3000))
    )
    return "".join(random.Random(seed).choices(letters, weights, k=length))


@pytest.mark.parametrize(
    "window, ones, others",
    [
        (1000, [" banana bread "], [" bandana bréad "]),
        (8, [" banana b", " bread "], [" bandana ", "a bréad "]),
    ],
)
def test_kernel_counts_shared_ngrams_of_all_lengths(monkeypatch, window, ones, others):
    monkeypatch.setattr("widelogit.llm.language.WINDOW_CHARS", window)

    def iter_weighted_ngrams(windows):
        letter_counts = [len(text.replace(" ", "")) for text in windows]
        for text, letter_count in zip(windows, letter_counts):
            ngrams = {
                text[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(text) - n + 1)
            }
            yield ngrams, letter_count / sum(letter_counts) / np.sqrt(len(ngrams))

    left, right = NgramVectorizer(longest=3, bits=22).vectors(
        ["Banana bread", "bandana7brÉad"]
    )
    pairs = itertools.product(iter_weighted_ngrams(ones), iter_weighted_ngrams(others))
    assert left @ right == pytest.approx(
        sum(len(a & b) * x * y for (a, x), (b, y) in pairs)
    )


def test_fit_with_all_texts_as_landmarks_matches_exact_kernel_ridge_regression():
    # A single-word text is identical to its excerpt, so it counts twice in training.
    texts, labels = zip(
        *((text.replace(" ", ""), lang) for _, text, lang in make_labelled_rows(4))
    )
    model = LanguageModel.fit(texts, labels, ridge=0.5)
    x_train, x_test = map(
        model.spectrum.vectors, (texts, [generate_text(seed, 9) for seed in range(5)])
    )
    targets = np.equal.outer(labels, model.languages)
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.25 * np.eye(12), targets)
    )
    assert x_test @ model.weights == pytest.approx(expected, abs=1e-4)


def test_ties_are_broken_by_language_sort_order():
    vectorizer = NgramVectorizer()
    model = LanguageModel(vectorizer, ["aa", "bb"], vectorizer.vectors(["same"] * 2).T)
    assert list(model.classify(["same", "other"])[0]) == ["aa", "aa"]


def test_scores_are_length_invariant_for_large_alphabets():
    alphabet_starts = {"ko": 0xAC00, "zh": 0x4E00}
    texts = [
        generate_large_alphabet_text(start, 1500, seed)
        for seed in range(30)
        for start in alphabet_starts.values()
    ]
    model = LanguageModel.fit(texts, list(alphabet_starts) * 30)
    for lang, start in alphabet_starts.items():
        predictions, scores = model.classify(
            [generate_large_alphabet_text(start, n, 99) for n in (1500, 200_000)]
        )
        assert list(predictions) == [lang, lang]
        assert scores[1] == pytest.approx(scores[0], abs=0.1)
    assert (
        max(
            model.classify(
                [
                    generate_large_alphabet_text(0x20000, 200_000, 0),
                    generate_text(0, 9000),
                ]
            )[1]
        )
        < 0.1
    )


def test_learns_language_with_only_very_long_texts(spark):
    long_texts = [
        (None, generate_text(seed, 140_000, "xy zw qu"), "long") for seed in range(2)
    ]
    assert min(len(text) for _, text, _ in long_texts) > 800_000
    documents = make_documents_df(spark, make_labelled_rows(20) + long_texts, SCHEMA)
    for max_bytes in (24 << 20, 900_000):
        model = fit_language_model(documents, max_bytes=max_bytes)
        predictions, _ = model.classify(
            [generate_text(9, 30, "xy zw qu"), generate_text(9, 30, SYLLABLES["aa"])]
        )
        assert list(predictions) == ["long", "aa"]


def test_fitted_weights_lie_in_span_of_landmarks():
    _, texts, labels = zip(*make_labelled_rows(10))
    model = LanguageModel.fit(texts, labels, landmarks=3)
    landmarks = model.spectrum.vectors(texts[:3]).T
    assert np.linalg.lstsq(landmarks, model.weights)[1] == pytest.approx(0, abs=1e-9)
    assert tuple(model.classify(texts)[0]) == labels


def test_classifies_edge_case_rows_and_rejects_unknown_scripts(spark):
    rows = make_labelled_rows(20)
    rows += [(None, None, "aa"), (1, "x", None)]
    model = fit_language_model(make_documents_df(spark, rows, SCHEMA))
    # Only the end of the long text identifies its language.
    known = [
        (None, "Kula MENI", None),
        rows[0],
        rows[0],
        (7, "1 " * 200_000 + rows[2][1], "aa"),
    ]
    unknown = [
        (8, text, "aa")
        for text in (*EDGE_CASE_TEXTS[:5], "αυτό είναι ένα άλλο αλφάβητο εντελώς")
    ]
    documents = make_documents_df(spark, known + unknown, SCHEMA)

    predictions = [row[0] for row in documents.select(model.predict()).collect()]
    assert [row.lang_pred for row in predictions[:-1]] == [
        "bb",
        "aa",
        "aa",
        "cc",
        *["und"] * 5,
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    with reporting() as report:
        filtered = filter_by_language(documents, model)
        assert filtered.dtypes == documents.dtypes
        assert_rows_equal(filtered.select("doc_id", "text", "lang"), known)
    assert report == {
        "letterless": 5,
        "unrecognized": 1,
        "kept aa": 2,
        "kept bb": 1,
        "kept cc": 1,
    }


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], SCHEMA)
    model = fit_language_model(empty_df)
    assert_rows_equal(filter_by_language(empty_df, model), [])
    assert [list(column) for column in model.classify(["words"])] == [["und"], [0]]


def test_samples_are_bounded_balanced_and_independent_of_row_order(spark):
    rows = [(i, f"text {i:04}", "rare" if i < 5 else "common") for i in range(2000)]
    rows += [*[rows[0]] * 50, (0, "disputed", "rare"), (1, "disputed", "common")]

    def sample_documents(documents, max_bytes):
        candidates = documents.select(
            *text_summary_columns(), F.col("lang").alias("label")
        )
        return draw_sample(documents, candidates, 60, max_bytes)

    texts, labels, _ = sample_documents(make_documents_df(spark, rows, SCHEMA), 10_000)
    assert len(set(texts)) == 60
    assert labels.count("rare") == 5
    assert "disputed" not in texts
    assert (
        sample_documents(make_documents_df(spark, rows[::-1], SCHEMA), 9 * 40)[0]
        == texts[:40]
    )
    assert sorted(
        sample_documents(make_documents_df(spark, rows, SCHEMA), 1).labels
    ) == ["common", "rare"]


def test_accuracy_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in plain.read_rows(data_dir, "documents")
    }
    rows = language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    rows, results = make_labelled_rows(15), []
    relabelled = [
        (i, t, "zz" if zlib.crc32(b"%d" % i) % 3 == 1 else lang) for i, t, lang in rows
    ]
    for input_dir, input_rows in (
        (tmp_path / "true", rows),
        (tmp_path / "altered", relabelled),
    ):
        make_documents_df(spark, input_rows, SCHEMA).write.parquet(
            f"{input_dir}/documents.parquet"
        )
        results.append(language_id(spark, str(input_dir)))
    assert_rows_equal(results[0], results[1].collect(), 1e-5)
