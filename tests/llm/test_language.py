"""Tests for language identification against a reference kernel and on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    documents,
    prose,
    table,
    with_extra_columns,
)
from tripflow.llm.language import NgramFeaturizer, fit_language_model, with_language

DOC_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = sorted(SYLLABLES)
EXAMPLES = [(n, prose(n, 30, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(60)]


def reference_kernel(left: str, right: str, max_n: int = 3) -> float:
    a, b = (
        {
            text[start : start + n]
            for n in range(1, max_n + 1)
            for start in range(len(text) - n + 1)
        }
        for text in (f" {left.lower()} ", f" {right.lower()} ")
    )
    return len(a & b) / (len(a) * len(b)) ** 0.5


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [
        (60, None, "void"),
        (61, "123", "void"),
        (62, "abc", None),
        (None, "abc", "void"),
    ]
    training_df = with_extra_columns(
        table(spark, DOC_SCHEMA, EXAMPLES * 2 + invalid_examples), "label", "draw"
    )
    return fit_language_model(training_df, landmarks=15)


def test_feature_dot_products_match_blended_presence_kernel():
    texts = ["Banana", "bandana", "шока", "", "a"]
    features = list(NgramFeaturizer(longest=3).features(pa.array(texts)))
    ngrams = np.unique(np.concatenate(features))
    vectors = np.array(
        [
            np.isin(ngrams, doc_ngrams) / len(doc_ngrams) ** 0.5
            for doc_ngrams in features
        ]
    )
    expected = np.array([[reference_kernel(a, b) for a in texts] for b in texts])
    assert vectors @ vectors.T == pytest.approx(expected, abs=1e-6)


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    featurizer = NgramFeaturizer(longest=3)
    texts = [text for _, text, _ in EXAMPLES[:12]]
    fitted_model = fit_language_model(
        table(spark, DOC_SCHEMA, EXAMPLES[:12]), ridge=0.1, spectrum=featurizer
    )
    gram = np.array([[reference_kernel(a, b) for a in texts] for b in texts])
    coefficients = np.linalg.solve(
        gram + 0.1 * np.eye(12), np.eye(3)[np.arange(12) % 3]
    )
    unseen_text = prose(99, 10)
    expected = (
        np.array([reference_kernel(unseen_text, text) for text in texts]) @ coefficients
    )
    assert fitted_model.outputs(pa.array([unseen_text]))[0] == pytest.approx(
        expected, abs=1e-3
    )


def test_classifies_unseen_texts_without_truncation(spark, model):
    texts = [prose(100 + n, 5, LANGUAGES[n % 3]) for n in range(30)]
    texts.append("7 " * 200_000 + prose(0, 30, LANGUAGES[0]))
    rows = collect_sorted(with_language(documents(spark, texts), model))
    assert [row["lang_pred"] for row in rows] == [LANGUAGES[n % 3] for n in range(31)]
    assert model.languages == tuple(LANGUAGES)


def test_unseen_ngrams_in_long_text_do_not_affect_predictions(spark, model):
    # Synthetic noise in a script that is absent from the training examples.
    noise = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FFF, 50_000)))
    texts = [prose(200, 30, language) for language in LANGUAGES]
    docs = documents(spark, texts + [f"{text} {noise}" for text in texts])
    rows = collect_sorted(with_language(docs, model))
    assert [row["lang_pred"] for row in rows] == LANGUAGES * 2
    scores = [row["score"] for row in rows]
    assert scores[3:] == pytest.approx(scores[:3], abs=1e-3)


def test_edge_case_rows_preserve_columns_and_get_valid_predictions(spark, model):
    docs = with_extra_columns(documents(spark, EDGE_CASE_TEXTS), "SCORE", "lang_pred")
    predictions_df = with_language(docs.union(docs), model)
    assert predictions_df.columns == ["doc_id", "text", "a.b", "lang_pred", "score"]
    rows = collect_sorted(predictions_df)
    assert rows[::2] == rows[1::2] and len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letters and 0 <= row[
            "score"
        ] <= has_letters


def test_empty_tables(spark, model):
    assert with_language(documents(spark, []), model).count() == 0
    empty_model = fit_language_model(table(spark, DOC_SCHEMA, []))
    assert_rows(
        with_language(documents(spark, ["word"]), empty_model),
        [(0, "word", "und", 0.0)],
    )
