"""Tests for the string kernel against reference n-gram sets, and for the language classifier on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import language
from cupel.llm.language import fit_language_classifier, extract_distinct_ngrams
from cupel.llm.queries import document_languages, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import make_df, rows_of

# Synthetic test data.
EXAMPLES = [
    ("the weather is rather nice this evening", "en"),
    ("she thought that they would leave with the others", "en"),
    ("das wetter ist heute abend ziemlich schön", "de"),
    ("sie dachte dass die anderen nicht gehen würden", "de"),
    ("сегодня вечером довольно хорошая погода", "ru"),
    ("она думала что они уйдут вместе с другими", "ru"),
]
LABELLED_SCHEMA = "text string, lang string"


def ngrams(text, max_length=4):
    data = f" {text}".encode()
    return {
        data[start : start + size]
        for size in range(1, max_length + 1)
        for start in range(len(data) - size + 1)
    }


def cosine_kernel(left_texts, right_texts):
    left_ngrams, right_ngrams = (
        [ngrams(text) for text in texts] for texts in (left_texts, right_texts)
    )
    return np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@pytest.mark.parametrize("copies", [1, 400])
def test_extracts_each_distinct_ngram_once(monkeypatch, copies):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 50 * copies)
    texts = ["", "aaaa aaaa", *(text for text, _ in EXAMPLES)] * copies
    assert np.diff(extract_distinct_ngrams(pa.array(texts), 4)[1]).tolist() == [
        len(ngrams(text)) for text in texts
    ]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_texts = [text for text, _ in EXAMPLES]
    test_texts = ["they think it is nice", "die anderen gehen heute", "хорошая дума"]
    targets = np.array(
        [[lang == label for label in ("de", "en", "ru")] for _, lang in EXAMPLES]
    )
    expected_scores = cosine_kernel(test_texts, train_texts) @ np.linalg.solve(
        cosine_kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)),
        targets,
    )
    invalid_rows = [(None, "en"), ("123", "xx"), ("no language", None)]
    classifier = fit_language_classifier(
        make_df(spark, EXAMPLES * 2 + invalid_rows, LABELLED_SCHEMA), ridge=0.1
    )
    predictions = rows_of(
        classifier.predict(documents(spark, enumerate(test_texts))).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert [row[1] for row in predictions] == ["en", "de", "ru"]
    assert [row[2] for row in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=1e-6
    )


def test_handles_edge_case_rows(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀")]).withColumnRenamed(
        "key", "score"
    )
    predictions_df = fit_language_classifier(
        make_df(spark, EXAMPLES, LABELLED_SCHEMA)
    ).predict(docs)
    assert rows_of(predictions_df.drop("lang_pred", "score")) == rows_of(
        docs.drop("score")
    )
    for row in predictions_df.collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (("de", "en", "ru") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter


def test_handles_empty_input(spark):
    classifier = fit_language_classifier(make_df(spark, [], LABELLED_SCHEMA))
    assert classifier.predict(documents(spark, [])).isEmpty()
    assert rows_of(
        classifier.predict(documents(spark, [(1, "text")])).select("lang_pred", "score")
    ) == [("und", 0)]


def test_held_out_accuracy(spark, corpus):
    predictions_df = document_languages(spark, corpus).join(
        read_table(spark, corpus, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.filter("held_out").collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
