"""Tests for the positive-unlabelled toxicity classifier, evaluated on held-out texts. The insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cupel.llm.queries import document_toxicity, in_fold, read_table
from cupel.llm.toxicity import (
    SparseCounts,
    DesignMatrix,
    fit_toxicity_classifier,
    minimise_risk,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words
from tests.support import rows_of


def make_synthetic_rows(seed, num_rows, toxic_every):
    rng = random.Random(seed)
    insults = [
        [f"grum{rng.randrange(9_999)}", rng.choice(["Blorp!", "snarf"])]
        for _ in range(num_rows)
    ]
    return [
        (
            doc_id,
            " ".join(
                random_words(rng, 80) + insults[doc_id] * (doc_id % toxic_every == 0)
            ),
        )
        for doc_id in range(num_rows)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    toxic_rows = make_synthetic_rows(0, 100, 1)
    unlabelled_rows = make_synthetic_rows(1, 1_000, 5) + EDGE_CASE_ROWS
    return fit_toxicity_classifier(
        documents(spark, toxic_rows),
        documents(spark, unlabelled_rows),
        0.2,
        max_unlabelled=800,
    )


def test_classifies_unseen_texts_without_labelled_negatives(spark, classifier):
    rows = make_synthetic_rows(2, 300, 3)
    docs = documents(spark, rows + EDGE_CASE_ROWS).withColumnRenamed("key", "score")
    assert rows_of(classifier.reject(docs)) == [
        row for row in rows_of(docs) if row[:2] not in rows[::3]
    ]
    assert all(0 <= row.score <= 1 for row in classifier.score(docs).collect())


def test_mean_score_gradient_matches_finite_differences():
    design_matrix = DesignMatrix(
        SparseCounts(
            np.array([0, 0, 2]),
            np.array([0, 1, 1]),
            np.array([1, 5, 2]),
            np.array([10, 0, 900]),
        )
    )
    weights = np.array([0.3, 0.7, -0.4, -1.0])
    mean, gradient = design_matrix.mean_score(weights)
    numerical_gradient = [
        (design_matrix.mean_score(weights + step)[0] - mean) / 1e-7
        for step in 1e-7 * np.eye(4)
    ]
    assert gradient == pytest.approx(numerical_gradient, rel=1e-4)


def test_clean_class_risk_stays_non_negative_when_model_can_overfit():
    def make_one_hot_matrix(feature_ids):
        return DesignMatrix(
            SparseCounts(
                np.arange(len(feature_ids)),
                feature_ids,
                np.ones(len(feature_ids)),
                np.full(len(feature_ids), 10),
            )
        )

    toxic = make_one_hot_matrix(np.arange(50))
    unlabelled = make_one_hot_matrix(np.arange(50, 250))
    weights = minimise_risk(toxic, unlabelled, prior=0.3, cues=250, penalty=0)
    assert (
        unlabelled.mean_score(weights)[0] - 0.3 * toxic.mean_score(weights)[0] > -0.03
    )


def test_handles_empty_input(spark, classifier):
    empty_df = documents(spark, [])
    docs = documents(spark, make_synthetic_rows(3, 10, 2))
    assert classifier.score(empty_df).isEmpty()
    assert {
        row.score
        for row in fit_toxicity_classifier(empty_df, docs, 0.1).score(docs).collect()
    } == {0}


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        document_toxicity(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, workspace):
    flipped_label = when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    workspace.keep(
        read_table(spark, odd_corpus, "labels").withColumn("toxic", flipped_label),
        "labels.parquet",
    )
    workspace.keep(read_table(spark, odd_corpus, "documents"), "documents.parquet")
    assert rows_of(document_toxicity(spark, workspace.root)) == rows_of(
        document_toxicity(spark, odd_corpus)
    )
