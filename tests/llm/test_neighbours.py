"""Tests for Hilbert curve keys, and for curve-based nearest neighbour search against brute-force results."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from cupel.llm import neighbours
from cupel.llm.hilbert import hilbert_keys
from cupel.llm.neighbours import CurveIndex, find_nearest_neighbours
from cupel.llm.queries import embedding_neighbours, read_table
from tests.llm.corpora import documents
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours_df, vectors, k):
    """Validate the ranks and scores, then return recall@k against the exact nearest neighbours."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in rows_of(neighbours_df):
        assert (
            score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12)
            and vec_id != query_id
        )
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id])
    assert list(results_by_query) == list(range(0, len(vectors), 20))
    for query_id, results in results_by_query.items():
        assert results == sorted(set(results)) and len(results) == k
        exact_ranking = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), stable=True
        )
        hits += len(
            set(exact_ranking[exact_ranking != query_id][:k])
            & {vec_id for _, vec_id in results}
        )
    return hits / (k * len(results_by_query))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_reach_target_recall_with_narrow_window(spark, workspace):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32))[
        rng.integers(0, 100, 10_000)
    ] + 0.15 * rng.normal(size=(10_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = CurveIndex.build(embeddings_df, workspace)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    window = index.calibrate(queries_df, 10, 0.95)
    assert window.reach < 200 and window.recall >= 0.95
    assert (
        compute_recall(
            index.search(queries_df, 10, window.reach, workspace), vectors, 10
        )
        >= 0.93
    )


def test_full_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_SLICE", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 12)) * rng.lognormal(0, 0.3, (3_000, 1))
    vectors[::3] = 2 * vectors[0]
    embeddings_df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert (
        compute_recall(
            find_nearest_neighbours(
                embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), recall=1.0
            ),
            vectors,
            20,
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        *[(2, [2.0, 0.0])] * 2,
        (4, [-1.0, 0.0]),
        (4, [0.0, 1.0]),
    ]
    embeddings_df = documents(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)],
        VECTORS_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert rows_of(neighbours_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 0.0)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = documents(spark, [(0, [1.0, 2.0])], VECTORS_SCHEMA)
    for embeddings_df, queries_df in [
        (single_row_df, single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df.limit(0), single_row_df),
    ]:
        assert find_nearest_neighbours(embeddings_df, queries_df).isEmpty()


def test_report_meets_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert compute_recall(embedding_neighbours(spark, data_dir), vectors, 20) >= 0.93
