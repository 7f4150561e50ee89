"""Test regression, clustering and anomaly scoring on synthetic data with known ground truth."""

import math
import random

import pytest
from pyspark.sql.functions import col, desc

from cupel.learning.additive import fit_logistic_model, fit_linear_model, predict
from cupel.learning.habits import score_events
from cupel.learning.segments import segment
from cupel.operators.skew import HOT_KEY_MIN_ROWS_CONF
from cupel.session import session_settings
from tests.support import make_df, rows_of, shuffles_of


def collect_predictions(spark, model, features):
    jobs_df = make_df(
        spark, [("student",), ("retired",), ("unseen",), (None,)], "job string"
    )
    return dict(predict(model, jobs_df, features, "answer").collect())


def test_logistic_model_predicts_group_rates_with_unseen_values_in_between(spark):
    rows = [("student", int(n < 100)) for n in range(1_000)] + [
        ("retired", int(n < 700)) for n in range(1_000)
    ]
    features = {"job": col("job")}
    model = fit_logistic_model(
        make_df(spark, [*rows, ("student", None)], "job string, y int"),
        features,
        col("y"),
    )
    predictions = collect_predictions(spark, model, features)
    assert [predictions["student"], predictions["retired"]] == pytest.approx(
        [0.1, 0.7], abs=0.01
    )
    assert (
        predictions["student"]
        < predictions["unseen"]
        == predictions[None]
        < predictions["retired"]
    )


def test_linear_model_predicts_group_means(spark):
    rows = [
        (job, mean + offset)
        for job, mean in (("student", 22), ("retired", 70))
        for offset in (-3, 0, 3)
    ] * 200
    features = {"job": col("job")}
    model = fit_linear_model(
        make_df(spark, rows, "job string, age int"), features, col("age"), (18, 100)
    )
    predictions = collect_predictions(spark, model, features)
    assert [predictions["student"], predictions["retired"]] == pytest.approx(
        [22, 70], abs=0.5
    )
    assert 22 < predictions["unseen"] < 70


def test_logistic_model_without_labels_predicts_even_odds(spark):
    features = {"job": col("job")}
    model = fit_logistic_model(
        make_df(spark, [("student", None)], "job string, y int"), features, col("y")
    )
    assert list(collect_predictions(spark, model, features).values()) == pytest.approx(
        [0.5] * 4
    )


def test_segment_recovers_clusters_regardless_of_feature_scale(spark):
    rng = random.Random(1)
    centroids = [(0, 0), (0, 1), (1, 0), (1, 1)]
    rows = [
        (cluster_id, 1e6 * rng.gauss(x, 0.05), rng.gauss(y, 0.05), 7.0)
        for cluster_id, (x, y) in enumerate(centroids)
        for _ in range(50)
    ]
    segmented_df = segment(
        make_df(spark, rows, "planted int, x double, y double, flat double"),
        ["x", "y", "flat"],
        4,
    )
    pairs = segmented_df.select("planted", "segment").distinct().collect()
    assert sorted(pair.segment for pair in pairs) == [0, 1, 2, 3]


@pytest.mark.parametrize("values", [[], [1.0], [1.0, 1.0], [1.0, 2.0]])
def test_segment_handles_fewer_rows_than_clusters(spark, values):
    segmented_rows = segment(
        make_df(spark, [(value,) for value in values], "x double"), ["x"], 4
    ).collect()
    assert len(segmented_rows) == len(values)
    assert len({row.segment for row in segmented_rows}) == len(set(values))


def test_events_are_scored_against_per_owner_baseline(spark, either_scale):
    rng = random.Random(2)
    rows = [("usual", "kiosk", -rng.uniform(8, 12), "card") for _ in range(300)]
    rows += [
        ("usual", "trader", -rng.uniform(8_000, 12_000), "web") for _ in range(300)
    ]
    rows += [
        ("large", "kiosk", -10_000.0, "card"),
        ("elsewhere", "kiosk", -10.0, "web"),
    ]
    rows += [
        ("usual", "kiosk", None, None),
        ("unheard of", "kiosk", math.inf, "pigeon"),
    ]
    rows += [("usual", "new", -50.0, "web")]
    events_df = make_df(
        spark, rows, "kind string, owner string, amount double, channel string"
    )
    scored_df = score_events(events_df, "owner", "amount", ["channel"])
    first, second, third, *others = scored_df.orderBy(desc("anomaly_score")).collect()
    reasons = [(row.kind, row.main_reason) for row in (first, second, third)]
    assert reasons == [
        ("large", "amount"),
        ("unheard of", "channel"),
        ("elsewhere", "channel"),
    ]
    assert first.usual_amount == pytest.approx(-10, abs=1)
    assert len(others) == len(rows) - 3
    assert all(0 <= row.anomaly_score < 2 for row in others)


def test_scoring_shuffles_events_once(spark):
    events_df = spark.range(6_000).selectExpr(
        "id % 1999 AS owner", "double(id) AS amount", "id % 3 AS a", "id % 5 AS b"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), shuffles_of(spark) as shuffles:
        assert (
            len(score_events(events_df, "owner", "amount", ["a", "b"]).collect())
            == 6_000
        )
    assert 6_000 <= sum(num_rows for _, num_rows in shuffles) < 6_600


def test_hot_key_handling_does_not_change_scores(spark):
    rng = random.Random(3)
    choices = [
        ["busy", None] * 5 + list("abcde"),
        [None, 0.0, -5.0, -7.5, 12.0, 90.0, math.nan],
        [None, "card", "web"],
    ]
    rows = [(row_id, *map(rng.choice, choices)) for row_id in range(150)]
    events_df = make_df(
        spark, rows, "id int, owner string, amount double, channel string"
    )
    expected = rows_of(score_events(events_df, "owner", "amount", ["channel"]))
    with session_settings(spark, {HOT_KEY_MIN_ROWS_CONF: 20}):
        actual = rows_of(score_events(events_df, "owner", "amount", ["channel"]))
    assert actual == [pytest.approx(row, nan_ok=True) for row in expected]
