"""Test per-key ordered operators against brute-force results, with and without range slicing."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql.functions import col, least, lit, nullif

from cupel.operators.changes import diff_snapshots
from cupel.operators.history import join_state_as_of, fill_forward, versions
from cupel.operators.outliers import cap_at_percentiles
from tests.support import make_df, sort_nulls_first, largest_task_share, rows_of

UPDATES_SCHEMA = "key string, at timestamp_ntz, id int, common string, rare string"


def random_updates(count, seed):
    """Generate updates sorted by key and time, with a hot key, null keys and timestamps, ties, and long gaps."""
    rng = random.Random(seed)

    def make_update(row_id):
        key = rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(20)}"])
        ts = datetime(2024, 1, 1) + timedelta(microseconds=300 * rng.randrange(150))
        rare = f"r{row_id}" if rng.random() < 0.02 else None
        return (
            key,
            ts if rng.random() > 0.05 else None,
            row_id,
            rng.choice(["a", "a", "a", "b", None]),
            rare,
        )

    return sort_nulls_first(map(make_update, range(count)))


def make_shuffled_df(spark, rows, schema):
    return make_df(spark, random.Random(0).sample(rows, len(rows)), schema)


def test_fill_forward(spark, either_scale):
    updates = random_updates(500, seed=1)
    last_seen = defaultdict(lambda: [None, None])
    expected = []
    for key, ts, row_id, *values in updates:
        last_seen[key] = [
            last if value is None else value
            for value, last in zip(values, last_seen[key])
        ]
        expected.append(
            (
                key,
                ts,
                row_id,
                *last_seen[key],
                values.count(None) - last_seen[key].count(None),
            )
        )
    filled_df = fill_forward(
        make_shuffled_df(spark, updates, UPDATES_SCHEMA),
        ["key"],
        ["at", "id"],
        ["common", "rare"],
        "filled",
    )
    assert rows_of(filled_df) == expected


def test_fill_forward_distributes_hot_key_across_tasks(spark, as_at_scale):
    df = spark.range(6_000).withColumns(
        {"key": least("id", lit(3_000)), "value": nullif("id", lit(4_000))}
    )
    assert largest_task_share(fill_forward(df, ["key"], ["id"], ["value"])) < 0.15


def test_versions_builds_scd2_history(spark, either_scale):
    updates = random_updates(500, seed=2)
    expected = []
    for key, rows in groupby(updates, lambda row: row[0]):
        states = {ts: common for _, ts, _, common, _ in rows if ts is not None}
        starts = [next(timestamps) for _, timestamps in groupby(states, states.get)]
        expected += [
            (key, ts, end, states[ts], end is None)
            for ts, end in zip(starts, [*starts[1:], None])
        ]
    assert (
        rows_of(
            versions(
                make_shuffled_df(spark, updates, UPDATES_SCHEMA),
                ["key"],
                "at",
                ["common"],
                ["id"],
            )
        )
        == expected
    )


def test_as_of_join_matches_latest_prior_state(spark, either_scale):
    states = [row for row in random_updates(200, seed=3) if row[0] is not None]
    events = [row[:3] for row in random_updates(400, seed=4)]

    def get_prior_state_id(key, ts):
        prior_ids = [
            row[2]
            for row in states
            if ts and row[0] == key and (row[1] is None or row[1] < ts)
        ]
        return prior_ids[-1] if prior_ids else None

    joined_df = join_state_as_of(
        make_shuffled_df(spark, events, "key string, at timestamp_ntz, event int"),
        make_shuffled_df(spark, states, UPDATES_SCHEMA),
        keys=["key"],
        order=["at", "id"],
        event_id="event",
    )
    expected = {event_id: get_prior_state_id(key, ts) for key, ts, event_id in events}
    assert dict(joined_df.select("event", "state.id").collect()) == expected
    assert joined_df.count() == len(events)


def test_as_of_join_carries_state_across_event_only_slices(spark, as_at_scale):
    events_df = spark.range(1_000).select(
        lit("hot").alias("key"), col("id").alias("at"), col("id").alias("event")
    )
    states_df = make_df(
        spark,
        [("hot", 99, "open"), ("hot", 499, "closed")],
        "key string, at bigint, status string",
    )
    joined_df = join_state_as_of(
        events_df, states_df, keys=["key"], order=["at"], event_id="event"
    )
    assert dict(joined_df.groupBy("state.status").count().collect()) == {
        None: 100,
        "open": 400,
        "closed": 500,
    }


def test_percentile_bounds_are_exact(spark, either_scale):
    rng = random.Random(5)
    finite_values = {
        "hot": [float(rng.randrange(300)) for _ in range(700)],
        None: [float(i) for i in range(100)],
        "one": [5.0],
    }
    edge_cases = [
        ("hot", math.nan),
        ("hot", -math.inf),
        ("hot", None),
        ("void", math.inf),
        ("void", None),
    ]
    rows = [
        (group, value) for group, values in finite_values.items() for value in values
    ] + edge_cases

    def get_expected_row(group, value):
        if group not in finite_values:
            return group, None, None, value
        lower, upper = (
            sorted(finite_values[group])[
                math.ceil(len(finite_values[group]) * percentile / 100) - 1
            ]
            for percentile in (7, 99)
        )
        if value is not None:
            value = upper if math.isnan(value) else min(max(value, lower), upper)
        return group, lower, upper, value

    capped_df = cap_at_percentiles(
        make_df(spark, rows, "g string, v double"), "v", "capped", ["g"], lower=0.07
    )
    assert rows_of(capped_df.drop("v")) == sort_nulls_first(
        get_expected_row(*row) for row in rows
    )


def test_diff_snapshots(spark):
    schema = "id int, a string, b string, ignored int"
    old_df = make_df(
        spark, [(1, "x", None, 0), (2, "x", None, 0), (3, None, None, 0)], schema
    )
    new_df = make_df(
        spark, [(1, "x", None, 1), (2, None, "y", 0), (4, None, None, 0)], schema
    )
    changes_df = diff_snapshots(old_df, new_df, ["id"], ["a", "b"]).select(
        "id", "change_kind", "changed_columns"
    )
    assert rows_of(changes_df) == [
        (2, "updated", "a,b"),
        (3, "deleted", None),
        (4, "inserted", None),
    ]
