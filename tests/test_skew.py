"""Tests for hot key detection, salted joins and size-based broadcast joins."""

import pytest
from pyspark.sql.functions import col, lit, when

from cupel import ConfigError
from cupel.operators.dictionary import audit_dictionary, map_codes
from cupel.operators.skew import HOT_KEY_MIN_ROWS_CONF, find_hot_keys, salted_left_join
from cupel.session import session_settings
from tests.support import make_df, largest_task_share, get_physical_plan, rows_of

DICTIONARY_SCHEMA = (
    "entry_id int, code_set string, raw_value string, clean_value string"
)
DICTIONARY_ENTRIES = [
    (2, "channel", "WEB", "Late"),
    (1, "channel", "web", "Online"),
    (3, "channel", " atm", "Cash"),
    (4, "channel", "void", None),
    (5, "channel", None, "Nothing"),
    (6, "channel", "", "Blank"),
    (7, "marital", "m", "Married"),
    (8, "channel", "Web", "Online"),
]


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows share one key, a third have a null key, and the rest are unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(num_rows).withColumn("key", key)


def test_find_hot_keys_estimates_row_counts(spark):
    with session_settings(spark, {HOT_KEY_MIN_ROWS_CONF: 5_000}):
        hot_keys = find_hot_keys(make_skewed_df(spark, 300_000), ["key"])
    assert list(hot_keys.rows.values()) == pytest.approx([100_000, 100_000], rel=0.1)


def test_uniform_and_empty_tables_have_no_hot_keys(spark, as_at_scale):
    assert not find_hot_keys(spark.range(1_000), ["id"])
    assert not find_hot_keys(spark.range(0), ["id"])


def test_salted_join_matches_plain_left_join(spark, either_scale):
    fact_df = make_skewed_df(spark, 600)
    lookup_df = spark.range(0, 600, 2).select(
        col("id").alias("key"), (-col("id")).alias("detail")
    )
    assert rows_of(salted_left_join(fact_df, lookup_df, ["key"])) == rows_of(
        fact_df.join(lookup_df, "key", "left").select("id", "key", "detail")
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, as_at_scale):
    lookup_df = spark.range(6_000).select(
        col("id").alias("key"), lit("x").alias("detail")
    )
    assert (
        largest_task_share(make_skewed_df(spark, 6_000).join(lookup_df, "key", "left"))
        > 0.33
    )
    assert (
        largest_task_share(
            salted_left_join(make_skewed_df(spark, 6_000), lookup_df, ["key"])
        )
        < 0.15
    )


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ConfigError, match="same type"):
        salted_left_join(spark.range(1), make_df(spark, [], "id string"), ["id"])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (10, False)])
def test_dictionary_is_broadcast_only_within_size_limit(
    spark, as_at_scale, limit, is_broadcast
):
    cases = {
        " Web ": ("Online", True),
        "ATM": ("atm", False),
        "void": (None, True),
        " ": ("Blank", True),
    }
    cases |= {"M": ("m", False), None: (None, False)}
    df = make_df(
        spark,
        [("channel", text) for text in cases] * 30,
        "code_set string, text string",
    )
    mapped_df = map_codes(
        df,
        "text",
        make_df(spark, DICTIONARY_ENTRIES, DICTIONARY_SCHEMA),
        broadcast_bytes=limit,
    )
    assert ("Broadcast" in get_physical_plan(mapped_df)) == is_broadcast
    rows = mapped_df.collect()
    assert len(rows) == 30 * len(cases)
    assert {(row.text, (row.clean_value, row.is_mapped)) for row in rows} == set(
        cases.items()
    )


def test_audit_dictionary_classifies_every_entry(spark):
    df = make_df(
        spark,
        [("channel", "WEB"), ("channel", "web "), ("channel", " atm")],
        "code_set string, text string",
    )
    audit_df = audit_dictionary(
        df, "text", make_df(spark, DICTIONARY_ENTRIES, DICTIONARY_SCHEMA)
    )
    assert {
        row.entry_id: (row.finding, row.row_count) for row in audit_df.collect()
    } == {
        1: ("used", 2),
        2: ("overruled", 0),
        **dict.fromkeys([3, 5], ("unreachable", 0)),
        **dict.fromkeys([4, 6, 7], ("unused", 0)),
        8: ("repeated", 0),
    }
