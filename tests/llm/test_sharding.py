"""Tests for rendezvous hashing: shard distribution, rebalancing and slot assignment."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import least, lit

from cupel import ConfigError
from cupel.llm.queries import document_shards, read_table
from cupel.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    plan_rebalance,
    shard_for_keys,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_plan_scales, largest_task_share, rows_of


def assert_slots_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(70_000)
        .groupBy(shard_for_keys(["id"], {0: 1, 5: 2, 9: 4}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 10_000, 5: 20_000, 9: 40_000}, rel=0.03)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (equal_shard_weights(9), "to_shard", 8, 1 / 9),
        (equal_shard_weights(7), "from_shard", 7, 1 / 8),
        (equal_shard_weights(8) | {3: 2.0}, "to_shard", 3, 2 / 9 - 1 / 8),
    ],
)
def test_rebalance_minimises_data_movement(spark, after, side, shard, share):
    moves_df = plan_rebalance(
        spark.range(50_000), ["id"], equal_shard_weights(8), after
    )
    assert dict(moves_df.groupBy(side).count().collect()) == pytest.approx(
        {shard: 50_000 * share}, rel=0.05
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark, either_scale):
    docs = documents(
        spark, EDGE_CASE_ROWS * 3 + [(doc_id, "") for doc_id in range(200)]
    )
    sharded_df = assign_shards(docs, ["doc_id"], equal_shard_weights(3))
    assert_plan_scales(sharded_df)
    assert rows_of(sharded_df.drop("shard", "slot")) == rows_of(docs.drop("shard"))
    assert_slots_contiguous(rows := sharded_df.collect())
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_slots_are_independent_of_input_partitioning(spark):
    first_df, second_df = (
        assign_shards(
            spark.range(0, 500, 1, num_partitions), ["id"], equal_shard_weights(4)
        )
        for num_partitions in (1, 7)
    )
    assert rows_of(first_df) == rows_of(second_df)


def test_duplicate_rows_do_not_skew_slot_assignment(spark, as_at_scale):
    sharded_df = assign_shards(
        spark.range(9_000).select(least("id", lit(3_000)).alias("id")),
        ["id"],
        equal_shard_weights(2),
    )
    assert largest_task_share(sharded_df) < 0.2
    assert_slots_contiguous(sharded_df.collect())


def test_write_shards_partitions_output_by_shard(spark, workspace):
    write_shards(spark.range(100), ["id"], equal_shard_weights(3), workspace.root)
    written_df = spark.read.parquet(workspace.root)
    assert {path.split("/")[-2] for path in written_df.inputFiles()} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert_slots_contiguous(written_df.collect())


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(
        documents(spark, []), ["doc_id"], equal_shard_weights(2)
    ).isEmpty()
    for weights in ({}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ConfigError, match="positive"):
            shard_for_keys(["id"], weights)


def test_report_lists_sizes_checksums_and_shard_assignments(spark, odd_corpus):
    rows = document_shards(spark, odd_corpus).collect()
    texts = [
        (row.doc_id, (row.text or "").encode())
        for row in read_table(spark, odd_corpus, "documents").collect()
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert_slots_contiguous(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
