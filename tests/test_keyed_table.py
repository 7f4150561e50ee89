"""Tests for upserting batches into a KeyedTable."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5

from cupel import ConfigError, KeyedTable, SchemaMismatchError
from cupel.operators.rows import deduplicate
from cupel.sources import keyed
from cupel.sources.tables import save_table
from tests.support import make_df, get_physical_plan, rows_of, shuffles_of

SCHEMA = "id int, at int, value string, sk string"


@pytest.fixture
def delivery(spark):
    return lambda *rows: make_df(spark, rows, SCHEMA)


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    """Force the large-table query plan; the job tests cover the small-table plan."""
    monkeypatch.setattr(keyed, "_MAX_HASHED_BYTES", -1)


def get_input_files(spark, table):
    return set(table.read(spark).inputFiles())


def test_merge_returns_changes_and_is_idempotent(spark, workspace, delivery):
    table = KeyedTable(workspace.table("t"), ["id"], compare=["value"], preserve=["sk"])
    table.merge(delivery((1, 0, "same", "k1"), (2, 0, "old", "k2"), (3, 0, None, "k3")))
    updates_df = delivery(
        (1, 1, "same", "new"),
        (2, 1, None, "new"),
        (3, 1, None, "new"),
        (4, 1, "added", "k4"),
    )
    assert rows_of(table.merge(updates_df).select("id", "merge_action")) == [
        (2, "updated"),
        (4, "inserted"),
    ]
    expected = [
        (1, 0, "same", "k1"),
        (2, 1, None, "k2"),
        (3, 0, None, "k3"),
        (4, 1, "added", "k4"),
    ]
    assert rows_of(table.read(spark)) == expected
    files_before = get_input_files(spark, table)
    assert table.merge(updates_df).isEmpty()
    assert get_input_files(spark, table) == files_before


def test_late_arriving_row_does_not_overwrite_newer_row(spark, workspace, delivery):
    table = KeyedTable(workspace.table("t"), ["id"], sequence_by=["at"])
    table.merge(
        delivery(
            (1, 5, "newest", None),
            (1, 4, "old", None),
            (2, None, "old", None),
            (3, 0, "dated", None),
        )
    )
    table.merge(
        delivery((1, 3, "late", None), (2, 0, None, None), (3, None, "undated", None))
    )
    assert rows_of(table.read(spark).drop("sk")) == [
        (1, 5, "newest"),
        (2, 0, None),
        (3, 0, "dated"),
    ]


def test_insert_new_is_append_only_and_compaction_preserves_rows(
    spark, workspace, delivery
):
    table = KeyedTable(workspace.table("t"), ["id"], shards=1)
    table.insert_new(delivery())
    table.insert_new(delivery((1, 0, "first", None)))
    files_before = get_input_files(spark, table)
    table.insert_new(delivery((1, 1, "second", None), (2, 1, "second", None)))
    assert get_input_files(spark, table) > files_before
    table.compact(spark)
    assert len(get_input_files(spark, table)) == 1
    assert rows_of(table.read(spark).select("id", "value")) == [
        (1, "first"),
        (2, "second"),
    ]


def test_merge_writes_only_changed_rows_when_all_shards_are_affected(spark, workspace):
    table = KeyedTable(workspace.table("t"), ["id"], shards=6)
    table.merge(spark.range(20_000).withColumn("value", lit("old")))
    files_before = get_input_files(spark, table)
    table.merge(spark.range(0, 20_000, 200).select(lit("new").alias("value"), "id"))
    new_files = get_input_files(spark, table) - files_before
    assert files_before < get_input_files(spark, table) and len(new_files) == 6
    assert spark.read.parquet(*new_files).count() == 100
    counts_df = spark.sql(
        f"SELECT value, count(*), count(DISTINCT id) FROM {table.name} GROUP BY ROLLUP(value)"
    )
    assert rows_of(counts_df) == [
        (None, 20_000, 20_000),
        ("new", 100, 100),
        ("old", 19_900, 19_900),
    ]


def test_merge_pushes_down_key_range_and_does_not_shuffle_or_sort_table(
    spark, workspace, delivery, as_at_scale
):
    table = KeyedTable(workspace.table("t"), ["id"])
    table.merge(delivery(*((i, 0, "old", None) for i in range(100))))
    join_plan = get_physical_plan(
        table.changes(delivery((40, 1, "a", None), (45, 1, "b", None)))
    ).partition("ShuffledHashJoin")[2]
    assert (
        "BuildLeft" in join_plan
        and "Sort" not in join_plan
        and join_plan.count("Exchange") == 1
    )
    assert (
        "Bucketed: true" in join_plan
        and "GreaterThanOrEqual(id,40), LessThanOrEqual(id,45)" in join_plan
    )


@pytest.mark.parametrize("hashed_bytes", [-1, 1 << 20])
def test_inserts_and_lookups_do_not_shuffle_or_sort_table(
    workspace, delivery, monkeypatch, hashed_bytes
):
    table = KeyedTable(workspace.table("t"), ["id"], unique_deliveries=True)
    appended_dfs = []
    table.insert_new(delivery((1, 0, "a", None)))
    monkeypatch.setattr(keyed, "_MAX_HASHED_BYTES", hashed_bytes)
    monkeypatch.setattr(
        KeyedTable, "_append", lambda _, df, storage: appended_dfs.append(df)
    )
    table.insert_new(delivery((2, 0, "b", None)))
    for df in (*appended_dfs, table.find(delivery((1, 0, "b", None)))):
        join_lines = (
            get_physical_plan(df).partition("ShuffledHashJoin")[2].splitlines()[1:]
        )
        target_plan = "".join(
            line for line in join_lines if not line.lstrip().startswith(":")
        )
        assert (
            "Bucketed: true" in target_plan
            and "Sort" not in target_plan
            and "Exchange" not in target_plan
        )


def test_merge_handles_batch_too_large_for_hash_join(
    spark, workspace, delivery, monkeypatch
):
    monkeypatch.setattr(keyed, "_MAX_HASHED_ROWS", 0)
    table = KeyedTable(workspace.table("t"), ["id", "at"])
    for value in "abc":
        table.merge(delivery((1, 0, value, None), (1, ord(value), value, None)))
    assert rows_of(table.read(spark).select("at", "value")) == [
        (0, "c"),
        (97, "a"),
        (98, "b"),
        (99, "c"),
    ]


def test_compaction_skips_large_files_and_purge_drops_old_versions(spark, workspace):
    table = KeyedTable(workspace.table("t"), ["id"], shards=2, file_bytes=20_000)
    table.merge(spark.range(20_000).withColumn("value", lit(0)))
    large_files = get_input_files(spark, table)
    for value in (1, 2, 3):
        table.merge(spark.range(10).withColumn("value", lit(value)))
    table.compact(spark)
    assert (
        large_files < get_input_files(spark, table)
        and len(get_input_files(spark, table)) == 4
    )
    assert rows_of(table.read(spark).groupBy("value").count()) == [(0, 19_990), (3, 10)]

    for value, count in [(4, 20_000), (5, 10)]:
        table.merge(spark.range(count).withColumn("value", lit(value)))
        table.purge(spark)
        assert spark.table(f"{table.name}_versions").count() == 20_000
    assert rows_of(table.read(spark).groupBy("value").count()) == [(4, 19_990), (5, 10)]


def test_tombstone_hides_key_until_newer_row_arrives(spark, workspace):
    table = KeyedTable(
        workspace.table("t"), ["id"], sequence_by=["at"], deleted_flag="gone"
    )
    tombstones = [(1, 5, True), (2, 5, True), (3, 5, True)]
    for rows in (
        [(1, 1, None), (2, 1, False)],
        tombstones,
        [(1, 4, None), (2, 6, None)],
    ):
        table.merge(make_df(spark, rows, "id int, at int, gone boolean"))
    assert rows_of(spark.table(table.name)) == [(2, 6)]
    assert rows_of(
        table.find(make_df(spark, [(1,), (2,), (2,), (None,), (9,)], "id int"))
    ) == [(2, 6)]


def test_table_is_reregistered_in_catalog_from_existing_files(
    spark, workspace, delivery, tmp_path
):
    table = KeyedTable(workspace.table("t"), ["id"], path=str(tmp_path / "a table"))
    table.merge(delivery((1, 0, "a", None), (2, 0, "a", None)))
    spark.sql(f"DROP DATABASE {workspace.name} CASCADE")
    table.merge(delivery((2, 1, "b", None)))
    assert rows_of(spark.table(table.name).select("id", "value")) == [
        (1, "a"),
        (2, "b"),
    ]
    with pytest.raises(ConfigError, match="holds other files"):
        KeyedTable(workspace.table("other"), ["id"], path=str(tmp_path)).merge(
            delivery()
        )


def test_join_on_key_does_not_shuffle_table(spark, workspace, delivery, as_at_scale):
    table = KeyedTable(workspace.table("t"), ["id"])
    table.merge(delivery((1, 0, "a", None)))
    assert (
        get_physical_plan(
            delivery((1, 1, "b", None)).join(table.read(spark), "id", "left")
        ).count("Exchange")
        == 1
    )


def test_rejected_batch_leaves_table_unchanged(spark, workspace, delivery):
    table = KeyedTable(workspace.table("t"), ["id"])
    table.merge(delivery((1, 0, "a", None)))
    with pytest.raises(PySparkException, match="null key"):
        table.merge(delivery((1, 1, "b", None), (None, 1, "b", None)))
    with pytest.raises(SchemaMismatchError, match="sk is missing"):
        table.merge(delivery((2, 0, "a", None)).drop("sk"))
    assert rows_of(table.read(spark)) == [(1, 0, "a", None)]


def test_merge_rejects_non_keyed_table(workspace, delivery):
    save_table(delivery(), workspace.table("plain"))
    with pytest.raises(ConfigError, match="not created for merging"):
        KeyedTable(workspace.table("plain"), ["id"]).merge(delivery())


def test_large_initial_load_uses_more_shards_and_shuffles_once(
    spark, workspace, tiny_tasks
):
    df = workspace.keep(
        spark.range(5_000).withColumn("value", md5(col("id").cast("string")))
    )
    table = KeyedTable(workspace.table("t"), ["id"], unique_deliveries=True)
    with shuffles_of(spark) as shuffles:
        table.merge(deduplicate(df, ["id"], [col("value")]))
    ((num_tasks, num_shuffled_rows),) = shuffles
    assert (
        num_shuffled_rows == 5_000
        and len(get_input_files(spark, table)) == num_tasks > 8
    )
    assert rows_of(table.read(spark)) == rows_of(df)


def test_initial_load_rejects_null_key(workspace, delivery):
    with pytest.raises(PySparkException, match="null key"):
        KeyedTable(workspace.table("t"), ["id"]).merge(
            delivery((1, 0, "a", None), (None, 0, "a", None))
        )
