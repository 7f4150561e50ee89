"""Streams that are stopped, replayed and resumed."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from cupel import (
    Audit,
    BronzeAsset,
    ConfigError,
    FileSource,
    KeyedTable,
    RuleChain,
    SilverAsset,
)
from cupel.plans.chain import build_rule_entries
from cupel.streaming import assets
from cupel.streaming.monitors import stream_counts
from cupel.streaming.pace import Pace
from tests.support import add_parquet_file, rows_of, write_files

SCHEMA = "id string, n int"


@pytest.fixture
def pace(workspace):
    return Pace(workspace.path("progress"), files_per_batch=1)


@pytest.fixture
def crash_after_next(monkeypatch):
    """Lets one write of a keyed table be stored and then fails its batch, so that the restart replays it."""

    def arm(write):
        def write_and_crash(table, rows):
            monkeypatch.setattr(KeyedTable, write.__name__, write)
            write(table, rows)
            raise RuntimeError("stopped by the test")

        monkeypatch.setattr(KeyedTable, write.__name__, write_and_crash)

    return arm


def test_bronze_lands_each_file_once_across_a_restart(spark, tmp_path, workspace, pace):
    source = FileSource(str(tmp_path), infer_schema=False, columns=["id", "n"])
    folder = workspace.path("bronze")
    audit = Audit(add_batch_id=True, add_source_file=True)
    asset = BronzeAsset(
        source, folder, write_mode="append", column_types={"n": "int"}, audit=audit
    )
    for files in (
        {},
        {"a.csv": ["id,n", "007,1", ","]},
        {"b.csv": ["id,n", "007,1"], "c.csv": ["id,n"]},
        {},
    ):
        write_files(tmp_path, files)
        assets.stream_bronze(spark, asset, pace).awaitTermination()
    rows = asset.output(spark).orderBy("_source_file", "id").collect()
    assert [(row.id, row.n, Path(row._source_file).name) for row in rows] == [
        (None, None, "a.csv"),
        ("007", 1, "a.csv"),
        ("007", 1, "b.csv"),
    ]
    assert rows[0]._batch_id == rows[1]._batch_id != rows[2]._batch_id


def test_silver_keeps_rows_and_keys_through_replay_and_compaction(
    spark, tmp_path, workspace, pace, monkeypatch, crash_after_next
):
    monkeypatch.setattr(assets, "BATCHES_PER_COMPACTION", 2)
    table = KeyedTable(workspace.table("t"), ["id"], shards=1)
    rules = RuleChain.from_config(
        build_rule_entries(("surrogate_key", {"column": "sk"}))
    )
    asset = SilverAsset(
        str(tmp_path), table.name, rules=rules, write_mode="insert_new", keyed=table
    )
    add_parquet_file(tmp_path, [("a", 1), ("a", 1)], SCHEMA)
    crash_after_next(KeyedTable.insert_new)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        assets.stream_silver(spark, asset, SCHEMA, pace).awaitTermination()
    [stored] = rows_of(table.read(spark))

    add_parquet_file(tmp_path, [("a", 2), ("b", 2)], SCHEMA)
    assets.stream_silver(spark, asset, SCHEMA, pace).awaitTermination()
    first, second = rows_of(table.read(spark))
    assert (first, second[:2]) == (stored, ("b", 2))
    assert len(table.read(spark).inputFiles()) == 1


def test_a_streamed_silver_asset_must_be_safe_to_replay(spark, pace):
    with pytest.raises(ConfigError, match="insert_new or merge"):
        assets.stream_silver(
            spark, SilverAsset("source", "table", write_mode="append"), SCHEMA, pace
        )


def test_a_replayed_batch_is_not_counted_twice(
    spark, tmp_path, workspace, pace, crash_after_next
):
    table = KeyedTable(workspace.table("counts"), ["id"], shards=1)

    def catch_up():
        rows = FileSource(str(tmp_path), "parquet").stream(
            spark, SCHEMA, pace.files_per_batch
        )
        stream_counts(
            rows, {"rows": lit(True), "negative": col("n") < 0}, table, pace
        ).awaitTermination()

    add_parquet_file(tmp_path, [("a", -1), ("b", None), (None, 1)], SCHEMA)
    catch_up()
    add_parquet_file(tmp_path, [("a", 1)], SCHEMA)
    crash_after_next(KeyedTable.merge)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        catch_up()
    catch_up()
    assert rows_of(table.read(spark)) == [("a", 2, 1), ("b", 1, 0)]
