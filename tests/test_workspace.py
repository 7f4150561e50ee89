"""Tests for scratch space and bucketed tables."""

import pytest

from cupel.sources.buckets import load_bucketed, save_bucketed, union_bucketed
from cupel.sources.folders import exists, list_committed_folders
from cupel.sources.workspace import materialize, scratch_space
from tests.support import get_physical_plan, rows_of


def test_scratch_space_is_cleaned_up_on_failure_and_materialized_results_remain(spark):
    with pytest.raises(RuntimeError), scratch_space(spark, "test") as scratch:
        result = materialize(scratch.keep(spark.range(3), "step"))
        save_bucketed(result, scratch.table("t"), scratch.path("t"), ["id"], 2)
        assert list_committed_folders(spark, scratch.root) == ["step", "t"]
        raise RuntimeError
    assert not exists(spark, scratch.root) and not spark.catalog.databaseExists(
        scratch.name
    )
    assert result.count() == 3


def test_union_of_reloaded_bucketed_tables_aggregates_without_shuffle(spark, workspace):
    df = spark.range(50).selectExpr("id", "1 AS n")
    for name in "ab":
        save_bucketed(df, workspace.table(name), workspace.path(name), ["id"], 4)
        spark.sql(f"DROP TABLE {workspace.table(name)}")
    tables = [
        load_bucketed(spark, workspace.table(name), workspace.path(name), ["id"], 4)
        for name in "ab"
    ]
    counts_df = union_bucketed(tables, "n").groupBy("id").sum("n")
    assert "Exchange" not in get_physical_plan(counts_df)
    assert rows_of(counts_df) == [(key, 2) for key in range(50)]
