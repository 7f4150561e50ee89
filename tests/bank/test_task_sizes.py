"""Tests that the daily run scales by adding tasks while task size stays bounded. All rows are synthetic."""

import hashlib

import pytest

from cupel.bank.feeds import TRANSACTIONS
from cupel.bank.loads import medallion
from cupel.session import session_settings
from tests.support import rows_of, shuffled_per_task, shuffles_of, write_files

POSTING_COUNT = 12_000
FEW_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 2,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256m",
    "spark.sql.files.maxPartitionNum": 2,
}


@pytest.fixture
def landing(tmp_path, tiny_tasks):
    ids = (hashlib.sha256(str(i).encode()).hexdigest() for i in range(POSTING_COUNT))
    lines = [
        ",".join(TRANSACTIONS.columns),
        *(f"{txn_id},A1,2024-03-05 10:00:00,1.50,cr,web" for txn_id in ids),
    ]
    write_files(tmp_path / TRANSACTIONS.name, {"ledger.csv": lines})
    return str(tmp_path)


def fees(ids):
    """Return ledger lines that differ only in a sequential ID, so each compresses to a few bytes in Parquet."""
    return [f"T{i:012},A1,2024-03-31 23:00:00,-2.50,db,branch" for i in ids]


def assert_tasks_are_small(shuffles):
    assert (
        max(row_count / task_count for task_count, row_count in shuffles)
        < POSTING_COUNT / 12
    )


def test_daily_run_bounds_task_size(spark, workspace, landing):
    with shuffles_of(spark) as shuffles:
        report = medallion.load_all_feeds(
            spark, medallion.build_daily_config(landing, workspace, [TRANSACTIONS])
        )
        assert (
            rows_of(report.select("row_count", "id_count"))
            == [(POSTING_COUNT, POSTING_COUNT)] * 2
        )
    assert_tasks_are_small(shuffles)


def test_restart_bounds_task_size(spark, workspace, landing):
    configs = [
        medallion.build_daily_config(landing, workspace, [TRANSACTIONS])
        for _ in range(2)
    ]
    failing_step = {
        "order": 0,
        "schema_validation": {"required_columns": ["branch_code"]},
    }
    configs[0]["assets"]["silver"][0]["transformations"].append(failing_step)
    with shuffles_of(spark) as shuffles:
        report = medallion.load_with_restarts(spark, configs, workspace.path("journal"))
    assert rows_of(
        report.filter("layer = 'silver'").select("attempt", "row_count")
    ) == [(1, None), (2, POSTING_COUNT)]
    assert_tasks_are_small(shuffles)


def test_restart_bounds_task_size_for_highly_compressible_input(
    spark, workspace, tmp_path, task_rows
):
    write_files(
        tmp_path / TRANSACTIONS.name,
        {"ledger.csv": [",".join(TRANSACTIONS.columns), *fees(range(POSTING_COUNT))]},
    )
    configs = [
        medallion.build_daily_config(str(tmp_path), workspace, [TRANSACTIONS])
        for _ in range(2)
    ]
    failing_step = {
        "order": 0,
        "schema_validation": {"required_columns": ["branch_code"]},
    }
    configs[0]["assets"]["silver"][0]["transformations"].append(failing_step)
    with shuffled_per_task(spark) as shuffle_row_counts:
        report = medallion.load_with_restarts(spark, configs, workspace.path("journal"))
    assert rows_of(
        report.filter("layer = 'silver'").select("attempt", "row_count")
    ) == [(1, None), (2, POSTING_COUNT)]
    assert max(shuffle_row_counts) < 1.5 * task_rows


def test_load_feed_bounds_task_size_and_preserves_session_conf(
    spark, workspace, landing
):
    original_conf = spark.conf.getAll
    with shuffles_of(spark) as shuffles:
        assert (
            medallion.load_feed(TRANSACTIONS, landing, workspace).count()
            == POSTING_COUNT
        )
    assert_tasks_are_small(shuffles)
    assert spark.conf.getAll == original_conf


def test_load_feed_bounds_task_size_for_partly_compressible_input(
    spark, workspace, tmp_path, task_rows
):
    header = ",".join(TRANSACTIONS.columns)
    ids = range(POSTING_COUNT)
    digests = (hashlib.shake_128(str(i).encode()).hexdigest(200) for i in ids)
    varied_lines = [
        f"V{i},A1,2024-03-05 10:00:00,1.50,cr,{digest}"
        for i, digest in enumerate(digests)
    ]
    files = {
        "varied.csv": [header, *varied_lines],
        "fees.csv": [header, *fees(ids)],
        "again.csv": [header, *fees(ids[::7])],
    }
    write_files(tmp_path / TRANSACTIONS.name, files)
    original_conf = spark.conf.getAll
    with shuffled_per_task(spark) as shuffle_row_counts:
        silver_df = medallion.load_feed(TRANSACTIONS, str(tmp_path), workspace)
    expected = [(f"T{i:012}", -2.5) for i in ids] + [(f"V{i}", 1.5) for i in ids]
    assert rows_of(silver_df.select("txn_id", "amount")) == sorted(expected)
    assert max(shuffle_row_counts) < 1.5 * task_rows
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("setting", FEW_TASKS_CONF)
def test_load_feed_bounds_task_size_with_low_parallelism_conf(
    spark, workspace, tmp_path, task_rows, setting
):
    header = ",".join(TRANSACTIONS.columns)
    ids = range(POSTING_COUNT)
    write_files(
        tmp_path / TRANSACTIONS.name,
        {"ledger.csv": [header, *fees(ids), *fees(ids[::7])]},
    )
    with session_settings(spark, {setting: FEW_TASKS_CONF[setting]}):
        original_conf = spark.conf.getAll
        with shuffled_per_task(spark) as shuffle_row_counts:
            silver_df = medallion.load_feed(TRANSACTIONS, str(tmp_path), workspace)
        assert spark.conf.getAll == original_conf
    assert rows_of(silver_df.select("txn_id", "amount")) == [
        (f"T{i:012}", -2.5) for i in ids
    ]
    assert max(shuffle_row_counts) < 1.5 * task_rows


def test_daily_run_bounds_task_size_with_low_parallelism_conf(
    spark, workspace, landing
):
    with session_settings(
        spark, FEW_TASKS_CONF | {"spark.sql.files.maxRecordsPerFile": 250}
    ):
        with shuffled_per_task(spark) as shuffle_row_counts:
            report = medallion.load_all_feeds(
                spark, medallion.build_daily_config(landing, workspace, [TRANSACTIONS])
            )
    assert (
        rows_of(report.select("row_count", "id_count"))
        == [(POSTING_COUNT, POSTING_COUNT)] * 2
    )
    assert max(shuffle_row_counts) < POSTING_COUNT / 12
