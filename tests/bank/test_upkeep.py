"""Tests for jobs that modify stored tables, including failure recovery and idempotency. All rows are synthetic."""

import os
import subprocess
import sys
import time
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, when

from cupel import KeyedTable, run_pipeline
from cupel.bank.feeds import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    NEXT_TRANSACTIONS,
    TRANSACTIONS,
    read_table,
)
from cupel.bank.loads import increments, upkeep
from cupel.bank.loads.medallion import build_daily_config
from cupel.bank.loads.quarantine import (
    transactions_quarantine,
    transactions_quarantine_retry,
)
from cupel.bank.loads.streams import ACCOUNT_SCHEMA, POSTING_SCHEMA, UPDATE_SCHEMA
from cupel.bank.statements import get_job_sql
from cupel.quality.gate import PublishCandidate, write_audit_publish
from cupel.quality.quarantine import QuarantineSink
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    make_df,
    rows_of,
    shuffles_of,
    write_files,
)


def get_input_files(spark, table):
    return set(spark.table(table).inputFiles())


def fail_on_nth_call(monkeypatch, cls, method_name, n):
    """Patch a method so that its ``n``-th call raises instead of running."""
    method, calls = getattr(cls, method_name), []

    def wrapper(*args):
        calls.append(args)
        if len(calls) == n:
            raise RuntimeError("stopped by the test")
        return method(*args)

    monkeypatch.setattr(cls, method_name, wrapper)


def update(record_id, account_id, month, balance):
    return (
        record_id,
        datetime(2024, month, 1),
        account_id,
        "001",
        str(balance),
        None,
        None,
        None,
    )


def test_upsert_applies_batches_sequentially_and_replay_is_noop(
    spark, tmp_path, workspace
):
    updates = [(*update(month, "A1", month, month), month) for month in range(1, 13)]
    add_parquet_file(
        tmp_path / f"{ACCOUNT_UPDATES}.parquet",
        updates,
        f"{UPDATE_SCHEMA}, delivery_no int",
    )
    add_parquet_file(
        tmp_path / f"{ACCOUNTS.table}.parquet",
        [("A1", "001", "0", None, None, None)],
        ACCOUNT_SCHEMA,
    )
    table = workspace.table("current_accounts")
    assert rows_of(
        increments.accounts_upsert(spark, str(tmp_path), workspace).select("balance")
    ) == [(12,)]
    assert rows_of(spark.table(f"{table}_versions").select("_version", "balance")) == [
        (n, n) for n in range(13)
    ]
    data_files = get_input_files(spark, table)
    increments.accounts_upsert(spark, str(tmp_path), workspace)
    assert get_input_files(spark, table) == data_files


def test_corrections_preserve_surrogate_keys_and_replay_is_noop(
    spark, awkward_tables, workspace
):
    table = increments.build_postings_upsert_table(
        workspace.table("transactions_as_corrected")
    )
    table.insert_new(TRANSACTIONS.silver(spark, awkward_tables))
    keys_before = dict(table.read(spark).select("txn_id", "txn_sk").collect())
    merged_df = increments.transactions_merge_corrections(
        spark, awkward_tables, workspace
    )
    keys_after = dict(table.read(spark).select("txn_id", "txn_sk").collect())
    data_files = get_input_files(spark, table.name)
    assert not merged_df.filter("merge_action = 'updated'").isEmpty()
    assert keys_before.items() < keys_after.items() and len(
        set(keys_after.values())
    ) == len(keys_after)
    replayed_df = increments.transactions_merge_corrections(
        spark, awkward_tables, workspace
    )
    assert rows_of(replayed_df.select("merge_action").distinct()) == [("kept",)]
    assert get_input_files(spark, table.name) == data_files


@pytest.mark.parametrize(("runs", "files_per_batch"), [(1, None), (1, 1), (2, None)])
def test_latest_file_takes_precedence_regardless_of_batching(
    spark, tmp_path, workspace, runs, files_per_batch
):
    config = build_daily_config(
        str(tmp_path), workspace, [TRANSACTIONS], incremental=True
    )
    for [asset] in config["assets"].values():
        asset["incremental"]["files_per_batch"] = files_per_batch
    # The correction sorts after the original row by value, but before it by file name.
    files = {"z.csv": ["T1,A1,,10.00,,", "T2,A1,,5.00,,"], "a.csv": ["T1,A1,,99.00,,"]}
    for file_number, (name, lines) in enumerate(files.items(), start=1):
        write_files(
            tmp_path / TRANSACTIONS.name,
            {name: [",".join(TRANSACTIONS.columns), *lines]},
        )
        os.utime(
            tmp_path / TRANSACTIONS.name / name, (0, time.time() - 60 / file_number)
        )
        if runs == 2 or file_number == 2:
            *_, silver_result = run_pipeline(spark, config)
    assert rows_of(silver_result.asset.output(spark).select("txn_id", "amount")) == [
        ("T1", 99),
        ("T2", 5),
    ]


def test_keyed_stream_resumes_in_new_process_without_metastore(tmp_path):
    def run_stream(*txn_ids):
        add_parquet_file(
            tmp_path / "in",
            [(txn_id, "A1", None, "1", None, None) for txn_id in txn_ids],
            POSTING_SCHEMA,
        )
        command = "-m cupel.bank stream refine_postings --source in --target bank.postings --progress progress"
        env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[2])}
        subprocess.run(
            [sys.executable, *command.split()],
            cwd=tmp_path,
            env=env,
            check=True,
            timeout=300,
        )
        return duckdb.sql(
            f"SELECT txn_id, txn_sk FROM '{tmp_path}/spark-warehouse/**/*.parquet' ORDER BY 1"
        ).fetchall()

    first_rows = run_stream("T1", "T2")
    second_rows = run_stream("T2", "T3")
    assert [txn_id for txn_id, _ in second_rows] == ["T1", "T2", "T3"] and second_rows[
        :2
    ] == first_rows


def test_retry_releases_quarantined_rows_exactly_once(
    spark, awkward_tables, workspace, monkeypatch
):
    def read_outputs():
        return [
            spark.table(workspace.table(f"{route}_transactions"))
            for route in ("accepted", "quarantined")
        ]

    transactions_quarantine(spark, awkward_tables, workspace)
    initial_count = read_outputs()[0].count()
    fail_on_nth_call(monkeypatch, QuarantineSink, "write", 2)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        transactions_quarantine_retry(spark, "no exports", workspace)
    released_count = (
        transactions_quarantine_retry(spark, "no exports", workspace)
        .filter("route = 'accepted'")
        .count()
    )

    accepted_df, quarantined_df = read_outputs()
    raw_df = read_table(spark, awkward_tables, TRANSACTIONS.table).replace("", None)
    assert accepted_df.count() == initial_count + released_count > initial_count
    assert rows_of(accepted_df.union(quarantined_df).select(raw_df.columns)) == rows_of(
        raw_df
    )
    assert (
        accepted_df.select(raw_df.columns)
        .intersect(quarantined_df.select(raw_df.columns))
        .isEmpty()
    )
    rows_after_retry = list(map(rows_of, read_outputs()))
    assert (
        transactions_quarantine_retry(spark, "no exports", workspace)
        .filter("route = 'accepted'")
        .isEmpty()
    )
    assert list(map(rows_of, read_outputs())) == rows_after_retry


def test_retry_can_empty_quarantine(spark, tmp_path, workspace):
    postings = [("T1", "A1", "2024-03-05", "8-", "", "")]
    add_parquet_file(
        tmp_path / f"{TRANSACTIONS.table}.parquet", postings, POSTING_SCHEMA
    )
    assert [
        transactions_quarantine_retry(spark, str(tmp_path), workspace).count()
        for _ in range(2)
    ] == [1, 0]
    assert rows_of(
        spark.table(workspace.table("accepted_transactions")).select("amount")
    ) == [(-8,)]


def test_rollback_removes_batch_from_bronze_and_silver_and_is_idempotent(
    spark, workspace
):
    store = upkeep.AccountUpdates(workspace)
    batches = [
        [update(1, "A1", 1, 1)],
        [update(2, "A1", 9, 2), update(3, "A2", 9, 3)],
        [update(4, "A1", 5, 4)],
    ]
    _, bad_batch, _ = (
        store.load(make_df(spark, rows, UPDATE_SCHEMA)) for rows in batches
    )
    assert rows_of(store.withdraw(bad_batch)) == [("A1", "restored"), ("A2", "removed")]
    assert store.withdraw(bad_batch).isEmpty()
    assert rows_of(spark.read.parquet(store.bronze.path).select("record_id")) == [
        (1,),
        (4,),
    ]
    assert rows_of(store.silver.read(spark).select("account_id", "balance")) == [
        ("A1", 4)
    ]
    store.load(make_df(spark, [update(5, "A2", 2, 5)], UPDATE_SCHEMA))
    assert rows_of(store.silver.read(spark).select("account_id", "balance")) == [
        ("A1", 4),
        ("A2", 5),
    ]


def test_summary_recovers_from_failure_between_refresh_and_merge(
    spark, awkward_tables, workspace, monkeypatch
):
    job = upkeep.summary_incremental_refresh
    summary_table = workspace.table("account_months")
    fail_on_nth_call(monkeypatch, KeyedTable, "_append", 4)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        job(spark, awkward_tables, workspace)
    data_files = get_input_files(spark, summary_table)
    expected_sql = f"SELECT * EXCLUDE (refresh_action) FROM ({get_job_sql(job)}) WHERE refresh_action <> 'deleted'"
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_tables, workspace),
            expected_sql,
            awkward_tables,
            ["refresh_action"],
        )
    assert get_input_files(spark, summary_table) == data_files


def test_summary_refresh_shuffles_ledger_once_and_writes_zstd(
    spark, workspace, tmp_path
):
    postings = [
        (f"T{i}", "A1", "2024-03-05 10:00:00", "1.50", "cr", "web")
        for i in range(2_000)
    ]
    add_parquet_file(
        tmp_path / f"{TRANSACTIONS.table}.parquet", postings[1:], POSTING_SCHEMA
    )
    add_parquet_file(
        tmp_path / f"{NEXT_TRANSACTIONS}.parquet", postings[:2], POSTING_SCHEMA
    )
    with shuffles_of(spark) as shuffles:
        (summary_row,) = upkeep.summary_incremental_refresh(
            spark, str(tmp_path), workspace
        ).collect()
    assert summary_row[2:] == (2_000, 3_000, "updated")
    assert 2_000 <= sum(row_count for _, row_count in shuffles) < 2_200
    for table in ("account_months", "summarized_transactions"):
        assert {
            path.split(".")[-2]
            for path in get_input_files(spark, workspace.table(table))
        } == {"zstd"}


def test_failed_audit_keeps_published_version_and_does_not_block_other_datasets(
    spark, workspace
):
    def publish(row_count, null_count):
        df = spark.range(row_count).withColumn(
            "value", when(col("id") >= null_count, "x")
        )
        limits = {"strict": 10, "lenient": 50}
        checks = [
            {
                "dataset": key,
                "check": "null_values",
                "column": "value",
                "limit": limits[key],
            }
            for key in limits
        ]
        results = write_audit_publish(
            dict.fromkeys(limits, PublishCandidate(df, df)), checks, workspace
        )
        return rows_of(results.select("dataset", "passed", "published_rows"))

    assert publish(10, 2) == [("lenient", True, 10), ("strict", False, None)]
    assert publish(20, 2) == [("lenient", True, 20), ("strict", True, 20)]
    assert publish(30, 4) == [("lenient", True, 30), ("strict", False, 20)]
    assert spark.table(workspace.table("published_strict")).count() == 20
