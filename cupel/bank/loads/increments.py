"""Incremental loads that apply new deliveries to existing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNT_CHANGES,
    ACCOUNT_UPDATES,
    ACCOUNTS,
    LATEST_UPDATE_RULES,
    NEXT_TRANSACTIONS,
    TRANSACTIONS,
    UPDATE_ORDER,
    Rule,
    read_account_updates,
    build_rule_chain,
    split_by_delivery,
    descending,
    read_next_postings,
    read_table,
)
from cupel.bank.loads.landing import TIMESTAMP_AND_BATCH_AUDIT, build_parquet_source
from cupel.bank.standards import COMPRESSION
from cupel.operators.changes import diff_snapshots
from cupel.operators.history import versions
from cupel.plans.bronze import BATCH_ID, Batch, BronzeAsset
from cupel.plans.silver import SilverAsset
from cupel.sources.keyed import MERGE_ACTION, KeyedTable
from cupel.sources.tables import save_table
from cupel.sources.workspace import Workspace

POSTING_VALUE_COLUMNS = ["account_id", "amount", "txn_timestamp", "txn_type"]
ACCOUNT_VALUE_COLUMNS = ["customer_id", "balance", "opened_date", "status", "currency"]
ACCOUNT_KEY_RULE = "surrogate_key", {
    "column": "account_sk",
    "method": "hash",
    "keys": ["account_id"],
}
DELETED_FLAG = "is_deleted"
# When two changes have the same timestamp, the delete takes precedence.
CHANGE_ORDER = ["changed_at", DELETED_FLAG, "record_id"]


def build_postings_upsert_table(name: str) -> KeyedTable:
    """Return a transactions table that updates rows whose values changed and preserves their surrogate keys."""
    merge_options = {
        "compare": POSTING_VALUE_COLUMNS,
        "preserve": ["txn_sk"],
        "unique_deliveries": True,
    }
    return KeyedTable(name, ["txn_id"], compression=COMPRESSION, **merge_options)


def build_accounts_table(
    name: str, order: Sequence[str], deleted_flag: str | None = None
) -> KeyedTable:
    """Return an accounts table that keeps each account's latest row by ``order``, regardless of arrival order."""
    return KeyedTable(
        name,
        ["account_id"],
        sequence_by=order,
        deleted_flag=deleted_flag,
        unique_deliveries=True,
    )


def insert_postings(
    postings: DataFrame, load_no: int, workspace: Workspace
) -> DataFrame:
    """Insert the cleaned ``postings`` with new ids into the workspace's table and return the full table."""
    table = KeyedTable(
        workspace.table("transactions_as_first_seen"),
        ["txn_id"],
        unique_deliveries=True,
    )
    table.insert_new(postings.withColumn("load_no", lit(load_no)))
    return table.read(workspace.spark).select(
        "txn_id", *POSTING_VALUE_COLUMNS, "load_no"
    )


@job
def silver_append_delivery(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Append two ledger deliveries to silver via bronze, each with its own batch id, and return the appended rows.

    Appends do not deduplicate against the target table, so an id present in both deliveries appears twice.
    """
    workspace = workspace or Workspace.create(spark, "append")
    table = workspace.table("transactions_as_delivered")
    rules = build_rule_chain(*TRANSACTIONS.rules())
    batches = {
        delivery: Batch() for delivery in (TRANSACTIONS.table, NEXT_TRANSACTIONS)
    }
    for delivery, batch in batches.items():
        bronze_path = workspace.path("bronze", delivery)
        BronzeAsset(
            build_parquet_source(data_dir, delivery),
            bronze_path,
            audit=TIMESTAMP_AND_BATCH_AUDIT,
        ).run(spark, batch)
        SilverAsset(bronze_path, table, rules=rules, write_mode="append").run(spark)
    batch_ids = [batch.id for batch in batches.values()]
    load_no = array_position(lit(batch_ids), col(BATCH_ID)).cast("int").alias("load_no")
    return (
        spark.table(table)
        .filter(col(BATCH_ID).isin(batch_ids))
        .select("txn_id", load_no, "txn_sk")
    )


@job
def transactions_insert_new(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Idempotently insert the next delivery's new transactions into silver."""
    workspace = workspace or Workspace.create(spark, "insert")
    insert_postings(TRANSACTIONS.silver(spark, data_dir), 1, workspace)
    return insert_postings(read_next_postings(spark, data_dir), 2, workspace)


@job
def transactions_merge_corrections(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge the next delivery's new, late and corrected transactions into silver and report the action for each id.

    Corrected transactions keep their surrogate keys, and the merge is idempotent.
    """
    table = build_postings_upsert_table(
        (workspace or Workspace.create(spark, "merge")).table(
            "transactions_as_corrected"
        )
    )
    table.insert_new(TRANSACTIONS.silver(spark, data_dir))
    actions = table.merge(read_next_postings(spark, data_dir)).select(
        "txn_id", MERGE_ACTION
    )
    merged = table.read(spark).select("txn_id", *POSTING_VALUE_COLUMNS)
    return merged.join(actions, "txn_id", "left").fillna({MERGE_ACTION: "kept"})


@job
def accounts_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert each delivery of updates into silver accounts; a late-arriving update never overwrites a newer one.

    This makes it safe to replay a delivery after an interrupted run.
    """
    table = build_accounts_table(
        (workspace or Workspace.create(spark, "upsert")).table("current_accounts"),
        UPDATE_ORDER,
    )
    updates = read_table(spark, data_dir, ACCOUNT_UPDATES)
    return _merge_changes_by_delivery(
        table, ACCOUNTS.silver(spark, data_dir), updates, LATEST_UPDATE_RULES
    )


@job
def accounts_apply_deletes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply each delivery of updates and deletes to silver accounts; only a newer update restores a deleted account.

    Deletes are stored as tombstones that are hidden from reads, even for accounts not yet in the table.
    """
    workspace = workspace or Workspace.create(spark, "deletes")
    table = build_accounts_table(
        workspace.table("remaining_accounts"), CHANGE_ORDER, DELETED_FLAG
    )
    changes = read_table(spark, data_dir, ACCOUNT_CHANGES).fillna({DELETED_FLAG: False})
    valid_changes = changes.filter(
        (col("account_id") != "") & (col(DELETED_FLAG) | (col("customer_id") != ""))
    )
    dedup_rule = "duplicate_handling", {
        "unique_keys": ["account_id"],
        "order_by": descending(CHANGE_ORDER),
    }
    return _merge_changes_by_delivery(
        table,
        ACCOUNTS.silver(spark, data_dir),
        valid_changes,
        [dedup_rule, *ACCOUNTS.value_rules],
    )


@job
def accounts_status_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save the SCD Type 2 history of each account's owner, status and currency."""
    workspace = workspace or Workspace.create(spark, "history")
    tracked_columns = ["customer_id", "status", "currency"]
    history = versions(
        read_account_updates(spark, data_dir),
        ["account_id"],
        "changed_at",
        tracked_columns,
        ["record_id"],
    )
    return save_table(history, workspace.table("account_history"))


@job
def accounts_change_report(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Report the accounts that the updates add or modify, with their changed columns, for CDC consumers."""
    latest_updates = build_rule_chain(*LATEST_UPDATE_RULES)(
        read_table(spark, data_dir, ACCOUNT_UPDATES)
    )
    changes = diff_snapshots(
        ACCOUNTS.silver(spark, data_dir, silver),
        latest_updates,
        ["account_id"],
        sorted(ACCOUNT_VALUE_COLUMNS),
    )
    # An account missing from the updates is unchanged, not deleted.
    return changes.filter(col("new").isNotNull()).select(
        "account_id",
        "change_kind",
        "changed_columns",
        col("old.balance").alias("old_balance"),
        col("new.balance").alias("new_balance"),
    )


def _merge_changes_by_delivery(
    table: KeyedTable, snapshot: DataFrame, changes: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Seed ``table`` with ``snapshot``, whose rows any change supersedes, then merge ``changes`` by delivery."""
    select_rule = "select_columns", {
        "columns": ["account_id", *ACCOUNT_VALUE_COLUMNS, *table.sequence_by]
    }
    null_sequence_columns = {
        name: lit(None).cast(changes.schema[name].dataType)
        for name in table.sequence_by
    }
    table.insert_new(
        build_rule_chain(select_rule, ACCOUNT_KEY_RULE)(
            snapshot.withColumns(null_sequence_columns)
        )
    )
    for delivery in split_by_delivery(changes).values():
        table.merge(build_rule_chain(*rules, select_rule, ACCOUNT_KEY_RULE)(delivery))
    return table.read(snapshot.sparkSession)
