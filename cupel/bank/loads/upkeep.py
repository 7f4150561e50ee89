"""Table maintenance: write-audit-publish, batch rollback and incremental summary refresh."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, when

from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    FEEDS,
    LATEST_UPDATE_RULES,
    TRANSACTIONS,
    UPDATE_ORDER,
    build_rule_chain,
    split_by_delivery,
    read_next_postings,
    read_table,
)
from cupel.bank.loads.increments import (
    ACCOUNT_KEY_RULE,
    ACCOUNT_VALUE_COLUMNS,
    DELETED_FLAG,
    build_accounts_table,
    build_postings_upsert_table,
)
from cupel.bank.loads.landing import TIMESTAMP_AND_BATCH_AUDIT
from cupel.bank.reports.summaries import MONEY_TYPE, rounded_amount
from cupel.bank.standards import COMPRESSION, PUBLICATION_CHECKS
from cupel.operators.skew import left_join
from cupel.plans.bronze import BATCH_ID, Batch
from cupel.quality.gate import PublishCandidate, write_audit_publish
from cupel.sources.batches import BatchedTable
from cupel.sources.keyed import KeyedTable
from cupel.sources.summaries import REFRESH_ACTION, SummaryTable
from cupel.sources.tasks import limit_task_bytes
from cupel.sources.workspace import Workspace


@job
def silver_publish_gate(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the four silver tables and publish each only if it passes the row loss, null and orphan checks."""
    sources = [read_table(spark, data_dir, feed.table) for feed in FEEDS]
    candidates = {
        feed.name: PublishCandidate(feed.refine(source), source)
        for feed, source in zip(FEEDS, sources)
    }
    return write_audit_publish(
        candidates, PUBLICATION_CHECKS, workspace or Workspace.create(spark, "gate")
    )


@job
def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge the next delivery into silver, refresh the monthly totals per account, and report the action for each.

    Changes are applied to the summary before silver. If the job fails in between, a rerun computes the same changes
    and the summary skips them.
    """
    workspace = workspace or Workspace.create(spark, "summary")
    group_keys = {
        "account_id": col("account_id"),
        "month_start": trunc("txn_timestamp", "month"),
    }
    sum_columns = {"net_amount": rounded_amount().cast(MONEY_TYPE)}
    summary = SummaryTable(
        workspace.table("account_months"),
        group_keys,
        sum_columns,
        count_name="txn_count",
        compression=COMPRESSION,
    )
    silver = build_postings_upsert_table(workspace.table("summarized_transactions"))
    for load_no, delivery in enumerate(
        [TRANSACTIONS.silver(spark, data_dir), read_next_postings(spark, data_dir)]
    ):
        with limit_task_bytes(delivery), silver.merging(
            delivery, update=load_no > 0
        ) as changes:
            refreshed = summary.refresh(changes, load_no)
    current_totals = left_join(
        summary.read(spark), refreshed, list(group_keys), match_nulls=True
    ).fillna({REFRESH_ACTION: "kept"})
    return current_totals.unionByName(
        refreshed.filter(col(REFRESH_ACTION) == "deleted"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class AccountUpdates:
    """Bronze and silver tables of account updates in ``workspace``, with support for rolling back any batch."""

    workspace: Workspace

    @property
    def bronze(self) -> BatchedTable:
        return BatchedTable(
            self.workspace.table("landed_updates"),
            self.workspace.path("bronze", "updates"),
            BATCH_ID,
        )

    @property
    def silver(self) -> KeyedTable:
        return build_accounts_table(
            self.workspace.table("updated_accounts"), UPDATE_ORDER, DELETED_FLAG
        )

    def load(self, delivery: DataFrame) -> str:
        """Append ``delivery`` to bronze, merge it into silver, and return its batch id."""
        batch = Batch()
        self.bronze.append(TIMESTAMP_AND_BATCH_AUDIT.stamp(delivery, batch))
        self.silver.merge(
            self._refine(self.bronze.batch(self.workspace.spark, batch.id))
        )
        return batch.id

    def withdraw(self, batch_id: str) -> DataFrame:
        """Roll back a batch in both layers. Returns the accounts whose row came from it, marked restored or removed."""
        changes = self.bronze.withdraw(
            self.workspace.spark, batch_id, self.silver, self._refine
        )
        return changes.select(
            "account_id",
            when(col(DELETED_FLAG), "removed").otherwise("restored").alias("outcome"),
        )

    @staticmethod
    def _refine(bronze_df: DataFrame) -> DataFrame:
        select_rule = "select_columns", {
            "columns": ["account_id", *ACCOUNT_VALUE_COLUMNS, *UPDATE_ORDER, BATCH_ID]
        }
        rename_batch_id_rule = "rename_columns", {
            "mapping": {ACCOUNTS.silver_name(BATCH_ID): BATCH_ID}
        }
        rules = build_rule_chain(
            *LATEST_UPDATE_RULES, rename_batch_id_rule, select_rule, ACCOUNT_KEY_RULE
        )
        return rules(bronze_df).withColumn(DELETED_FLAG, lit(False))


@job
def medallion_batch_rollback(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    bad_delivery: int = 3,
) -> DataFrame:
    """Load all deliveries of account updates, roll back the bad one, and report the outcome for each account."""
    store = AccountUpdates(workspace or Workspace.create(spark, "rollback"))
    updates = read_table(spark, data_dir, ACCOUNT_UPDATES)
    deliveries = split_by_delivery(updates)
    deliveries.setdefault(bad_delivery, updates.limit(0))
    batch_ids = {
        delivery_no: store.load(delivery)
        for delivery_no, delivery in deliveries.items()
    }
    outcomes = store.withdraw(batch_ids[bad_delivery])
    return outcomes.join(
        store.silver.read(spark).drop(BATCH_ID), "account_id", "full"
    ).fillna({"outcome": "kept"})
