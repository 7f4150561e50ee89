"""Financial controls that reconcile the ledger against other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cupel.bank.catalog import job
from cupel.bank.feeds import (
    ACCOUNTS,
    TRANSACTIONS,
    UPDATE_ORDER,
    read_account_updates,
    settlements,
)
from cupel.bank.standards import CHANNELS
from cupel.functions import code_of, is_finite
from cupel.operators.history import join_state_as_of
from cupel.operators.rows import drop_null_rows
from cupel.operators.skew import broadcast_or_salted_join
from cupel.sources.workspace import checkpoint

AMOUNT_TOLERANCE = 0.005


@job
def settlement_reconciliation(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Reconcile card transactions with processor settlements to find missing, unknown and mismatched amounts."""
    card_channels = [code for code, channel in CHANNELS.items() if channel == "Card"]
    posted_df = (
        TRANSACTIONS.silver(spark, data_dir, silver)
        .filter(code_of(col("channel_raw")).isin(card_channels))
        .select(
            "txn_id",
            F.abs("amount").alias("posted_amount"),
            lit(True).alias("is_posted"),
        )
    )
    gross_amount = col("gross_amount")
    settled_df = (
        drop_null_rows(
            settlements(spark, data_dir, "txn_id", "gross_amount"), ["txn_id"]
        )
        .groupBy("txn_id")
        .agg(
            count("*").alias("settlement_count"),
            F.sum(when(is_finite(gross_amount), gross_amount)).alias("settled_amount"),
        )
    )
    amount_diff = F.abs(col("posted_amount") - col("settled_amount"))
    outcome = (
        when(col("is_posted").isNull(), "no_posting")
        .when(col("settlement_count") == 0, "unsettled")
        .when(amount_diff.isNull(), "unknown_amount")
        .when(amount_diff < AMOUNT_TOLERANCE, "matched")
        .otherwise("differs")
    )
    joined_df = posted_df.join(settled_df, "txn_id", "full").fillna(
        {"settlement_count": 0}
    )
    return joined_df.withColumn("outcome", outcome).drop("is_posted")


@job
def postings_on_closed_accounts(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """List transactions whose account was closed as of the start of that day, with the matching status update."""
    updates_df = read_account_updates(spark, data_dir).select(
        "account_id", "status", *UPDATE_ORDER
    )
    initial_status_df = ACCOUNTS.silver(spark, data_dir, silver).select(
        "account_id", "status"
    )
    history_df = checkpoint(
        drop_null_rows(updates_df, ["changed_at"]).unionByName(
            initial_status_df, allowMissingColumns=True
        )
    )
    start_of_day = (
        col("txn_timestamp")
        .cast(history_df.schema["changed_at"].dataType)
        .alias("changed_at")
    )
    transactions_df = TRANSACTIONS.silver(spark, data_dir, silver).select(
        "txn_id", "account_id", "amount", start_of_day
    )

    # Only dated transactions on accounts that were ever closed need the as-of join.
    closed_df = (
        history_df.filter(col("status") == "Closed")
        .select("account_id", lit(True).alias("was_closed"))
        .distinct()
    )
    # A single predicate that references both sides is not pushed below the join, so dates are parsed only once.
    is_candidate = when(col("was_closed"), col("changed_at")).isNotNull()
    candidates_df = broadcast_or_salted_join(
        transactions_df, closed_df, ["account_id"]
    ).filter(is_candidate)
    with_state_df = join_state_as_of(
        candidates_df,
        history_df,
        keys=["account_id"],
        order=UPDATE_ORDER,
        event_id="txn_id",
    )
    return with_state_df.filter(col("state.status") == "Closed").select(
        "txn_id",
        "account_id",
        col("changed_at").cast("date").alias("txn_date"),
        "amount",
        "state.record_id",
    )
