"""Account behaviour models: segmentation and anomaly detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    log,
    log1p,
    regexp_replace,
    regexp_substr,
    trim,
    when,
)

from cupel.bank.catalog import job
from cupel.bank.feeds import TRANSACTIONS
from cupel.bank.standards import CHANNELS
from cupel.functions import empty_to_null, is_finite, map_code
from cupel.learning.habits import score_events
from cupel.learning.segments import segment

ACCOUNT_SEGMENTS = 4
# Six-hour buckets, starting at midnight.
TIMES_OF_DAY = ["night", "morning", "afternoon", "evening"]
# A transaction is anomalous if it is at least 1,000 times less likely than its account's most typical one.
ANOMALY_SCORE_THRESHOLD = math.log(1_000)


@job
def account_segments(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Cluster the accounts into four segments by transaction count, typical amount and share of inflows."""
    amount = when(is_finite(col("amount")), col("amount"))
    features_df = (
        TRANSACTIONS.silver(spark, data_dir, silver)
        .groupBy("account_id")
        .agg(
            log(count(amount)).alias("activity"),
            avg(log1p(F.abs(amount))).alias("typical_size"),
            avg((amount > 0).cast("double")).alias("inflow_share"),
        )
        .filter(col("typical_size").isNotNull())
    )
    return segment(
        features_df, ["activity", "typical_size", "inflow_share"], ACCOUNT_SEGMENTS
    )


@job
def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Score each transaction by how far its amount, channel and time of day deviate from its account's baseline.

    This catches what fixed thresholds miss: an amount that is normal for the bank but not for the account.
    Known spellings of a channel are normalized to one value; any other value is treated as a separate channel.
    Each row includes the account's typical amount and the components of its score.
    """
    hour = regexp_substr("txn_timestamp_raw", lit("(?<=[ T])[0-9]{1,2}(?=:)")).cast(
        "int"
    )
    channel = empty_to_null(trim(regexp_replace("channel_raw", r"[\s\p{Z}]+", " ")))
    postings = TRANSACTIONS.silver(spark, data_dir, silver).select(
        "txn_id",
        "account_id",
        "txn_timestamp",
        "amount",
        map_code(channel, CHANNELS).alias("channel"),
        get(lit(TIMES_OF_DAY), (hour / 6).cast("int")).alias("time_of_day"),
    )
    scored = score_events(
        postings, owner="account_id", amount="amount", habits=["channel", "time_of_day"]
    )
    return scored.withColumn(
        "is_unusual", col("anomaly_score") >= ANOMALY_SCORE_THRESHOLD
    )
