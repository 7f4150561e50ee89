"""Entity resolution for merchant name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.bank.catalog import job
from cupel.bank.feeds import settlements
from cupel.matching.spellings import group_spellings


@job
def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each merchant's name variants and pick the most frequent as canonical, to seed a mapping."""
    variants_df = group_spellings(
        settlements(spark, data_dir, "merchant_name"), "merchant_name"
    )
    return variants_df.withColumnsRenamed(
        {"match_key": "merchant_key", "row_count": "settlement_count"}
    )
