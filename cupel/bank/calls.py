"""Column expressions over silver marketing calls, shared by reports and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from cupel.bank.standards import AGE_RANGE
from cupel.functions import code_of


def valid_age() -> Column:
    """Return the recorded age, or null if it is outside ``AGE_RANGE``."""
    return when(col("age").between(*AGE_RANGE), col("age"))


def subscription_label() -> Column:
    """Return 1 if the customer subscribed, 0 if they declined, and null for any other outcome."""
    outcome = code_of(col("subscribed_raw"))
    return when(outcome == "yes", 1).when(outcome == "no", 0)
