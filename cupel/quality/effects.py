"""Count the rows that a rule chain would affect before it is deployed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if


def count_effects(df: DataFrame, effects: Mapping[str, Column]) -> DataFrame:
    """Return one row per ``effect`` with the ``row_count`` matching its condition, computed in a single pass."""
    counts = [count_if(condition).alias(name) for name, condition in effects.items()]
    return df.agg(*counts).unpivot([], None, "effect", "row_count")
