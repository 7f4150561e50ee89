"""Candidate pair generation (blocking) for record linkage."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from cupel.functions import column
from cupel.matching.near_names import find_similar_name_pairs
from cupel.operators.skew import salted_left_join


class BlockingRule(NamedTuple):
    """Pairs records that are equal on all ``same`` columns and, if given, within edit distance 2 on ``near``."""

    same: Sequence[str]
    near: str | None = None


def generate_candidate_pairs(
    records: DataFrame, rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return the distinct pairs ``id_a`` < ``id_b`` of ``records`` that satisfy any of ``rules``. Nulls never match.

    Block sizes are not capped: all records that satisfy a rule are paired, so each rule must be selective on its own.
    """

    def build_block_entry(rule: BlockingRule) -> Column:
        is_complete = ~array_contains(
            array(*(column(name).isNull() for name in rule.same)), True
        )
        blocking_key = when(is_complete, to_json(struct(*map(column, rule.same))))
        return struct(
            blocking_key.alias("block"),
            (column(rule.near) if rule.near else lit("")).alias("name"),
        )

    entries_df = records.select(
        "id", inline(array(*map(build_block_entry, rules)))
    ).dropna()
    # Most blocks contain a single record and can skip name comparison.
    shared_blocks_df = entries_df.groupBy("block").count().filter(col("count") > 1)
    return find_similar_name_pairs(
        salted_left_join(entries_df, shared_blocks_df, ["block"]).filter(
            col("count").isNotNull()
        )
    ).drop("distance")
