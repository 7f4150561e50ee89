"""Dry-run a rule chain to report each rule's effect on a DataFrame without writing it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from cupel.functions import column
from cupel.operators.columns import derive
from cupel.plans.chain import RuleChain, RuleStep
from cupel.plans.rules import ROW_RULES, ValueRule
from cupel.sources.literals import create_literal_df

_EFFECTS_SCHEMA = (
    "rule_order double, rule string, column_name string, "
    "row_count bigint, changed_rows bigint, nulled_rows bigint, filled_rows bigint"
)


def preview_rules(df: DataFrame, chain: RuleChain) -> DataFrame:
    """Return one row per column computed by a value rule, and one per rule that can add or drop rows.

    ``row_count`` is the row count after the rule. ``nulled_rows`` counts values that became null,
    ``filled_rows`` nulls that were filled, and ``changed_rows`` non-null values that changed (null if
    the rule changes the data type). Consecutive value rules are measured in a single pass.
    """
    effect_dfs = [create_literal_df(df.sparkSession, [], _EFFECTS_SCHEMA)]
    for is_value_rule, steps in groupby(
        chain.steps, lambda step: isinstance(step.transform, ValueRule)
    ):
        steps = list(steps)
        if is_value_rule:
            effect_dfs += _measure_value_rule_effects(df, steps)
        for step in steps:
            df = step.transform(df)
            if step.rule in ROW_RULES:
                count_df = df.agg(lit(step.order), lit(step.rule), count("*"))
                effect_dfs.append(count_df.toDF("rule_order", "rule", "row_count"))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        effect_dfs,
    )


def _measure_value_rule_effects(
    df: DataFrame, steps: Sequence[RuleStep]
) -> list[DataFrame]:
    """Return a list with one DataFrame of the rules' effects, or an empty list if ``df`` has none of their columns."""
    metric_structs = []
    for step in steps:
        for derivation in step.transform.derivations:
            if derivation.source not in df.columns:
                continue
            old_col, new_col = (
                f"_cupel_{version}_{len(metric_structs)}" for version in ("old", "new")
            )
            df = derive(df.withColumn(old_col, column(derivation.source)), [derivation])
            df = df.withColumn(new_col, column(derivation.target))
            # Compare as strings so that map columns are also supported.
            changed_count = count_if(
                col(old_col).cast("string") != col(new_col).cast("string")
            )
            metrics = {
                "rule_order": lit(float(step.order)),
                "rule": lit(step.rule),
                "column_name": lit(derivation.target),
                "row_count": count("*"),
                "changed_rows": when(
                    lit(df.schema[old_col].dataType == df.schema[new_col].dataType),
                    changed_count,
                ),
                "nulled_rows": count_if(
                    col(old_col).isNotNull() & col(new_col).isNull()
                ),
                "filled_rows": count_if(
                    col(old_col).isNull() & col(new_col).isNotNull()
                ),
            }
            metric_structs.append(
                struct(*(metric.alias(name) for name, metric in metrics.items()))
            )
    return (
        [df.agg(array(*metric_structs).alias("entries")).select(inline("entries"))]
        if metric_structs
        else []
    )
