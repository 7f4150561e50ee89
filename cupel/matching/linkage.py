"""Probabilistic record linkage with unsupervised match weights.

Implements the model of Fellegi and Sunter (1969). Each field of a pair has an agreement level,
weighted by how much more likely that level is among true matches (m) than among non-matches (u).
u is estimated from random record pairs. Exact matches get a term frequency adjustment: u is the
fraction of all records with that value, so a common surname carries little weight and a placeholder
almost none. m and the number of matches are fitted by expectation maximization, which needs only the
count of each comparison pattern (levels and rarity). Spark aggregates these into a few thousand
counts, regardless of the number of pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lag,
    levenshtein,
    lit,
    log2,
    map_from_arrays,
    map_from_entries,
    pmod,
    struct,
    when,
    xxhash64,
)

from cupel.functions import column
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.sources.literals import create_literal_df
from cupel.sources.workspace import checkpoint

SAME, CLOSE, DIFFERENT = LEVELS = ("same", "close", "different")
# Term frequency adjustment in bits: how much rarer a pair's shared values are than a typical match on those fields.
RARITY = "rarity"

# Initial values for fitting, and the fallback for fields with no data. Each prior has a pseudocount of one pair.
_M_PRIOR = {SAME: 0.8, CLOSE: 0.1, DIFFERENT: 0.1}
_U_PRIOR = {SAME: 0.2, CLOSE: 0.3, DIFFERENT: 0.5}
_MAX_ITERATIONS = 200
_RECORDS_PER_SAMPLE = 1_000

# The agreement level of each field, followed by the rarity rounded to whole bits.
ComparisonPattern = tuple[str | float | None, ...]
LevelProbabilities = Mapping[str, float]


class ComparisonField(NamedTuple):
    """A column to compare. Values whose strings are within edit distance ``close_edits`` count as close."""

    name: str
    close_edits: int = 1

    @property
    def agreement(self) -> str:
        """The name of this field's agreement level column. The level is null if either value is null."""
        return f"{self.name}_agreement"


@dataclass(frozen=True)
class MatchModel:
    """Per-field probabilities of each agreement level among matches (``m``) and non-matches (``u``)."""

    fields: Sequence[ComparisonField]
    m: Sequence[LevelProbabilities]
    u: Sequence[LevelProbabilities]
    prior_odds: float

    def weights(self) -> list[dict[str, float]]:
        """Return the match weight in bits of each agreement level, per field."""
        return [
            {level: math.log2(m[level] / u[level]) for level in LEVELS}
            for m, u in zip(self.m, self.u)
        ]

    def score(self, comparisons_df: DataFrame) -> DataFrame:
        """Add each pair's ``match_weight`` in bits, which includes its ``rarity``, and its ``match_probability``."""
        field_weights = [
            coalesce(
                *(
                    when(column(field.agreement) == level, level_weights[level])
                    for level in LEVELS
                ),
                lit(0.0),
            )
            for field, level_weights in zip(self.fields, self.weights())
        ]
        odds_against = F.pow(2.0, -col("match_weight")) / self.prior_odds
        weighted_df = comparisons_df.withColumn(
            "match_weight", sum(field_weights, col(RARITY))
        )
        return weighted_df.withColumn("match_probability", 1 / (1 + odds_against))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with one row per field and level."""
        rows = [
            (field.name, level, m[level], u[level], level_weights[level])
            for field, m, u, level_weights in zip(
                self.fields, self.m, self.u, self.weights()
            )
            for level in LEVELS
        ]
        schema = "field string, agreement string, match_share double, chance_share double, weight double"
        return create_literal_df(spark, rows, schema)


def link_records(
    records: DataFrame, candidates: DataFrame, fields: Sequence[ComparisonField]
) -> tuple[DataFrame, MatchModel]:
    """Fit a model and score the ``candidates`` with it.

    ``records`` has one row per ``id`` and is read several times. ``candidates`` has distinct pairs
    of ``id_a`` and ``id_b``; all other pairs are assumed to be non-matches.
    """
    values = struct(
        *(column(field.name).cast("string").alias(field.name) for field in fields)
    )
    record_count = records.count()
    # Sample random pairs from adjacent records in hash order, within window partitions small enough for any task.
    id_hash = xxhash64("id")
    window = Window.partitionBy(
        pmod(id_hash, lit(1 + record_count // _RECORDS_PER_SAMPLE))
    ).orderBy(id_hash)
    random_pairs_df = records.select(
        values.alias("a"), lag(values).over(window).alias("b")
    ).select(*map(_level, fields))
    u = _estimate_level_probabilities(
        _count_patterns(random_pairs_df.withColumn(RARITY, lit(0)), fields),
        len(fields),
        _U_PRIOR,
    )

    candidates = pairs_df = checkpoint(candidates)
    left_df, right_df = (records.select("id", values.alias(side)) for side in "ab")
    for join_key, side_df in {
        "id_a": _with_frequencies(left_df),
        "id_b": right_df,
    }.items():
        pairs_df = salted_left_join(
            pairs_df,
            side_df.withColumnRenamed("id", join_key),
            [join_key],
            hot=find_hot_keys(candidates, [join_key]),
        )
    tf_adjustments = [
        when(
            _level(field) == SAME, log2(field_u[SAME] / col("frequencies")[field.name])
        ).otherwise(0.0)
        for field, field_u in zip(fields, u)
    ]
    comparisons_df = checkpoint(
        pairs_df.select(
            "id_a", "id_b", *map(_level, fields), sum(tf_adjustments).alias(RARITY)
        )
    )

    model = fit_model(
        fields,
        _count_patterns(comparisons_df, fields),
        u,
        record_count * (record_count - 1) // 2,
    )
    return model.score(comparisons_df), model


def fit_model(
    fields: Sequence[ComparisonField],
    pattern_counts: Mapping[ComparisonPattern, int],
    u: Sequence[LevelProbabilities],
    total_pairs: int,
) -> MatchModel:
    """Fit a model by expectation maximization to the candidates' ``pattern_counts``, out of ``total_pairs`` pairs."""
    m = [_M_PRIOR] * len(fields)
    match_count = sum(pattern_counts.values()) / 2
    for _ in range(_MAX_ITERATIONS):
        model = MatchModel(
            fields, m, u, (match_count + 0.5) / (total_pairs - match_count + 0.5)
        )
        weights, expected_matches = model.weights(), {}
        for pattern, pair_count in pattern_counts.items():
            match_weight = (
                sum(
                    level_weights.get(level, 0.0)
                    for level_weights, level in zip(weights, pattern)
                )
                + pattern[-1]
            )
            odds = model.prior_odds * 2**match_weight
            expected_matches[pattern] = pair_count * odds / (1 + odds)
        previous_count = match_count
        match_count = sum(expected_matches.values())
        m = _estimate_level_probabilities(expected_matches, len(fields), _M_PRIOR)
        if math.isclose(previous_count, match_count, rel_tol=1e-9):
            break
    return model


def _with_frequencies(records: DataFrame) -> DataFrame:
    """Add the relative frequency of each value in the struct ``a`` among that field's non-null values."""
    field_names = records.schema["a"].dataType.names
    non_null_counts = records.agg(
        *(count(col("a")[name]) for name in field_names)
    ).first()
    unpivoted_df = (
        records.select("id", "a.*")
        .unpivot("id", list(map(column, field_names)), "field", "value")
        .dropna()
    )
    field_total = map_from_arrays(lit(field_names), lit(list(non_null_counts)))[
        col("field")
    ]
    frequencies_df = unpivoted_df.groupBy("value", "field").agg(
        (count("*") / field_total).alias("share")
    )
    frequency_map = map_from_entries(collect_list(struct("field", "share"))).alias(
        "frequencies"
    )
    return records.join(
        salted_left_join(unpivoted_df, frequencies_df, ["value", "field"])
        .groupBy("id")
        .agg(frequency_map),
        "id",
        "left",
    )


def _level(field: ComparisonField) -> Column:
    a = col("a")[field.name]
    b = col("b")[field.name]
    is_close = levenshtein(a, b, field.close_edits) >= 0
    return (
        when(a == b, SAME)
        .when(a != b, when(is_close, CLOSE).otherwise(DIFFERENT))
        .alias(field.agreement)
    )


def _count_patterns(
    comparisons_df: DataFrame, fields: Sequence[ComparisonField]
) -> dict[ComparisonPattern, int]:
    """Count pairs per combination of levels and rounded rarity, in a fixed order so that fits are reproducible."""
    counts = (
        comparisons_df.groupBy(
            *(column(field.agreement) for field in fields), F.round(RARITY)
        )
        .count()
        .collect()
    )
    return {tuple(row[:-1]): row[-1] for row in sorted(counts, key=repr)}


def _estimate_level_probabilities(
    pattern_counts: Mapping[ComparisonPattern, float],
    field_count: int,
    prior: LevelProbabilities,
) -> list[LevelProbabilities]:
    counters = [Counter(prior) for _ in range(field_count)]
    for pattern, pair_count in pattern_counts.items():
        for counter, level in zip(counters, pattern):
            if level is not None:
                counter[level] += pair_count
    return [
        {level: counter[level] / counter.total() for level in LEVELS}
        for counter in counters
    ]
