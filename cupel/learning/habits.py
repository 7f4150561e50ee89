"""Anomaly scoring of events against their owner's behavioural profile.

An owner's profile consists of sums: the moments of its incoming and outgoing log amounts, and the
category counts of each habit (a categorical column). An event can be subtracted from these sums, so it is
scored leave-one-out against the owner's other events. Owners with little history are smoothed toward the population.

Events are shuffled once, by owner, and aggregated with window functions. Events of hot-key owners are
not repartitioned; their aggregates are computed separately and joined back to avoid skew.

A surprise is the natural log of the likelihood ratio between the owner's most typical behaviour and
this event. Surprises are additive, so a score of 9.2 means ten thousand times less likely.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    expm1,
    get,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    signum,
    when,
)

from cupel.functions import column, is_finite
from cupel.operators.rows import drop_null_rows
from cupel.operators.skew import (
    broadcast_or_salted_join,
    find_hot_keys,
    get_shuffle_partitions,
)
from cupel.sources.tasks import limit_task_bytes
from cupel.sources.workspace import materialize

# The weight of the population prior in each owner's profile, as a number of events.
_PRIOR_EVENTS = 2.0
# Variance floor for log amounts: a deviation of about 10% is never anomalous, even after identical payments.
_MIN_VARIANCE = 0.01
_DIRECTIONS = ("_in", "_out")

_AddTotals = Callable[[DataFrame, Sequence[str], Mapping[str, Column]], DataFrame]


class _CategoryPriors(NamedTuple):
    """The population pseudo-count for each category of a habit (``priors``), and the two largest of them."""

    priors: DataFrame
    best: float
    second: float


class _PopulationPriors(NamedTuple):
    """Priors added to every profile: moments by direction (``amounts``) and pseudo-counts by habit (``choices``)."""

    amounts: Mapping[str, Sequence[float]]
    choices: Mapping[str, _CategoryPriors]


def score_events(
    events_df: DataFrame, owner: str, amount: str, habits: Sequence[str]
) -> DataFrame:
    """Add the owner's ``usual_amount``, an ``amount_surprise``, a surprise per column of ``habits``, and their sum.

    A habit's categories are the values in its column, so a value unseen in the population scores high; null
    scores 0. The sum is the ``anomaly_score``; ``main_reason`` names its largest component, and is null if it is 0.
    """
    with limit_task_bytes(events_df):
        df = materialize(events_df)
        population_priors = _compute_population_priors(df, amount, habits)
        hot_keys = find_hot_keys(df, [owner])
        num_partitions = get_shuffle_partitions(df.sparkSession)
        is_hot_key = hot_keys.holds([owner])
        for habit, category_priors in population_priors.choices.items():
            df = broadcast_or_salted_join(df, category_priors.priors, [habit])
        partitioned_df = (df.filter(~is_hot_key) if hot_keys else df).repartition(
            num_partitions, column(owner)
        )
        scored_df = _add_anomaly_scores(
            partitioned_df, owner, amount, population_priors, _add_totals_by_window
        )
        if hot_keys:
            scored_df = scored_df.unionByName(
                _add_anomaly_scores(
                    df.filter(is_hot_key),
                    owner,
                    amount,
                    population_priors,
                    _add_totals_by_join,
                )
            )

    reasons = ["amount", *habits]
    components = [
        coalesce(column(f"{reason}_surprise"), lit(0.0)).alias(f"{reason}_surprise")
        for reason in reasons
    ]
    score = sum(components[1:], components[0])
    max_position = array_position(
        array(*components), greatest(lit(0.0), *components)
    ).cast("int")
    return scored_df.select(
        *map(column, events_df.columns),
        "usual_amount",
        *components,
        score.alias("anomaly_score"),
        when(score > 0, get(lit(reasons), max_position - 1)).alias("main_reason"),
    )


def _size(value: Column) -> Column:
    return when(is_finite(value), log1p(F.abs(value)))


def _amount_moments(value: Column) -> dict[str, Column]:
    """Return the count, sum and sum of squares of log amounts, keyed by direction and power."""
    log_amount = col("_size")
    moments = [
        log_amount.isNotNull().cast("double"),
        log_amount,
        log_amount * log_amount,
    ]
    return {
        f"{direction}_{power}": F.sum(coalesce(when(condition, moment), lit(0.0)))
        for direction, condition in zip(_DIRECTIONS, [value > 0, value <= 0])
        for power, moment in enumerate(moments)
    }


def _compute_population_priors(
    rows: DataFrame, amount: str, habits: Sequence[str]
) -> _PopulationPriors:
    agg_exprs = [
        total.alias(name) for name, total in _amount_moments(column(amount)).items()
    ]
    totals = (
        rows.withColumn("_size", _size(column(amount)))
        .agg(*agg_exprs)
        .fillna(0.0)
        .first()
    )
    amount_priors = {
        direction: [
            _PRIOR_EVENTS
            * totals[f"{direction}_{power}"]
            / max(totals[f"{direction}_0"], 1.0)
            for power in range(3)
        ]
        for direction in _DIRECTIONS
    }
    return _PopulationPriors(
        amount_priors,
        {habit: _compute_category_priors(rows, habit) for habit in habits},
    )


def _compute_category_priors(rows: DataFrame, habit: str) -> _CategoryPriors:
    grouped = drop_null_rows(rows, [habit]).groupBy(column(habit).alias("choice"))
    counts_df = materialize(grouped.agg((F.count("*") + 1).alias("popularity")))
    scale = _PRIOR_EVENTS / (counts_df.agg(F.sum("popularity")).first()[0] or 1)
    top_prior, second_prior, *_ = [
        scale * row.popularity for row in counts_df.orderBy(desc("popularity")).take(2)
    ] + [0.0, 0.0]
    return _CategoryPriors(
        counts_df.select("choice", scale * col("popularity")).toDF(
            habit, f"_{habit}_prior"
        ),
        top_prior,
        second_prior,
    )


def _add_totals_by_window(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add ``totals`` as window aggregates over ``keys``. The first key is the owner, which ``rows`` is partitioned by."""
    window = Window.partitionBy(*map(column, keys))
    has_owner = column(keys[0]).isNotNull()
    return rows.withColumns(
        {name: when(has_owner, total.over(window)) for name, total in totals.items()}
    )


def _add_totals_by_join(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add ``totals`` by aggregating on ``keys`` and joining back, for hot-key owners too large for one task."""
    totals_df = rows.groupBy(*map(column, keys)).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return broadcast_or_salted_join(rows, materialize(totals_df), keys)


def _add_anomaly_scores(
    rows: DataFrame,
    owner: str,
    amount: str,
    population_priors: _PopulationPriors,
    add_totals: _AddTotals,
) -> DataFrame:
    """Add the surprise columns. A category's leave-one-out count is compared with that of the likeliest alternative."""
    value = column(amount)
    category_priors = population_priors.choices
    for habit in category_priors:
        rows = add_totals(rows, [owner, habit], {f"_{habit}_events": F.count("*")})
    smoothed_counts = {
        habit: column(f"_{habit}_events") + column(f"_{habit}_prior")
        for habit in category_priors
    }

    profile_aggs = _amount_moments(value)
    runner_up_aggs = {}
    surprise_cols = {}
    for habit, (_, top_prior, second_prior) in category_priors.items():
        count = smoothed_counts[habit]
        is_mode = column(habit) == column(f"_{habit}_usual")
        profile_aggs |= {
            f"_{habit}_usual": max_by(column(habit), count),
            f"_{habit}_highest": F.max(count),
        }
        runner_up_aggs[f"_{habit}_next"] = F.max(when(~is_mode, count))
        max_other_count = when(is_mode, column(f"_{habit}_next")).otherwise(
            column(f"_{habit}_highest")
        )
        max_count = greatest(
            max_other_count,
            when(column(f"_{habit}_prior") == top_prior, second_prior).otherwise(
                top_prior
            ),
            count - 1,
        )
        surprise_cols[f"{habit}_surprise"] = log(max_count / (count - 1))
    rows = add_totals(rows.withColumn("_size", _size(value)), [owner], profile_aggs)
    if category_priors:
        rows = add_totals(rows, [owner], runner_up_aggs)

    smoothed_moments = {
        direction: array(
            *(col(f"{direction}_{power}") + prior for power, prior in enumerate(priors))
        )
        for direction, priors in population_priors.amounts.items()
    }
    return _add_amount_score(rows.withColumns(surprise_cols | smoothed_moments), value)


def _add_amount_score(profiled_df: DataFrame, value: Column) -> DataFrame:
    """Add the expected amount, estimated from the owner's other events, and the surprise of the actual amount.

    The predictive distribution is Student's t, whose heavy tails prevent inflated scores on short histories.
    """
    log_amount, sums, count, mean = (
        col(name) for name in ("_size", "_sums", "_count", "_mean")
    )
    variance = greatest(
        (get(sums, 2) - log_amount * log_amount) / count - mean * mean,
        lit(_MIN_VARIANCE),
    )
    surprise = (
        0.5 * (count + 1) * log1p((log_amount - mean) ** 2 / ((count + 1) * variance))
    )
    # Intermediate columns keep the generated code small enough for the JVM to compile.
    return (
        profiled_df.withColumn(
            "_sums", when(value > 0, col("_in")).otherwise(col("_out"))
        )
        .withColumn("_count", get(sums, 0) - 1)
        .withColumn("_mean", (get(sums, 1) - log_amount) / count)
        .withColumn("usual_amount", signum(value) * expm1(mean))
        .withColumn("amount_surprise", coalesce(surprise, lit(0.0)))
    )
