"""Operators for change history: forward fill, SCD Type 2 versioning and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct

from cupel.functions import column
from cupel.operators.rows import deduplicate, desc_nulls_last_order
from cupel.operators.timeline import SkewAwareWindow
from cupel.sources.workspace import materialize


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    count_column: str | None = None,
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last non-null value for the same key, if any.

    If ``count_column`` is given, add a column of that name with the number of values filled in each row.
    """
    prev_cols = {f"_cupel_known_{i}": name for i, name in enumerate(columns)}
    windowed_df = SkewAwareWindow.over(df, keys, order).earlier(
        df, {prev: column(name) for prev, name in prev_cols.items()}
    )
    filled_cols = {
        name: coalesce(column(name), prev) for prev, name in prev_cols.items()
    }
    if count_column:
        fill_flags = [
            (column(name).isNull() & col(prev).isNotNull()).cast("int")
            for prev, name in prev_cols.items()
        ]
        filled_cols[count_column] = sum(fill_flags, lit(0))
    return windowed_df.withColumns(filled_cols).drop(*prev_cols)


def versions(
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period in which ``tracked_cols`` were unchanged.

    Each version runs from ``valid_from`` to ``valid_to``, the start of the next version. The latest
    is open-ended and flagged ``is_current``. Among changes with the same timestamp, the highest by
    ``tiebreakers`` is kept. Changes are ordered by ``time_col`` alone, so a late-arriving change
    splits the period it falls in.
    """
    timestamped_df = changes_df.filter(column(time_col).isNotNull())
    window = SkewAwareWindow.over(timestamped_df, keys, [time_col])
    deduped_df = deduplicate(
        timestamped_df, [*keys, time_col], desc_nulls_last_order(tiebreakers)
    )
    state = struct(*map(column, tracked_cols))
    lagged_df = window.earlier(deduped_df, {"_cupel_before": state})
    version_starts_df = lagged_df.filter(~state.eqNullSafe(col("_cupel_before")))
    return window.later(version_starts_df, {"valid_to": column(time_col)}).select(
        *map(column, keys),
        column(time_col).alias("valid_from"),
        "valid_to",
        *map(column, tracked_cols),
        col("valid_to").isNull().alias("is_current"),
    )


def join_state_as_of(
    events_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    event_id: str,
) -> DataFrame:
    """As-of join each event to the latest earlier row of ``states_df``, added as the ``state`` struct.

    ``order`` sorts the states within a key. Its first column is the timestamp, which ``events_df``
    must also have. States with the same timestamp as the event are excluded. A state with a null
    timestamp is valid from the beginning, and an event with a null timestamp matches no state.

    Both sides are unioned and processed in one window, so the cost is linear in each input.
    """
    time_col, tiebreakers = order[0], order[1:]
    common_cols = [column(name) for name in (*keys, time_col)]
    state_struct = struct(
        *(column(name) for name in states_df.columns if name not in keys)
    )
    state_rows_df = states_df.select(
        *common_cols,
        lit(0).alias("_turn"),
        *map(column, tiebreakers),
        state_struct.alias("_state"),
    )
    # A negative sort key orders events before states with the same timestamp. It varies by event
    # so that a slice boundary can fall between events that share a timestamp.
    event_sort_key = -1 - pmod(F.hash(column(event_id)), lit(1 << 30))
    event_rows_df = events_df.select(
        *common_cols, event_sort_key.alias("_turn"), struct("*").alias("_event")
    )
    # SkewAwareWindow reads its input up to four times, so materialize it to avoid recomputation.
    union_df = materialize(
        event_rows_df.unionByName(state_rows_df, allowMissingColumns=True)
    )
    with_state_df = SkewAwareWindow.over(
        union_df, keys, [time_col, "_turn", *tiebreakers]
    ).earlier(union_df, {"state": col("_state")})
    return with_state_df.filter(col("_turn") < 0).select("_event.*", "state")
