"""Skew-aware window operations that avoid sending all rows of a hot key to a single task.

A regular window sorts all rows of a key in one task. Here, each hot key is range-partitioned into
consecutive slices and each slice gets its own window. Values needed across slice boundaries come
from a summary with one row per slice. Without hot keys, the plan is a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from cupel.functions import column
from cupel.operators.skew import HotKeys, left_join, find_hot_keys, hash_keys

_SLICE_COL = "_cupel_slice"
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    ``slice_number`` increases with the sort order within a hot key and is null for all other rows.
    Rows that tie on ``order`` are ordered nondeterministically.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys
    slice_number: Column

    @classmethod
    def over(
        cls, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewAwareWindow:
        """Create a window with slice boundaries based on the data distribution of ``reference_df``.

        Results are exact for any DataFrame with these columns; ``reference_df`` only affects load balancing.
        """
        hot_keys = find_hot_keys(reference_df, keys)
        if not hot_keys:
            return cls(keys, order, hot_keys, lit(None))
        sort_key = struct(hash_keys(keys).alias("_cupel_key"), *map(column, order))
        bounds, num_bounds = _sample_range_bounds(
            reference_df.filter(hot_keys.holds(keys)).select(
                sort_key.alias("position")
            ),
            hot_keys,
        )
        return cls(
            keys,
            order,
            hot_keys,
            when(hot_keys.holds(keys), _search_sorted(bounds, num_bounds, sort_key)),
        )

    def earlier(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a column for each entry in ``values`` with its previous non-null value within the key."""
        return self._nearest(df, values, backwards=True)

    def later(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a column for each entry in ``values`` with its next non-null value within the key."""
        return self._nearest(df, values, backwards=False)

    def totals(
        self, df: DataFrame, weight: Column, running: str, overall: str
    ) -> DataFrame:
        """Add the inclusive running sum (``running``) and per-key total (``overall``) of the non-null ``weight``."""
        sliced_df, window = self._sliced(df)
        running_window = window.orderBy(*map(column, self.order)).rowsBetween(
            Window.unboundedPreceding, 0
        )
        sliced_df = sliced_df.withColumns(
            {
                running: F.sum(weight).over(running_window),
                overall: F.sum(weight).over(window),
            }
        )
        if not self.hot:
            return sliced_df
        slice_sum = F.sum(weight)
        key_window = Window.partitionBy(*map(column, self.keys))
        summary_exprs = {
            "_cupel_before": F.sum(slice_sum).over(
                _preceding_rows_window(key_window, [col(_SLICE_COL)])
            ),
            "_cupel_overall": F.sum(slice_sum).over(key_window),
        }
        result_exprs = {
            running: column(running) + coalesce("_cupel_before", lit(0)),
            overall: coalesce("_cupel_overall", column(overall)),
        }
        return self._carry_over(df, sliced_df, summary_exprs, result_exprs)

    def _nearest(
        self, df: DataFrame, values: Mapping[str, Column], backwards: bool
    ) -> DataFrame:
        def build_sort_order(*names: str) -> list[Column]:
            return [
                column(name).asc() if backwards else column(name).desc()
                for name in names
            ]

        sliced_df, window = self._sliced(df)
        preceding_rows = _preceding_rows_window(window, build_sort_order(*self.order))
        sliced_df = sliced_df.withColumns(
            {
                name: last(value, True).over(preceding_rows)
                for name, value in values.items()
            }
        )
        if not self.hot:
            return sliced_df
        preceding_slices = _preceding_rows_window(
            Window.partitionBy(*map(column, self.keys)), build_sort_order(_SLICE_COL)
        )
        boundary_agg = max_by if backwards else min_by
        sort_key = struct(*map(column, self.order))
        summary_exprs, result_exprs = {}, {}
        for i, (name, value) in enumerate(values.items()):
            boundary_value = boundary_agg(value, when(value.isNotNull(), sort_key))
            summary_exprs[f"_cupel_carried_{i}"] = last(boundary_value, True).over(
                preceding_slices
            )
            result_exprs[name] = coalesce(column(name), f"_cupel_carried_{i}")
        return self._carry_over(df, sliced_df, summary_exprs, result_exprs)

    def _sliced(self, df: DataFrame) -> tuple[DataFrame, WindowSpec]:
        keys = [column(name) for name in self.keys]
        if not self.hot:
            return df, Window.partitionBy(*keys)
        return df.withColumn(_SLICE_COL, self.slice_number), Window.partitionBy(
            *keys, _SLICE_COL
        )

    def _carry_over(
        self,
        df: DataFrame,
        sliced_df: DataFrame,
        summary_exprs: Mapping[str, Column],
        result_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Join cross-slice ``summary_exprs`` onto the per-slice results in ``sliced_df``, then apply ``result_exprs``."""
        summary_df = (
            df.filter(self.hot.holds(self.keys))
            .withColumn(_SLICE_COL, self.slice_number)
            .groupBy(*map(column, self.keys), _SLICE_COL)
            .agg(*(expr.alias(name) for name, expr in summary_exprs.items()))
        )
        # Safe to broadcast: one row per slice is only a few per shuffle partition, regardless of table size.
        joined_df = left_join(
            sliced_df, broadcast(summary_df), [*self.keys, _SLICE_COL], match_nulls=True
        )
        return joined_df.withColumns(result_exprs).drop(_SLICE_COL, *summary_exprs)


def _preceding_rows_window(window: WindowSpec, order: Sequence[Column]) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _sample_range_bounds(
    sort_keys_df: DataFrame, hot_keys: HotKeys
) -> tuple[Column, int]:
    """Return a sorted literal array of range bounds about ``hot_keys.slice_rows`` rows apart, and its length.

    As in Spark's range partitioning, bounds come from a random sample of a few rows per slice. They
    are collected into a literal so that every task and every retry uses the same boundaries.
    """
    stride = min(_SAMPLES_PER_SLICE, hot_keys.slice_rows)
    sorted_samples = sort_array(collect_list("position"))
    bounds_df = sort_keys_df.sample(fraction=stride / hot_keys.slice_rows, seed=0).agg(
        F.filter(sorted_samples, lambda _, index: index % stride == 0).alias("cuts")
    )
    bounds_json, num_bounds = bounds_df.select(to_json("cuts"), size("cuts")).first()
    return from_json(lit(bounds_json), bounds_df.schema["cuts"].dataType), num_bounds


def _search_sorted(bounds: Column, num_bounds: int, sort_key: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``sort_key``, using binary search."""
    steps = lit([1 << bit for bit in range(num_bounds.bit_length(), -1, -1)])

    def advance(offset: Column, step: Column) -> Column:
        return when(
            get(bounds, offset + step - 1) <= sort_key, offset + step
        ).otherwise(offset)

    return aggregate(steps, lit(0), advance)
