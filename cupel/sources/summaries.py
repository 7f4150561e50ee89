"""Incrementally maintain counts and sums over a keyed table from the changes of each merge."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from cupel.functions import column, hash_key
from cupel.sources.keyed import MERGE_ACTION, PREVIOUS, KeyedTable
from cupel.sources.workspace import checkpoint

REFRESH_ACTION = "refresh_action"

_GROUP = "_group"
_LOAD = "_load"
_IS_EMPTY = "_is_empty"


@dataclass(frozen=True)
class SummaryTable:
    """An aggregate table ``name`` with a row count (``count_name``) and ``sums`` for each value of ``groups``.

    A changed row is subtracted from its old group and added to its new one, so a refresh reads only changed rows and
    writes only affected groups. Results are exact for integer and decimal sums. Null is a valid grouping key, a sum
    with no non-null inputs is null, and empty groups are deleted.
    """

    name: str
    groups: Mapping[str, Column]
    sums: Mapping[str, Column]
    count_name: str = "row_count"
    compression: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the grouping columns and their aggregates."""
        return self._table.read(spark).select(
            *map(column, [*self.groups, *self._figures])
        )

    def refresh(self, changes_df: DataFrame, load_id: int) -> DataFrame:
        """Apply the changes from a merge and return the changed groups, labeled as inserted, updated or deleted.

        ``load_id`` must increase with each load. Each group stores the last ID applied, so replays are idempotent.
        """
        totals_df = deltas_df = checkpoint(self._differences(changes_df))
        if self._table.exists(changes_df.sparkSession):
            combined_df = deltas_df.unionByName(self._table.find(deltas_df).drop(_LOAD))
            totals_df = self._added_up(
                combined_df.groupBy(_GROUP, *map(column, self.groups))
            )
        types = {field.name: field.dataType for field in deltas_df.schema}
        exprs = {
            name: when(column(f"_{name}_terms") > 0, column(name).cast(types[name]))
            for name in self.sums
        }
        exprs |= {
            _LOAD: lit(load_id).cast("long"),
            _IS_EMPTY: column(self.count_name) == 0,
        }
        merged_df = self._table.merge(totals_df.withColumns(exprs))

        new, old = (
            struct(*(column(name, side) for name in self._figures))
            for side in (None, PREVIOUS)
        )
        action = (
            when(col(_IS_EMPTY), "deleted")
            .when(coalesce(column(_IS_EMPTY, PREVIOUS), lit(True)), "inserted")
            .when(~new.eqNullSafe(old), "updated")
        )
        return merged_df.select(
            *map(column, self.groups), action.alias(REFRESH_ACTION)
        ).dropna(subset=REFRESH_ACTION)

    @property
    def _table(self) -> KeyedTable:
        merge_options = {
            "sequence_by": [_LOAD],
            "deleted_flag": _IS_EMPTY,
            "unique_deliveries": True,
        }
        return KeyedTable(
            self.name, [_GROUP], compression=self.compression, **merge_options
        )

    @property
    def _figures(self) -> list[str]:
        return [self.count_name, *self.sums]

    @property
    def _additive(self) -> list[str]:
        return [*self._figures, *(f"_{name}_terms" for name in self.sums)]

    def _added_up(self, grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            *(F.sum(column(name)).alias(name) for name in self._additive)
        )

    def _differences(self, changes_df: DataFrame) -> DataFrame:
        def select_signed_measures(df: DataFrame, sign: int) -> DataFrame:
            measures = {self.count_name: lit(1), **self.sums}
            measures |= {
                f"_{name}_terms": expr.isNotNull().cast("int")
                for name, expr in self.sums.items()
            }
            exprs = {
                **self.groups,
                **{
                    name: expr if sign > 0 else -expr for name, expr in measures.items()
                },
            }
            return df.select(*exprs.values()).toDF(*exprs)

        added_df = select_signed_measures(changes_df.drop(PREVIOUS, MERGE_ACTION), 1)
        retracted_df = select_signed_measures(
            changes_df.filter(col(PREVIOUS).isNotNull()).select(f"{PREVIOUS}.*"), -1
        )
        deltas_df = self._added_up(
            added_df.union(retracted_df).groupBy(*map(column, self.groups))
        )
        has_nonzero_delta = array_contains(
            array(*(column(name) != 0 for name in self._additive)), True
        )
        return deltas_df.filter(has_nonzero_delta).withColumn(
            _GROUP, hash_key(*map(column, self.groups))
        )
