"""Column profiling across multiple tables, used to choose cleaning rules and data types for a source.

Each profiler takes ``tables`` keyed by name and returns rows per ``table_name`` and ``column_name``. Exact
profiles pre-aggregate by value, so a value that dominates a column is shuffled and evaluated only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    trim,
    when,
    xxhash64,
)

from cupel.functions import column, date_in_format, shape_of
from cupel.operators.frequent import find_frequent_values, merge_group
from cupel.sources.literals import create_literal_df
from cupel.sources.tasks import compute_report

# A leading zero indicates a code rather than a number, and 18 digits always fit in a bigint.
_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]++)?\z"
# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null, blank, padded, non-ASCII and distinct value counts and the maximum length of each column.

    Computed eagerly, because tasks hold distinct values in memory and must be sized to the input tables.
    """
    value = col("value")
    is_blank = trim(value) == ""
    conditions = {
        "row_count": lit(True),
        "null_count": value.isNull(),
        "blank_count": is_blank,
        "padded_count": ~is_blank & (trim(value) != value),
        "non_ascii_count": octet_length(value) > length(value),
    }
    count_aggs = {
        name: F.sum(when(condition, col("count")))
        for name, condition in conditions.items()
    }
    value_counts_df = _unpivot_tables(tables).groupBy("column_no", "value").count()
    count_aggs["distinct_count"] = count(value)
    return compute_report(
        _aggregate_per_column(
            tables, value_counts_df, count_aggs, max_length=F.max(length(value))
        )
    )


def estimate_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's non-null count and HyperLogLog distinct count estimate. Only sketches are shuffled."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("value"), _HLL_BITS).alias("sketch")
    grouped = (
        _values(tables).select("*", merge_group()).groupBy("column_no", "merge_group")
    )
    count_aggs = {
        "value_count": F.sum("values"),
        "distinct_estimate": hll_sketch_estimate(hll_union_agg("sketch")),
    }
    return _aggregate_per_column(
        tables, grouped.agg(count("*").alias("values"), sketch), count_aggs
    )


def suggest_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count trimmed values that are integers, numbers and ISO dates, and suggest the first type matching over half."""
    text = col("text")
    is_number = col("is_number")
    # A cheap byte comparison skips the regex for values that start with a letter.
    could_be_numeric = text < ":"
    values_df = _unpivot_tables(tables).withColumn("text", trim("value"))
    values_df = values_df.withColumn(
        "is_number", could_be_numeric & text.rlike(_NUMBER_PATTERN)
    )
    type_checks = {
        "integer_count": is_number & ~text.contains("."),
        "number_count": is_number,
        "date_count": (octet_length(text) == 10)
        & date_in_format(text, "yyyy-MM-dd").isNotNull(),
    }
    count_aggs = {
        name: count_if(condition)
        for name, condition in {"value_count": text != "", **type_checks}.items()
    }
    majority_types = [
        when(2 * col(count_col) > col("value_count"), type_name)
        for count_col, type_name in zip(
            type_checks, ("bigint", "double", "date"), strict=True
        )
    ]
    return _aggregate_per_column(tables, values_df, count_aggs).withColumn(
        "suggested_type", coalesce(*majority_types, lit("string"))
    )


def count_value_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each value pattern (``shape``) per column, with its row count and its minimum value as ``example``."""
    grouped = _values(tables).groupBy(
        shape_of(col("value")).alias("shape"), "column_no"
    )
    return _with_column_names(
        tables,
        grouped.agg(count("*").alias("row_count"), F.min("value").alias("example")),
    )


def find_dominant_values(
    tables: Mapping[str, DataFrame], share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return every value with at least ``share`` of its column's non-null values, and none below ``share - error``."""
    top_k = int(1 / (share - error)) + 1
    frequent_df = find_frequent_values(
        _values(tables), col("value"), top=top_k, error=error, by=["column_no"]
    ).select(
        "column_no",
        inline("frequent").alias("key_value", "count_estimate"),
        col("row_count").alias("value_count"),
    )
    return _with_column_names(
        tables, frequent_df.filter(col("count_estimate") / col("value_count") >= share)
    )


def estimate_quantiles(
    df: DataFrame,
    source: str,
    group_by: Sequence[str],
    quantiles: Mapping[str, float],
    error: float = 0.0002,
) -> DataFrame:
    """Return the non-null count and the named ``quantiles`` per group, with a rank error of at most ``error``."""
    estimates = percentile_approx(
        column(source), list(quantiles.values()), round(1 / error)
    )
    group_cols = [column(name) for name in group_by]
    summary_df = df.groupBy(*group_cols).agg(
        count(column(source)).alias("value_count"), estimates.alias("_estimates")
    )
    quantile_cols = [
        col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary_df.filter(col("value_count") > 0).select(
        *group_cols, "value_count", *quantile_cols
    )


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot ``tables`` into a string ``value``, including nulls, and a ``column_no`` unique across all tables."""
    unpivoted_dfs, offset = [], 0
    for df in tables.values():
        exploded = posexplode(
            array(*(column(name).cast("string") for name in df.columns))
        )
        unpivoted_dfs.append(
            df.select(exploded)
            .select(col("pos") + offset, "col")
            .toDF("column_no", "value")
        )
        offset += len(df.columns)
    return reduce(DataFrame.union, unpivoted_dfs)


def _values(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _unpivot_tables(tables).filter(col("value").isNotNull())


def _with_column_names(
    tables: Mapping[str, DataFrame], results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace ``column_no`` in ``results_df`` with the corresponding table and column names."""
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    lookup_rows = [(index, *names) for index, names in enumerate(columns)]
    lookup_df = create_literal_df(
        results_df.sparkSession,
        lookup_rows,
        "column_no int, table_name string, column_name string",
    )
    return lookup_df.join(results_df, "column_no", how).drop("column_no")


def _aggregate_per_column(
    tables: Mapping[str, DataFrame],
    df: DataFrame,
    count_aggs: Mapping[str, Column],
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate ``df`` per profiled column. Columns with no rows are included, with ``count_aggs`` set to zero."""
    metrics_df = df.groupBy("column_no").agg(
        *(expr.alias(name) for name, expr in {**count_aggs, **extra_aggs}.items())
    )
    return _with_column_names(tables, metrics_df, "left").fillna(0, list(count_aggs))
