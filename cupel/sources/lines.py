"""Parse CSV files stored as raw lines in a table, using each file's own header.

``lines_df`` has the columns ``file_name``, ``line_id`` and ``line_text``. The line with the lowest
``line_id`` in each file is its header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    col,
    get,
    lit,
    lower,
    min_by,
    regexp_replace,
    transform,
)

from cupel.functions import csv_fields, csv_value, is_blank_line
from cupel.operators.skew import salted_left_join


def get_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return the ``header_id`` and ``header_text`` of each file."""
    return lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header_text"),
    )


def read_by_header(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-blank data line into the string ``columns``, matching fields by header name.

    Spark's CSV reader maps fields by position, so it misaligns values when a file reorders or omits
    columns. This uses each file's header instead, ignoring case and non-alphanumeric characters in names.
    Columns missing from a file are null, and unmapped values are collected in ``other_values``.
    """

    def normalize_name(name: Column) -> Column:
        return regexp_replace(lower(name), r"[^\p{L}\p{N}]+", "")

    names = transform(csv_fields(col("header_text")), normalize_name)
    indexes = transform(
        lit(list(columns)),
        lambda x: array_position(names, normalize_name(x)).cast("int") - 1,
    )
    headers_df = get_file_headers(lines_df).select(
        "file_name", "header_id", indexes.alias("_indexes")
    )
    records_df = (
        salted_left_join(lines_df, headers_df, ["file_name"])
        .filter((col("line_id") != col("header_id")) & ~is_blank_line(col("line_text")))
        .withColumn("_fields", csv_fields(col("line_text")))
    )
    mapped_cols = [
        csv_value(get("_fields", col("_indexes")[i])).alias(name)
        for i, name in enumerate(columns)
    ]
    unmapped_fields = F.filter(
        "_fields", lambda _, index: ~array_contains("_indexes", index)
    )
    other_values = array_compact(transform(unmapped_fields, csv_value))
    return records_df.select(
        "file_name", "line_id", *mapped_cols, other_values.alias("other_values")
    )
