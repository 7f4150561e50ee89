"""Validate raw CSV files line by line, before a reader pads, truncates or misaligns their fields.

``lines_df`` has the columns ``file_name``, ``line_id`` and ``line_text``. The line with the lowest
``line_id`` in each file is its header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    btrim,
    col,
    count,
    first,
    lit,
    lower,
    regexp_replace,
    row_number,
    sign,
    size,
    transform,
    when,
)

from cupel.functions import csv_field_count, csv_fields, is_blank_line
from cupel.operators.skew import salted_left_join
from cupel.sources.lines import get_file_headers


def count_line_classes(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_fields`` and its counts of good, short, long and blank lines, excluding the header.

    Lines are pre-aggregated by field count, so only a few rows per file are shuffled.
    """
    text = col("line_text")
    field_count = col("fields")
    first_id = col("first_id")
    grouped = lines_df.groupBy(
        "file_name",
        csv_field_count(text).alias("fields"),
        is_blank_line(text).alias("is_blank"),
    )
    file_window = Window.partitionBy("file_name").orderBy(first_id)
    header_count = (row_number().over(file_window) == 1).cast("int")
    line_counts_df = grouped.agg(
        count("*").alias("lines"), F.min("line_id").alias("first_id")
    ).withColumns(
        {
            "header_fields": first(field_count).over(file_window),
            "lines": col("lines") - header_count,
        }
    )
    line_class = when(col("is_blank"), "blank").otherwise(
        _classify_field_count(field_count)
    )
    class_counts = [
        F.sum(when(line_class == name, col("lines")).otherwise(0)).alias(
            f"{name}_lines"
        )
        for name in ("good", "short", "long", "blank")
    ]
    return line_counts_df.groupBy("file_name", "header_fields").agg(*class_counts)


def find_malformed_lines(lines_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the lines whose ``line_class`` is short or long, using ``manifest_df`` from :func:`count_line_classes`."""
    text = col("line_text")
    malformed_files_df = manifest_df.filter(
        col("short_lines") + col("long_lines") > 0
    ).select("file_name", "header_fields")
    joined_df = salted_left_join(lines_df, malformed_files_df, ["file_name"])
    classified_df = joined_df.withColumn(
        "line_class", _classify_field_count(csv_field_count(text))
    )
    return classified_df.filter((col("line_class") != "good") & ~is_blank_line(text))


def compare_headers(lines_df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Compare each file's normalized header with ``expected``, reporting missing, extra and misplaced columns."""

    def normalize_name(field: Column) -> Column:
        return btrim(regexp_replace(lower(field), r"[^\p{L}\p{N}_]+", "_"), lit("_"))

    def format_difference(names: Column, exclude: Column) -> Column:
        difference = F.filter(names, lambda name: ~array_contains(exclude, name))
        return when(size(difference) > 0, array_join(difference, ","))

    actual_names = col("found")
    expected_names = lit(list(expected))
    misplaced = F.filter(
        expected_names,
        lambda name, index: ~array_position(actual_names, name).isin(lit(0), index + 1),
    )
    headers_df = get_file_headers(lines_df).withColumn(
        "found", transform(csv_fields(col("header_text")), normalize_name)
    )
    return headers_df.select(
        "file_name",
        (actual_names == expected_names).alias("conforms"),
        format_difference(expected_names, exclude=actual_names).alias(
            "missing_columns"
        ),
        format_difference(actual_names, exclude=expected_names).alias("extra_columns"),
        size(misplaced).alias("misplaced_count"),
    )


def _classify_field_count(field_count: Column) -> Column:
    return lit(["short", "good", "long"])[
        sign(field_count - col("header_fields")).cast("int") + 1
    ]
