"""Data quality checks for configured date formats, numeric parsing and code mappings."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    map_from_arrays,
    trim,
    when,
)

from cupel.functions import code_of, column, date_in_format

# Number formats that basic numeric cleaning parses incorrectly, ordered from most to least severe.
_PARSE_RISK_PATTERNS = {
    "lost_sign": "[(−]",
    "exponent": "[0-9][eE][+-]?[0-9]",
    "decimal_comma": r",[0-9]{1,2}(?![0-9])[^,]*+\z",
    "stray_dot": r"[A-Za-z]\.",
}
# Fast path: most values are empty or match this pattern, so they skip the individual risk patterns.
_SAFE_NUMBER_PATTERN = (
    r"\A(?: *+[-+]?[$]?[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?[ A-Z]*+)?\z"
)


def count_date_formats(df: DataFrame, source: str, formats: Sequence[str]) -> DataFrame:
    """Return the row count, ambiguous count and date range per first matching ``date_format``.

    Values of ``source`` are trimmed before parsing. A value is ambiguous if a later format parses it to a different
    date. Values that match no format are labeled ``unparsed``, and null or empty values ``missing``.
    """
    text = col("text")
    parsed_dates = [col(f"reading_{index}") for index in range(len(formats))]
    parsed_df = df.select(trim(column(source)).alias("text")).withColumns(
        {
            f"reading_{index}": date_in_format(text, pattern)
            for index, pattern in enumerate(formats)
        }
    )
    matched_formats = [
        when(parsed.isNotNull(), pattern)
        for parsed, pattern in zip(parsed_dates, formats, strict=True)
    ]
    label = coalesce(
        *matched_formats, when(text != "", "unparsed").otherwise("missing")
    )
    resolved_date = coalesce(*parsed_dates)
    return parsed_df.groupBy(label.alias("date_format")).agg(
        count("*").alias("row_count"),
        count_if(
            least(resolved_date, *parsed_dates)
            != greatest(resolved_date, *parsed_dates)
        ).alias("ambiguous_count"),
        F.min(resolved_date).alias("first_date"),
        F.max(resolved_date).alias("last_date"),
    )


def detect_parse_risk(text: Column, number: Column) -> Column:
    """Return the reason the ``number`` parsed from ``text`` is missing or likely wrong, or null if no risk is found."""
    risk_labels = [
        when(text.rlike(pattern), risk)
        for risk, pattern in _PARSE_RISK_PATTERNS.items()
    ]
    return when(
        ~text.rlike(_SAFE_NUMBER_PATTERN),
        coalesce(when(number.isNull(), "unparsed"), *risk_labels),
    )


def count_unknown_codes(
    df: DataFrame, known_codes: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count each column's codes that are not in ``known_codes``, with their ``share`` of the rows that have a code."""
    counts_df = (
        df.unpivot([], [column(name) for name in known_codes], "column_name", "text")
        .groupBy("column_name", code_of(col("text")).alias("code"))
        .agg(count("*").alias("row_count"))
        .filter(col("code") != "")
    )
    # Safe to broadcast: one row per checked column.
    totals_df = broadcast(
        counts_df.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    )
    lowercase_codes = [
        [code.lower() for code in codes] for codes in known_codes.values()
    ]
    codes_by_column = map_from_arrays(lit(list(known_codes)), lit(lowercase_codes))
    return (
        counts_df.join(totals_df, "column_name")
        .filter(~array_contains(codes_by_column[col("column_name")], col("code")))
        .select(
            "column_name",
            "code",
            "row_count",
            (col("row_count") / col("total")).alias("share"),
        )
    )
