"""Parsing raw CSV lines with an unknown number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substr,
    when,
)

# A whole field in double quotes, inside which a backslash escapes the next character.
_QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:[^"\\]++|\\[\s\S])*+"(?![^,])'


def csv_fields(line: Column) -> Column:
    """Split ``line`` into its raw comma-separated fields, preserving quotes and empty fields."""
    return regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )


def csv_field_count(line: Column) -> Column:
    """Return the number of fields in ``line``."""
    return size(split(regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), ","))


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`csv_fields`, returning null if it is empty."""
    inner_text = substr(field, lit(2), length(field) - 2)
    unquoted = when(
        field.startswith('"'), regexp_replace(inner_text, r'\\(["\\])', "$1")
    ).otherwise(field)
    return when(~field.isin("", '""'), unquoted)


def is_blank_line(line: Column) -> Column:
    """Return whether ``line`` is empty or contains only ASCII whitespace."""
    return line.rlike(r"\A\s*\z")
