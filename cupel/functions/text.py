"""Cleaning and profiling text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, as a CSV reader does. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def digits_of(text: Column) -> Column:
    """Extract the ASCII digits of ``text``, for example to strip punctuation from a phone number."""
    return regexp_replace(text, "[^0-9]", "")


def bare_id(text: Column) -> Column:
    """Normalize an ID from a spreadsheet or manual entry: uppercase it and remove whitespace and leading zeros."""
    return regexp_replace(upper(text), r"[\s\h]++|(?<![0-9])0+(?=[0-9])", "")


def match_key(
    text: Column,
    *,
    remove_punctuation: bool = True,
    collapse_spaces: bool = True,
    lowercase: bool = True,
) -> Column:
    """Normalize ``text`` into a key on which formatting variants compare equal; the key is always trimmed.

    Punctuation means everything except ASCII letters, digits, ``_`` and whitespace, so removing it
    also removes accented letters.
    """
    replacements = [
        (remove_punctuation, r"[^\w\s]", ""),
        (collapse_spaces, r"\s{2,}|[\s&&[^ ]]", " "),
    ]
    for enabled, pattern, replacement in replacements:
        if enabled:
            text = regexp_replace(text, pattern, replacement)
    return trim(lower(text) if lowercase else text)


def shape_of(text: Column) -> Column:
    """Return the format mask of ``text``: ``9`` for each ASCII digit, ``A`` for each run of ASCII letters."""
    return translate(regexp_replace(text, "[A-Za-z]+", "A"), "012345678", "9" * 9)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in order and comma-separated; null if there are none."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return empty_to_null(concat_ws(",", *labels))
