"""Parsing dates in multiple formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, substring, try_to_date, when

# The regex for each fixed-width field of a Spark datetime pattern.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_DATE_FIELDS = ("yyyy", "MM", "dd")
_SEPARATOR = re.compile("([-/.: ])")


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse ``text`` as a date using the first of ``formats`` that fully matches; null if none does.

    The order of the formats resolves ambiguous dates such as ``03/04/2024``.
    """
    return coalesce(*(date_in_format(text, pattern) for pattern in formats))


def date_in_format(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a date using the Spark datetime ``pattern``, dropping any time component.

    Spark's formatter throws and catches an exception for each value that does not match, which is
    common when trying several formats. Plain numeric patterns therefore validate the value with a
    regex and extract the date by position, which is several times faster.
    """
    tokens = _SEPARATOR.split(pattern)
    fields = tokens[::2]
    if len(set(fields)) < len(fields) or not set(_DATE_FIELDS) <= set(fields) <= set(
        _FIELD_PATTERNS
    ):
        return try_to_date(text, pattern)
    regex = "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)
    iso_text = text
    if pattern.partition(" ")[0] != "yyyy-MM-dd":
        iso_text = concat_ws(
            "-",
            *(
                substring(text, pattern.index(field) + 1, len(field))
                for field in _DATE_FIELDS
            ),
        )
    return when(text.rlike(rf"\A{regex}\z"), iso_text.try_cast("date"))
