"""Parsing numbers from strings and clamping them to a range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

INTEGRAL_TYPES = frozenset(
    {"byte", "tinyint", "short", "smallint", "int", "integer", "long", "bigint"}
)

_NON_NUMERIC_PATTERN = "[^0-9.-]"
_FRACTIONAL_NUMBER_PATTERN = r"^(?<sign>-?)(?=\.?[0-9])(?<whole>[0-9]*)\.[0-9]*$"

# Full-width digits, the Unicode minus sign and two no-break spaces, with their ASCII equivalents.
_TYPOGRAPHIC = "０１２３４５６７８９−\u00a0\u202f"
_ASCII = "0123456789-  "
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Matches from the first digit to the last. A leading dot is included unless it ends a word, as in "Cr.70".
_NUMERIC_PART_PATTERN = r"(?s)(?:(?<!\p{L})\.)?[0-9](?:.*[0-9])?"
_DECIMAL_POINT_PATTERN = r"\A(?:[0-9]{1,3}(?:[, ][0-9]{3})++|[0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{1,2})?\z"
_DECIMAL_COMMA_PATTERN = r"\A(?:[0-9]{1,3}(?:[. ][0-9]{3})++|[0-9]++),[0-9]{1,2}\z"
_NEGATIVE_AMOUNT_PATTERN = "|".join(
    [
        # Parentheses around the number.
        r"\([^0-9()]*+[0-9][^()]*+\)[^0-9]*+\z",
        # A leading or trailing minus, unless it is a hyphen between two words.
        r"\A[^0-9]*(?:(?<!\p{L})-|-(?!\p{L}))|(?:(?<!\p{L})-|-(?!\p{L}))[^0-9]*+\z",
        r"(?i:(?<!\p{L})dr(?!\p{L}))",
    ]
)
_NON_ASCII_DIGIT_PATTERN = r"[\p{N}&&[^0-9]]"


def parse_number(text: Column, type_name: str = "double") -> Column:
    """Parse ``text`` as a number after stripping everything except ASCII digits, ``.`` and ``-``.

    Malformed values and overflows return null, and integral types truncate the fraction.
    There is no locale or accounting logic: ``(100)`` is 100 and ``1.234,56`` is 1.23456.
    :func:`cupel.quality.formats.detect_parse_risk` flags such values, and :func:`parse_money` parses them.
    """
    number = regexp_replace(text, _NON_NUMERIC_PATTERN, "")
    if type_name.strip().lower() in INTEGRAL_TYPES:
        number = regexp_replace(number, _FRACTIONAL_NUMBER_PATTERN, "${sign}0${whole}")
    return number.try_cast(type_name)


def parse_money(text: Column, type_name: str = "double") -> Column:
    """Parse a monetary amount using accounting conventions, returning null if the number format is unrecognized.

    Enclosing parentheses, a leading or trailing minus, or ``Dr`` make it negative; a hyphen inside a word does not.
    A comma before the last one or two digits is a decimal separator; before three it is a thousands separator.
    Currency symbols and words are ignored. Digits other than ASCII and full-width ones return null.
    """
    normalized = translate(text, _TYPOGRAPHIC, _ASCII)
    numeric_part = regexp_extract(normalized, _NUMERIC_PART_PATTERN, 0)
    magnitude = when(
        numeric_part.rlike(_DECIMAL_POINT_PATTERN), translate(numeric_part, ", ", "")
    ).when(
        numeric_part.rlike(_DECIMAL_COMMA_PATTERN), translate(numeric_part, ",. ", ".")
    )
    sign = (
        when(normalized.rlike(_NON_ASCII_DIGIT_PATTERN), None)
        .when(normalized.rlike(_NEGATIVE_AMOUNT_PATTERN), "-")
        .otherwise("")
    )
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .otherwise(concat(sign, magnitude))
        .try_cast(type_name)
    )


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the bounds. Null is preserved, NaN becomes ``upper``, and a null bound is ignored."""
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite; null input returns null."""
    return F.abs(value) < float("inf")
