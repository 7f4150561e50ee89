"""Column expressions for cleaning values, usable in any ``select``.

All are composed of Spark's built-in functions. A value that cannot be parsed becomes null,
whether or not the session runs in ANSI mode.
"""

from cupel.functions.casts import safe_cast
from cupel.functions.codes import code_of, map_code
from cupel.functions.csv_lines import (
    csv_field_count,
    csv_fields,
    csv_value,
    is_blank_line,
)
from cupel.functions.dates import date_in_format, parse_date
from cupel.functions.keys import hash_key
from cupel.functions.names import column, snake_name, tidy_name
from cupel.functions.numbers import clamp, is_finite, parse_money, parse_number
from cupel.functions.text import (
    bare_id,
    digits_of,
    empty_to_null,
    labels_where,
    match_key,
    shape_of,
)

__all__ = [
    "bare_id",
    "clamp",
    "code_of",
    "column",
    "csv_field_count",
    "csv_fields",
    "csv_value",
    "date_in_format",
    "digits_of",
    "empty_to_null",
    "hash_key",
    "is_blank_line",
    "is_finite",
    "labels_where",
    "map_code",
    "match_key",
    "parse_date",
    "parse_money",
    "parse_number",
    "safe_cast",
    "shape_of",
    "snake_name",
    "tidy_name",
]
