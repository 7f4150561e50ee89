"""Standardizing codes such as statuses and currencies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    lower,
    map_contains_key,
    map_from_arrays,
    trim,
    when,
)


def code_of(text: Column) -> Column:
    """Normalize a code for comparison by trimming and lowercasing ``text``."""
    return lower(trim(text))


def map_code(text: Column, mapping: Mapping[str, object]) -> Column:
    """Map ``text`` to its canonical value in ``mapping``, falling back to the normalized code.

    Keys are lowercased but not trimmed, the first of any duplicate keys takes precedence, and a
    key may map to null.
    """
    normalized_mapping = {
        key.lower(): value for key, value in reversed(list(mapping.items()))
    }
    lookup_map = map_from_arrays(
        lit(list(normalized_mapping)),
        array(*(lit(value).cast("string") for value in normalized_mapping.values())),
    )
    code = code_of(text)
    return when(map_contains_key(lookup_map, code), lookup_map[code]).otherwise(code)
