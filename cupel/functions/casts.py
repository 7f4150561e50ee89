"""Casts that return null on invalid input instead of failing the load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, StringType

_YEAR_MONTH_DAY_PATTERN = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]"


def safe_cast(value: Column, source_type: DataType, type_name: str) -> Column:
    """Cast ``value`` to the Spark type ``type_name``, returning null where the cast fails.

    A string is cast to a date only if it includes the year, month and day. By default Spark would
    parse a bare ``2024`` as January 1.
    """
    converted = value.try_cast(type_name)
    if isinstance(source_type, StringType) and type_name.strip().lower() == "date":
        return when(value.rlike(_YEAR_MONTH_DAY_PATTERN), converted)
    return converted
