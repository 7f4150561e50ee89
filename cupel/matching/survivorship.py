"""Survivorship rules that select the values of a master record from a group of matched records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_date, when


def latest_non_null(value: Column, date: Column) -> Column:
    """Aggregate to the non-null ``value`` with the latest ``date``. Null dates rank oldest; the minimum value wins ties."""
    sort_key = struct(date.isNull(), -unix_date(date), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
