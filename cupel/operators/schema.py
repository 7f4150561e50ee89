"""Schema validation. These checks do not read any data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from cupel.errors import MissingColumnsError, SchemaMismatchError, SchemaMismatch


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df``, raising if any ``required`` top-level column is missing (case-sensitive)."""
    actual_cols = set(df.columns)
    if not actual_cols.issuperset(required):
        raise MissingColumnsError(
            [name for name in required if name not in actual_cols]
        )
    return df


def validate_schema(
    df: DataFrame, expected_schema: Mapping[str, str | DataType]
) -> DataFrame:
    """Return ``df``, raising unless its column names and types exactly match ``expected_schema``, in any order.

    Types that Spark could cast implicitly are also rejected, since an append would otherwise
    silently truncate doubles to integers.
    """
    actual_types = dict(df.dtypes)
    mismatches = []
    for name, declared_type in expected_schema.items():
        parsed_type = (
            DataType.fromDDL(declared_type)
            if isinstance(declared_type, str)
            else declared_type
        )
        expected_type = parsed_type.simpleString()
        if name not in actual_types:
            mismatches.append(SchemaMismatch(name, "missing", "is missing"))
        elif actual_types[name] != expected_type:
            mismatches.append(
                SchemaMismatch(
                    name, "wrong_type", f"is {actual_types[name]}, not {expected_type}"
                )
            )
    mismatches += [
        SchemaMismatch(name, "unexpected", "is not declared")
        for name in actual_types
        if name not in expected_schema
    ]
    if mismatches:
        raise SchemaMismatchError(mismatches)
    return df
