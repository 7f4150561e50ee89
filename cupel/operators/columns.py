"""Derive, cast, rename and add columns. Nothing here shuffles data or triggers a Spark job."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from cupel.errors import NameCollisionError
from cupel.functions import column, safe_cast


class Derivation(NamedTuple):
    """A ``target`` column computed from the value and data type of the ``source`` column."""

    source: str
    target: str
    compute: Callable[[Column, DataType], Column]


def derive(df: DataFrame, derivations: Iterable[Derivation]) -> DataFrame:
    """Apply ``derivations`` in order, skipping any whose source column is missing (case-sensitive).

    Each target replaces the column of the same name or is appended. Independent derivations
    share one projection; a new one starts only when an earlier target is read or overwritten.
    """
    pending: dict[str, Column] = {}
    for source, target, compute in derivations:
        if {source.lower(), target.lower()} & {name.lower() for name in pending}:
            df, pending = df.withColumns(pending), {}
        if source in df.columns:
            pending[target] = compute(column(source), df.schema[source].dataType)
    return df.withColumns(pending) if pending else df


def build_casts(column_types: Mapping[str, str]) -> list[Derivation]:
    """Build the derivations that cast the given columns in place."""
    return [
        Derivation(name, name, partial(safe_cast, type_name=dtype))
        for name, dtype in column_types.items()
    ]


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns in place. Failed casts become null and missing columns are skipped."""
    return derive(df, build_casts(column_types))


def add_absent_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add a literal column for each name missing from ``df`` (case-insensitive), leaving existing columns unchanged.

    A null default produces a string column, since files cannot store Spark's ``NullType``.
    """
    existing_names = {name.lower() for name in df.columns}
    literal_cols = {}
    for name, default in defaults.items():
        if name.lower() not in existing_names:
            existing_names.add(name.lower())
            literal_cols[name] = (
                lit(None).cast("string") if default is None else lit(default)
            )
    return df.withColumns(literal_cols) if literal_cols else df


def map_names(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Apply ``rename`` to every column name, raising if the new names collide."""
    new_names = [rename(name) for name in df.columns]
    check_name_collisions(df.columns, new_names)
    return df.toDF(*new_names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply the renames in ``mapping`` sequentially, so ``{a: b, b: c}`` renames ``a`` to ``c``."""

    def resolve_name(name: str) -> str:
        for old, new in mapping.items():
            name = new if name == old else name
        return name

    return map_names(df, resolve_name)


def check_name_collisions(
    source_names: Sequence[str], target_names: Sequence[str]
) -> None:
    """Raise if any ``target_names`` collide case-insensitively, reporting the ``source_names`` involved."""
    sources_by_target = defaultdict(list)
    for source_name, name in zip(source_names, target_names, strict=True):
        sources_by_target[name.lower()].append(repr(source_name))
    collisions = [
        f"{' and '.join(sources)} would share the name {name!r}"
        for name, sources in sources_by_target.items()
        if len(sources) > 1
    ]
    if collisions:
        raise NameCollisionError("; ".join(collisions))
