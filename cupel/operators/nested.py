"""Flatten nested structs into columns and explode arrays into rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer
from pyspark.sql.types import ArrayType, DataType, StructType

from cupel.functions import column
from cupel.operators.columns import check_name_collisions


class _SchemaNode(NamedTuple):
    path: tuple[str, ...]
    value: Column
    data_type: DataType


def flatten(df: DataFrame) -> DataFrame:
    """Flatten every struct into ``parent_child`` columns and explode every array, at any depth.

    Output columns are in breadth-first order. A null or empty array produces one row with a null,
    so the parent row is preserved. Sibling arrays produce a Cartesian product; select one of them
    first to avoid this. Map columns are left unchanged. No shuffle is required.
    """
    current_level = [
        _SchemaNode((field.name,), column(field.name), field.dataType)
        for field in df.schema
    ]
    leaves: list[_SchemaNode] = []
    while current_level:
        next_level: list[_SchemaNode] = []
        for path, value, data_type in current_level:
            while isinstance(data_type, ArrayType):
                element_col = f"_cupel_element_{len(df.columns)}"
                df = df.select("*", explode_outer(value).alias(element_col))
                value, data_type = col(element_col), data_type.elementType
            if isinstance(data_type, StructType):
                next_level += [
                    _SchemaNode((*path, field.name), value[field.name], field.dataType)
                    for field in data_type
                ]
            else:
                leaves.append(_SchemaNode(path, value, data_type))
        current_level = next_level
    output_names = ["_".join(leaf.path) for leaf in leaves]
    check_name_collisions([".".join(leaf.path) for leaf in leaves], output_names)
    return df.select(*(leaf.value for leaf in leaves)).toDF(*output_names)
