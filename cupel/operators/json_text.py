"""Strictly parse a JSON string column into typed columns.

Spark's JSON parser is too permissive to use directly. It ignores trailing content after the
document, and for string fields it does not distinguish ``800`` from ``"800"``. For numeric fields,
it keeps an earlier value when the last value of a duplicate key has the wrong type. To work around
this, every JSON string is first tagged with a prefix and every value is parsed as a string; the
prefix then identifies which values were originally strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cupel.errors import ConfigError
from cupel.functions import column
from cupel.operators.columns import check_name_collisions

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KEY_PREFIX = "~"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\[\s\S])*+"?)'
# Sentinel key. It cannot collide with a document's own keys, since those are all prefixed.
_END_MARKER = "end"


def expand_json(
    df: DataFrame, source: str, schema: str, prefix: str, valid_column: str
) -> DataFrame:
    """Parse the JSON in ``source`` and add a ``<prefix>_<field>`` column for each field of ``schema``.

    ``schema`` is a DDL string of string, numeric and boolean fields and structs of them, such as
    ``"os string, screen struct<width: int>"``. ``valid_column`` flags whether the input is a single
    well-formed JSON object. String fields accept any other JSON value as compact JSON; in other
    fields, a value of the wrong type becomes null. For duplicate keys, the last value is used.
    """
    parsed_schema = DataType.fromDDL(schema)
    if not isinstance(parsed_schema, StructType):
        raise ConfigError(
            f"a JSON schema lists fields, as in 'os string'; got {schema!r}"
        )
    input_cols = df.columns
    prefixed_json = regexp_replace(
        column(source), f'"{_STRING_TAIL_PATTERN}', f'"{_KEY_PREFIX}$1'
    )
    # The parser reaches the sentinel element only if the input is exactly one object.
    wrapped_json = concat(lit("["), prefixed_json, lit(f',{{"{_END_MARKER}":1}}]'))
    element_schema = _build_string_schema(
        [*_prefixed_field_names(parsed_schema), _END_MARKER]
    )
    df = df.withColumn(
        "_cupel_json",
        from_json(wrapped_json, ArrayType(element_schema), _STRICT_JSON_OPTIONS),
    )
    elements = col("_cupel_json")
    document = get(elements, 0)
    is_valid = document.isNotNull() & get(elements, 1)[_END_MARKER].isNotNull()

    new_cols = {valid_column: is_valid}
    queue = [(prefix, when(is_valid, document), parsed_schema)]
    while queue:
        path, struct_col, struct_type = queue.pop(0)
        for field in struct_type:
            name = f"{path}_{field.name}"
            raw_value = struct_col[_KEY_PREFIX + field.name]
            if isinstance(field.dataType, StructType):
                nested_schema = _build_string_schema(
                    _prefixed_field_names(field.dataType)
                )
                temp_col = f"_cupel_json_{len(df.columns)}"
                df = df.withColumn(
                    temp_col,
                    from_json(
                        when(raw_value.startswith("{"), raw_value), nested_schema
                    ),
                )
                queue.append((name, col(temp_col), field.dataType))
            else:
                new_cols[name] = _cast_json_value(raw_value, field.dataType)
    output_names = [*input_cols, *new_cols]
    check_name_collisions(output_names, output_names)
    return df.select(*map(column, input_cols), *new_cols.values()).toDF(*output_names)


def _prefixed_field_names(struct_type: StructType) -> list[str]:
    return [_KEY_PREFIX + name for name in struct_type.names]


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_json_value(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        unprefixed_json = regexp_replace(
            raw_value, f'"{_KEY_PREFIX}{_STRING_TAIL_PATTERN}', '"$1'
        )
        return when(
            raw_value.startswith(_KEY_PREFIX),
            substr(raw_value, lit(len(_KEY_PREFIX) + 1)),
        ).otherwise(unprefixed_json)
    if isinstance(data_type, BooleanType):
        return when(raw_value.isin("true", "false"), raw_value == "true")
    if isinstance(data_type, NumericType):
        return raw_value.try_cast(data_type)
    raise ConfigError(
        f"JSON fields are text, numbers, booleans or structs, not {data_type.simpleString()}"
    )
