"""Data cleansing rules that a configuration can reference by name.

Each ``@rule`` function takes the rule's settings as arguments, validates them eagerly,
and returns a lazy transformation for ``DataFrame.transform``. Unless documented
otherwise, rules skip missing columns and match column names case-sensitively.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc_nulls_last,
    lit,
    raise_error,
    regexp_replace,
    size,
    uuid,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cupel import functions as fn
from cupel.errors import ConfigError
from cupel.operators import columns as column_ops
from cupel.operators.columns import Derivation
from cupel.operators.history import fill_forward
from cupel.operators.json_text import expand_json
from cupel.operators.nested import flatten
from cupel.operators.outliers import LOWER_BOUND, UPPER_BOUND, cap_at_percentiles
from cupel.operators.rows import deduplicate, drop_null_or_empty_rows, drop_null_rows
from cupel.operators.schema import require_columns
from cupel.plans.config import Settings, build_from_settings, validate_type_names

Transform = Callable[[DataFrame], DataFrame]
RuleBuilder = Callable[..., Transform]

RULES: dict[str, RuleBuilder] = {}
# Rules that can change the row count.
ROW_RULES = frozenset({"null_handling", "duplicate_handling", "flatten_json"})


def rule(build: RuleBuilder) -> RuleBuilder:
    """Register ``build`` under its function name so that configurations can reference it."""
    RULES[build.__name__] = build
    return build


@dataclass(frozen=True)
class ValueRule:
    """An element-wise transformation that exposes the columns it derives."""

    derivations: Sequence[Derivation]

    def __call__(self, df: DataFrame) -> DataFrame:
        return column_ops.derive(df, self.derivations)


def _entries(
    build: Callable[..., Derivation], entries: Sequence[Settings]
) -> list[Derivation]:
    return [
        build_from_settings(build, entry, f"entry {index}")
        for index, entry in enumerate(entries, start=1)
    ]


def _derive_from_text(
    name: str, out: str, *steps: Callable[[Column], Column] | bool
) -> Derivation:
    """Derive ``out`` by casting column ``name`` to string and applying ``steps``, skipping any that are False."""

    def compute(value: Column, _: DataType) -> Column:
        text = value.cast("string")
        for step in filter(None, steps):
            text = step(text)
        return text

    return Derivation(name, out, compute)


@rule
def trim_strings(columns: Sequence[str] = ()) -> Transform:
    """Trim leading and trailing spaces in place. Tabs and non-breaking spaces are preserved."""
    return ValueRule([_derive_from_text(name, name, F.trim) for name in columns])


@rule
def empty_to_null(columns: Sequence[str] = ()) -> Transform:
    """Replace empty strings with null in place, so that Parquet and CSV sources are cleaned consistently."""
    return ValueRule(
        [_derive_from_text(name, name, fn.empty_to_null) for name in columns]
    )


@rule
def regex_clean(
    number_columns: Sequence[Settings] = (), email_columns: Sequence[Settings] = ()
) -> Transform:
    """Remove matches of a Java regex from numeric strings; trim and lowercase emails.

    Number entries are ``{name, out, pattern_remove, trim}`` and email entries are ``{name, out, trim, lowercase}``.
    """

    def build_number_column(
        name: str, out: str, pattern_remove: str, trim: bool = False
    ) -> Derivation:
        return _derive_from_text(
            name,
            out,
            lambda text: regexp_replace(text, pattern_remove, ""),
            trim and F.trim,
        )

    def build_email_column(
        name: str, out: str, trim: bool = False, lowercase: bool = False
    ) -> Derivation:
        return _derive_from_text(name, out, trim and F.trim, lowercase and F.lower)

    return ValueRule(
        _entries(build_number_column, number_columns)
        + _entries(build_email_column, email_columns)
    )


@rule
def fuzzy_normalize(
    columns: Sequence[Settings] = (), rules: Settings | None = None
) -> Transform:
    """Normalize and trim each ``{name, out}`` column for fuzzy matching.

    ``rules`` enables the ``remove_punctuation``, ``collapse_spaces`` and ``lowercase`` options.
    """

    def build_normalizer(
        remove_punctuation: bool = False,
        collapse_spaces: bool = False,
        lowercase: bool = False,
    ):
        return partial(
            fn.match_key,
            remove_punctuation=remove_punctuation,
            collapse_spaces=collapse_spaces,
            lowercase=lowercase,
        )

    normalize = build_from_settings(build_normalizer, rules, "rules")
    return ValueRule(
        _entries(lambda name, out: _derive_from_text(name, out, normalize), columns)
    )


def _build_numeric_rule(
    parse: Callable[[Column, str], Column], columns: Sequence[Settings]
) -> Transform:
    def build_column(name: str, out: str, cast_type: str) -> Derivation:
        validate_type_names([cast_type])

        def compute(value: Column, source_type: DataType) -> Column:
            if isinstance(source_type, NumericType):
                return value.try_cast(cast_type)
            return parse(value.cast("string"), cast_type)

        return Derivation(name, out, compute)

    return ValueRule(_entries(build_column, columns))


@rule
def parse_numeric(columns: Sequence[Settings] = ()) -> Transform:
    """Parse each ``{name, out, cast_type}`` column as a number, or null if malformed. Numeric columns are only cast."""
    return _build_numeric_rule(fn.parse_number, columns)


@rule
def parse_money(columns: Sequence[Settings] = ()) -> Transform:
    """Parse each ``{name, out, cast_type}`` column as money, handling parentheses, trailing signs and decimal commas."""
    return _build_numeric_rule(fn.parse_money, columns)


@rule
def parse_date(columns: Sequence[Settings] = ()) -> Transform:
    """Parse each ``{name, out, formats}`` column as a date using the first matching format, or null if none matches."""

    def build_column(name: str, out: str, formats: Sequence[str] = ()) -> Derivation:
        if not formats:
            raise ConfigError(f"{name} needs at least one date format")

        def compute(value: Column, source_type: DataType) -> Column:
            if isinstance(source_type, DateType | TimestampType | TimestampNTZType):
                return value.cast("date")
            return fn.parse_date(value.cast("string"), formats)

        return Derivation(name, out, compute)

    return ValueRule(_entries(build_column, columns))


@rule
def normalize_status(columns: Sequence[Settings] = ()) -> Transform:
    """Standardize the codes in each ``{name, out, mapping}`` column. Unmapped codes are only trimmed and lowercased."""

    def build_column(name: str, out: str, mapping: Mapping[str, object]) -> Derivation:
        if not isinstance(mapping, Mapping) or not mapping:
            raise ConfigError(f"{name} needs a mapping with at least one code")
        for key in mapping:
            if not isinstance(key, str):
                raise ConfigError(
                    f"the code {key!r} of {name} is not text; in YAML, quote yes, no and numbers"
                )
        return _derive_from_text(name, out, partial(fn.map_code, mapping=mapping))

    return ValueRule(_entries(build_column, columns))


@rule
def cast_columns(column_types: Mapping[str, str] | None = None) -> Transform:
    """Cast columns in place. Values that cannot be cast become null."""
    validate_type_names((column_types or {}).values())
    return ValueRule(column_ops.build_casts(column_types or {}))


@rule
def fill_missing(columns: Sequence[Settings] = ()) -> Transform:
    """Fill the nulls in each ``{name, value}`` column in place. NaN and empty strings are unchanged.

    A numeric column is widened to fit a numeric fill value. Any other value must be castable to the column's type.
    """

    def build_column(name: str, value: object) -> Derivation:
        def compute(source_col: Column, column_type: DataType) -> Column:
            can_widen = isinstance(column_type, NumericType) and type(value) in (
                int,
                float,
            )
            if can_widen or value is None or isinstance(column_type, NullType):
                return coalesce(source_col, lit(value))
            cast_error = raise_error(
                f"cannot fill the {column_type.simpleString()} column {name} with {value!r}"
            )
            return coalesce(source_col, lit(value).try_cast(column_type), cast_error)

        return Derivation(name, name, compute)

    return ValueRule(_entries(build_column, columns))


@rule
def fill_from_history(
    keys: Sequence[str] = (), order_by: Sequence[str] = (), columns: Sequence[str] = ()
) -> Transform:
    """Forward-fill the nulls in ``columns`` within each group of ``keys``. All columns must exist."""
    if not (keys and order_by and columns):
        raise ConfigError("needs keys, order_by and columns")
    return partial(fill_forward, keys=keys, order=order_by, columns=columns)


def _parse_bound(raw_bound: object) -> object:
    """Convert a numeric string bound to a number, since YAML parses ``1e7`` as a string."""
    if not isinstance(raw_bound, str):
        return raw_bound
    try:
        number = float(raw_bound)
    except ValueError:
        return raw_bound
    return int(number) if number.is_integer() and abs(number) < 2**63 else number


@rule
def outlier_capping(columns: Sequence[Settings] = ()) -> Transform:
    """Clamp each ``{name, min, max}`` column in place. Nulls are preserved and NaN becomes ``max``."""

    def build_column(name: str, min: object, max: object) -> Derivation:
        lower, upper = bounds = _parse_bound(min), _parse_bound(max)
        is_number = [isinstance(bound, int | float) for bound in bounds]
        if all(is_number) and lower > upper:
            raise ConfigError(f"{name} has min {lower} above max {upper}")

        def compute(value: Column, column_type: DataType) -> Column:
            if not any(is_number):
                return fn.clamp(
                    value, *(lit(bound).cast(column_type) for bound in bounds)
                )
            if not isinstance(column_type, StringType):
                return fn.clamp(value, lower, upper)
            number = value.try_cast("double")
            return coalesce(
                when(number < lower, str(lower)),
                when(number > upper, str(upper)),
                value,
            )

        return Derivation(name, name, compute)

    return ValueRule(_entries(build_column, columns))


@rule
def percentile_capping(
    column: str, by: Sequence[str] = (), lower: float = 0.01, upper: float = 0.99
) -> Transform:
    """Clamp ``column`` in place to the ``lower`` and ``upper`` quantiles of its group. All columns must exist."""
    if not by or not 0 <= lower <= upper <= 1:
        raise ConfigError("needs group columns in by, and 0 <= lower <= upper <= 1")
    return lambda df: cap_at_percentiles(df, column, column, by, lower, upper).drop(
        LOWER_BOUND, UPPER_BOUND
    )


@rule
def null_handling(
    drop_if_null: Sequence[str] = (), drop_if_empty: Sequence[str] = ()
) -> Transform:
    """Drop rows with a missing value in any listed column. The columns must exist.

    ``drop_if_null`` treats null and NaN as missing; ``drop_if_empty`` treats null and empty strings as missing.
    """
    return lambda df: drop_null_or_empty_rows(
        drop_null_rows(df, drop_if_null), drop_if_empty
    )


@rule
def duplicate_handling(
    unique_keys: Sequence[str] = (), order_by: Sequence[str | Settings] = ()
) -> Transform:
    """Deduplicate rows on ``unique_keys``, or drop exact duplicates if no keys are given. The columns must exist.

    ``order_by`` lists column names or ``{name, descending}`` entries. The first row in that order is kept
    whole, with nulls sorted last. Without ``order_by``, an arbitrary row is kept.
    """

    def build_sort_key(name: str, descending: bool = False) -> Callable[[], Column]:
        return lambda: (desc_nulls_last if descending else asc_nulls_last)(
            fn.column(name)
        )

    sort_keys = [
        build_from_settings(
            build_sort_key,
            {"name": item} if isinstance(item, str) else item,
            "order_by",
        )
        for item in order_by
    ]
    return lambda df: deduplicate(df, unique_keys, [key() for key in sort_keys])


@rule
def surrogate_key(
    column: str = "surrogate_key", method: str = "uuid", keys: Sequence[str] = ()
) -> Transform:
    """Add a surrogate key: a random ``uuid`` per row, or a deterministic ``hash`` of ``keys``."""
    if method == "uuid":
        return lambda df: df.withColumn(column, uuid())
    if method == "hash" and keys:
        return lambda df: df.withColumn(column, fn.hash_key(*map(fn.column, keys)))
    raise ConfigError("method must be uuid, or hash with a list of keys")


@rule
def select_columns(columns: Sequence[str] = ()) -> Transform:
    """Select the listed columns in the given order."""
    if not columns:
        raise ConfigError("needs at least one column")
    return lambda df: df.select(
        *(fn.column(name) for name in columns if name in df.columns)
    )


@rule
def rename_columns(mapping: Mapping[str, str] | None = None) -> Transform:
    """Rename columns in ``mapping`` order, so that renames can be chained."""
    return partial(column_ops.rename_columns, mapping=mapping or {})


@rule
def standardize_column_case(format: str = "lower") -> Transform:
    """Convert all column names to ``snake_case``, or to lowercase for any other ``format``."""
    return partial(
        column_ops.map_names,
        rename=fn.snake_name if format == "snake_case" else str.lower,
    )


@rule
def flatten_json() -> Transform:
    """Flatten all structs into columns and explode all arrays into rows."""
    return flatten


@rule
def parse_json(
    column: str, schema: str, prefix: str | None = None, valid_column: str | None = None
) -> Transform:
    """Parse the JSON strings in ``column`` into typed columns using ``schema``, and add a validity flag."""
    prefix = prefix or column
    return partial(
        expand_json,
        source=column,
        schema=schema,
        prefix=prefix,
        valid_column=valid_column or f"{prefix}_is_valid",
    )


@rule
def schema_validation(required_columns: Sequence[str] = ()) -> Transform:
    """Fail the load if any required columns are missing, listing all of them."""
    return partial(require_columns, required=required_columns)


@rule
def json_key_default(columns: Sequence[Settings] = ()) -> Transform:
    """Add each ``{name, default}`` entry as a constant column if that column is missing."""
    defaults: dict[str, object] = {}
    for index, entry in enumerate(columns, start=1):
        build_from_settings(
            lambda name, default=None: defaults.setdefault(name, default),
            entry,
            f"entry {index}",
        )
    return partial(column_ops.add_absent_columns, defaults=defaults)


@rule
def array_size_validation(columns: Sequence[str] = ()) -> Transform:
    """Replace empty arrays and maps with null in place."""
    return ValueRule(
        [
            Derivation(name, name, lambda items, _: when(size(items) > 0, items))
            for name in columns
        ]
    )
