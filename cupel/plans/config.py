"""Load configuration files, validate settings and pass them to builder functions."""

from __future__ import annotations

import difflib
import inspect
import json
import re
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from string import Template
from typing import Any, TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from cupel.errors import ConfigError

try:
    import yaml
except ImportError:
    yaml = None

Settings = Mapping[str, Any]
Built = TypeVar("Built")

# Limit ${variable} substitution to these keys, because ``$`` has a different meaning in regular expressions.
_LOCATION_KEYS = ("source_path", "target_path", "target_table", "progress_path")
# Documentation-only keys, allowed at any level of a configuration.
DOC_KEYS = ("description", "comment")
# Matches Spark SQL type names, including parameterized types.
_TYPE_NAME_PATTERN = re.compile(
    r"boolean|byte|tinyint|short|smallint|int|integer|long|bigint|float|real|double|string|binary|variant|void"
    r"|date|timestamp(_ltz|_ntz)?|(decimal|dec|numeric)\s*(\(\s*\d+\s*(,\s*\d+\s*)?\))?|(var)?char\s*\(\s*\d+\s*\)"
    r"|(interval|string\s+collate)\s.+|(array|map|struct)\s*<.*>",
    re.IGNORECASE | re.DOTALL,
)


def load_config(
    path: str | Path, variables: Mapping[str, str] | None = None
) -> dict[str, Any]:
    """Load a pipeline configuration from JSON or YAML, substituting ``${name}`` in paths and table names."""
    path = Path(path)
    if path.suffix.lower() == ".json":
        parse = json.loads
        parse_error = json.JSONDecodeError
    elif yaml is None:
        raise ConfigError(
            f"reading {path} needs PyYAML; install it or write the configuration as JSON"
        )
    else:
        parse = yaml.safe_load
        parse_error = yaml.YAMLError
    try:
        raw_config = parse(path.read_text(encoding="utf-8"))
    except (OSError, parse_error) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    return _substitute_variables(raw_config, variables or {})


def _substitute_variables(
    node: Any, variables: Mapping[str, str], key: object = None
) -> Any:
    if isinstance(node, Mapping):
        return {
            name: _substitute_variables(value, variables, name)
            for name, value in node.items()
        }
    if isinstance(node, list):
        return [_substitute_variables(item, variables) for item in node]
    if key in _LOCATION_KEYS and isinstance(node, str):
        resolved = Template(node).safe_substitute(variables)
        if "${" in resolved:
            raise ConfigError(f"{key} {resolved!r} names a variable that has no value")
        return resolved
    return node


def build_from_settings(
    builder: Callable[..., Built], settings: Settings | None, context: str
) -> Built:
    """Call ``builder`` with ``settings`` as keyword arguments, prefixing configuration errors with ``context``.

    Missing and unknown settings are rejected, since a typo would otherwise silently fall back to a default.
    A setting that defaults to a list must be a list, and a boolean setting must be true or false.
    """
    if not isinstance(settings, Mapping | None):
        raise ConfigError(f"{context}: expected settings by name, not {settings!r}")
    settings = settings or {}
    parameters = inspect.signature(builder).parameters
    reject_unknown_keys(settings, parameters, context)
    missing = [
        name
        for name, param in parameters.items()
        if param.default is param.empty and name not in settings
    ]
    if missing:
        raise ConfigError(f"{context}: needs {', '.join(missing)}")
    kwargs = {}
    for name, value in settings.items():
        if name not in parameters:
            continue
        if isinstance(parameters[name].default, bool) and not isinstance(
            value, bool | None
        ):
            raise ConfigError(f"{context}: {name} must be true or false, not {value!r}")
        if parameters[name].default == () and not isinstance(
            value, list | tuple | None
        ):
            raise ConfigError(f"{context}: {name} must be a list")
        if value is not None or parameters[name].default is inspect.Parameter.empty:
            kwargs[name] = value
    try:
        return builder(**kwargs)
    except ConfigError as error:
        raise ConfigError(f"{context}: {error}") from None


def reject_unknown_keys(
    keys: Iterable[object], allowed_keys: Iterable[str], context: str
) -> None:
    """Raise on the first key that is not in ``allowed_keys`` or ``DOC_KEYS``, suggesting the closest match."""
    allowed_keys = [*allowed_keys, *DOC_KEYS]
    for key in keys:
        if key not in allowed_keys:
            hints = (
                f"; did you mean {match}?"
                for match in difflib.get_close_matches(str(key), allowed_keys, 1)
            )
            raise ConfigError(f"{context}: unknown setting {key!r}{''.join(hints)}")


def validate_type_names(type_names: Iterable[object]) -> None:
    """Raise unless every name is a Spark SQL type. Nested types are only checked with an active SparkSession."""
    for name in type_names:
        if not isinstance(name, str) or not _TYPE_NAME_PATTERN.fullmatch(name.strip()):
            raise ConfigError(f"{name!r} is not a type")
        if SparkSession.getActiveSession() and not name.isidentifier():
            try:
                DataType.fromDDL(name)
            except PySparkException:
                raise ConfigError(f"{name!r} is not a type") from None
