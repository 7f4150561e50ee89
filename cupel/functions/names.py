"""Quoting and normalizing column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col


def column(name: str, table: str | None = None) -> Column:
    """Return the top-level column ``name`` (of the alias ``table``), even if it contains dots or backticks."""
    return col(f"{table}.{quoted_name(name)}" if table else quoted_name(name))


def quoted_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tidy_name(name: str) -> str:
    """Lowercase a header and join its words with ``_``. Inner underscores are preserved."""
    return "_".join(re.findall(r"\w+", name.lower())).strip("_")


def snake_name(name: str) -> str:
    """Normalize like :func:`tidy_name`, also collapsing repeated underscores. Camel case is not split."""
    return "_".join(re.findall(r"[^\W_]+", name.lower()))
