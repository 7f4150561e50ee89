"""Exceptions raised by the library."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class ConfigError(ValueError):
    """A configuration or argument is invalid."""


class NameCollisionError(ValueError):
    """Renaming or flattening would produce duplicate column names."""


class MissingColumnsError(ValueError):
    """A table is missing required columns; ``columns`` lists them all."""

    def __init__(self, columns: Sequence[str]) -> None:
        self.columns = list(columns)
        super().__init__(f"required columns are missing: {', '.join(self.columns)}")


class SchemaMismatch(NamedTuple):
    """A single difference between the actual and the declared schema."""

    column: str
    kind: str
    detail: str


class SchemaMismatchError(ValueError):
    """The data does not match the table's declared schema; ``problems`` lists the mismatches."""

    def __init__(self, problems: Sequence[SchemaMismatch]) -> None:
        self.problems = list(problems)
        super().__init__(
            "; ".join(f"{problem.column} {problem.detail}" for problem in self.problems)
        )


class AssetError(RuntimeError):
    """A pipeline failed at ``asset``; the underlying error is the ``__cause__``."""

    def __init__(self, layer: str, asset: str, cause: Exception) -> None:
        self.layer = layer
        self.asset = asset
        super().__init__(f"{layer} asset {asset} failed: {cause}")
