"""An ordered chain of cleansing rules, fully validated before any rule runs."""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.errors import ConfigError
from cupel.plans.config import Settings, build_from_settings, reject_unknown_keys
from cupel.plans.rules import RULES, Transform

# These rules enforce table structure and cannot be disabled. All others require ``enabled: true``.
ALWAYS_ENABLED_RULES = frozenset(
    {"schema_validation", "json_key_default", "array_size_validation"}
)


class RuleStep(NamedTuple):
    """A rule and its position in a chain. ``transform`` is None if the rule is disabled."""

    order: float
    rule: str
    transform: Transform | None


@dataclass(frozen=True)
class RuleChain:
    """The enabled rules of a configuration in ascending order. Call it on a DataFrame to apply them."""

    steps: Sequence[RuleStep] = ()

    @classmethod
    def from_config(cls, entries: Iterable[Settings]) -> RuleChain:
        """Build a chain from entries like ``{"order": 10, "trim_strings": {"enabled": True, ...}}``."""
        steps = sorted(map(_build_step, entries), key=lambda step: step.order)
        for first, second in pairwise(steps):
            if first.order == second.order:
                raise ConfigError(
                    f"rules {first.rule} and {second.rule} share the order number {first.order}"
                )
        return cls([step for step in steps if step.transform])

    def __call__(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df


def build_rule_entries(*rules: tuple[str, Settings]) -> list[Settings]:
    """Build config entries that enable the given ``(rule, settings)`` pairs in the order listed."""
    return [
        {"order": 10 * position, name: {"enabled": True, **settings}}
        for position, (name, settings) in enumerate(rules, start=1)
    ]


def _build_step(entry: Settings) -> RuleStep:
    if not isinstance(entry, Mapping) or type(entry.get("order")) not in (int, float):
        raise ConfigError(f"every rule needs an order number: {entry!r}")
    order = entry["order"]
    rule_names = [name for name in entry if name in RULES]
    if len(rule_names) != 1:
        found_keys = (
            ", ".join(str(name) for name in entry if name != "order") or "nothing"
        )
        raise ConfigError(
            f"rule {order} must name exactly one known rule, but has {found_keys}"
        )
    name = rule_names[0]
    reject_unknown_keys(entry, ["order", *RULES], f"rule {order}")
    if not isinstance(entry[name], Mapping | None):
        raise ConfigError(
            f"rule {order} ({name}): expected settings by name, not {entry[name]!r}"
        )
    settings = dict(entry[name] or {})
    reject_unknown_keys(
        settings,
        ["enabled", *inspect.signature(RULES[name]).parameters],
        f"rule {order} ({name})",
    )
    if not isinstance(enabled := settings.pop("enabled", False), bool | None):
        raise ConfigError(
            f"rule {order} ({name}): enabled must be true or false, not {enabled!r}"
        )
    if not enabled and name not in ALWAYS_ENABLED_RULES:
        return RuleStep(order, name, None)
    return RuleStep(
        order,
        name,
        build_from_settings(RULES[name], settings, f"rule {order} ({name})"),
    )
