"""Rule tables: small configuration tables compiled into column expressions.

Range, recode and fill rules arrive as tables next to the data. They describe
how to clean, not what to clean, so they do not grow with it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit import presets


@dataclass(frozen=True)
class RangeRule:
    """Inclusive plausible bounds for one column."""

    column: str
    lower: float
    upper: float


@dataclass(frozen=True)
class RecodeRule:
    """Replace a category value: ``equals`` matches the whole value, ``contains`` a substring."""

    column: str
    match_kind: str
    pattern: str
    replacement: str | None


def range_rules(table: DataFrame) -> list[RangeRule]:
    """Read ``(column_name, lower_bound, upper_bound)`` rows in table order."""
    rows = table.select("column_name", "lower_bound", "upper_bound").collect()
    return [RangeRule(r.column_name, float(r.lower_bound), float(r.upper_bound)) for r in rows]


def value_rules(table: DataFrame) -> list[RecodeRule]:
    """Read ``(column_name, raw_value, standard_value)`` rows in ``rule_id`` order; a standard value may be NULL."""
    rows = table.orderBy("rule_id").select("column_name", "raw_value", "standard_value").collect()
    return [RecodeRule(r.column_name, "equals", r.raw_value, r.standard_value) for r in rows]


def default_range_rules() -> list[RangeRule]:
    return [RangeRule(c, float(lo), float(hi)) for c, (lo, hi) in presets.CAPPING_RANGES.items()]


def as_range_rules(ranges) -> list[RangeRule]:
    """Accept a list of ``RangeRule`` or a ``{column: (lower, upper)}`` mapping."""
    if ranges is None:
        return default_range_rules()
    if isinstance(ranges, Mapping):
        return [RangeRule(c, float(lo), float(hi)) for c, (lo, hi) in ranges.items()]
    return list(ranges)


def in_column_order(rules: list[RangeRule], columns: list[str]) -> list[RangeRule]:
    """Rules for the given columns, ordered like the columns.

    Range rules carry no order of their own; applying and reporting them in the
    table's column order keeps audits and summaries stable whatever order the rule
    table lists them in. Rules for absent columns are dropped.
    """
    position = {c: i for i, c in enumerate(columns)}
    return sorted((r for r in rules if r.column in position), key=lambda r: position[r.column])


def recode_rules(table: DataFrame, rule_set: str | None = None, match_kind: str | None = None) -> list[RecodeRule]:
    """Read recode rules in ``rule_id`` order, optionally one rule set or one match kind."""
    if rule_set is not None:
        table = table.filter(F.col("rule_set") == rule_set)
    if match_kind is not None:
        table = table.filter(F.col("match_kind") == match_kind)
    table = table.orderBy("rule_id").select("column_name", "match_kind", "pattern", "replacement")
    rows = table.collect()
    return [RecodeRule(r.column_name, r.match_kind, r.pattern, r.replacement) for r in rows]


_CONVERTERS = {
    "int": int,
    "integer": int,
    "bigint": int,
    "long": int,
    "double": float,
    "float": float,
    "string": str,
    "str": str,
}


def fill_rules(table: DataFrame) -> dict[str, object]:
    """Read ``(column_name, fill_value, value_type)`` rows into a ``{column: value}`` mapping."""
    rows = table.select("column_name", "fill_value", "value_type").collect()
    fills: dict[str, object] = {}
    for r in rows:
        convert = _CONVERTERS.get((r.value_type or "string").lower())
        if convert is None:
            raise ValueError(f"unknown fill value type {r.value_type!r} for {r.column_name}")
        fills[r.column_name] = convert(r.fill_value)
    return fills
