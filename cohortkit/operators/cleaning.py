"""Cleaning operators: deduplication, range rules, category recoding, capping and validity.

Each operator is a ``DataFrame -> DataFrame`` function that composes with
``df.transform``. Rules are plain arguments; nothing here collects data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit import presets
from cohortkit.functions.columns import age_band, clamp, column, row_digest
from cohortkit.sources.rules import RangeRule, RecodeRule, as_range_rules, in_column_order


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each group of rows equal in every column (or in ``subset``).

    NULL equals NULL and NaN equals NaN. Map columns cannot be compared, so a table
    with one is grouped on its other columns and keeps the first map seen.
    """
    keys = list(subset) if subset is not None else df.columns
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType) and f.name in keys]
    if not maps:
        return df.dropDuplicates(keys) if subset is not None else df.dropDuplicates()
    plain = [k for k in keys if k not in maps]
    others = [c for c in df.columns if c not in plain]
    agg = [F.first(column(c)).alias(c) for c in others]
    return df.groupBy(*[column(k) for k in plain]).agg(*agg).select(*[column(c) for c in df.columns])


def _present(df: DataFrame, rules: Sequence[RangeRule]) -> list[RangeRule]:
    return in_column_order(list(rules), df.columns)


def _within(df: DataFrame, rule: RangeRule) -> Column:
    return column(rule.column).between(F.lit(rule.lower), F.lit(rule.upper))


def range_filter(df: DataFrame, ranges=None, keep_nulls: bool = False) -> DataFrame:
    """Keep rows whose ruled columns all lie within their inclusive bounds.

    NULL and NaN fail a bound unless ``keep_nulls`` lets NULL through. Rules for
    absent columns are skipped.
    """
    rules = _present(df, as_range_rules(ranges))
    if not rules:
        return df
    cond = None
    for rule in rules:
        ok = _within(df, rule)
        if keep_nulls:
            ok = column(rule.column).isNull() | ok
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def _fold_exact(rules: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Fold a run of exact rules applied in order into one value -> final value mapping."""
    mapping: dict[str, str] = {}
    for pattern, replacement in rules:
        for key, value in list(mapping.items()):
            if value == pattern:
                mapping[key] = replacement
        mapping.setdefault(pattern, replacement)
    return {k: v for k, v in mapping.items() if k != v}


def recode(df: DataFrame, rules: Sequence[RecodeRule] | Mapping) -> DataFrame:
    """Apply category rules in order; each rule sees the previous rule's output.

    ``rules`` is a list of :class:`RecodeRule`, or ``{column: {match: replacement}}``
    where a match is a literal (whole-value equality) or a ``Column -> Column``
    predicate such as ``lambda c: c.contains("COVID")``. NULL stays NULL, and rules
    for absent columns are skipped. Consecutive exact rules fold into one ``CASE``
    so the expression grows linearly with the rule count.
    """
    steps: list[tuple[str, object, str]] = []
    if isinstance(rules, Mapping):
        for col_name, mapping in rules.items():
            for match, replacement in mapping.items():
                steps.append((col_name, match, replacement))
    else:
        for r in rules:
            if r.match_kind == "equals":
                steps.append((r.column, r.pattern, r.replacement))
            elif r.match_kind == "contains":
                pattern = r.pattern
                steps.append((r.column, lambda c, p=pattern: c.contains(p), r.replacement))
            else:
                raise ValueError(f"unknown match kind {r.match_kind!r}")
    cols = set(df.columns)
    i = 0
    while i < len(steps):
        col_name, match, replacement = steps[i]
        if col_name not in cols:
            i += 1
            continue
        c = column(col_name)
        if callable(match):
            df = df.withColumn(col_name, F.when(match(c), F.lit(replacement)).otherwise(c))
            i += 1
            continue
        run = []
        while i < len(steps) and steps[i][0] == col_name and not callable(steps[i][1]):
            run.append((steps[i][1], steps[i][2]))
            i += 1
        mapping = _fold_exact(run)
        if mapping:
            expr = None
            for old, new in mapping.items():
                expr = F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new))
            df = df.withColumn(col_name, expr.otherwise(c))
    return df


def clean_audit(
    df: DataFrame,
    ranges=None,
    recodes: Sequence[RecodeRule] | Mapping | None = None,
    remove_duplicates: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Run dedup -> range filter -> recodes and report rows removed per step.

    Returns ``(cleaned, audit)``. The audit has one row per step (``dedup``,
    ``range:<column>`` per rule in column order, ``recode``) with ``step_order``,
    ``step``, ``rows_in`` and ``rows_removed``; a row failing several ranges is
    charged to the first. All counts come from one aggregate over the distinct rows
    and their multiplicities; distinct rows are found by a row digest, so that shuffle
    carries the digest and the ruled columns only.
    """
    rules = _present(df, as_range_rules(ranges))
    cleaned = dedup_rows(df) if remove_duplicates else df
    cleaned = range_filter(cleaned, rules)
    if recodes:
        cleaned = recode(cleaned, recodes)

    if remove_duplicates:
        # Distinct rows are told apart by digest; only the ruled columns ride along.
        keyed = df.select(row_digest(df.schema).alias("__row"), *[column(r.column) for r in rules])
        grouped = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("__n"))
        weight = F.col("__n")
        base = grouped
    else:
        base = df
        weight = F.lit(1)
    passed = F.lit(True)
    aggs = [F.sum(weight).alias("rows_raw"), F.count(F.lit(1)).alias("rows_distinct")]
    for i, rule in enumerate(rules):
        ok = F.coalesce(_within(base, rule), F.lit(False))
        aggs.append(F.count_if(passed & ~ok).alias(f"fail{i}"))
        passed = passed & ok
    totals = base.agg(*aggs)

    raw = F.coalesce(F.col("rows_raw"), F.lit(0)).cast("long")
    distinct = F.col("rows_distinct").cast("long")
    entries = [
        F.struct(
            F.lit(1).alias("step_order"),
            F.lit("dedup").alias("step"),
            raw.alias("rows_in"),
            (raw - distinct).alias("rows_removed"),
        )
    ]
    remaining = distinct
    for i, rule in enumerate(rules):
        removed = F.col(f"fail{i}").cast("long")
        entries.append(
            F.struct(
                F.lit(i + 2).alias("step_order"),
                F.lit(f"range:{rule.column}").alias("step"),
                remaining.alias("rows_in"),
                removed.alias("rows_removed"),
            )
        )
        remaining = remaining - removed
    entries.append(
        F.struct(
            F.lit(len(rules) + 2).alias("step_order"),
            F.lit("recode").alias("step"),
            remaining.alias("rows_in"),
            F.lit(0).cast("long").alias("rows_removed"),
        )
    )
    audit = totals.select(F.inline(F.array(*entries)))
    return cleaned, audit


def standardize_flags(
    df: DataFrame,
    columns: Sequence[str],
    yes: Sequence[str] = presets.FLAG_YES,
    no: Sequence[str] = presets.FLAG_NO,
    unknown: Sequence[str] = presets.FLAG_UNKNOWN,
) -> DataFrame:
    """Rewrite yes/no flag columns to ``Y``, ``N`` or NULL.

    Values are compared trimmed and lower-cased: a ``yes`` spelling becomes ``Y``, a
    ``no`` spelling ``N``, an ``unknown`` spelling NULL. Anything else, and NULL, is kept
    as written, so no information is lost. Absent columns are skipped.
    """
    present = [c for c in columns if c in df.columns]
    fixes = {}
    for name in present:
        c = column(name)
        key = F.lower(F.trim(c))
        fixes[name] = (
            F.when(key.isin(*yes), F.lit("Y"))
            .when(key.isin(*no), F.lit("N"))
            .when(key.isin(*unknown), F.lit(None).cast("string"))
            .otherwise(c)
        )
    return df.withColumns(fixes) if fixes else df


def cap_outliers(df: DataFrame, ranges=None) -> DataFrame:
    """Clamp each ruled column into its bounds, keeping every row and every NULL.

    NaN counts as above every bound and becomes the upper bound. Integer columns
    use integer bounds. Applying it twice gives the same result as once.
    """
    rules = _present(df, as_range_rules(ranges))
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {r.column: clamp(column(r.column), r.lower, r.upper, types[r.column]) for r in rules}
    )


def add_age_group(
    df: DataFrame,
    age_col: str = "age",
    out_col: str = "age_group",
    edges: Sequence[float] = presets.AGE_BAND_EDGES,
    labels: Sequence[str] = presets.AGE_BAND_LABELS,
) -> DataFrame:
    """Append an age band label computed natively from ``age_col``."""
    return df.withColumn(out_col, age_band(column(age_col), edges, labels))


def validity_predicate(
    age_col: str = "age",
    open_range: tuple[float, float] = presets.VALID_AGE_OPEN_RANGE,
    required: Sequence[str] = presets.REQUIRED_COLUMNS,
) -> Column:
    """``lower < age < upper`` (strict) with every required column present."""
    lo, hi = open_range
    cond = (column(age_col) > lo) & (column(age_col) < hi)
    for name in required:
        cond = cond & column(name).isNotNull()
    return cond


def validity_filter(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Keep records with a plausible age and the required fields present."""
    return df.filter(predicate if predicate is not None else validity_predicate())


def filter_audit(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row: ``rows_before``, ``rows_after``, ``rows_removed`` and ``percent_removed``.

    The percentage is NULL for an empty table. One pass over the input.
    """
    pred = predicate if predicate is not None else validity_predicate()
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.coalesce(pred, F.lit(False))).alias("rows_after"),
    )
    removed = F.col("rows_before") - F.col("rows_after")
    return counts.select(
        F.col("rows_before").cast("long").alias("rows_before"),
        F.col("rows_after").cast("long").alias("rows_after"),
        removed.cast("long").alias("rows_removed"),
        F.try_divide(removed * F.lit(100.0), F.col("rows_before")).alias("percent_removed"),
    )

