"""Tables behind the standard charts: shares, bar series, cross-tabs, monthly lines,
scatter densities and correlation matrices.

Drawing happens elsewhere; these operators build the small result tables a chart
needs, on the cluster, so no record-level data reaches the plotting process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import column, nan_to_null, sql_text
from cohortkit.operators.aggregates import group_share, top_k


def category_share(df: DataFrame, key: str, count_col: str = "patient_count", share_col: str = "share_percent") -> DataFrame:
    """Each label's count and percent of all records, as a pie chart needs. No folding of small slices."""
    return group_share(df, key, count_col, share_col)


def bar_series(df: DataFrame, key: str, k: int = 10, count_col: str = "patient_count") -> DataFrame:
    """The ``k`` largest groups with a display label: the count with thousands separators (``12,345``)."""
    bars = top_k(df, key, k, count_col)
    return bars.withColumn("label", F.format_number(F.col(count_col).cast("long"), 0))


def conditional_crosstab(
    df: DataFrame, row: str, col_name: str, cells: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Cross-tab with fixed cells: one count column per ``(name, condition on col_name)``.

    Conditions are evaluated in order and each record lands in the first that holds,
    so cells of a row add up to the row's records when the last is a catch-all.
    """
    c = column(col_name)
    aggs = []
    taken = F.lit(False)
    for name, cond_fn in cells:
        cond = cond_fn(c) if callable(cond_fn) else cond_fn
        hit = ~taken & F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(hit).alias(name))
        taken = taken | F.coalesce(cond, F.lit(False))
    return df.groupBy(column(row)).agg(*aggs)


def pivot_crosstab(
    df: DataFrame,
    row: str,
    col_name: str,
    values: Sequence[str | None] | None = None,
    null_label: str = "null",
) -> DataFrame:
    """Counts of ``row`` x ``col_name`` with one column per label and 0 for empty cells.

    Labels are read from the data unless ``values`` gives them. A column is named like its
    label, and NULL like ``null_label``. File formats ignore case in column names, so a label
    whose name is taken gets a number after it.
    """
    if values is None:
        values = [r[0] for r in df.select(column(col_name)).distinct().collect()]
    counts = df.groupBy(column(row), column(col_name).alias("__label")).agg(F.count(F.lit(1)).alias("__n"))
    taken, cells = {row.lower()}, []
    for label in sorted(set(values), key=lambda v: (v is None, v or "")):
        base = name = null_label if label is None else label
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{base}_{number}"
        taken.add(name.lower())
        hit = F.col("__label").eqNullSafe(F.lit(label))
        cells.append(F.coalesce(F.sum(F.when(hit, F.col("__n"))), F.lit(0)).cast("long").alias(name))
    return counts.groupBy(column(row)).agg(*cells) if cells else counts.select(column(row)).distinct()


def monthly_series(df: DataFrame, series: str, date: Column, count_col: str = "records") -> DataFrame:
    """One point per series and month, dated at the month start; months without records are absent."""
    month = F.trunc(date, "month")
    dated = df.select(column(series), month.alias("month_start")).filter(F.col("month_start").isNotNull())
    return dated.groupBy(column(series), "month_start").agg(F.count(F.lit(1)).alias(count_col))


def scatter_density(
    df: DataFrame,
    x: str,
    y: str,
    x_step: float,
    y_step: float,
    hue: str | None = None,
    x_bin: str = "x_bin",
    y_bin: str = "y_bin",
    count_col: str = "points",
) -> DataFrame:
    """Points per grid cell of two numeric columns, optionally per group.

    Rows with a NULL or NaN coordinate are left out. Bins are ``floor(v / step) * step``
    in double precision. The output has one row per occupied cell, so it stays small
    however many points there are.
    """
    xv = nan_to_null(column(x).cast("double"))
    yv = nan_to_null(column(y).cast("double"))
    keys = [column(hue)] if hue else []
    points = df.select(*keys, xv.alias("__x"), yv.alias("__y")).filter(
        F.col("__x").isNotNull() & F.col("__y").isNotNull()
    )
    bx = (F.floor(F.col("__x") / F.lit(float(x_step))).cast("double") * F.lit(float(x_step))).alias(x_bin)
    by = (F.floor(F.col("__y") / F.lit(float(y_step))).cast("double") * F.lit(float(y_step))).alias(y_bin)
    group = [F.col(hue)] if hue else []
    return points.groupBy(*group, bx, by).agg(F.count(F.lit(1)).alias(count_col))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair ``(a, b)`` with ``a`` before ``b`` in ``columns``.

    Each pair uses the rows where both values are present and not NaN; ``pair_rows``
    counts them. The correlation is NULL for fewer than two rows or a constant column,
    never an error. All pairs come from one aggregate.
    """
    vals = {c: nan_to_null(column(c).cast("double")) for c in columns}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = vals[a].isNotNull() & vals[b].isNotNull()
        xa = F.when(both, vals[a])
        xb = F.when(both, vals[b])
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.regr_sxy(xb, xa).alias(f"sxy{i}"),
            F.regr_sxx(xb, xa).alias(f"sxx{i}"),
            F.regr_syy(xb, xa).alias(f"syy{i}"),
            ((F.min(xa) < F.max(xa)) & (F.min(xb) < F.max(xb))).alias(f"varies{i}"),
        ]
    sums = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        denom = f"sqrt(sxx{i} * syy{i})"
        corr = f"CAST(CASE WHEN n{i} >= 2 AND varies{i} THEN try_divide(sxy{i}, CASE WHEN {denom} > 0 THEN {denom} END) END AS DOUBLE)"
        rows.append([sql_text(a), sql_text(b), f"CAST(n{i} AS BIGINT)", corr])
    body = ", ".join(expr for row in rows for expr in row)
    return sums.selectExpr(f"stack({len(rows)}, {body}) AS (column_a, column_b, pair_rows, corr)")

