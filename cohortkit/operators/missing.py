"""Missing-value handling: dropping sparse or incomplete rows, constant fills and imputation.

Statistics for every column come from one aggregate, exact medians from one distributed
sort of the counted values. They reach the rows through a
scalar subquery, which Spark runs once and inlines as a constant, so no values pass
through the driver and no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import column, nan_to_null
from cohortkit.operators.ordering import running_totals
from cohortkit.schema import numeric_columns
from cohortkit.workspace import stored

STRATEGIES = ("median", "mean", "mode", "zero", "drop", "approx_median")


def _null_count(df: DataFrame) -> Column:
    return reduce(add, [column(c).isNull().cast("int") for c in df.columns])


def drop_sparse_rows(df: DataFrame, threshold: float) -> DataFrame:
    """Keep rows whose share of NULL cells (over all columns) is at most ``threshold``.

    NaN is a value here, not a missing cell.
    """
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must lie in [0, 1], got {threshold}")
    if not df.columns:
        return df
    return df.filter(_null_count(df) / F.lit(len(df.columns)) <= F.lit(float(threshold)))


def fill_constants(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the named columns with constants converted to each column's type.

    Only NULL is replaced; NaN and odd present values stay. Absent columns are skipped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {
        name: F.coalesce(column(name), F.lit(value).cast(types[name]))
        for name, value in fill_values.items()
        if name in types
    }
    return df.withColumns(fills) if fills else df


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop every row with a NULL anywhere or a NaN in a float or double column."""
    conds = []
    for f in df.schema.fields:
        c = column(f.name)
        conds.append(c.isNotNull())
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            conds.append(~F.isnan(c))
    if not conds:
        return df
    return df.filter(reduce(lambda a, b: a & b, conds))


def _targets(df: DataFrame, columns: Sequence[str] | None) -> list[tuple[str, T.DataType]]:
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else numeric_columns(df.schema)
    out = []
    for name in names:
        if name not in types:
            continue
        if not isinstance(types[name], T.NumericType):
            raise ValueError(f"column {name!r} is not numeric")
        out.append((name, types[name]))
    return out


def _clean(name: str, dtype: T.DataType) -> Column:
    return nan_to_null(column(name), dtype)


def _fill_from(df: DataFrame, targets, stat_exprs: dict[str, Column]) -> DataFrame:
    """Fill NULL/NaN with per-column statistics computed in one aggregate of ``df``."""
    if not targets:
        return df
    stats = df.agg(F.struct(*[stat_exprs[n].alias(f"s{i}") for i, (n, _) in enumerate(targets)]).alias("s"))
    scalar = stats.scalar()
    fills = {
        name: F.coalesce(_clean(name, dtype), scalar.getField(f"s{i}").cast(dtype))
        for i, (name, dtype) in enumerate(targets)
    }
    return df.withColumns(fills)


def impute_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL and NaN in numeric columns with 0 of the column's type."""
    targets = _targets(df, columns)
    return df.withColumns(
        {n: F.coalesce(_clean(n, t), F.lit(0).cast(t)) for n, t in targets}
    ) if targets else df


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL and NaN with the column mean, truncated toward zero for integers."""
    targets = _targets(df, columns)
    return _fill_from(df, targets, {n: F.avg(_clean(n, t)) for n, t in targets})


def medians(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact medians (``column_name``, ``median``) without gathering a column's values in one task.

    Values are counted per ``(column, value)`` (partially aggregated), the count table
    is sorted by column and value with running totals (see
    :func:`cohortkit.operators.ordering.running_totals`), and the one or two values at
    the middle ranks are picked; an even count averages them. Values are compared as
    doubles, which is exact for integers up to 2**53. Columns without values have no row.
    """
    targets = _targets(df, columns)
    cells = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), _clean(n, t).cast("double").alias("value")) for n, t in targets])
    )
    values = df.select(cells.alias("e")).select("e.column_name", "e.value").filter(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, [F.col("column_name"), F.col("value")], F.col("n"), "before")
    starts = ranked.groupBy("column_name").agg(F.min("before").alias("start"), F.sum("n").alias("total"))
    # One row per column: bounded by the number of columns.
    placed = ranked.join(F.broadcast(starts), "column_name")
    first = F.col("before") - F.col("start")
    low_rank = F.floor((F.col("total") - 1) / 2)
    high_rank = F.ceil((F.col("total") - 1) / 2)
    holds_low = (first <= low_rank) & (low_rank < first + F.col("n"))
    holds_high = (first <= high_rank) & (high_rank < first + F.col("n"))
    return placed.filter(holds_low | holds_high).groupBy("column_name").agg(
        ((F.max(F.when(holds_low, F.col("value"))) + F.max(F.when(holds_high, F.col("value")))) / 2).alias("median")
    )


def impute_median(
    df: DataFrame, columns: Sequence[str] | None = None, measured: DataFrame | None = None
) -> DataFrame:
    """Fill NULL and NaN with the exact median of the column's other values.

    An even count takes the mean of the two middle values; integer columns truncate
    it toward zero. A column without values stays NULL. The medians are those of
    ``measured``, by default ``df`` itself; a caller that has the same values in
    narrower rows passes these. They are computed when this is called.
    """
    targets = _targets(df, columns)
    if not targets:
        return df
    found = stored(medians(df if measured is None else measured, [n for n, _ in targets]))
    lookup = found.agg(F.map_from_entries(F.collect_list(F.struct("column_name", "median"))).alias("m")).scalar()
    return df.withColumns(
        {n: F.coalesce(_clean(n, t), F.try_element_at(lookup, F.lit(n)).cast(t)) for n, t in targets}
    )


def impute_approx_median(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Fill NULL and NaN with an approximate median: a present value within ``1/accuracy`` rank error.

    The sketch has a fixed size per column, so it scales to any number of distinct values.
    """
    targets = _targets(df, columns)
    return _fill_from(
        df, targets, {n: F.percentile_approx(_clean(n, t), F.lit(0.5), F.lit(accuracy)) for n, t in targets}
    )


def mode_values(df: DataFrame, columns: Sequence[str] | None = None, ignore_nulls: bool = False) -> list:
    """Per column, the fill value of a mode imputation.

    Returns one ``(columns, type, DataFrame[column_name, mode_value])`` entry per
    column type.

    NULL competes as a value unless ``ignore_nulls``: when NULL is strictly the most
    frequent, the mode is NULL (nothing is filled). Ties go to the smallest value.
    Columns of one type are unpivoted together, so each type costs one shuffle of
    ``(column, value)`` counts, partially aggregated before the exchange.
    """
    targets = _targets(df, columns)
    by_type: dict[str, list[tuple[str, T.DataType]]] = {}
    for name, dtype in targets:
        by_type.setdefault(dtype.simpleString(), []).append((name, dtype))
    results = []
    for group in by_type.values():
        dtype = group[0][1]
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("column_name"), _clean(n, t).alias("value")) for n, t in group])
            ).alias("e")
        ).select("e.column_name", "e.value")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        present = F.col("value").isNotNull()
        best = counts.groupBy("column_name").agg(
            F.sum(F.when(~present, F.col("n"))).alias("nulls"),
            F.max(F.when(present, F.col("n"))).alias("top"),
            F.min_by(F.when(present, F.col("value")), F.when(present, F.struct(-F.col("n"), F.col("value")))).alias(
                "best"
            ),
        )
        if ignore_nulls:
            mode = F.col("best")
        else:
            mode = F.when(F.coalesce(F.col("nulls"), F.lit(0)) > F.coalesce(F.col("top"), F.lit(0)), None).otherwise(
                F.col("best")
            )
        results.append((group, dtype, best.select("column_name", mode.cast(dtype).alias("mode_value"))))
    return results


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None, ignore_nulls: bool = False) -> DataFrame:
    """Fill NULL and NaN with the column's most frequent value (see :func:`mode_values`)."""
    fills: dict[str, Column] = {}
    for group, dtype, modes in mode_values(df, columns, ignore_nulls):
        lookup = modes.agg(F.map_from_entries(F.collect_list(F.struct("column_name", "mode_value"))).alias("m"))
        scalar = lookup.scalar()
        for name, t in group:
            fills[name] = F.coalesce(_clean(name, t), F.try_element_at(scalar, F.lit(name)).cast(t))
    return df.withColumns(fills) if fills else df


def impute(df: DataFrame, strategy: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply one strategy: ``median``, ``mean``, ``mode``, ``zero``, ``approx_median`` or ``drop``."""
    if strategy == "median":
        return impute_median(df, columns)
    if strategy == "mean":
        return impute_mean(df, columns)
    if strategy == "mode":
        return impute_mode(df, columns)
    if strategy == "zero":
        return impute_zero(df, columns)
    if strategy == "approx_median":
        return impute_approx_median(df, columns)
    if strategy == "drop":
        return drop_incomplete_rows(df)
    raise ValueError(f"unknown strategy {strategy!r}; use one of {STRATEGIES}")


def handle_missing_values(
    df: DataFrame,
    strategy: str | None = "median",
    fill_values: Mapping[str, object] | None = None,
    drop_threshold: float | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Drop sparse rows, fill constants, then apply ``strategy`` to the remaining gaps.

    Statistics see the result of the first two steps. ``strategy=None`` skips the last step.
    """
    if drop_threshold is not None:
        df = drop_sparse_rows(df, drop_threshold)
    if fill_values:
        df = fill_constants(df, fill_values)
    if strategy is not None:
        df = impute(df, strategy, columns)
    return df
