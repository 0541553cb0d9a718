"""Data-quality profiling: shape, NULLs, completeness, duplicates, types, numeric
summaries, outliers and the effect of capping.

Per-column figures for every column come from one wide aggregate, so a report costs
the same number of jobs for 3 columns or 300. Long-form results are built from that
one-row aggregate with ``inline(array(struct(...)))`` inside the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.columns import clamp, column, nan_to_null, row_digest, sql_text
from cohortkit.schema import type_label
from cohortkit.sources.rules import RangeRule, as_range_rules, in_column_order


def _long(one_row: DataFrame, entries: Sequence[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*entries)))


def _stacked(one_row: DataFrame, rows: Sequence[Sequence[str]], names: Sequence[str]) -> DataFrame:
    """Long form of a one-row aggregate: one output row per entry of ``rows`` (SQL expressions).

    A single ``stack`` expression is far cheaper to build than one struct per row
    when a report has a row per column of a wide table.
    """
    body = ", ".join(expr for row in rows for expr in row)
    return one_row.selectExpr(f"stack({len(rows)}, {body}) AS ({', '.join(names)})")


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row, ``distinct_rows``: rows distinct over all columns (NULL = NULL, NaN = NaN)."""
    return df.select(row_digest(df.schema).alias("__row")).agg(F.count_distinct("__row").alias("distinct_rows"))


def duplicate_count(df: DataFrame) -> Column:
    """A scalar column: rows minus distinct rows, so three equal rows count 2; 0 when empty."""
    counts = df.select(row_digest(df.schema).alias("__row")).groupBy("__row").agg(F.count(F.lit(1)).alias("__n"))
    dup = counts.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("d"))
    return dup.scalar()


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: ``total_records`` and ``total_columns``."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` per column in schema order. NaN and blank text are values."""
    names = list(columns) if columns is not None else df.columns
    one = df.agg(*[F.count_if(column(n).isNull()).alias(f"n{i}") for i, n in enumerate(names)])
    rows = [[sql_text(n), f"CAST(n{i} AS BIGINT)"] for i, n in enumerate(names)]
    return _stacked(one, rows, ["column_name", "null_count"])


def _cell_totals(df: DataFrame) -> DataFrame:
    nulls = [F.count_if(column(n).isNull()) for n in df.columns]
    total_nulls = nulls[0] if len(nulls) == 1 else sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"), total_nulls.cast("long").alias("null_cells"))


def completeness(rows: Column, null_cells: Column, width: int) -> Column:
    """100 * non-NULL cells / all cells, NULL for an empty table."""
    cells = rows * F.lit(width)
    return F.try_divide((cells - null_cells) * F.lit(100.0), F.when(cells > 0, cells))


def profile_completeness(df: DataFrame) -> DataFrame:
    """One row: ``completeness_percentage``, unrounded; NaN counts as filled."""
    totals = _cell_totals(df)
    return totals.select(
        completeness(F.col("rows"), F.col("null_cells"), len(df.columns)).alias("completeness_percentage")
    )


def profile_duplicates(df: DataFrame) -> DataFrame:
    """One row: ``duplicate_rows`` = rows minus distinct rows."""
    return df.sparkSession.range(1).select(duplicate_count(df).alias("duplicate_rows"))


def column_types(df: DataFrame) -> DataFrame:
    """``(position, column_name, column_type)`` per column, types spelled like ``IntegerType()``."""
    rows = [(i + 1, f.name, type_label(f.dataType)) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, column_type string"
    return df.sparkSession.createDataFrame(rows, schema)


def _numeric(df: DataFrame) -> list[tuple[int, str]]:
    return [(i, f.name) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.NumericType)]


def _spread(c: Column) -> Column:
    """Sample standard deviation, exactly 0.0 for a constant column whatever the order of summing."""
    constant = (F.count(c) > 1) & (F.min(c) == F.max(c)) & ~F.isnan(F.max(c)) & (F.abs(F.max(c)) < float("inf"))
    return F.when(constant, F.lit(0.0)).otherwise(F.stddev_samp(c))


def numeric_summary(df: DataFrame) -> DataFrame:
    """Per numeric column: ``value_count`` and mean, sample stddev, min and max as double.

    NaN is a value, so a column holding one has NaN mean, stddev and max. A mean or
    stddev of exactly 0 is 0.0. stddev is NULL below two values.
    """
    num = _numeric(df)
    aggs = []
    for i, n in num:
        c = column(n).cast("double")
        aggs += [
            F.count(c).alias(f"k{i}"),
            F.avg(c).alias(f"a{i}"),
            _spread(c).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value_count bigint, mean double, stddev double, min double, max double"
        )
    one = df.agg(*aggs)
    rows = [[sql_text(n), f"CAST(k{i} AS BIGINT)", f"a{i}", f"s{i}", f"lo{i}", f"hi{i}"] for i, n in num]
    return _stacked(one, rows, ["column_name", "value_count", "mean", "stddev", "min", "max"])


def quality_report(df: DataFrame) -> DataFrame:
    """One row per column with its type, NULL and non-NULL counts and numeric statistics,
    plus table-wide figures repeated on every row: ``total_records``, ``total_columns``,
    ``duplicate_rows`` and ``completeness_percentage``.

    Two passes over the input: one wide aggregate for all per-column figures and one
    digest shuffle for duplicates, joined as a scalar subquery.
    """
    fields = df.schema.fields
    width = len(fields)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = column(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        if isinstance(f.dataType, T.NumericType):
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"a{i}"),
                _spread(d).alias(f"s{i}"),
                F.min(d).alias(f"lo{i}"),
                F.max(d).alias(f"hi{i}"),
            ]
    rows = F.col("rows").cast("long")
    null_cells = sum([F.col(f"z{i}") for i in range(width)][1:], F.col("z0")) if width else F.lit(0)
    one = df.agg(*aggs).withColumns(
        {"__dup": duplicate_count(df), "__comp": completeness(rows, null_cells, width)}
    )
    none = "CAST(NULL AS DOUBLE)"
    entries = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, T.NumericType)
        entries.append(
            [
                sql_text(f.name),
                sql_text(type_label(f.dataType)),
                f"CAST(z{i} AS BIGINT)",
                f"CAST(rows - z{i} AS BIGINT)",
                f"a{i}" if numeric else none,
                f"s{i}" if numeric else none,
                f"lo{i}" if numeric else none,
                f"hi{i}" if numeric else none,
                "CAST(rows AS BIGINT)",
                f"CAST({width} AS INT)",
                "CAST(__dup AS BIGINT)",
                "__comp",
            ]
        )
    names = [
        "column_name",
        "column_type",
        "null_count",
        "non_null_count",
        "mean",
        "stddev",
        "min",
        "max",
        "total_records",
        "total_columns",
        "duplicate_rows",
        "completeness_percentage",
    ]
    return _stacked(one, entries, names)


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL: ``column_name``, ``null_count``, ``null_percent`` of rows."""
    names = df.columns
    one = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(column(n).isNull()).alias(f"n{i}") for i, n in enumerate(names)])
    rows = [
        [sql_text(n), f"CAST(n{i} AS BIGINT)", f"try_divide(CAST(n{i} AS DOUBLE) * 100, rows)"] for i, n in enumerate(names)
    ]
    long = _stacked(one, rows, ["column_name", "null_count", "null_percent"])
    return long.filter(F.col("null_count") > 0)


def table_quality_metrics(df: DataFrame) -> Column:
    """A scalar struct of ``total_records``, ``duplicate_rows``, ``null_cells`` and
    ``completeness_percentage`` for ``df``, as doubles."""
    totals = _cell_totals(df)
    dup = duplicate_count(df)
    metrics = totals.select(
        F.struct(
            F.col("rows").cast("double").alias("total_records"),
            dup.cast("double").alias("duplicate_rows"),
            F.col("null_cells").cast("double").alias("null_cells"),
            completeness(F.col("rows"), F.col("null_cells"), len(df.columns)).alias("completeness_percentage"),
        ).alias("m")
    )
    return metrics.scalar()


def quality_delta(before: DataFrame, after: DataFrame | Column) -> DataFrame:
    """``(metric, before, after)`` for the table metrics of two versions of a table.

    ``after`` is a table or an already computed metrics struct (see
    :func:`table_quality_metrics`).
    """
    names = ["total_records", "duplicate_rows", "null_cells", "completeness_percentage"]
    after_metrics = table_quality_metrics(after) if isinstance(after, DataFrame) else after
    both = before.sparkSession.range(1).select(
        table_quality_metrics(before).alias("b"), after_metrics.alias("a")
    )
    entries = [
        F.struct(F.lit(n).alias("metric"), F.col("b").getField(n).alias("before"), F.col("a").getField(n).alias("after"))
        for n in names
    ]
    return both.select(F.inline(F.array(*entries)))


def _rules(df: DataFrame, ranges) -> list[tuple[RangeRule, T.DataType]]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [(r, types[r.column]) for r in in_column_order(as_range_rules(ranges), df.columns)]


def outlier_counts(df: DataFrame, ranges=None) -> DataFrame:
    """Per rule: values strictly below and strictly above the bounds, and their sum.

    NaN counts as above; NULL is never an outlier. One pass for all rules.
    """
    rules = _rules(df, ranges)
    aggs = []
    for i, (r, _) in enumerate(rules):
        c = column(r.column)
        aggs += [F.count_if(c < F.lit(r.lower)).alias(f"b{i}"), F.count_if(c > F.lit(r.upper)).alias(f"a{i}")]
    one = df.agg(*aggs)
    rows = [
        [sql_text(r.column), f"CAST(b{i} AS BIGINT)", f"CAST(a{i} AS BIGINT)", f"CAST(b{i} + a{i} AS BIGINT)"]
        for i, (r, _) in enumerate(rules)
    ]
    return _stacked(one, rows, ["column_name", "below_count", "above_count", "total_count"])


def outlier_summary(df: DataFrame, ranges=None) -> DataFrame:
    """One row: ``total_outliers``, ``affected_columns`` and their names joined by ``, `` in column order."""
    rules = _rules(df, ranges)
    if not rules:
        return df.sparkSession.createDataFrame(
            [(0, 0, "")], "total_outliers bigint, affected_columns int, affected_column_names string"
        )
    aggs = []
    for i, (r, _) in enumerate(rules):
        c = column(r.column)
        aggs.append(F.count_if((c < F.lit(r.lower)) | (c > F.lit(r.upper))).alias(f"t{i}"))
    one = df.agg(*aggs)
    totals = [F.col(f"t{i}") for i in range(len(rules))]
    names = F.array(*[F.when(F.col(f"t{i}") > 0, F.lit(r.column)) for i, (r, _) in enumerate(rules)])
    affected = sum([(t > 0).cast("int") for t in totals][1:], (totals[0] > 0).cast("int"))
    return one.select(
        sum(totals[1:], totals[0]).cast("long").alias("total_outliers"),
        affected.cast("int").alias("affected_columns"),
        F.array_join(F.filter(names, lambda x: x.isNotNull()), ", ").alias("affected_column_names"),
    )


def outlier_examples(df: DataFrame, ranges=None, n: int = 5) -> DataFrame:
    """Up to ``n`` of the most extreme offending values per column and side.

    ``low`` ranks values below the lower bound from the lowest; ``high`` ranks values
    above the upper bound from the highest, NaN first. Each cell counts, so repeated
    values repeat. The ``row_number() <= n`` filter becomes a partial
    ``WindowGroupLimit``: each task ships at most ``n`` rows per column and side.
    """
    from pyspark.sql import Window

    rules = _rules(df, ranges)
    cells = []
    for r, _ in rules:
        c = column(r.column).cast("double")
        side = F.when(c < F.lit(r.lower), F.lit("low")).when(c > F.lit(r.upper), F.lit("high"))
        cells.append(F.struct(F.lit(r.column).alias("column_name"), side.alias("side"), c.alias("value")))
    offending = F.filter(F.array(*cells), lambda cell: cell["side"].isNotNull())
    long = df.select(F.explode(offending).alias("e")).select("e.*")
    order = [
        F.when(F.col("side") == "low", F.col("value")).asc_nulls_last(),
        F.when(F.col("side") == "high", F.col("value")).desc_nulls_last(),
    ]
    w = Window.partitionBy("column_name", "side").orderBy(*order)
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("column_name", "side", F.col("rank").cast("int").alias("rank"), "value")


def capping_impact(df: DataFrame, ranges=None) -> DataFrame:
    """Per rule: non-NULL count and min, max and mean before and after clamping, as double.

    NaN is kept before clamping (so max and mean are NaN there) and becomes the upper
    bound after. One pass for all rules.
    """
    rules = _rules(df, ranges)
    aggs = []
    for i, (r, dtype) in enumerate(rules):
        c = column(r.column)
        after = clamp(c, r.lower, r.upper, dtype).cast("double")
        before = c.cast("double")
        aggs += [
            F.count(before).alias(f"k{i}"),
            F.min(before).alias(f"mb{i}"),
            F.max(before).alias(f"xb{i}"),
            F.avg(before).alias(f"ab{i}"),
            F.min(after).alias(f"ma{i}"),
            F.max(after).alias(f"xa{i}"),
            F.avg(after).alias(f"aa{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        [sql_text(r.column), f"CAST(k{i} AS BIGINT)", f"mb{i}", f"xb{i}", f"ab{i}", f"ma{i}", f"xa{i}", f"aa{i}"]
        for i, (r, _) in enumerate(rules)
    ]
    names = ["column_name", "value_count", "min_before", "max_before", "mean_before", "min_after", "max_after", "mean_after"]
    return _stacked(one, rows, names)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per column (values present in the column, rank error ``<= 1/accuracy``).

    NaN is ignored. Each sketch has a bounded size, so the aggregate scales to any
    table. Output columns are ``p25``, ``p50``, ``p75`` for the default probabilities.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [
        F.percentile_approx(nan_to_null(column(c), types[c]).cast("double"), probs, F.lit(accuracy)).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    one = df.agg(*aggs)
    labels = [f"p{int(round(p * 100))}" for p in probabilities]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"q{i}").getItem(j).alias(lab) for j, lab in enumerate(labels)],
        )
        for i, c in enumerate(columns)
    ]
    return _long(one, entries)
