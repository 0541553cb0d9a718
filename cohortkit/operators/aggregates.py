"""Grouped, distinct and ranked aggregates over record tables.

All are partial + final hash aggregates: every task combines its rows before the
shuffle, so a key holding a large share of the rows (the dominant finding, a
placeholder patient id) sends one small partial row per task, not its rows.
A NULL key is a group of its own throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import column


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _asc(names: Sequence[str]) -> list[Column]:
    return [column(k).asc_nulls_last() for k in names]


def group_counts(
    df: DataFrame, keys: str | Sequence[str], count_col: str = "count", order: str = "keys"
) -> DataFrame:
    """Records per key combination.

    ``order="keys"`` sorts by the keys ascending (NULL last); ``"count"`` puts the
    largest group first, ties by key.
    """
    names = _keys(keys)
    out = df.groupBy(*[column(k) for k in names]).agg(F.count(F.lit(1)).alias(count_col))
    if order == "keys":
        return out.orderBy(*_asc(names))
    if order == "count":
        return out.orderBy(F.col(count_col).desc(), *_asc(names))
    return out


def group_stats(
    df: DataFrame,
    key: str,
    value: str = "age",
    count_col: str = "patient_count",
    prefix: str | None = None,
) -> DataFrame:
    """Records per group with mean, minimum and maximum of ``value``, largest group first.

    The count is of records, not distinct entities; the statistics ignore NULL values.
    """
    p = prefix if prefix is not None else value
    return (
        df.groupBy(column(key))
        .agg(
            F.count(F.lit(1)).alias(count_col),
            F.avg(column(value)).alias(f"avg_{p}"),
            F.min(column(value)).alias(f"min_{p}"),
            F.max(column(value)).alias(f"max_{p}"),
        )
        .orderBy(F.col(count_col).desc(), column(key).asc_nulls_last())
    )


def group_share(
    df: DataFrame, key: str, count_col: str = "count", share_col: str = "percent"
) -> DataFrame:
    """Records per group and each group's percent of all records, unrounded.

    The total comes from a scalar subquery over the grouped counts, so the group
    table is summed in parallel and never gathered into one partition.
    """
    counts = df.groupBy(column(key)).agg(F.count(F.lit(1)).alias(count_col))
    total = counts.agg(F.sum(count_col).alias("total")).scalar()
    return counts.withColumn(share_col, F.try_divide(F.col(count_col) * F.lit(100.0), total))


def top_k(
    df: DataFrame, key: str, k: int = 10, count_col: str = "patient_count"
) -> DataFrame:
    """The ``k`` largest groups, ties by key ascending with NULL last.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k``.
    """
    counts = df.groupBy(column(key)).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), column(key).asc_nulls_last()).limit(k)


def top_values_per_group(
    df: DataFrame, group: str, value: str, n: int = 3, count_col: str = "patient_count"
) -> DataFrame:
    """The ``n`` most frequent values of ``value`` within each ``group``.

    Ties go to the smaller value, NULL last. The ``row_number() <= n`` shape lets
    Spark insert a partial ``WindowGroupLimit`` before the window's shuffle, so a
    large group ships at most ``n`` rows per task.
    """
    counts = df.groupBy(column(group), column(value)).agg(F.count(F.lit(1)).alias(count_col))
    w = Window.partitionBy(column(group)).orderBy(F.col(count_col).desc(), column(value).asc_nulls_last())
    return (
        counts.withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") <= n)
        .drop("__rank")
        .orderBy(column(group).asc_nulls_last(), F.col(count_col).desc(), column(value).asc_nulls_last())
    )


def monthly_counts(df: DataFrame, group: str, date: Column, count_col: str = "count") -> DataFrame:
    """Records per group, year and month of ``date``; rows with a NULL date are dropped."""
    dated = df.select(column(group), date.alias("__d")).filter(F.col("__d").isNotNull())
    return (
        dated.groupBy(column(group), F.year("__d").alias("year"), F.month("__d").alias("month"))
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(column(group).asc_nulls_last(), "year", "month")
    )


def distinct_values(df: DataFrame, col_name: str) -> DataFrame:
    """The distinct values of one column, NULL included."""
    return df.select(column(col_name)).distinct()


def global_stats(df: DataFrame, value: str = "age") -> DataFrame:
    """Minimum, maximum and mean of ``value`` over the whole table."""
    return df.agg(
        F.min(column(value)).alias(f"min_{value}"),
        F.max(column(value)).alias(f"max_{value}"),
        F.avg(column(value)).alias(f"mean_{value}"),
    )


def distinct_per_group(
    df: DataFrame, group: str, entity: str, distinct_col: str, count_col: str = "records"
) -> DataFrame:
    """Distinct non-NULL ``entity`` values and records per group, exactly.

    Spark plans the distinct count in two levels, ``(group, entity)`` then ``group``,
    each partially aggregated, so a dominant group does not gather its rows.
    """
    return df.groupBy(column(group)).agg(
        F.count_distinct(column(entity)).alias(distinct_col),
        F.count(F.lit(1)).alias(count_col),
    )


def approx_distinct_per_group(
    df: DataFrame, group: str, entity: str, distinct_col: str, count_col: str = "records", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct ``entity`` values per group (HyperLogLog++, relative error ``rsd``).

    The sketch per group has a fixed size, so memory does not grow with the data.
    """
    return df.groupBy(column(group)).agg(
        F.approx_count_distinct(column(entity), rsd).alias(distinct_col),
        F.count(F.lit(1)).alias(count_col),
    )
