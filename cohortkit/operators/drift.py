"""Differences between two tables' columns, and shifts within a series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import column, nan_to_null
from cohortkit.operators.ordering import running_totals


def compare_columns(old: DataFrame, new: DataFrame, text: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """How far each column of ``new`` differs from the same column of ``old``.

    Returns ``column_name``, ``old_missing`` and ``new_missing`` (percent of rows that are NULL
    or NaN) and ``distance``, from 0 to 1: for text half the sum of the differences between
    the values' shares, for numbers the greatest difference between the shares of values up
    to any number. All are NULL where a side has no rows or values. Equal values are counted
    first; numbers are then added up in one distributed running total over all columns, which
    returns to zero at the end of each.
    """
    names = [*text, *numbers]

    def cells(df, is_new):
        parts = [F.struct(F.lit(i).alias("c"), column(n).alias("t"), F.lit(None).cast("double").alias("x")) for i, n in enumerate(text)]
        parts += [F.struct(F.lit(i).alias("c"), F.lit(None).cast("string").alias("t"), nan_to_null(column(n).cast("double")).alias("x"))
                  for i, n in enumerate(numbers, len(text))]
        return df.select(F.explode(F.array(*parts)).alias("v"), F.lit(is_new).alias("new")).select("v.*", "new")

    counts = cells(old, 0).union(cells(new, 1)).groupBy("c", "t", "x").agg(F.sum(1 - F.col("new")).alias("a"), F.sum("new").alias("b"))
    present = F.col("t").isNotNull() | F.col("x").isNotNull()
    totals = counts.groupBy("c").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in "ab"], *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"{s}_all") for s in "ab"])
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    # Both shares over one denominator, so that they are subtracted exactly.
    apart = counts.where(present).join(totals, "c").withColumn("apart", whole("a") * whole("b_all") - whole("b") * whole("a_all"))
    summed = running_totals(apart.where(F.col("c") >= len(text)), [F.col("c"), F.col("x")], F.col("apart"))
    gaps = (apart.where(F.col("c") < len(text)).groupBy("c").agg((F.sum(F.abs("apart")) / 2).cast("double").alias("gap"))
            .union(summed.groupBy("c").agg(F.max(F.abs(F.col("before") + F.col("apart"))).cast("double"))))
    listed = old.sparkSession.createDataFrame(list(enumerate(names)), "c int, column_name string")
    return listed.join(totals, "c", "left").join(gaps, "c", "left").select(
        "column_name", F.try_divide(100.0 * (F.col("a_rows") - F.col("a_all")), F.col("a_rows")).alias("old_missing"),
        F.try_divide(100.0 * (F.col("b_rows") - F.col("b_all")), F.col("b_rows")).alias("new_missing"),
        F.try_divide(F.col("gap"), F.col("a_all").cast("double") * F.col("b_all")).alias("distance"))


def _greatest_shift(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of counts, the position before which the sum is farthest from its even share, and how far, in whole numbers."""
    before = np.cumsum(series, axis=1) - series
    apart = np.abs(before * series.shape[1] - series.sum(axis=1, keepdims=True) * np.arange(series.shape[1]))
    return apart.argmax(axis=1), apart.max(axis=1)


def change_points(counts: DataFrame, group: str, orderings: int = 40_000, seed: int = 11) -> DataFrame:
    """Where each group's series of counts shifted most, and how often chance does as much.

    ``counts`` has ``group``, ``step`` (an integer) and ``n``; steps without a row count 0, and
    all groups share the table's first and last step. Returns ``group``, ``step``,
    ``mean_before``, ``mean_after`` and ``p_value``, the share of random orderings that shift
    at least as much; its standard error is 0.25 % at most. Even series are left out.
    """
    name = counts.select(group).schema[0]
    span = counts.agg(F.min("step").alias("lo"), F.max("step").alias("hi"))

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(rows.lo[0]), int(rows.hi[0])
        series = np.zeros(hi - lo + 1, np.int64)
        series[rows.step.to_numpy() - lo] = rows.n
        at, most = (int(x[0]) for x in _greatest_shift(series[None, :]))
        if most == 0:
            return pd.DataFrame(columns=[group, "step", "mean_before", "mean_after", "p_value"])
        draw, hits, left = np.random.default_rng(seed), 0, orderings
        while left:
            n = min(left, 2_000)
            hits += int((_greatest_shift(draw.permuted(np.tile(series, (n, 1)), axis=1))[1] >= most).sum())
            left -= n
        return pd.DataFrame({group: [rows[group][0]], "step": lo + at, "mean_before": series[:at].mean(), "mean_after": series[at:].mean(), "p_value": hits / orderings})

    return counts.crossJoin(F.broadcast(span)).groupBy(group).applyInPandas(
        test, f"`{group}` {name.dataType.simpleString()}, step int, mean_before double, mean_after double, p_value double")
