"""Global ordering with positions, and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.workspace import stored


def sort_with_positions(df: DataFrame, order: Sequence[Column], position_col: str = "row_pos") -> DataFrame:
    """Sort globally and number the rows 1, 2, ... in that order.

    ``row_number()`` over an unpartitioned window would pull every row into one
    task. Instead the sort range-partitions the rows across tasks; each row gets its
    partition id and an id increasing within the partition; the per-partition row
    counts (one row per partition) give each partition its starting offset. The
    sorted rows are checkpointed to the session's checkpoint folder first, so both
    passes see the same partitions even if an executor is lost.
    """
    sorted_rows = stored(
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__id", F.monotonically_increasing_id())
    )
    sizes = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"), F.min("__id").alias("__first"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__offset", "__first")
    # One row per partition of the sorted data: bounded by the partition count.
    positioned = sorted_rows.join(F.broadcast(offsets), "__part")
    pos = (F.col("__offset") + (F.col("__id") - F.col("__first")) + F.lit(1)).cast("long")
    return positioned.withColumn(position_col, pos).drop("__part", "__id", "__offset", "__first")


def running_totals(df: DataFrame, order: Sequence[Column], weight: Column, total_col: str = "before") -> DataFrame:
    """Sort globally and give each row the sum of ``weight`` over all rows before it.

    The distributed prefix sum behind exact order statistics: the sort range-partitions
    the rows and is checkpointed; per-partition sums (one row per partition) give each
    partition its offset, and a window inside each partition adds the rows before.
    No task ever holds more than one partition.
    """
    rows = stored(
        df.withColumn("__w", weight)
        .orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__id", F.monotonically_increasing_id())
    )
    sizes = rows.groupBy("__part").agg(F.sum("__w").alias("__size"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    inside = Window.partitionBy("__part").orderBy("__id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: bounded by the partition count.
    positioned = rows.join(F.broadcast(offsets), "__part")
    before = F.col("__offset") + F.coalesce(F.sum("__w").over(inside), F.lit(0))
    return positioned.withColumn(total_col, before).drop("__part", "__id", "__offset", "__w")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows; which rows is up to the scan. ``n=0`` returns none."""
    if n < 0:
        raise ValueError("a preview needs n >= 0")
    return df.limit(n)
