"""Versions of records over time: which rows were valid when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import column


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    """Equal in all named columns; ``right`` has them with an underscore in front. NULL equals NULL."""
    same = F.lit(True)
    for n in names:
        same = same & left[n].eqNullSafe(right[f"_{n}"])
    return same


def latest_versions(records: DataFrame, updates: DataFrame, key: Sequence[str], received: str = "received_at", number: str = "update_id") -> DataFrame:
    """``records`` with all rows of an updated key replaced by its latest update, and new keys added.

    The latest update is the one received last, then the one with the greatest number. It is
    taken whole, so its NULLs count too. Applying the same updates again changes nothing.
    """
    order = F.struct(received, number)
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*map(column, records.columns)), order).alias("_latest")).select("_latest.*")
    updated = latest.select(*[F.col(k).alias(f"_{k}") for k in key])
    return records.join(updated, _same(records, updated, key), "left_anti").unionByName(latest)


def version_history(records: DataFrame, updates: DataFrame, key: Sequence[str], received: str = "received_at", number: str = "update_id") -> DataFrame:
    """Every version of the rows of each key, with the time from ``valid_from`` to before ``valid_to``.

    ``records`` hold from the beginning (``valid_from`` NULL) until the key's first update. Of
    updates received at the same time the one with the greatest number counts. The last
    version has no ``valid_to``.
    """
    columns = [column(c) for c in records.columns]
    counting = updates.groupBy(*key, received).agg(F.max_by(F.struct(*columns), number).alias("_version"))
    following = F.lead(received).over(Window.partitionBy(*key).orderBy(received))
    later = counting.select("_version", F.col(received).alias("valid_from"), following.alias("valid_to")).select("_version.*", "valid_from", "valid_to")
    first = updates.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.min(received).alias("valid_to"))
    original = records.join(first, _same(records, first, key), "left").select(
        *columns, F.lit(None).cast(updates.schema[received].dataType).alias("valid_from"), "valid_to")
    return original.unionByName(later)


def counts_over_time(history: DataFrame, group: str, updates: DataFrame, received: str = "received_at") -> DataFrame:
    """Rows per value of ``group`` as they stood at the start of each month: ``as_of``, ``group``, ``records``.

    The months run from that of the first update to the one after the last. A version adds one
    from the first month start within its time and takes it away at the first one after it,
    so the history is read once, whatever the number of months.
    """
    def month_start(c):
        month = F.trunc(c, "MM")
        return F.when(month == c, month).otherwise(F.add_months(month, 1))

    span = updates.agg(F.trunc(F.min(received), "MM").alias("begin"), F.add_months(F.trunc(F.max(received), "MM"), 1).alias("end"))
    months = span.where("begin is not null").select(F.explode(F.sequence("begin", "end", F.expr("interval 1 month"))).alias("as_of"))
    steps = F.explode(F.array(F.struct(month_start(F.col("valid_from")).alias("month"), F.lit(1).alias("change")),
                              F.struct(month_start(F.col("valid_to")).alias("month"), F.lit(-1).alias("change"))))
    changes = (history.select(column(group), "valid_to", steps.alias("s")).where("s.change > 0 or valid_to is not null")
               .groupBy(group, "s.month").agg(F.sum("s.change").alias("change")))
    held = changes.join(months, F.col("month").isNull() | (F.col("month") <= F.col("as_of")))
    return held.groupBy("as_of", group).agg(F.sum("change").alias("records")).where("records > 0")
