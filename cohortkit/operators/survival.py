"""Survival over time, with cases of unknown outcome counted as long as they were followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curves(cases: DataFrame, group: str, day: str = "day", died: str = "died") -> DataFrame:
    """Kaplan-Meier estimate per group: one row for each ``day`` that is some case's last.

    ``cases`` has one row per case with its last day and whether it died then. Returns
    ``at_risk`` (cases followed until that day or longer), ``deaths`` and ``survival_share``.
    Cases are counted per day first, so a window holds a group's days, not its cases.
    """
    days = cases.groupBy(group, day).agg(F.count("*").alias("last_seen"), F.count_if(died).alias("deaths"))
    onward = Window.partitionBy(group).orderBy(F.col(day).desc())
    until = Window.partitionBy(group).orderBy(day)
    risk = days.withColumn("at_risk", F.sum("last_seen").over(onward))
    share = F.product(1 - F.col("deaths") / F.col("at_risk")).over(until)
    return risk.select(group, day, "at_risk", "deaths", share.alias("survival_share"))
