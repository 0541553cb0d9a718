"""Named tables and SQL over them.

Tables are exposed as session views; queries stay lazy DataFrames until the caller
acts. Table names go through ``spark.table`` rather than being pasted into SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions.columns import strict_iso_date
from cohortkit.operators.aggregates import group_counts, group_stats, monthly_counts, top_values_per_group


def register_table(df: DataFrame, table_name: str = presets.COHORT_VIEW, replace: bool = True) -> DataFrame:
    """Expose ``df`` to SQL as ``table_name``.

    Without ``replace`` an existing name is an error (Spark's ``AnalysisException``).
    Returns the registered view as a DataFrame.
    """
    if replace:
        df.createOrReplaceTempView(table_name)
    else:
        df.createTempView(table_name)
    return df.sparkSession.table(table_name)


def execute_query(
    spark: SparkSession,
    query: str,
    limit: int | None = None,
    args: Mapping[str, object] | None = None,
    to_pandas: bool = False,
):
    """Run Spark SQL with optional named parameters and an optional row limit.

    ``limit=None`` means no limit; ``limit=0`` returns no rows. The result stays a
    lazy DataFrame unless ``to_pandas`` asks for a local copy of (small) results.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must be >= 0")
    result = spark.sql(query, args=dict(args) if args else None)
    if limit is not None:
        result = result.limit(limit)
    return result.toPandas() if to_pandas else result


STANDARD_QUESTIONS = (
    "diagnosis_summary",
    "gender_diagnosis",
    "top_ages_per_diagnosis",
    "temporal_trends",
    "view_diagnosis",
)


def standard_analytics(
    spark: SparkSession, table_name: str = presets.COHORT_VIEW, top_ages: int = 5
) -> dict[str, DataFrame]:
    """The five standard questions over a registered cohort view, as lazy DataFrames.

    Age statistics per finding; counts per sex and finding; the ``top_ages`` most
    frequent ages per finding; monthly counts per finding for ISO dates; counts per
    view and finding.
    """
    table = spark.table(table_name)
    return {
        "diagnosis_summary": group_stats(table, "finding"),
        "gender_diagnosis": group_counts(table, ["sex", "finding"]),
        "top_ages_per_diagnosis": top_values_per_group(table, "finding", "age", top_ages),
        "temporal_trends": monthly_counts(table, "finding", strict_iso_date(F.col("date"))),
        "view_diagnosis": group_counts(table, ["view", "finding"]),
    }


def bundle(results: Mapping[str, DataFrame]) -> DataFrame:
    """All results of a bundle as one long table: ``(question, row)`` with each row as
    JSON text, so one action collects or writes the whole bundle."""
    parts = None
    for name, df in results.items():
        part = df.select(
            F.lit(name).alias("question"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts
