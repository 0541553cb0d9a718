"""Record-integrity reports: conflicting descriptions of one image, patients per label,
and the patients that dominate a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import column, row_digest


def conflicting_records(df: DataFrame, key: str = "filename", entity: str = "patientid") -> DataFrame:
    """Keys described by at least two distinct rows.

    Per ``key``: ``row_count`` (rows, repeats included), ``version_count`` (distinct
    rows over all columns, NULL equal to NULL) and ``patient_count`` (distinct non-NULL
    ``entity``). Exact repeats alone are no conflict. Rows are compared by a 256-bit
    digest, so the first shuffle moves ``(key, digest, entity)`` instead of whole rows.
    """
    digested = df.select(column(key).alias(key), column(entity).alias("__entity"), row_digest(df.schema).alias("__row"))
    versions = digested.groupBy(key, "__row", "__entity").agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("__n").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("version_count"),
            F.count_distinct("__entity").alias("patient_count"),
        )
        .filter(F.col("version_count") >= 2)
    )


def top_entities(
    df: DataFrame, entity: str = "patientid", item: str = "filename", k: int = 10
) -> DataFrame:
    """The ``k`` entities with the most distinct items, ties by records then entity.

    ``images`` counts distinct non-NULL items, ``records`` rows. Distinct counting is
    partially aggregated, so a placeholder id holding a large share of rows is split
    across tasks before its single final row is formed.
    """
    counts = df.groupBy(column(entity)).agg(
        F.count_distinct(column(item)).alias("images"),
        F.count(F.lit(1)).alias("records"),
    )
    return counts.orderBy(F.col("images").desc(), F.col("records").desc(), column(entity).asc_nulls_last()).limit(k)


# The Unicode hyphens and dashes that stand for an ASCII hyphen.
DASHES = "\u2010\u2011\u2012\u2013\u2014"


def label_key(c):
    """A label with plain dashes, without surrounding space, in lower case."""
    return F.lower(F.trim(F.translate(c, DASHES, "-" * len(DASHES))))


def label_variants(df: DataFrame, col_name: str = "finding") -> DataFrame:
    """Labels written in more than one way: ``label_key``, the exact ``finding`` text,
    its ``records`` and ``variant_count``, the spellings sharing the key.

    Keys that differ only in accents are one; the first in binary order stands for them.

    The counts per exact label are partially aggregated first; only the (small)
    label table is then windowed by key, so the dominant label costs one row.
    """
    counts = (
        df.filter(column(col_name).isNotNull())
        .groupBy(column(col_name).alias(col_name))
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("label_key", label_key(F.col(col_name)))
    )
    alike = Window.partitionBy(F.collate("label_key", "UNICODE_CI_AI"))
    spellings = counts.withColumns({"variant_count": F.count(F.lit(1)).over(alike), "label_key": F.min("label_key").over(alike)})
    return spellings.filter(F.col("variant_count") > 1).select(
        "label_key", col_name, F.col("records").cast("long"), F.col("variant_count").cast("long")
    )


def value_profile(df: DataFrame, columns: Sequence[str], name_col: str = "flag") -> DataFrame:
    """Records per exact value of each listed column, NULL a value: ``(flag, value, records)``.

    The columns are unpivoted into one ``(column, value)`` stream, so all of them
    cost one partially aggregated shuffle.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name_col), column(c).cast("string").alias("value")) for c in columns])
    )
    long = df.select(cells.alias("e")).select(f"e.{name_col}", "e.value")
    return long.groupBy(name_col, "value").agg(F.count(F.lit(1)).alias("records"))


def changed_columns(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """For keys with several distinct rows, the columns in which these versions differ.

    One row per key and ``column_name``: ``versions``, ``distinct_values`` (NULL counts as
    one) and ``version_values``, the others as text. Only rows of such keys are compared in full.
    """
    keys = [column(k) for k in key]
    several = df.groupBy(*keys).agg(F.min(row_digest(df.schema)).alias("__a"), F.max(row_digest(df.schema)).alias("__b")).where("__a <> __b")
    several = several.select(*[column(k).alias(f"__k{i}") for i, k in enumerate(key)])
    same = reduce(and_, [column(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(key)])
    versions = df.join(several, same, "left_semi").dropDuplicates()
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), column(c).cast("string").alias("value")) for c in df.columns]))
    found = versions.select(*keys, cells.alias("__c")).groupBy(*keys, F.col("__c.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("versions"), F.collect_set("__c.value").alias("version_values"), F.count("__c.value").alias("__present"))
    distinct = F.size("version_values") + (F.col("__present") < F.col("versions")).cast("int")
    return found.withColumn("distinct_values", distinct.cast("long")).where("distinct_values > 1").select(
        *keys, "column_name", "versions", "distinct_values", "version_values")


def hierarchy_counts(df: DataFrame, path: str) -> DataFrame:
    """Count rows at every node of slash-separated paths; rows without a path are left out.

    ``records`` are the rows below or at the node, ``own_records`` those at it, and
    ``percent_of_parent`` relates them to the node above, or to all rows at the first level.
    """
    paths = df.where(column(path).isNotNull()).groupBy(column(path).alias("path")).agg(F.count(F.lit(1)).alias("n"))
    parts = F.split("path", "/")
    levels = paths.select("path", "n", parts.alias("parts"), F.explode(F.sequence(F.lit(1), F.size(parts))).alias("level"))
    node = levels.withColumn("node", F.array_join(F.slice("parts", 1, F.col("level")), "/"))
    nodes = node.groupBy("node", "level").agg(F.sum("n").alias("records"), F.sum(F.when(F.col("node") == F.col("path"), F.col("n")).otherwise(0)).alias("own_records"))
    above = nodes.select(F.col("node").alias("parent"), F.col("records").alias("of"))
    parent = F.when(F.col("level") > 1, F.regexp_replace("node", "/[^/]*\\z", ""))
    whole = paths.agg(F.sum("n").alias("n")).scalar()
    return nodes.withColumn("parent", parent).join(above, "parent", "left").select(
        "node", "level", "records", "own_records", (F.col("records") * 100.0 / F.coalesce("of", whole)).alias("percent_of_parent"))
