"""Inputs shared by the jobs: the metadata table, its rule tables and the cohorts built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.cohort import VALIDITY_COLUMNS, CohortRules, final_cohort, prepare_cohort
from cohortkit.sources.loader import read_table
from cohortkit.sources.rules import RangeRule, fill_rules, range_rules, recode_rules, value_rules

METADATA = "xray_metadata"
SUBMISSIONS = "metadata_csv_lines"


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, METADATA)


def submission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBMISSIONS)


def ranges(spark: SparkSession, data_dir: str) -> list[RangeRule]:
    return range_rules(read_table(spark, data_dir, "range_rules"))


def recodes(spark: SparkSession, data_dir: str, rule_set: str | None = None, match_kind: str | None = None):
    return recode_rules(read_table(spark, data_dir, "recode_rules"), rule_set, match_kind)


def values(spark: SparkSession, data_dir: str, columns: Sequence[str]):
    """The standard values of the named columns, in the order in which they apply."""
    return value_rules(read_table(spark, data_dir, "value_rules").where(F.col("column_name").isin(*columns)))


def fills(spark: SparkSession, data_dir: str) -> dict[str, object]:
    return fill_rules(read_table(spark, data_dir, "fill_rules"))


def cohort_rules(spark: SparkSession, data_dir: str) -> CohortRules:
    return CohortRules(ranges=ranges(spark, data_dir))


def processed(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The processed cohort: deduplicated, median-filled, capped, age-banded.

    Reports that read a few columns pass them as ``columns`` so that only those
    cross the deduplication shuffle.
    """
    return prepare_cohort(metadata(spark, data_dir), cohort_rules(spark, data_dir), columns)


def final(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The final cohort: processed records that pass the validity test."""
    if columns is not None:
        needed = list(dict.fromkeys([*columns, *VALIDITY_COLUMNS]))
        return final_cohort(processed(spark, data_dir, needed)).select(*columns, "age_group")
    return final_cohort(processed(spark, data_dir))
