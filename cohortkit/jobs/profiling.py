"""Data-quality jobs over the metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.jobs.common import cohort_rules, metadata, ranges
from cohortkit.plans.cohort import processed_quality_metrics
from cohortkit.operators import dependencies, profiling
from cohortkit.schema import NUMERIC_COLUMNS


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the metadata table."""
    return profiling.profile_shape(metadata(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per metadata column."""
    return profiling.null_counts(metadata(spark, data_dir))


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all metadata cells that are filled."""
    return profiling.profile_completeness(metadata(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat another row in every column."""
    return profiling.profile_duplicates(metadata(spark, data_dir))


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each metadata column."""
    return profiling.column_types(metadata(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, minimum and maximum of each numeric column."""
    return profiling.numeric_summary(metadata(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column data-quality profile of the metadata with table-wide figures on every row."""
    return profiling.quality_report(metadata(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, with count and percent of rows."""
    return profiling.missing_report(metadata(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values below and above the range rules per measurement."""
    return profiling.outlier_counts(metadata(spark, data_dir), ranges(spark, data_dir))


def outlier_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five most extreme offending values per measurement and side."""
    return profiling.outlier_examples(metadata(spark, data_dir), ranges(spark, data_dir), n=5)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total outlying cells and which measurement columns have any."""
    return profiling.outlier_summary(metadata(spark, data_dir), ranges(spark, data_dir))


def capping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of each ruled measurement before and after capping."""
    return profiling.capping_impact(metadata(spark, data_dir), ranges(spark, data_dir))


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each numeric column."""
    return profiling.approx_quantiles(metadata(spark, data_dir), NUMERIC_COLUMNS)


def cleaning_quality_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table metrics of the raw metadata next to those of the processed cohort's source columns."""
    raw = metadata(spark, data_dir)
    after = processed_quality_metrics(raw, cohort_rules(spark, data_dir))
    return profiling.quality_delta(raw, after)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that one or two others almost determine, with the share of records that break the pattern."""
    return dependencies.column_dependencies(metadata(spark, data_dir))
