"""Missing-value jobs over the metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit import presets
from cohortkit.jobs.common import fills, metadata
from cohortkit.operators import missing
from cohortkit.schema import NUMERIC_COLUMNS


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with at most 30% of their cells missing."""
    return missing.drop_sparse_rows(metadata(spark, data_dir), presets.SPARSE_ROW_THRESHOLD)


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the fill rules' constants in place of NULL."""
    return missing.fill_constants(metadata(spark, data_dir), fills(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without any missing field."""
    return missing.drop_incomplete_rows(metadata(spark, data_dir))


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata with numeric gaps filled with zero."""
    return missing.impute_zero(metadata(spark, data_dir), NUMERIC_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata with numeric gaps filled by each column's exact median."""
    return missing.impute_median(metadata(spark, data_dir), NUMERIC_COLUMNS)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata with numeric gaps filled by each column's mean."""
    return missing.impute_mean(metadata(spark, data_dir), NUMERIC_COLUMNS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata with numeric gaps filled by each column's most frequent value, where NULL may win."""
    return missing.impute_mode(metadata(spark, data_dir), NUMERIC_COLUMNS)


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata with numeric gaps filled by an approximate median (bounded sketch)."""
    return missing.impute_approx_median(metadata(spark, data_dir), NUMERIC_COLUMNS)


def missing_value_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse rows, fill the rule constants, then median-fill numeric gaps."""
    return missing.handle_missing_values(
        metadata(spark, data_dir),
        strategy="median",
        fill_values=fills(spark, data_dir),
        drop_threshold=presets.SPARSE_ROW_THRESHOLD,
        columns=NUMERIC_COLUMNS,
    )
