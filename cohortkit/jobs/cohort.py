"""Cohort jobs: build, write, export and refresh the processed and final cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.jobs.common import cohort_rules, final, metadata, processed, submission_lines
from cohortkit.plans.cohort import final_cohort, prepare_cohort
from cohortkit.sources import sinks, submissions
from cohortkit.workspace import run_path, table_path

PROCESSED_TABLE = "processed_cohort"
FINAL_TABLE = "final_cohort"
FINAL_EXPORT = "final_cohort_export"


def prepare_cohort_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the processed cohort as a table and return the written table.

    Without ``output_path`` each run writes a new folder under the shared root, so a
    table returned earlier stays readable.
    """
    path = output_path or run_path(spark, PROCESSED_TABLE)
    sinks.write_parquet(processed(spark, data_dir), path)
    return spark.read.parquet(path)


def final_cohort_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the final cohort as a table and return the written table (a new folder per run by default)."""
    path = output_path or run_path(spark, FINAL_TABLE)
    sinks.write_parquet(final(spark, data_dir), path)
    return spark.read.parquet(path)


def export_final_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the final-cohort Parquet export, read it back and compare row counts."""
    return sinks.write_parquet_verified(final(spark, data_dir), table_path(spark, FINAL_EXPORT))


def export_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the final cohort, then report files, bytes and rows of the written dataset."""
    path = table_path(spark, FINAL_EXPORT)
    sinks.write_parquet(final(spark, data_dir), path)
    return sinks.dataset_file_stats(spark, path)


def refresh_cohort_with_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add parsed submissions to the metadata, rebuild the final cohort and replace its export, verified."""
    submitted = submissions.records(submissions.parse_lines(submission_lines(spark, data_dir)), with_origin=False)
    combined = metadata(spark, data_dir).unionByName(submitted)
    cohort = final_cohort(prepare_cohort(combined, cohort_rules(spark, data_dir)))
    return sinks.write_parquet_verified(cohort, table_path(spark, FINAL_EXPORT))
