"""Jobs that compare submissions with the metadata, months with each other and notes with a search, and a table to publish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import country_of, study_month
from cohortkit.jobs.common import metadata, submission_lines
from cohortkit.jobs.records import READINGS
from cohortkit.jobs.reports import CLINICAL_FLAGS
from cohortkit.operators import disclosure, drift
from cohortkit.operators.search import index_texts, search_texts
from cohortkit.plans.cohort import distinct_rows_narrow
from cohortkit.sources.submissions import ingest_permissive
from cohortkit.workspace import run_path

SEARCHES = ("bilateral ground-glass opacities", "pleural effusion", "Intubated, history of asthma")


def submission_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the columns of newly submitted records differ from those of the metadata."""
    compared = drift.compare_columns(metadata(spark, data_dir), ingest_permissive(submission_lines(spark, data_dir)),
                                     ["sex", "finding", *CLINICAL_FLAGS, "view", "modality"], ["offset", "age", *READINGS])
    return compared.withColumnsRenamed({"old_missing": "metadata_missing", "new_missing": "submitted_missing"})


def finding_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study month in which each finding's number of records shifted most, and whether chance explains it."""
    year, month = study_month(F.col("date"))
    records = distinct_rows_narrow(metadata(spark, data_dir), ["finding", "date"]).select("finding", (year * 12 + month - 1).alias("step"))
    found = drift.change_points(records.where("step is not null").groupBy("finding", "step").agg(F.count("*").alias("n")), "finding")
    return found.select("finding", F.make_date(F.floor(F.col("step") / 12).cast("int"), F.col("step") % 12 + 1, F.lit(1)).alias("change_month"),
                        "mean_before", "mean_after", "p_value")


def note_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, index_path: str | None = None) -> DataFrame:
    """The ten clinical notes that fit each search best.

    The index is stored in ``index_path``, by default a new folder; ``search_texts`` answers
    later searches from it.
    """
    path = index_path or run_path(spark, "note_index")
    index_texts(metadata(spark, data_dir), "clinical_notes", path)
    return search_texts(spark, path, searches).withColumnRenamed("text", "note")


def publishable_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by finding and country, with counts below 5 hidden, and others where sums would reveal them."""
    records = distinct_rows_narrow(metadata(spark, data_dir), ["finding", "location"])
    return disclosure.publishable_crosstab(records.select("finding", country_of(F.col("location")).alias("country")), "finding", "country")
