"""Jobs on single records and patients: updates, standard spellings, versions, courses and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_band, column, country_of, study_month
from cohortkit.jobs.common import metadata, processed, recodes, values
from cohortkit.jobs.reports import CLINICAL_FLAGS
from cohortkit.operators.cleaning import recode
from cohortkit.operators.history import counts_over_time, latest_versions, version_history
from cohortkit.operators.integrity import changed_columns, hierarchy_counts
from cohortkit.plans.cohort import distinct_rows_narrow
from cohortkit.sources import sinks
from cohortkit.sources.loader import read_table
from cohortkit.workspace import run_path, table_path

IMAGE = ["patientid", "filename"]
READINGS = ["temperature", "pO2_saturation", "leukocyte_count", "neutrophil_count", "lymphocyte_count"]
#: Years by which a patient's ages may differ within the study span.
AGE_SPAN = 2


def apply_record_updates(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Replace the records of each updated image by its latest update, add new images and publish the table."""
    updated = latest_versions(metadata(spark, data_dir), read_table(spark, data_dir, "record_updates"), IMAGE)
    return sinks.publish(updated, output_path or table_path(spark, "updated_metadata"))


def record_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Publish every version of each image record with the time in which it was valid."""
    history = version_history(metadata(spark, data_dir), read_table(spark, data_dir, "record_updates"), IMAGE)
    return sinks.publish(history, output_path or table_path(spark, "record_history"))


def findings_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per finding as the metadata stood at the start of each month."""
    updates = read_table(spark, data_dir, "record_updates")
    history = version_history(metadata(spark, data_dir).select(*IMAGE, "finding"), updates, IMAGE)
    return counts_over_time(history, "finding", updates)


def sex_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata with ``sex`` trimmed and in standard spelling.

    The table ``sex_recode_audit`` in the shared folder gets the records changed per original and new value.
    """
    records = metadata(spark, data_dir)
    recoded = recode(records.withColumns({"_original": F.col("sex"), "sex": F.trim("sex")}), values(spark, data_dir, ["sex"]))
    audit = (recoded.where(~F.col("_original").eqNullSafe(F.col("sex")))
             .groupBy(F.col("_original").alias("original_value"), F.col("sex").alias("new_value")).agg(F.count("*").alias("records")))
    sinks.write_parquet(audit, table_path(spark, "sex_recode_audit"))
    return recoded.select(*records.columns)


def flag_recode_rules(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the metadata with standard clinical flags; return how many records changed per flag.

    The changes are counted while the table is written, so the data is read once.
    """
    records = metadata(spark, data_dir)
    originals = {f"_was_{c}": column(c) for c in CLINICAL_FLAGS}
    recoded, counted = recode(records.withColumns(originals), values(spark, data_dir, CLINICAL_FLAGS)), Observation("recoded")
    changed = {c: ~column(c).eqNullSafe(column(f"_was_{c}")) for c in CLINICAL_FLAGS}
    counts = [F.count_if(x).alias(c) for c, x in changed.items()] + [F.count_if(x & column(c).isNull()).alias(f"{c}_null") for c, x in changed.items()]
    sinks.write_parquet(recoded.observe(counted, *counts).select(*records.columns), output_path or run_path(spark, "standard_flags"))
    return spark.createDataFrame([(c, counted.get[c], counted.get[f"{c}_null"]) for c in CLINICAL_FLAGS],
                                 "flag string, records_changed long, set_to_null long")


def export_by_study_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the export of the metadata by study year and month, read it back and count its records.

    Fails if fewer or more records are read than were written.
    """
    path = table_path(spark, "metadata_by_study_month")
    year, month = study_month(F.col("date"))
    written = sinks.write_parquet(metadata(spark, data_dir).withColumns({"study_year": year, "study_month": month}), path, ["study_year", "study_month"])
    columns = metadata(spark, data_dir).schema.add("study_year", "integer").add("study_month", "integer")
    stored = spark.read.schema(columns).parquet(path).groupBy("study_year", "study_month").count().collect()
    if sum(r["count"] for r in stored) != written:
        raise RuntimeError(f"{path} does not hold the {written} records written")
    return spark.createDataFrame(stored, "study_year int, study_month int, records long")


def resubmission_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns in which the versions of a resubmitted image record differ, with their values."""
    return changed_columns(metadata(spark, data_dir), IMAGE)


def patient_age_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose records disagree on sex, or show ages further apart than the study span allows."""
    records = recode(metadata(spark, data_dir).select("patientid", F.trim("sex").alias("sex"), "age"), values(spark, data_dir, ["sex"]))
    patients = records.groupBy("patientid").agg(
        F.count("*").alias("records"), F.coalesce(F.min("sex") != F.max("sex"), F.lit(False)).alias("sex_conflict"),
        F.coalesce(F.max(F.col("age").cast("long")) - F.min("age") > AGE_SPAN, F.lit(False)).alias("age_conflict"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"))
    return patients.where("sex_conflict or age_conflict")


def patient_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's measurements on the first and the last measured day since symptom onset."""
    records = distinct_rows_narrow(metadata(spark, data_dir), ["patientid", "offset", *READINGS]).where("offset is not null")
    readings = F.explode(F.array(*[F.struct(F.lit(c).alias("measurement"), column(c).alias("value")) for c in READINGS]))
    days = (records.select("patientid", F.col("offset").alias("day"), readings.alias("r")).select("patientid", "day", "r.*")
            .where("value is not null and not isnan(value)")
            .groupBy("patientid", "measurement", "day").agg(F.avg("value").alias("value"), F.count("*").alias("n")))
    return days.groupBy("patientid", "measurement").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.min_by("value", "day").alias("first_value"),
        F.max_by("value", "day").alias("last_value"), F.sum("n").alias("readings")).where("first_day < last_day")


def cohort_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed-cohort records and ages per country, the last part of the location."""
    return processed(spark, data_dir, ["location", "age"]).groupBy(country_of(F.col("location")).alias("country")).agg(
        F.count("*").alias("records"), F.avg("age").alias("avg_age"), F.min("age").alias("min_age"), F.max("age").alias("max_age"))


def finding_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records at every level of the slash-separated findings."""
    return hierarchy_counts(distinct_rows_narrow(metadata(spark, data_dir), ["finding"]), "finding")


def outcome_rates_by_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each clinical flag is ``Y`` per standard finding and age band, among the records that know it."""
    records = distinct_rows_narrow(metadata(spark, data_dir), ["finding", "age", *CLINICAL_FLAGS])
    records = recode(records, [*recodes(spark, data_dir, rule_set="standard"), *values(spark, data_dir, CLINICAL_FLAGS)])
    groups = records.groupBy("finding", age_band(F.col("age")).alias("age_group")).agg(
        F.count("*").alias("records"), *[F.count_if(column(c).isin("Y", "N")).alias(f"known_{c}") for c in CLINICAL_FLAGS],
        *[F.count_if(column(c) == "Y").alias(f"positive_{c}") for c in CLINICAL_FLAGS])
    flags = F.explode(F.array(*[F.struct(F.lit(c).alias("flag"), F.col(f"known_{c}").alias("known"), F.col(f"positive_{c}").alias("positive"))
                                for c in CLINICAL_FLAGS]))
    rates = groups.select("finding", "age_group", "records", flags.alias("f")).select("finding", "age_group", "f.flag", "records", "f.known", "f.positive")
    return rates.withColumn("positive_percent", F.try_divide(F.col("positive") * 100.0, F.col("known")))
