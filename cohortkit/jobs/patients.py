"""Jobs on patients: one row each, survival, matched controls, ids of one person and shared patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import country_of
from cohortkit.jobs.common import metadata, recodes, values
from cohortkit.operators.cleaning import recode
from cohortkit.operators.linkage import linked_groups, neighbour_links, shared_members
from cohortkit.operators.matching import match_cases
from cohortkit.operators.survival import survival_curves as curves
from cohortkit.sources import sinks
from cohortkit.workspace import table_path

#: The id that sites give when they name no patient.
PLACEHOLDER = "0"
CASE_FINDING = "COVID-19"
CONTROL_FINDINGS = ["Pneumonia", "No Finding"]
#: Years by which the ages of a case and its control may differ.
MATCH_YEARS = 2


def _standard(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Metadata columns with findings, sex and flags in standard spelling."""
    records = metadata(spark, data_dir).select(*columns)
    if "sex" in columns:
        records = records.withColumn("sex", F.trim("sex"))
    rules = recodes(spark, data_dir, rule_set="standard") if "finding" in columns else []
    return recode(records, [*rules, *values(spark, data_dir, [c for c in columns if c != "finding"])])


def _only(name: str):
    """The only non-NULL value of a column in a group; NULL if there is none or several."""
    return F.when(F.min(name) == F.max(name), F.min(name))


def patient_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Publish one row per patient: images, findings, sex, span of ages and days, and outcomes.

    A patient died if any record says so, and was in intensive care if any record says so.
    """
    records = _standard(spark, data_dir, ["patientid", "filename", "finding", "sex", "age", "offset", "survival", "went_icu"])
    patients = records.groupBy("patientid").agg(
        F.count_distinct("filename").alias("images"), F.array_sort(F.collect_set("finding")).alias("findings"), _only("sex").alias("sex"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"), F.min("offset").alias("first_day"), F.max("offset").alias("last_day"),
        F.min(F.when(F.col("survival").isin("N", "Y"), F.col("survival"))).alias("survival"),
        F.max(F.when(F.col("went_icu").isin("N", "Y"), F.col("went_icu"))).alias("went_icu"))
    return sinks.publish(patients, output_path or table_path(spark, "patients"))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival per standard finding by days since symptom onset."""
    cases = _standard(spark, data_dir, ["patientid", "finding", "offset", "survival"]).groupBy("patientid", "finding").agg(
        F.max("offset").alias("day"), F.coalesce(F.bool_or(F.col("survival") == "N"), F.lit(False)).alias("died"))
    return curves(cases.where("day is not null"), "finding")


def case_control_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each COVID-19 patient with one without it, of the same sex and country and nearly the same age."""
    records = _standard(spark, data_dir, ["patientid", "finding", "sex", "age", "location"]).withColumn("country", country_of(F.col("location")))
    patients = records.groupBy(F.col("patientid").alias("id")).agg(
        _only("sex").alias("sex"), _only("country").alias("country"), F.min(F.when((F.col("age") > 0) & (F.col("age") < 120), F.col("age"))).alias("age"),
        F.coalesce(F.bool_or(F.col("finding") == CASE_FINDING), F.lit(False)).alias("is_case"),
        F.coalesce(F.bool_or(F.col("finding").isin(CONTROL_FINDINGS)), F.lit(False)).alias("fits"))
    return match_cases(patients.where("is_case or fits").dropna(), ["sex", "country"], MATCH_YEARS)


def same_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids that likely name one person: same sex, nearly the same age, and the same case page or id number."""
    records = _standard(spark, data_dir, ["patientid", "sex", "age", "url"]).where((F.col("patientid") != PLACEHOLDER) & F.col("sex").isNotNull() & F.col("age").isNotNull())
    page, number = F.substring_index("url", "?", 1), F.regexp_extract("patientid", "^[0-9]+", 0)
    shared = F.array(F.when(page != "", F.struct(F.lit("page").alias("kind"), page.alias("value"))), F.when(number != "", F.struct(F.lit("number").alias("kind"), number.alias("value"))))
    blocks = records.select(F.col("patientid").alias("id"), "sex", "age", F.explode(shared).alias("shared")).where("shared is not null")
    return linked_groups(neighbour_links(blocks.select("id", F.struct("sex", "shared").alias("block"), "age"), "age")).withColumnRenamed("id", "patientid")


def location_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of the patients that any two locations share."""
    return shared_members(metadata(spark, data_dir), "location", "patientid").withColumnsRenamed({"a": "location_a", "b": "location_b"})
