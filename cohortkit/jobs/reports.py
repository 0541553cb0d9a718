"""Report jobs: the standard questions, chart tables and integrity reports."""

from __future__ import annotations

import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions.columns import strict_iso_date, strict_long_date
from cohortkit.jobs.common import cohort_rules, final, metadata, processed, recodes
from cohortkit.sources.loader import read_table
from cohortkit.operators import aggregates, chart_data, integrity, ordering
from cohortkit.plans import sql
from cohortkit.plans.cohort import prepare_cohort
from cohortkit.schema import MEASUREMENT_COLUMNS


def diagnosis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and age statistics per finding, largest group first."""
    return aggregates.group_stats(processed(spark, data_dir, ["finding", "age"]), "finding")


def standardized_diagnosis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and age statistics per finding after the ``standard`` recode rules, largest group first."""
    rules = replace(cohort_rules(spark, data_dir), recodes=recodes(spark, data_dir, rule_set="standard"))
    return aggregates.group_stats(prepare_cohort(metadata(spark, data_dir), rules, ["finding", "age"]), "finding")


def final_cohort_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the critical columns and records per age band of the final cohort; warns of any NULL."""
    cohort = final(spark, data_dir, ["finding", "sex", "age"]).groupBy("finding", "sex", "age", "age_group").count().persist()
    critical = ["finding", "sex", "age", "age_group"]
    nulls = cohort.agg(*[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("count"))), F.lit(0)).alias(c) for c in critical]).first()
    if any(nulls):
        warnings.warn(f"the final cohort has NULLs in critical columns: {nulls.asDict()}", stacklevel=2)
    found = spark.createDataFrame([("null_values", c, nulls[c]) for c in critical], "check_name string, item string, records bigint")
    bands = cohort.groupBy(F.col("age_group").alias("item")).agg(F.sum("count").alias("records"))
    return found.union(bands.select(F.lit("age_group"), "item", "records"))


def gender_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed-cohort records per sex and finding, ordered by both."""
    return aggregates.group_counts(processed(spark, data_dir, ["sex", "finding"]), ["sex", "finding"])


def view_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed-cohort records per image view and finding, ordered by both."""
    return aggregates.group_counts(processed(spark, data_dir, ["view", "finding"]), ["view", "finding"])


def temporal_trends_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly records per finding for long-form study dates (``March 05, 2020``)."""
    return aggregates.monthly_counts(processed(spark, data_dir, ["finding", "date"]), "finding", strict_long_date(F.col("date")))


def temporal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly records per finding for ISO study dates (``2020-03-05``)."""
    return aggregates.monthly_counts(processed(spark, data_dir, ["finding", "date"]), "finding", strict_iso_date(F.col("date")))


def distinct_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct finding labels of the metadata, NULL included, compared exactly."""
    return aggregates.distinct_values(metadata(spark, data_dir), "finding")


def age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed-cohort records per age band, ordered by band."""
    return aggregates.group_counts(processed(spark, data_dir, ["age"]), "age_group")


def age_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and age mean, minimum and maximum per age band of the processed cohort."""
    return aggregates.group_stats(processed(spark, data_dir, ["age"]), "age_group")


def age_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age band's records and percent of all processed-cohort records."""
    return aggregates.group_share(processed(spark, data_dir, ["age"]), "age_group", "count", "percent")


def finding_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-cohort records per finding, most frequent first."""
    return aggregates.group_counts(final(spark, data_dir, ["finding"]), "finding", order="count")


def global_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean age of the final cohort."""
    return aggregates.global_stats(final(spark, data_dir, ["age"]), "age")


def top_ages_per_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent ages per finding of the processed cohort."""
    return aggregates.top_values_per_group(processed(spark, data_dir, ["finding", "age"]), "finding", "age", 3)


def top_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten findings with the most processed-cohort records."""
    return aggregates.top_k(processed(spark, data_dir, ["finding"]), "finding", 10)


def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-cohort records numbered by finding, age descending, filename and patient id."""
    cohort = final(spark, data_dir, ["patientid", "filename", "finding", "age"]).drop("age_group")
    order = [
        F.col("finding").asc_nulls_last(),
        F.col("age").desc_nulls_last(),
        F.col("filename").asc_nulls_last(),
        F.col("patientid").asc_nulls_last(),
    ]
    ranked = ordering.sort_with_positions(cohort, order, "row_pos")
    return ranked.select("row_pos", "patientid", "filename", "finding", "age")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty metadata records."""
    return ordering.preview(metadata(spark, data_dir), 20)


def register_cohort_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the processed cohort to SQL as ``patients`` and read it back through SQL."""
    sql.register_table(processed(spark, data_dir), presets.COHORT_VIEW, replace=True)
    return spark.sql(f"SELECT * FROM {presets.COHORT_VIEW}")


# An example analysis over the registered views: per finding, records whose capped
# temperature sits at a range bound, next to all records and the temperature span.
ADHOC_EXAMPLE_SQL = """
SELECT finding,
       COUNT(*) AS records,
       COUNT_IF(temperature = (SELECT lower_bound FROM range_rules WHERE column_name = 'temperature')
             OR temperature = (SELECT upper_bound FROM range_rules WHERE column_name = 'temperature'))
         AS at_temperature_bound,
       MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature
FROM patients
GROUP BY finding
ORDER BY records DESC, finding
"""


def adhoc_sql(spark: SparkSession, data_dir: str, statement: str | None = None, limit: int | None = None) -> DataFrame:
    """Run a statement, by default an example, against the ``patients`` and ``range_rules`` views."""
    columns = None if statement else ["finding", "temperature"]
    sql.register_table(processed(spark, data_dir, columns), presets.COHORT_VIEW, replace=True)
    sql.register_table(read_table(spark, data_dir, "range_rules"), "range_rules", replace=True)
    return sql.execute_query(spark, statement or ADHOC_EXAMPLE_SQL, limit)


def standard_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five standard questions over the registered cohort, as one long table."""
    sql.register_table(processed(spark, data_dir, ["finding", "sex", "age", "date", "view"]), presets.COHORT_VIEW, replace=True)
    return sql.bundle(sql.standard_analytics(spark, presets.COHORT_VIEW))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finding's records and percent of the processed cohort, as a pie chart needs."""
    return chart_data.category_share(processed(spark, data_dir, ["finding"]), "finding")


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest findings of the processed cohort with thousands-separated count labels."""
    return chart_data.bar_series(processed(spark, data_dir, ["finding"]), "finding", 10)


def crosstab_finding_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per finding split by sex: exactly ``M``, exactly ``F``, NULL, anything else."""
    cells = [
        ("count_m", lambda c: c == "M"),
        ("count_f", lambda c: c == "F"),
        ("count_null_sex", lambda c: c.isNull()),
        ("count_other_sex", lambda c: F.lit(True)),
    ]
    tab = chart_data.conditional_crosstab(processed(spark, data_dir, ["finding", "sex"]), "finding", "sex", cells)
    return tab.select("finding", *[F.col(n).cast("long").alias(n) for n, _ in cells])


def crosstab_view_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per view (rows) and finding (one column per label, ``null`` for a missing finding)."""
    labels = [r[0] for r in metadata(spark, data_dir).select("finding").distinct().collect()]
    return chart_data.pivot_crosstab(processed(spark, data_dir, ["view", "finding"]), "view", "finding", labels)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per finding and study month (dated at the month start) for long-form dates."""
    return chart_data.monthly_series(processed(spark, data_dir, ["finding", "date"]), "finding", strict_long_date(F.col("date")))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per temperature and oxygen-saturation grid cell and finding."""
    return chart_data.scatter_density(
        metadata(spark, data_dir), "temperature", "pO2_saturation", 0.5, 2.0, hue="finding",
        x_bin="temp_bin", y_bin="spo2_bin",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of age and the five measurements, with the rows each uses."""
    return chart_data.correlation_matrix(metadata(spark, data_dir), list(MEASUREMENT_COLUMNS))


def conflicting_image_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files described by two or more different records, with version and patient counts."""
    return integrity.conflicting_records(metadata(spark, data_dir), "filename", "patientid")


def distinct_patients_per_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct patients and records per finding of the metadata."""
    return aggregates.distinct_per_group(metadata(spark, data_dir), "finding", "patientid", "patients")


def approx_distinct_patients_per_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients (HyperLogLog++, about 1% error) and exact records per finding."""
    return aggregates.approx_distinct_per_group(metadata(spark, data_dir), "finding", "patientid", "approx_patients")


def top_patients_by_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patient ids with the most distinct image files, exposing placeholder ids."""
    return integrity.top_entities(metadata(spark, data_dir), "patientid", "filename", 10)


CLINICAL_FLAGS = (
    "RT_PCR_positive",
    "survival",
    "intubated",
    "intubation_present",
    "went_icu",
    "in_icu",
    "needed_supplemental_O2",
    "extubated",
)


def finding_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings spelled in more than one way (case, spacing, accents, dash variants), with records per spelling."""
    return integrity.label_variants(metadata(spark, data_dir), "finding")


def clinical_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per raw value of each clinical yes/no flag, to show the spellings a recode must cover."""
    return integrity.value_profile(metadata(spark, data_dir), CLINICAL_FLAGS, "flag")


def clinical_flags_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata with the eight clinical flags rewritten to Y, N or NULL (y, yes -> Y; n -> N; Unknown -> NULL)."""
    from cohortkit.operators.cleaning import standardize_flags

    return standardize_flags(metadata(spark, data_dir), CLINICAL_FLAGS)
