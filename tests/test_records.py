"""Record and patient jobs on small tables made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.columns import study_month
from cohortkit.jobs import records, reports
from cohortkit.operators.integrity import changed_columns, hierarchy_counts, label_variants
from cohortkit.schema import METADATA_SCHEMA


@pytest.fixture
def folder(spark, tmp_path):
    """A data folder with a few records and value rules."""
    def write(rows):
        whole = [tuple(r.get(f.name) for f in METADATA_SCHEMA.fields) for r in rows]
        spark.createDataFrame(whole, METADATA_SCHEMA).write.parquet(f"{tmp_path}/xray_metadata.parquet")
        rules = [(1, "sex", "m", "M"), (2, "sex", "Unknown", None), (3, "survival", "y", "Y"), (4, "survival", "Unknown", None)]
        spark.createDataFrame(rules, "rule_id long, column_name string, raw_value string, standard_value string").write.parquet(f"{tmp_path}/value_rules.parquet")
        return str(tmp_path)
    return write


def test_study_month(spark):
    texts = {"March 05, 2020": (2020, 3), "Mar 5, 2020": (2020, 3), "2020-03-05": (2020, 3), "03/05/2020": (2020, 3), "March 2020": (2020, 3),
             "2020": (2020, None), "February 30, 2020": (None, None), "2020-13-01": (None, None), "march 2020": (None, None), "n/a": (None, None), "": (None, None)}
    year, month = study_month(F.col("t"))
    found = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", year, month).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == texts | {None: (None, None)}


def test_sex_and_flags(spark, folder):
    data = folder([{"sex": " M", "survival": "y"}, {"sex": "m", "survival": "Y"}, {"sex": "Unknown", "survival": "Unknown"}, {"sex": None}])
    assert sorted(str(r.sex) for r in records.sex_recode(spark, data).collect()) == ["M", "M", "None", "None"]
    flags = {r[0]: (r[1], r[2]) for r in records.flag_recode_rules(spark, data).collect()}
    assert len(flags) == 8 and flags.pop("survival") == (2, 1) and set(flags.values()) == {(0, 0)}


def test_export_by_study_month(spark, folder):
    data = folder([{"date": "March 5, 2020"}, {"date": "2020-03-09"}, {"date": "2020"}, {"date": "n/a"}])
    assert {tuple(r) for r in records.export_by_study_month(spark, data).collect()} == {(2020, 3, 2), (2020, None, 1), (None, None, 1)}


def test_export_of_an_empty_table(spark, folder):
    assert records.export_by_study_month(spark, folder([])).count() == 0


def test_patients_that_disagree(spark, folder):
    data = folder([{"patientid": "a", "sex": "m", "age": 40}, {"patientid": "a", "sex": "M", "age": 42}, {"patientid": "b", "sex": "F", "age": 40},
                   {"patientid": "b", "sex": "M"}, {"patientid": "c", "age": 1}, {"patientid": "c", "age": 4}])
    assert sorted(map(tuple, records.patient_age_consistency(spark, data).collect())) == [("b", 2, True, False, 40, 40), ("c", 2, False, True, 1, 4)]


def test_changed_columns(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", None, "x"), ("b", 1, "x"), ("b", 1, "x"), (None, 1, "x"), (None, 1, "y")]
    found = changed_columns(spark.createDataFrame(rows, "k string, n int, t string"), ["k"]).collect()
    assert {(*r[:4], *sorted(r[4])) for r in found} == {("a", "n", 2, 2, "1"), (None, "t", 2, 2, "x", "y")}


def test_hierarchy(spark):
    rows = [("A/B",), ("A/B",), ("A",), ("C/",), (None,)]
    found = hierarchy_counts(spark.createDataFrame(rows, "p string"), "p").collect()
    assert sorted(map(tuple, found)) == [("A", 1, 3, 1, 75.0), ("A/B", 2, 2, 2, pytest.approx(200 / 3)), ("C", 1, 1, 0, 25.0), ("C/", 2, 1, 1, 100.0)]


def test_label_variants_in_accents_and_dashes(spark):
    rows = [("São-1",), ("Sao\u20111",), ("Sao-1",), ("Rio",)]
    found = label_variants(spark.createDataFrame(rows, "finding string")).collect()
    assert {(r.label_key, r.finding, r.variant_count) for r in found} == {("sao-1", t, 3) for t, in rows[:3]}


def test_own_statement(spark, small_dir):
    assert reports.adhoc_sql(spark, small_dir, "SELECT patientid, location FROM patients", limit=3).count() == 3
