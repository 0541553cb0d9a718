"""Reports over a few made-up records, with every expected row written out."""

from datetime import date

import pytest

from cohortkit.jobs import profiling, reports
from cohortkit.operators.chart_data import scatter_density
from cohortkit.schema import METADATA_SCHEMA
from plain_tables import same

NAN = float("nan")
RECORDS = [
    {"patientid": "a", "sex": "M", "age": 20, "finding": "X", "temperature": 36.0, "pO2_saturation": 95.0, "date": "March 05, 2020"},
    {"patientid": "a", "sex": "M", "age": 20, "finding": "X", "temperature": 36.0, "pO2_saturation": 95.0, "date": "March 05, 2020"},
    {"patientid": "b", "sex": "F", "age": 40, "finding": "X", "temperature": 50.0, "date": "March 20, 2020"},
    {"patientid": "c", "finding": "Y", "temperature": 30.0, "pO2_saturation": 60.0, "date": "n/a"},
    {"patientid": "d", "sex": " F", "age": 130, "finding": "X", "temperature": NAN, "pO2_saturation": 101.0, "date": "April 01, 2020"},
    {"patientid": "e", "sex": "M", "age": -5},
]
BOUNDS = [("age", 0.0, 120.0), ("temperature", 35.0, 43.0), ("pO2_saturation", 70.0, 100.0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("hand"))
    spark.createDataFrame([tuple(r.get(c) for c in METADATA_SCHEMA.names) for r in RECORDS], METADATA_SCHEMA).write.parquet(f"{path}/xray_metadata.parquet")
    spark.createDataFrame(BOUNDS, "column_name string, lower_bound double, upper_bound double").coalesce(1).write.parquet(f"{path}/range_rules.parquet")
    return path


# The repeated record of a is dropped, c gets the median age 30, and d and e are capped to 120 and 0.
@pytest.mark.parametrize("job, wanted", [
    (reports.diagnosis_summary, [("X", 3, 60.0, 20, 120), ("Y", 1, 30.0, 30, 30), (None, 1, 0.0, 0, 0)]),
    (reports.age_group_stats, [("Junior", 2, 10.0, 0, 20), ("Middle", 2, 35.0, 30, 40), ("Senior", 1, 120.0, 120, 120)]),
    (reports.crosstab_finding_sex, [("X", 1, 1, 0, 1), ("Y", 0, 0, 1, 0), (None, 1, 0, 0, 0)]),
    (reports.monthly_series, [("X", date(2020, 3, 1), 2), ("X", date(2020, 4, 1), 1)]),
    (profiling.outlier_examples, [("age", "high", 1, 130.0), ("age", "low", 1, -5.0), ("pO2_saturation", "high", 1, 101.0), ("pO2_saturation", "low", 1, 60.0),
                                  ("temperature", "high", 1, "NaN"), ("temperature", "high", 2, 50.0), ("temperature", "low", 1, 30.0)]),
    (profiling.outlier_summary, [(7, 3, "age, temperature, pO2_saturation")]),
    (profiling.capping_impact, [("age", 5, -5.0, 130.0, 41.0, 0.0, 120.0, 40.0), ("temperature", 5, 30.0, "NaN", "NaN", 35.0, 43.0, 38.6),
                                ("pO2_saturation", 4, 60.0, 101.0, 87.75, 70.0, 100.0, 90.0)]),
])
def test_report(spark, folder, job, wanted):
    found = [tuple(map(same, r)) for r in job(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_missing_report(spark, folder):
    found = {r[0]: (r[1], round(r[2], 6)) for r in profiling.missing_report(spark, folder).collect()}
    named = {"sex": (1, 16.666667), "age": (1, 16.666667), "finding": (1, 16.666667), "temperature": (1, 16.666667), "pO2_saturation": (2, 33.333333), "date": (1, 16.666667)}
    assert found == {c: (6, 100.0) for c in METADATA_SCHEMA.names if c != "patientid"} | named


def test_scatter_density(spark):
    points = [("a", 36.2, 91.0), ("a", 36.9, 94.9), ("a", 37.0, 95.0), (None, -0.5, 4.0), ("a", None, 90.0), ("a", 36.0, NAN)]
    found = scatter_density(spark.createDataFrame(points, "g string, x double, y double"), "x", "y", 1.0, 5.0, "g").collect()
    assert {tuple(r) for r in found} == {("a", 36.0, 90.0, 2), ("a", 37.0, 95.0, 1), (None, -1.0, 0.0, 1)}
