"""Physical plans stay native, prune columns, and do not grow with table width."""

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import profiling
from cohortkit.plans.cohort import distinct_rows_narrow
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def executed(df):
    """The adaptive plan as it finally ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_for_a_report_leaves_free_text_behind(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/xray_metadata.parquet")
    exchanges = [line for line in executed(distinct_rows_narrow(raw, ["finding", "age"])).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert not any("clinical_notes" in line for line in exchanges)


def _scans_and_exchanges(df):
    final = executed(df).split("== Initial Plan ==")[0]
    return final.count("FileScan") + final.count("Scan "), final.count("Exchange ")


def test_quality_report_cost_does_not_grow_with_width(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/xray_metadata.parquet")
    narrow = raw.select("patientid", "age", "finding")
    wide = raw.select(*raw.columns, *[F.col(c).alias(f"{c}_copy") for c in raw.columns])
    assert _scans_and_exchanges(profiling.quality_report(narrow)) == _scans_and_exchanges(
        profiling.quality_report(wide)
    )
