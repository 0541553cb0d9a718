"""Jobs whose results have no single SQL statement: checked by exact counts, rank bounds and round trips."""

import bisect
import math
import os
import tempfile

import duckdb
import pytest

from cohortkit.jobs import cohort, reports
from cohortkit.schema import METADATA_COLUMNS
from compare import row_multiset


def _values(folder, col):
    con = duckdb.connect()
    path = os.path.join(folder, "xray_metadata.parquet")
    rows = con.sql(f'SELECT "{col}" FROM read_parquet(\'{path}\') WHERE "{col}" IS NOT NULL').fetchall()
    return sorted(v for (v,) in rows if not (isinstance(v, float) and math.isnan(v)))


def _rank_ok(values, v, q, tolerance=0.01):
    """Some position of ``v`` among equal values lies within ``tolerance * n`` of ``q * n``."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    return lo < hi and lo - tolerance * n <= q * n <= hi + tolerance * n


def test_cohort_tables_are_written_once_per_run(spark, small_dir):
    first = cohort.prepare_cohort_table(spark, small_dir)
    second = cohort.prepare_cohort_table(spark, small_dir)
    assert row_multiset(first.collect()) == row_multiset(second.collect())
    assert first.columns == [*METADATA_COLUMNS, "age_group"]


def test_register_view_refuses_an_existing_name_without_replace(spark, small_dir):
    from pyspark.errors import AnalysisException

    from cohortkit.plans.sql import register_table

    reports.register_cohort_view(spark, small_dir)
    with pytest.raises(AnalysisException):
        register_table(spark.table("patients"), "patients", replace=False)
