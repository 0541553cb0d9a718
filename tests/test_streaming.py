"""Streaming jobs stopped and restarted between arrivals give the batch answer."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortkit.functions import strict_long_date
from cohortkit.operators.cleaning import dedup_rows
from cohortkit.streaming import jobs
from compare import row_multiset


def _folders():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return [os.path.join(base, p) for p in ("landing", "output", "checkpoint")]


def _arrive_and_restart(arrivals, start):
    landing, output, checkpoint = _folders()
    for part in arrivals:
        part.write.mode("append").parquet(landing)
        jobs.run_to_end(start(landing, output, checkpoint))
    # A further start with nothing new must not change the result.
    jobs.run_to_end(start(landing, output, checkpoint))
    return output


def test_running_counts_survive_restarts(spark, small_dir):
    records = spark.read.parquet(os.path.join(small_dir, "xray_metadata.parquet"))
    out = _arrive_and_restart(
        records.randomSplit([1.0, 1.0, 1.0], seed=3),
        lambda s, o, c: jobs.running_counts(spark, s, o, c, keys=("finding",)),
    )
    got = spark.read.parquet(out)
    want = records.groupBy("finding").count()
    assert row_multiset(got.collect()) == row_multiset(want.collect())


def test_monthly_counts_keep_late_records(spark, small_dir):
    records = spark.read.parquet(os.path.join(small_dir, "xray_metadata.parquet"))
    late_first = records.orderBy(F.col("date").desc())
    out = _arrive_and_restart(
        late_first.randomSplit([1.0, 1.0], seed=5), lambda s, o, c: jobs.monthly_counts(spark, s, o, c)
    )
    d = strict_long_date(F.col("date"))
    want = (
        records.filter(d.isNotNull())
        .groupBy("finding", F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
        .count()
    )
    got = spark.read.parquet(out).select("finding", "year", "month", "count")
    assert row_multiset(got.collect()) == row_multiset(want.collect())


def test_dedup_ingest_writes_each_record_once(spark, small_dir):
    records = spark.read.parquet(os.path.join(small_dir, "xray_metadata.parquet"))
    twice = records.unionByName(records.limit(50))
    out = _arrive_and_restart(twice.randomSplit([1.0, 1.0, 1.0], seed=9), lambda s, o, c: jobs.dedup_ingest(spark, s, o, c))
    got = spark.read.parquet(out)
    assert row_multiset(got.collect()) == row_multiset(dedup_rows(records).collect())
