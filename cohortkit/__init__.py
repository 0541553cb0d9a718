"""cohortkit: clean, profile and summarise imaging-study metadata on Apache Spark.

Operators are ``DataFrame -> DataFrame`` functions built from Spark's native
expressions, so Catalyst plans them and they scale with the cluster:

* ``cohortkit.sources``   reading CSV, Parquet, JSON, ORC and Avro; parsing submitted sheets; verified sinks
* ``cohortkit.operators`` cleaning, missing values, profiling, aggregates, chart tables, integrity reports
* ``cohortkit.functions`` shared column expressions (clamping, age bands, strict date parsing, row digests)
* ``cohortkit.plans``     the cohort preparation plan and SQL exposure
* ``cohortkit.streaming`` continuous ingest and running counts with Structured Streaming
* ``cohortkit.jobs``      ready-to-run jobs over a folder of Parquet tables

``python -m cohortkit --list`` shows the jobs; ``python -m cohortkit <job> <data_dir>`` runs one.
"""

__version__ = "0.1.0"
