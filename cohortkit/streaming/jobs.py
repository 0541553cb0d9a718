"""Continuous jobs over landing folders with Structured Streaming.

Each job reads new Parquet files from a landing folder, keeps its progress in a
checkpoint folder and writes to an output folder. Stopping a job and starting it
again with the same checkpoint resumes where it stopped: the file source records
which files each micro-batch took, the state store keeps running aggregates, and
the sinks are idempotent per micro-batch, so no record is lost or counted twice.

Jobs start with ``trigger={"availableNow": True}`` by default (process everything
that has landed, then stop), which suits scheduled runs; pass
``{"processingTime": "1 minute"}`` for an always-on query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.columns import row_digest, strict_long_date
from cohortkit.schema import METADATA_SCHEMA
from cohortkit.sources import submissions

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

_DEFAULT_TRIGGER = {"availableNow": True}


def _landing(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def ingest_submissions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse submitted sheet lines as they land and append the records to a Parquet table.

    Parsing is stateless, so each micro-batch only touches its new lines. The file
    sink commits each batch atomically in its own log, so a restart never repeats
    or drops a record.
    """
    lines = _landing(spark, source_dir, LINES_SCHEMA, max_files_per_trigger)
    records = submissions.ingest_permissive(lines)
    return (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or _DEFAULT_TRIGGER))
        .start(output_dir)
    )


def _replace_each_batch(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    return write


def running_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    keys: Sequence[str] = ("finding",),
    schema: T.StructType = METADATA_SCHEMA,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a running record count per key combination as records land.

    Counts live in the state store (one row per key combination, bounded by the
    label vocabulary) and every micro-batch replaces the output table with the
    complete counts, so rerunning a batch after a failure writes the same table.
    """
    records = _landing(spark, source_dir, schema, max_files_per_trigger)
    counts = records.groupBy(*[F.col(k) for k in keys]).agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or _DEFAULT_TRIGGER))
        .start()
    )


def monthly_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    schema: T.StructType = METADATA_SCHEMA,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep record counts per finding and study month as records land, late records included.

    Records arrive out of study-date order. There is no watermark on purpose: a late
    record still counts in its own month however late it comes. The state holds one
    row per (finding, year, month), which the label set and the calendar bound.
    Dates that are not a long-form date (``March 05, 2020``) are skipped.
    """
    records = _landing(spark, source_dir, schema, max_files_per_trigger)
    dated = records.select("finding", strict_long_date(F.col("date")).alias("study_date")).filter(
        F.col("study_date").isNotNull()
    )
    counts = dated.groupBy(
        "finding",
        F.year("study_date").cast("int").alias("year"),
        F.month("study_date").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or _DEFAULT_TRIGGER))
        .start()
    )


def dedup_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    schema: T.StructType = METADATA_SCHEMA,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct record once, however far apart its repeats land.

    Deduplication is keyed on a 256-bit digest of the whole row, so the state store
    keeps 32 bytes per distinct record instead of the record itself (set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider to keep
    that state off the heap). The file sink's commit log makes appends exactly-once
    across restarts.
    """
    records = _landing(spark, source_dir, schema, max_files_per_trigger)
    keyed = records.withColumn("__row", row_digest(schema))
    distinct = keyed.dropDuplicates(["__row"]).drop("__row")
    return (
        distinct.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or _DEFAULT_TRIGGER))
        .start(output_dir)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
