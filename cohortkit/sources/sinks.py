"""Writing tables and checking what was written."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the Parquet dataset at ``path`` with ``df`` and return the rows written.

    The row count is observed while writing, so it costs no extra pass. Spark's
    commit protocol publishes the files only when every task succeeded.
    """
    observed = Observation("written")
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observed.get["rows"])


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return it as stored.

    Each version has a folder of its own, and one counts only once it is complete. So a job
    that dies midway leaves the earlier version in place, and whoever reads that one goes on
    undisturbed. Earlier versions stay until their owner removes them.
    """
    version = f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a published table; ``FileNotFoundError`` if there is none."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = [s.getPath() for s in store.listStatus(folder)] if store.exists(folder) else []
    complete = [p.toString() for p in found if p.getName().startswith("version-") and store.exists(hadoop.Path(p, "_SUCCESS"))]
    if not complete:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(max(complete))


def verify_written(spark: SparkSession, path: str, written_rows: int) -> DataFrame:
    """One row comparing rows written with rows read back: ``written_rows``, ``read_rows``, ``counts_match``.

    The folder is read back right away, so the result describes this write even if
    the folder is replaced later.
    """
    read_rows = spark.read.parquet(path).count()
    return spark.range(1).select(
        F.lit(int(written_rows)).cast("long").alias("written_rows"),
        F.lit(int(read_rows)).cast("long").alias("read_rows"),
        F.lit(int(written_rows) == int(read_rows)).alias("counts_match"),
    )


def write_parquet_verified(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df``, read it back and compare the row counts."""
    written = write_parquet(df, path, partition_by)
    return verify_written(df.sparkSession, path, written)


def dataset_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """One row for a written Parquet dataset: ``data_files`` holding rows, ``total_bytes`` and ``total_rows``.

    Files and sizes come from each row's ``_metadata``; no data column is read. The
    figures are taken right away, so they describe the folder as it is now.
    """
    files = (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))
        .groupBy("file_path", "file_size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    stats = files.agg(
        F.count(F.lit(1)).cast("long").alias("data_files"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
    ).first()
    return spark.range(1).select(
        *[F.lit(int(stats[c])).cast("long").alias(c) for c in ("data_files", "total_bytes", "total_rows")]
    )
