"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` stores what a
stage returns and gives the stored rows to the next one. All stages but the last return the
columns of ``documents``; the last returns ``doc_id``, ``ids`` and the decoded ``text``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.decontaminate import find_benchmark_items
from cohortkit.llm.jobs import GOOD, piece_table
from cohortkit.llm.line_dedup import drop_shared_lines
from cohortkit.llm.pieces import decode_ids, encode_texts
from cohortkit.llm.quality import quality_score, train_quality_model
from cohortkit.llm.simhash import simhash_groups
from cohortkit.llm.tables import read_table
from cohortkit.workspace import run_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are badly written or toxic. Each row is judged by itself; a null text counts as empty."""
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(docs, model) >= GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; every document stays. Rows with one id count as one document."""
    kept = drop_shared_lines(docs).drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def _with_row(docs: DataFrame) -> DataFrame:
    """Number each row by its id and text: ids can be missing, or stand for several texts."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Different texts with one id are different documents. A document without an id stays only if
    no copy has one. Null and empty texts are copies of each other.
    """
    rows = _with_row(docs)
    groups = simhash_groups(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(F.min(first).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also those without an id. Null texts stay."""
    rows = _with_row(docs)
    leaks = find_benchmark_items(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts into piece ids and decode these again."""
    table = piece_table()
    return decode_ids(encode_texts(docs, table), table)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
