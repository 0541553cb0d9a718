"""Word search in texts: a stored index, and ranked answers from it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.workspace import written

#: Folders into which texts are dealt by id; a search opens only those it needs.
PARTS = 64
#: How soon repeats of a word count less, and how much long texts are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words(text: Column) -> Column:
    """The words of a text: runs of letters and digits of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _part(text_id: Column) -> Column:
    """The folder of a text. Ids made by one task share their upper bits, and so their folder."""
    return F.pmod(F.shiftright(text_id, 33), F.lit(PARTS)).cast("int")


def _listed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a batch of texts, the texts that have it, how often, and their lengths."""
    for batch in batches:
        texts, found = batch.column("id").to_numpy(), batch.column("all")
        lengths = found.value_lengths().to_numpy().astype(np.int64)
        coded = found.flatten().dictionary_encode()
        if not len(coded):
            continue
        pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
        word, text = pairs // len(texts), pairs % len(texts)
        starts = pa.array(np.searchsorted(word, np.arange(len(coded.dictionary) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(v, t)) for v, t in ((texts[text], pa.int64()), (times, pa.int32()), (lengths[text], pa.int32()))]
        yield pa.RecordBatch.from_arrays([coded.dictionary, *lists], ["word", "id", "times", "length"])


def index_texts(df: DataFrame, text: str, path: str) -> None:
    """Store what searches need of the distinct non-NULL texts in a new folder ``path``.

    ``texts`` has each text once with its number of rows, ``words`` the texts of each word, and
    ``totals`` the number of texts and their mean length. Only finding the distinct texts moves
    them between tasks. Each task lists the words of its own texts, in order, so that a search
    skips what lies between the words it needs. The totals are taken on the way.
    """
    texts = df.where(F.col(text).isNotNull()).groupBy(F.col(text).alias("text")).agg(F.count("*").alias("records"))
    texts.select(F.monotonically_increasing_id().alias("id"), "text", "records").withColumn("part", _part(F.col("id"))).write.partitionBy("part").parquet(f"{path}/texts")
    split = df.sparkSession.read.parquet(f"{path}/texts").select("id", words(F.col("text")).alias("all"))
    totals = Observation()
    split = split.observe(totals, F.count("*").alias("texts"), F.avg(F.size("all")).alias("mean_length"))
    listed = split.mapInArrow(_listed_words, "word string, id array<long>, times array<int>, length array<int>")
    listed.sortWithinPartitions("word").write.parquet(f"{path}/words")
    one_row = df.sparkSession.range(0, 1, 1, 1)
    one_row.select(*[F.lit(totals.get[name]).cast(kind).alias(name) for name, kind in (("texts", "long"), ("mean_length", "double"))]).write.parquet(f"{path}/totals")


def search_texts(spark: SparkSession, path: str, searches: Sequence[str], most: int = 10) -> DataFrame:
    """The best texts for each search: ``search``, ``rank``, ``text``, ``score`` and ``records``.

    Texts score by their words that the search names, rare words more (BM25); equal scores go
    by text. Of the index, only the lists of these words and the folders of the texts found are
    read.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    named = [r.word for r in asked.select("word").distinct().collect()]
    lists = spark.read.parquet(f"{path}/words").where(F.col("word").isin(named))
    held = lists.groupBy("word").agg(F.sum(F.size("id")).alias("n"))
    found = lists.select("word", F.inline(F.arrays_zip("id", "times", "length")))
    total = spark.read.parquet(f"{path}/totals").first()
    rarity = F.log(1 + (F.lit(total.texts) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total.mean_length)
    gain = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    # Both have at most one row for each word of each search, however many texts there are.
    scores = found.join(F.broadcast(held), "word").join(F.broadcast(asked), "word").groupBy("search", "id").agg(F.round(F.sum(gain), 6).alias("score"))
    # Equal scores share a rank here, so that none is lost before the texts decide.
    near = scores.withColumn("near", F.rank().over(Window.partitionBy("search").orderBy(F.desc("score")))).where(F.col("near") <= most).withColumn("part", _part(F.col("id")))
    # Written first, so that the join knows how few there are and need not move the texts.
    near = written(near, "search_hits")
    folders = [r.part for r in near.select("part").distinct().collect()]
    named_texts = spark.read.parquet(f"{path}/texts").where(F.col("part").isin(folders)).join(near, ["part", "id"])
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "text"))
    return named_texts.withColumn("rank", rank).where(F.col("rank") <= most).select("search", "rank", "text", "score", "records")
