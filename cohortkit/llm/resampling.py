"""Choosing documents that resemble a target collection, by importance resampling."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import settle
from cohortkit.operators.ordering import sort_with_positions

#: What separates words: every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


def _word_splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(BETWEEN_WORDS), "removed")


def feature_buckets(text: str | None, splitter, buckets: int = BUCKETS) -> np.ndarray:
    """The buckets of all words and of all pairs of neighbouring words, repeats included.

    The splitter gives the words of the text, with ASCII letters lower-cased, and their
    offsets. A pair's checksum continues the first word's, so no pair is ever built as text.
    """
    lowered = (text or "").encode("utf-8", "replace").lower()
    words = [b" " + word.encode() for word, _ in splitter.pre_tokenize_str(lowered.decode())]
    crc = zlib.crc32
    singles = [crc(word[1:]) for word in words]
    pairs = [crc(word, before) for before, word in zip(singles, words[1:])]
    return (np.array(singles + pairs, np.uint32) % buckets).astype(np.uint16)


def _bucketed(texts: DataFrame, buckets: int) -> DataFrame:
    """Each ``id`` with the buckets of its ``text`` as packed 16-bit numbers."""

    def split(batches):
        splitter = _word_splitter()
        for batch in batches:
            found = [feature_buckets(t, splitter, buckets).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "features"])

    return texts.mapInArrow(split, f"id {texts.schema['id'].dataType.simpleString()}, features binary")


def _histogram(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket. Each task adds up its own rows first."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for row in bucketed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more often a bucket occurs in the target than in the corpus."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample_by_importance(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw the given percent of the documents, those that resemble the texts of ``target`` with the best chances.

    Both tables have a ``text``, ``docs`` also a ``doc_id``. Returns ``doc_id``, ``n_features``,
    ``weight`` (mean gain of the document's words and word pairs), ``score`` (weight plus
    Gumbel noise that depends on id and seed only) and ``rank``. The highest scores are drawn
    and ranked from 1; the rank of others is null. Documents with fewer than ``min_words``
    words are never drawn and do not count. A null text has no words and weight 0; repeated
    rows are drawn singly; a null id counts as the empty text and comes before equal scores;
    an empty table gives an empty result. Words are split once; later steps read the stored
    buckets, two bytes a feature.
    """
    split = settle(_bucketed(docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")), buckets))
    wanted = _bucketed(target.select(F.lit(0).alias("id"), F.col("text").cast("string").alias("text")), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(_histogram(split, buckets), _histogram(wanted, buckets)))

    def weigh(batches):
        for batch in batches:
            packed = [np.frombuffer(p.as_buffer(), np.uint16) for p in batch.column("features")]
            sizes = [len(p) for p in packed]
            weights = [int(gains.value[p].sum()) // n if n else 0 for p, n in zip(packed, sizes)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_features", "weight"])

    weighed = split.mapInArrow(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))
    scored = settle(weighed.select("doc_id", "n_features", "weight", score.cast("long").alias("score"), (F.col("n_features") >= 2 * min_words - 1).alias("eligible")))
    drawn = scored.where("eligible").count() * percent // 100
    placed = sort_with_positions(scored, [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()], "position")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
