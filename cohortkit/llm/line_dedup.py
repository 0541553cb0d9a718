"""Removal of lines that several documents share."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.repeats import maybe_repeated, seen_twice_filter
from cohortkit.llm.tables import settle

_WHITE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_key(line: str) -> str:
    """A line without ASCII white space at its ends and with A-Z lower-cased."""
    return line.strip(_WHITE).translate(_LOWER) if not line.isascii() else line.strip(_WHITE).lower()


def _long_keys(text: str | None, min_chars: int) -> list[bytes]:
    """The distinct keys of a text that are long enough to count, as UTF-8."""
    return [k.encode("utf-8", "replace") for k in {line_key(x) for x in (text or "").split("\n")} if len(k) >= min_chars]


def drop_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop lines whose key also occurs in a document with a smaller id.

    Returns every row of ``docs`` with ``text`` cut to the lines left, joined by newlines, and
    with ``n_lines`` and ``n_dropped`` in place of any columns of these names. A first pass builds filters of once-seen and twice-seen
    key hashes; only keys in the second are exchanged, as digests, to confirm the repeat and
    find the smallest id. Keys shorter than ``min_chars`` stay. A null text has one empty line
    and stays null. Rows that share an id count as one document. Rows without an id lose
    nothing and do not count.
    """
    docs = docs.drop("n_lines", "n_dropped")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    def hashes_of(batch):
        found = [xxhash.xxh64_intdigest(k) for t in batch.column("text").to_pylist() for k in _long_keys(t, min_chars)]
        return np.array(found, np.uint64)

    repeated = seen_twice_filter(keyed, hashes_of, ["text"])

    def suspects(batches):
        for batch in batches:
            ids, digests = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys = _long_keys(text, min_chars)
                hit = maybe_repeated(repeated.value, np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64))
                found = [hashlib.sha256(k).digest() for k, h in zip(keys, hit.tolist()) if h]
                ids += [doc_id] * len(found)
                digests += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "line"])

    held = settle(keyed.mapInArrow(suspects, "doc_id long, line binary"))
    firsts = settle(held.groupBy("line").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                    .where("first_id < last_id").select("line", "first_id"))
    drops = (held.join(firsts, "line").where("doc_id > first_id")
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_drops")))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def remove(texts: pa.Array, drops: pa.Array) -> pa.Array:
        found = []
        for text, drop in zip(texts.to_pylist(), drops.to_pylist()):
            lines = left = (text or "").split("\n")
            if drop:
                drop = set(drop)
                left = [x for x in lines if len(k := line_key(x)) < min_chars or hashlib.sha256(k.encode("utf-8", "replace")).digest() not in drop]
            found.append((text if len(left) == len(lines) else "\n".join(left), len(lines), len(lines) - len(left)))
        columns = zip(*found) if found else [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                                          ["text", "n_lines", "n_dropped"])

    kept = docs.join(drops, docs.doc_id == drops._id, "left").withColumn("_left", remove(docs.text, drops._drops))
    return kept.select(*[kept._left.text.alias("text") if c == "text" else docs[c] for c in docs.columns],
                       kept._left.n_lines.alias("n_lines"), kept._left.n_dropped.alias("n_dropped"))
