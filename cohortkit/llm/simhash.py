"""SimHash near-duplicate detection with pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.tables import settle

BITS = 64
HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A bit is
    set if it is set in over half the hashes of the word shingles, repeats included. A text
    with fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED) for i in range(count)),
        np.uint64, count)
    octets = hashes.view(np.uint8).reshape(count, BITS // 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(BITS // 8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id`` and ``fingerprint`` as a signed long."""

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return ids.mapInArrow(run, "doc_id long, fingerprint long")


def _block_keys(value, max_distance: int):
    """Keys that any two fingerprints within ``max_distance`` bits share at least one of.

    The bits are cut into ``max_distance + 2`` blocks. At most ``max_distance`` of them can
    differ, so two blocks are equal, and each pair of blocks is a key.
    """
    blocks = max_distance + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(blocks)]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    return F.array(*[F.struct(F.lit(k).cast("byte").alias("pair"), value.bitwiseAND(F.lit(signed(masks[i] | masks[j])).cast("long")).alias("bits"))
                     for k, (i, j) in enumerate(combinations(range(blocks), 2))])


def near_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs ``a < b`` of different fingerprints at ``max_distance`` or fewer bits."""
    keyed = distinct.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_distance)).alias("key"))
    left = keyed.select("key.pair", "key.bits", F.col("fingerprint").alias("a"))
    right = keyed.select("key.pair", "key.bits", F.col("fingerprint").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return left.join(right, ["pair", "bits"]).where(close).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``,
    the smallest id of the group. Copies share a fingerprint and are compared only once.
    Null and empty texts share fingerprint 0 and are linked like any other. Repeated rows
    keep their rows, a null id never names a group that has another id, and an empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    prints = settle(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_fingerprints(distinct, max_distance))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = settle(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
