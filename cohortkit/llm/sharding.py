"""Uniform random shards of exact size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from cohortkit.llm.tables import settle

#: Rows that one task orders when a shard is permuted.
ROWS_PER_BUCKET = 200_000
_MOST_BALLS = 10**9


def _drawn(draw: np.random.Generator, colours: np.ndarray, count: int) -> np.ndarray:
    """How many of ``count`` balls have each colour, drawn without replacement.

    The generator takes fewer than 10^9 balls. For more, each number comes from the normal
    distribution, from which it differs by less than one ball in ten thousand; totals stay exact.
    """
    if colours.sum() < _MOST_BALLS:
        return draw.multivariate_hypergeometric(colours, count, method="marginals")
    found, left = np.zeros_like(colours), int(colours.sum())
    for k, own in enumerate(colours.tolist()):
        share, others = own / max(1, left), left - own
        spread = math.sqrt(count * share * (1 - share) * max(0, left - count) / max(1, left - 1))
        found[k] = min(own, count, max(0, count - others, round(draw.normal(count * share, spread))))
        count, left = count - int(found[k]), others
    return found


def shard_counts(starts: list[int], n_shards: int, seed: int, partition: int) -> np.ndarray:
    """One row of the communication matrix: how many rows a partition sends to each shard in a uniform shuffle.

    ``starts`` has the number of rows before each partition, and last the number of all rows.
    Shard sizes differ by one row at most. The partitions are halved again and again; how the
    rows of a half fall on the shards is drawn from the multivariate hypergeometric
    distribution, with the same draw wherever it is made. So each partition finds its own row,
    all rows together have the law of one shuffle, and nobody holds the matrix.
    """
    share = np.full(n_shards, starts[-1] // n_shards, np.int64)
    share[: starts[-1] % n_shards] += 1
    low, high = 0, len(starts) - 1
    while high - low > 1:
        middle = (low + high) // 2
        half = _drawn(np.random.default_rng([seed, low, high]), share, starts[middle] - starts[low])
        low, high, share = (low, middle, half) if partition < middle else (middle, high, share - half)
    return share


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 17) -> DataFrame:
    """Deal all rows into ``n_shards`` shards at random, with sizes one row apart at most.

    Adds ``shard`` (from 0) and ``slot``, a gapless random position from 0 within the shard;
    columns of ``rows`` with these names are replaced. The driver sees one count per
    partition, and each task gets these. Each partition draws the exact number of rows that it
    sends to each shard and deals its rows in random order by these counts; after the exchange each shard
    is permuted again, in buckets of bounded size. Nulls and repeated rows are dealt like
    any other row; an empty table gives an empty result.
    """
    kept = settle(rows.drop("shard", "slot"))
    columns = kept.columns
    counted = kept.groupBy(F.spark_partition_id().alias("p")).count().collect()
    sizes = [0] * (max((r["p"] for r in counted), default=-1) + 1)
    for r in counted:
        sizes[r["p"]] = r["count"]
    total = sum(sizes)
    starts = np.cumsum([0, *sizes]).tolist()
    buckets = max(1, -(-total // (n_shards * ROWS_PER_BUCKET)))
    marks = ["_shard", "_bucket", "_order"]
    schema = T.StructType(kept.schema.fields + [T.StructField("_shard", T.IntegerType()),
                                                T.StructField("_bucket", T.IntegerType()), T.StructField("_order", T.LongType())])

    def deal(batches):
        from pyspark import TaskContext

        p, at = TaskContext.get().partitionId(), 0
        draw, shards = np.random.default_rng([seed, p]), None
        for batch in batches:
            if shards is None:
                shards = draw.permutation(np.repeat(np.arange(n_shards, dtype=np.int32), shard_counts(starts, n_shards, seed, p)))
            n = batch.num_rows
            own = [shards[at:at + n], draw.integers(0, buckets, n, np.int32), draw.integers(0, 2**62, n, np.int64)]
            at += n
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, own)], [*columns, *marks])

    dealt = settle(kept.mapInArrow(deal, schema))
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = settle(dealt.groupBy("_shard", "_bucket").count()
                    .select("_shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_shard", "_bucket").orderBy("_order"))
    return (dealt.withColumn("_slot", within).join(F.broadcast(starts), ["_shard", "_bucket"])
            .select(*columns, F.col("_shard").alias("shard"), (F.col("_start") + F.col("_slot") - 1).alias("slot")))
