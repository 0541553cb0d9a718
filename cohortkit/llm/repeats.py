"""A fixed-size filter of hashes that occur at least twice in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Bits of the filter: 16 MB, whatever the corpus. A fuller filter lets more single hashes through, never fewer repeats.
FILTER_BITS = 1 << 27
_SEGMENTS = 256


def seen_twice_filter(docs: DataFrame, hashes_of, columns: list[str]) -> Broadcast:
    """Bits at which two or more hashes fall, packed into bytes and broadcast.

    ``hashes_of`` takes an Arrow batch of ``columns`` and returns its hashes as uint64; a hash
    that should count twice is returned twice. Each task keeps one Bloom filter of positions
    seen once and one of positions seen twice, both as sorted lists. Merging moves a position
    from the first to the second when two tasks have it, so a task sends four bytes for a
    hash, however often it saw it. The lists of one segment of the filter are merged as they
    arrive, so memory does not grow with their number.
    """
    filter_bits = FILTER_BITS
    segment_bits = filter_bits // _SEGMENTS

    def gather(batches):
        seen = [np.zeros(0, np.uint32)]
        for batch in batches:
            seen.append((hashes_of(batch) & np.uint64(filter_bits - 1)).astype(np.uint32))
        at, count = np.unique(np.concatenate(seen), return_counts=True)
        twice = count > 1
        cuts = np.searchsorted(at, np.arange(_SEGMENTS + 1, dtype=np.int64) * segment_bits)
        full = [s for s in range(_SEGMENTS) if cuts[s] < cuts[s + 1]]
        if full:
            pieces = [(at[cuts[s]:cuts[s + 1]], twice[cuts[s]:cuts[s + 1]]) for s in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([a[~t].tobytes() for a, t in pieces], pa.binary()),
                 pa.array([a[t].tobytes() for a, t in pieces], pa.binary())], ["segment", "once", "twice"])

    def merge(batches):
        def packed():
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(count == 2, bitorder="little").tobytes()], pa.binary())],
                                              ["segment", "bits"])

        current, count = None, None
        for batch in batches:
            for segment, once, twice in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if segment != current:
                    if current is not None:
                        yield packed()
                    current, count = segment, np.zeros(segment_bits, np.uint8)
                at = np.frombuffer(once.as_buffer(), np.uint32).astype(np.int64) - segment * segment_bits
                count[at] = np.minimum(count[at] + 1, 2)
                count[np.frombuffer(twice.as_buffer(), np.uint32).astype(np.int64) - segment * segment_bits] = 2
        if current is not None:
            yield packed()

    sent = docs.select(*columns).mapInArrow(gather, "segment int, once binary, twice binary")
    merged = sent.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits binary").collect()
    bits = np.zeros(filter_bits // 8, np.uint8)
    for row in merged:
        bits[row["segment"] * segment_bits // 8:][:segment_bits // 8] = np.frombuffer(row["bits"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits)


def maybe_repeated(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may occur twice; never False for one that does."""
    at = hashes & np.uint64(len(bits) * 8 - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
