"""Removal of long repeated passages by suffix order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.repeats import maybe_repeated, seen_twice_filter
from cohortkit.llm.tables import settle

#: Bytes whose windows are looked at together, and different passages that are sorted together.
_BUFFER = 1 << 20
_TOGETHER = 1000
_PLACE_BITS = 24


def _passages(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into runs of neighbouring windows with the same key.

    A window is ``length`` bytes. Its key is the smallest hash of the short grams in it, so equal
    windows have equal keys wherever they are. Returns for each run its text, its first byte
    there, its number of windows, its key, and whether the key's gram occurs in it more than once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, bool))
    gram = 1 << max(0, length.bit_length() - 3)
    hashes, reach = (data + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while reach < gram:
        hashes = hashes[:-reach] * np.uint64(0xD6E8FEB86659FD93) + (hashes[reach:] ^ (hashes[reach:] >> np.uint64(29)))
        reach *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    place = np.arange(len(hashes), dtype=np.uint64) & np.uint64((1 << _PLACE_BITS) - 1)
    least, reach, width = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | place, 1, length - gram + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    inside = np.arange(len(least)) + length <= ends[text]
    keys = least >> np.uint64(_PLACE_BITS)
    new = np.ones(len(least), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(least)))
    again = least[first] != least[first + count - 1]
    good = inside[first]
    first, count, again = first[good], count[good], again[good]
    return text[first], first - (ends - sizes)[text[first]], count, keys[first], again


def _buffers(column: pa.Array):
    """The texts of a batch as UTF-8, a bounded number of bytes at a time, with their row numbers."""
    rows, held, size = [], [], 0
    for row, text in enumerate(column.cast(pa.binary())):
        value = text.as_py() or b""
        if held and size + len(value) > _BUFFER:
            yield rows, held
            rows, held, size = [], [], 0
        rows.append(row)
        held.append(value)
        size += len(value)
    if held:
        yield rows, held


def _same_prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix of ``data`` by its first ``length`` bytes; suffixes that agree in these share a rank."""
    ranks, reach = data.astype(np.uint64), 1
    while reach < length:
        step = min(reach, length - reach)
        pair = ranks[:-step] * np.uint64(int(ranks.max(initial=0)) + 1) + ranks[step:]
        reach += step
        if reach <= 7 and step * 2 == reach:  # still small enough to be its own rank
            ranks = pair
        else:
            order = np.argsort(pair)
            ordered = pair[order]
            ranks = np.empty(len(pair), np.uint64)
            ranks[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))[:len(pair)]
    return ranks


def earlier_and_later(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the ``length`` bytes at each start also begin at an earlier, and at a later one of ``starts``.

    Suffixes are put in order by these bytes and then by place. A longest previous factor of
    ``length`` or more exists where the next smaller or previous smaller position in this order
    shares the bytes; with places in order, that is the neighbour before.
    """
    ranks = _same_prefix_ranks(data, length)[starts]
    order = np.lexsort((starts, ranks))
    same = ranks[order[1:]] == ranks[order[:-1]]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


def _digests(column: pa.Array) -> np.ndarray:
    """Packed 128-bit digests as rows of two numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _sorted_groups(length: int, keep_first: bool):
    """Find the repeated windows of each group of passages, and list the open ones of groups that were dealt out."""

    def bounded(batches):
        """The passages of whole groups, about a buffer at a time and in order of place."""
        held, size = [], 0
        for batch in batches:
            for group in batch.column(0):
                held += [tuple(m.values()) for m in group.as_py()]
                size += group.values.field("bytes").nbytes
                if size > _BUFFER:
                    yield sorted(held, key=lambda m: m[:2])
                    held, size = [], 0
        if held:
            yield sorted(held, key=lambda m: m[:2])

    def run(batches):
        for rows in bounded(batches):
            data = np.frombuffer(b"".join(m[4] for m in rows), np.uint8)
            counts = np.array([m[2] for m in rows])
            begins = np.cumsum([0] + [len(m[4]) for m in rows[:-1]])
            offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            owner = np.repeat(np.arange(len(rows)), counts)
            earlier, later = earlier_and_later(data, begins[owner] + offset, length)
            gone = earlier if keep_first else earlier | later
            edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            found = []
            for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
                while a < b:  # a run of windows may go on in the next passage
                    own = owner[a]
                    stop = min(b, a + int(counts[own] - offset[a]))
                    first = rows[own][1] + int(offset[a])
                    found.append((rows[own][0], first, first + stop - a - 1 + length, None))
                    a = stop
            # the first of each window in a group that was dealt out may still meet one in another part of it
            unmet = np.array([m[3] for m in rows], bool)[owner] & ~earlier
            new = np.flatnonzero(unmet & np.append(True, ~unmet[:-1] | (owner[1:] != owner[:-1])))
            last = np.flatnonzero(unmet & np.append(~unmet[1:] | (owner[1:] != owner[:-1]), True))
            for a, b in zip(new.tolist(), (last + 1).tolist()):
                m, o = rows[owner[a]], int(offset[a])
                found.append((m[0], m[1] + o, None, b"".join(xxhash.xxh3_128_digest(m[4][x:x + length]) for x in range(o, o + b - a))))
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["doc_id", "from", "to", "open"])

    return run


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Byte ranges (``doc_id``, ``from``, ``to``) covered by a string of ``length`` bytes that occurs elsewhere.

    With ``keep_first`` only later copies count, in order of id and place; otherwise all do.
    """

    def keys_of(batch):
        keys = [np.zeros(0, np.uint64)]
        for _, texts in _buffers(batch.column("text")):
            *_, key, again = _passages(texts, length)
            keys += [key, key[again]]
        return np.concatenate(keys)

    repeated = seen_twice_filter(docs, keys_of, ["text"])

    def passages(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, texts in _buffers(batch.column(1)):
                text, start, count, key, again = _passages(texts, length)
                hit = maybe_repeated(repeated.value, key)
                text, start, count, key, again = (x[hit] for x in (text, start, count, key, again))
                digests = [xxhash.xxh3_128_digest(texts[t][s:s + n + length - 1]) for t, s, n in zip(text.tolist(), start.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[np.array(rows, np.int64)[text]]), pa.array(start), pa.array(count), pa.array(key.view(np.int64)), pa.array(again),
                     pa.array(digests, pa.binary())], ["doc_id", "start", "n", "key", "again", "piece"])

    found = settle(docs.mapInArrow(passages, "doc_id long, start long, n long, key long, again boolean, piece binary"))
    pieces = settle(found.groupBy("key", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"),
                                                      F.first("n").alias("n"), F.first("again").alias("again")))
    kinds = settle(pieces.groupBy("key").agg(F.count("*").alias("kinds"), F.bool_or("again").alias("any_again")).where("kinds > 1 or any_again"))
    unclear = (pieces.join(kinds, "key").withColumn("groups", F.ceil(F.col("kinds") / _TOGETHER))
               .select(F.col("first.doc_id").alias("doc_id"), F.struct("first.start", "n", "key", F.pmod(F.xxhash64("piece"), F.col("groups")).alias("group"),
                                                                        (F.col("groups") > 1).alias("dealt")).alias("cut"))
               .groupBy("doc_id").agg(F.collect_list("cut").alias("cuts")))

    @F.arrow_udf("array<binary>")
    def cut_out(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array([[text[c["start"]:c["start"] + c["n"] + length - 1] for c in own]
                         for text, own in zip(texts.cast(pa.binary()).to_pylist(), cuts.to_pylist())], pa.list_(pa.binary()))

    members = (docs.join(unclear, "doc_id").select("doc_id", F.explode(F.arrays_zip("cuts", cut_out("text", "cuts").alias("bytes"))).alias("m"))
               .select("m.cuts.key", "m.cuts.group", F.struct("doc_id", "m.cuts.start", "m.cuts.n", "m.cuts.dealt", F.col("m.bytes").alias("bytes")).alias("m")))
    grouped = members.groupBy("key", "group").agg(F.collect_list("m").alias("members")).select("members")
    sorted_spans = settle(grouped.mapInArrow(_sorted_groups(length, keep_first), "doc_id long, from long, to long, open binary"))
    opened = sorted_spans.where("open is not null").select("doc_id", "from", "open")
    meeting = seen_twice_filter(opened, lambda batch: _digests(batch.column("open"))[:, 0].ravel(), ["open"])

    def meets(batches):
        for batch in batches:
            digests, sizes = _digests(batch.column(2)), pa.compute.binary_length(batch.column(2)).to_numpy() // 16
            row = np.repeat(np.arange(len(sizes)), sizes)
            start = batch.column(1).to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(maybe_repeated(meeting.value, digests[:, 0]))
            yield pa.RecordBatch.from_arrays([pa.array(batch.column(0).to_numpy()[row[hit]]), pa.array(start[hit]),
                                              pa.array([d.tobytes() for d in digests[hit]], pa.binary())], ["doc_id", "from", "window"])

    windows = settle(opened.mapInArrow(meets, "doc_id long, from long, window binary"))
    places = settle(windows.groupBy("window").agg(F.count_distinct("doc_id", "from").alias("places"), F.min(F.struct("doc_id", "from")).alias("first")).where("places > 1"))
    across = windows.join(places, "window").withColumn("to", F.col("from") + length)
    copies = found.join(settle(pieces.where("copies > 1").select("key", "piece", "first")), ["key", "piece"])
    if keep_first:
        across = across.where(F.struct("doc_id", "from") > F.col("first"))
        copies = copies.where(F.struct("doc_id", "start") > F.col("first"))
    return (sorted_spans.where("open is null").select("doc_id", "from", "to").union(across.select("doc_id", "from", "to"))
            .union(copies.select("doc_id", "start", F.col("start") + F.col("n") - 1 + length)))


def drop_repeated_passages(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Remove passages of ``length`` bytes or more that occur more than once in a corpus.

    Takes ``doc_id`` and ``text`` and returns, for every row, ``doc_id``, ``kept`` (the UTF-8
    bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs. A byte
    goes if a string of ``length`` bytes around it also begins elsewhere, in the same text or
    another; with ``keep_first`` the first copy stays, in order of id and place. Matches never
    cross texts and are judged on the input.

    A null text counts as empty. Rows without an id lose nothing and are not compared. Rows that
    share an id lose what any of them would lose. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = (repeated_spans(docs.where("doc_id is not null"), length, keep_first)
             .groupBy("doc_id").agg(F.collect_set(F.struct("from", "to")).alias("spans")))

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, sizes, runs = [], [], []
        for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            text, parts, at, count = text or b"", [], 0, 0
            for start, stop in sorted((s["from"], s["to"]) for s in own or []):
                if start > at or not count:
                    parts.append(text[at:start])
                    count += 1
                at = max(at, stop)
            parts.append(text[at:])
            kept.append(b"".join(parts))
            sizes.append(len(text))
            runs.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                                           pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()), pa.array(runs, pa.int64())],
                                          ["kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(spans, "doc_id", "left").select("doc_id", remove("text", "spans").alias("r")).select("doc_id", "r.*")
