import numpy as np

from cohortkit.llm import repeats
from cohortkit.llm.line_dedup import drop_shared_lines

SCHEMA = "doc_id long, text string, n_lines string"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def plain(rows):
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(first[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_plain_version(spark):
    rows = [(5, "A shared line here\nown line of five"), (2, "  a SHARED line here\t\nshort\n"), (9, "short\nA shared line here\nA shared line here"),
            (1, None), (3, ""), (4, "within one doc only\nwithin one doc only"), (8, "ÀÉ shared accent\r\n"), (7, "ÀÉ SHARED accent\nàé shared accent"),
            (10, "shared line nbsp "), (11, "shared line nbsp"), (12, "123456789\n1234567890"), (13, "123456789\n1234567890"),
            (14, "\n".join(f"long text line number {i}" for i in range(5000))), (15, "x " * 50000)]
    found = {r.doc_id: (r.text or "", r.n_lines, r.n_dropped)
             for r in drop_shared_lines(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)).collect()}
    assert found == plain(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "the very same line", ""), (1, "the very same line", ""), (None, "the very same line", "")]
    found = drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.n_dropped for r in found] == [0, 0, 0]
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_filter_changes_nothing(spark, monkeypatch):
    """With far more lines than bits every line is suspected, and only real repeats go."""
    monkeypatch.setattr(repeats, "FILTER_BITS", 2048)
    rows = [(i, "\n".join(f"line number {(i * 37 + j * j) % 9000}" for j in range(60))) for i in range(300)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(7)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs).collect()} == plain(rows)


def test_filter_holds_every_repeat_within_and_across_tasks(spark):
    def hashes_of(batch):
        return batch.column("h").to_numpy().astype(np.uint64)

    numbers = [7919 * i for i in range(3000)] + [7919 * i for i in range(0, 3000, 10)]
    docs = spark.createDataFrame([(n,) for n in numbers], "h long").repartition(5)
    bits = repeats.seen_twice_filter(docs, hashes_of, ["h"]).value
    hit = repeats.maybe_repeated(bits, np.array(numbers[:3000], np.uint64))
    assert np.flatnonzero(hit).tolist() == list(range(0, 3000, 10))
