import random
from collections import Counter

import pytest

from cohortkit.llm import suffix_dedup
from cohortkit.llm.suffix_dedup import drop_repeated_passages


def plain(rows, length, keep_first):
    """All windows of all texts, counted one by one."""
    texts = {i: (t or "").encode() for i, t in sorted(rows)}
    seen = Counter(t[p:p + length] for t in texts.values() for p in range(len(t) - length + 1))
    out, met = {}, set()
    for i, text in texts.items():
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            window = text[p:p + length]
            if window in met if keep_first else seen[window] > 1:
                gone[p:p + length] = b"\1" * length
            met.add(window)
        out[i] = (len(text), sum(gone), sum(g > b for g, b in zip(gone, b"\0" + gone)), bytes(c for c, g in zip(text, gone) if not g))
    return out


def corpus(seed):
    draw = random.Random(seed)
    words = lambda n: " ".join(draw.choice(["alpha", "beta", "gämma", "δ", "epsilon", "zeta", "eta"]) + str(draw.randrange(50)) for _ in range(n))
    shared = [words(30) for _ in range(4)]
    texts = [words(40) + shared[k % 4][:draw.randrange(50, 200)] + words(20) + shared[(k + 1) % 4] for k in range(30)]
    near = [shared[0].replace("eta", "ETA", k) for k in range(12)]
    odd = [None, "", "short", "a" * 700, "ab" * 300 + "x" + "ab" * 200, "c" * 99, "d" * 100, "d" * 101, words(2000), shared[1] * 3]
    return [(100 - i, t) for i, t in enumerate(texts + near + odd + texts[:5])]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("together", [1000, 3])
def test_matches_plain_version(spark, monkeypatch, keep_first, together):
    monkeypatch.setattr(suffix_dedup, "_TOGETHER", together)
    rows = corpus(together)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs, 100, keep_first).collect()}
    expected = plain(rows, 100, keep_first)
    assert {i: (found[i], expected[i]) for i in expected if found[i] != expected[i]} == {}


def test_passages_about_as_long_as_the_limit(spark):
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz éß", k=n)).encode()[:n].decode(errors="ignore").ljust(n, "x")
    shared = {n: "".join(draw.choices("abcdefghij ", k=n)) for n in (399, 400, 401, 650)}
    rows = [(i, letters(300) + shared[n] + letters(900) + (shared[n] if i % 7 == 0 else "")) for i, n in enumerate([*shared] * 15)] + [(i, letters(1500)) for i in range(60, 100)]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), keep_first=False).collect()}
    assert found == plain(rows, 400, False)
    assert all(found[i][1] >= 400 for i in range(60) if i % 4) and not any(found[i][1] for i in range(60, 100))


def test_empty_table_and_rows_without_id(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a" * 900), (None, "a" * 900), (1, "b" * 900), (1, "b" * 900)]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), keep_first=False).collect()
    assert sorted(r.n_removed for r in found) == [0, 0, 900, 900]
