import hashlib
import math
import re
import zlib
from collections import Counter

from cohortkit.llm.resampling import resample_by_importance


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def plain(docs, target):
    corpus, wanted = (Counter(bucket(f) for t in texts for f in features(t)[0]) for texts in ([t for _, t in docs], target))
    s_all, t_all = corpus.total() + 10000, wanted.total() + 10000
    out = []
    for i, text in docs:
        found, words = features(text)
        gains = [math.floor(1000 * math.log((wanted[bucket(f)] + 1) * s_all / ((corpus[bucket(f)] + 1) * t_all))) for f in found]
        weight = sum(gains) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= 20))
    order = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(order[: 25 * len(order) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in out)


def test_matches_plain_version(spark):
    pool = "Solve THE equation, año Ünder 12 apples; house river sky don't x_y naïve 東京 über".split()
    docs = [(i, " ".join(pool[(i * j + j * j) % len(pool)] for j in range(i % 60))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "!!! ---"), (203, "Word word " * 30_000), (204, "ÀÉ À\x00É" * 12)]
    target = ["solve the equation 12 apples", None, "Solve 12"]
    found = resample_by_importance(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string"), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain(docs, target)


def test_repeated_rows_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    rows = spark.createDataFrame([(1, "word " * 20)] * 7 + [(None, "word " * 20)], "doc_id long, text string")
    assert sorted(r["rank"] for r in resample_by_importance(rows, target).collect() if r["rank"]) == [1, 2]
    assert resample_by_importance(spark.createDataFrame([], rows.schema), target).count() == 0
