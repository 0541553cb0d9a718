import hashlib

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.merkle import fold, merkle_manifest, row_leaf, siblings_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests):
    """The root over some digests, and for each digest its siblings before and after it, level by level."""
    spots, paths = [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for leaf in spots[i]:
                    paths[leaf].append(("".join(digests[j] for j in run if j < i), "".join(digests[j] for j in run if j > i)))
        spots = [[leaf for i in run for leaf in spots[i]] for run in runs]
        digests = [sha(*(digests[i] for i in run)) for run in runs]
    return digests[0], paths


def plain(rows):
    """Every row's leaf, subroot, root and path."""
    def leaf(r):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([d for *_, d in sorted(groups[g])]) for g in names]
    root, upper = climb([t[0] for t in trees])
    return sorted((d, subroot, root, tuple(own + up)) for g, (subroot, paths), up in zip(names, trees, upper) for (*_, d), own in zip(sorted(groups[g]), paths))


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.withColumn("digest", row_leaf([F.col(c) for c in docs.columns])).withColumn("path", F.lit("clash"))
    return merkle_manifest(leaves, "source", "doc_id")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 4}, {"é": 28, "z": 1, "a": 10, "": 2, None: 9, "b": 82, "c": 3, "d": 1, "e": 5, "f": 27}])
def test_matches_plain_version(spark, sizes):
    rows = [(i * 7 % 101, source, None if i % 5 == 0 else f"text é\n{i}" * (i % 4)) for source, n in sizes.items() for i in range(n)]
    found = manifest(spark, rows).withColumns({"folded": fold(F.col("digest"), F.col("path")), "proof": siblings_digest(F.col("path"))}).collect()
    assert sorted((r.digest, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == plain(rows)
    assert all(r.folded == r.root and r.proof == sha(*(b + a for b, a in r.path)) for r in found)


def test_changes_are_noticed_and_odd_rows_kept(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", None), (2, "a", "x" * 500_000), (3, None, "")]
    found = manifest(spark, rows).withColumn("changed", fold(row_leaf([F.lit("other")]), F.col("path"))).collect()
    assert sorted((r.digest, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == plain(rows)
    assert all(r.changed != r.root for r in found)
    assert manifest(spark, []).count() == 0
