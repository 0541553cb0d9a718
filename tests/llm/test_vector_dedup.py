import numpy as np

from cohortkit.llm import vector_dedup
from cohortkit.llm.vector_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def plain(rows, threshold=0.98):
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    good = [(i, np.array(v, np.float32).astype(float), k) for i, v, k, _ in rows
            if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    pairs = [(a, b) for a, x, k in good for b, y, m in good
             if a != b and k == m and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold]
    for a, _ in pairs:
        links[a] += 1
    for _ in range(len(rows)):
        before = dict(root)
        for a, b in pairs:
            root[a] = min(root[a], root[b])
        if before == root:
            break
    return {i: (links[i], root[i]) for i in links}


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)
    draw = np.random.default_rng(3)
    rows = [(1000 + i, draw.normal(size=16).tolist(), i % 3) for i in range(300)]
    for c, size in enumerate((2, 5, 90)):  # tight clusters, the last larger than a block
        centre = draw.normal(size=16)
        rows += [(900 - 100 * c - i, (centre + 0.03 * draw.normal(size=16)).tolist(), c) for i in range(size)]
    same = draw.normal(size=16).tolist()
    rows += [(5000 + i, same, 1) for i in range(70)] + [(6000, [2 * x for x in same], 1), (6001, same, 2), (6002, same, None)]
    rows += [(7000, None, 1), (7001, [0.0] * 16, 1), (7002, [None, *same[1:]], 1), (7003, [float("nan"), *same[1:]], 1), (7004, [], 1), (7005, [1.0, 2.0], 1), (7006, [1.0, 2.0], 1)]
    rows = [(*r, "x") for r in rows]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (found[i], e) for i, e in plain(rows).items() if found[i] != e} == {}


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def leaning_pairs(count, pairs, size=32, lean=2.5):
    """Vectors that all point one way; the first ``pairs`` of them have a near copy each."""
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(count, size)) / np.sqrt(size)
    rows[:, 0] += lean
    copies = rows[:pairs] + 0.1 * np.linalg.norm(rows[:pairs], axis=1, keepdims=True) * draw.normal(size=(pairs, size)) / np.sqrt(size)
    return np.concatenate([rows, copies]).astype(np.float32)


def test_finds_rare_links_of_vectors_that_lean_one_way(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)
    rows = leaning_pairs(4000, 8)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(1000 + i, v.tolist(), 0, "") for i, v in enumerate(rows)], SCHEMA)
    found = {r.vec_id: r.n_links for r in near_vectors(table).collect()}
    assert linked.any(1).sum() == 16
    assert {i: n for i, n in enumerate(linked.sum(1)) if found[1000 + i] != n} == {}


def test_compares_all_vectors_if_descent_falls_short(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 8)
    monkeypatch.setattr(vector_dedup, "NEIGHBOURS", 1)
    rows = [(1000 + i, v.tolist(), 0, "") for i, v in enumerate(leaning_pairs(400, 40))]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (found[i], e) for i, e in plain(rows).items() if found[i] != e} == {}
