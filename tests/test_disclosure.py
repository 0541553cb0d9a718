"""Small counts stay hidden: checked by solving for them with linear algebra."""

import random

import numpy as np
import pytest

from cohortkit.operators.disclosure import publishable_crosstab


def solvable(rows, hidden):
    """The hidden numbers that follow from the published ones: those that no solution of the sums can change."""
    at = {e: i for i, e in enumerate(hidden)}
    sums = []
    for axis in (0, 1):
        for name in {r[axis] for r in rows}:
            line = np.zeros(len(at))
            for r in rows:
                if r[axis] == name and ("cell", r[0], r[1]) in at:
                    line[at["cell", r[0], r[1]]] = 1
            if ("total", axis, name) in at:
                line[at["total", axis, name]] = -1
            sums.append(line)
    _, sizes, directions = np.linalg.svd(np.array(sums))
    free = directions[int((sizes > 1e-9).sum()):]
    return {e for e, i in at.items() if np.abs(free[:, i]).max(initial=0) < 1e-9}


@pytest.mark.parametrize("seed", range(6))
def test_no_small_count_follows_and_nothing_is_hidden_needlessly(spark, seed):
    draw = random.Random(seed)
    names, places = [None, "a", "b", "c", "d"][: draw.randint(1, 5)], ["x", None, "y", "z"][: draw.randint(1, 4)]
    counts = {(a, b): draw.choice([0, 0, 1, 3, 4, 5, 9, 40]) for a in names for b in places} | {(names[0], places[0]): 2}
    records = spark.createDataFrame([k for k, n in counts.items() for _ in range(n)], "finding string, country string")
    rows = [tuple(r) for r in publishable_crosstab(records, "finding", "country").collect()]
    counts = {k: n for k, n in counts.items() if k[0] in {r[0] for r in rows} and k[1] in {r[1] for r in rows}}
    exact = {("cell", *k): n for k, n in counts.items()}
    exact |= {("total", i, name): sum(n for k, n in counts.items() if k[i] == name) for i in (0, 1) for name in {k[i] for k in counts}}
    shown = {("cell", r[0], r[1]): r[2] for r in rows} | {("total", 0, r[0]): r[3] for r in rows} | {("total", 1, r[1]): r[4] for r in rows}
    hidden, small = [e for e, n in shown.items() if n is None], {e for e, n in exact.items() if 1 <= n <= 4}
    assert set(shown) == set(exact) and small <= set(hidden) and all(shown[e] in (None, exact[e]) for e in exact)
    assert not solvable(rows, hidden) & small
    assert all(solvable(rows, [h for h in hidden if h != e]) & small for e in hidden if e not in small)


def test_empty_table(spark):
    assert publishable_crosstab(spark.createDataFrame([], "finding string, country string"), "finding", "country").count() == 0
