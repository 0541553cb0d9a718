from collections import Counter

import numpy as np
import pytest

from cohortkit.llm.sharding import shard_counts, shuffle_into_shards


def matrix(sizes, n_shards, seed):
    starts = np.cumsum([0, *sizes]).tolist()
    return np.array([shard_counts(starts, n_shards, seed, p) for p in range(len(sizes))])


@pytest.mark.parametrize("sizes", [[5, 0, 17, 3], [25], [0, 0, 1], [4 * 10**9, 7, 10**10, 0, 3 * 10**9]])
def test_matrix_is_exact(sizes):
    found = matrix(sizes, 4, seed=1)
    assert found.min() >= 0 and found.sum(axis=1).tolist() == sizes
    assert np.ptp(found.sum(axis=0)) <= 1


def test_matrix_has_the_law_of_a_full_shuffle():
    drawn = np.array([matrix([10, 20, 10], 4, seed=s) for s in range(3000)])
    assert np.allclose(drawn.mean(axis=0), [[2.5] * 4, [5] * 4, [2.5] * 4], atol=0.15)
    # A hypergeometric count: 10 of 40 rows fall on 10 places.
    assert np.allclose(drawn[:, [0, 2]].var(axis=0), 10 * 0.25 * 0.75 * 30 / 39, atol=0.15)


def test_every_row_gets_one_slot(spark):
    rows = [(i % 50, None if i % 7 == 0 else f"t{i}", "old") for i in range(1003)]
    dealt = shuffle_into_shards(spark.createDataFrame(rows, "id long, text string, shard string").repartition(5), 8).collect()
    slots = {s: sorted(r.slot for r in dealt if r.shard == s) for s in range(8)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.id, r.text) for r in dealt) == Counter((a, b) for a, b, _ in rows)


def test_empty_table_and_fewer_rows_than_shards(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "id long"), 8).count() == 0
    assert shuffle_into_shards(spark.range(3), 8).count() == 3
