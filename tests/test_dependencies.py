from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cohortkit.jobs.profiling import column_dependencies as metadata_dependencies
from cohortkit.operators import dependencies
from cohortkit.operators.dependencies import column_dependencies
from plain_tables import rows as rows_of


def plain(rows, names, most=0.01):
    """Every determinant against every column, row by row."""
    rows = list({tuple("NaN" if v != v else v for v in r) for r in rows})

    def error(sides, dependent):
        groups = defaultdict(Counter)
        for row in rows:
            groups[tuple(row[s] for s in sides)][row[dependent]] += 1
        return sum(sum(g.values()) - max(g.values()) for g in groups.values()) / len(rows)

    found = {}
    for a in range(len(names)):
        others = [c for c in range(len(names)) if c != a]
        if error((), a) <= most:
            continue
        enough = {x for x in others if error((x,), a) <= most}
        found |= {(names[x], None, names[a]): error((x,), a) for x in enough}
        for pair in combinations([c for c in others if c not in enough], 2):
            if error(pair, a) <= most:
                found[names[pair[0]], names[pair[1]], names[a]] = error(pair, a)
    return found


def listed(df):
    return {(r.column_1, r.column_2, r.dependent): r.error for r in df.collect()}


@pytest.mark.parametrize("share", [1, 3])
def test_equals_a_plain_search(spark, share):
    nan = float("nan")
    rows = [(i % 7, i % 5, (i % 7) * (i % 5) % 6, "n" if i % 7 < 3 else None, nan if i % 5 else 1.0, "same", i // 2, i) for i in range(400)]
    rows += [(1, 1, 5, "n", nan, "same", 900, 900), (1, 1, 5, "n", nan, "other", 901, 901)] * 2  # exceptions, and repeated rows
    df = spark.createDataFrame(rows, "a int, b int, product int, letter string, number double, constant string, half int, `a.row` int")
    found = listed(column_dependencies(df, share=share))
    assert found == plain(rows, df.columns)
    assert found["a", "b", "product"] == 2 / 402 and ("a", None, "letter") in found
    assert not any("constant" == dependent for *_, dependent in found)


def test_small_tables(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert column_dependencies(df).count() == 0
    assert column_dependencies(df.limit(0)).count() == 0


def test_exact_counts_read_few_rows(spark, monkeypatch):
    read, count = [], dependencies._all_exceptions
    monkeypatch.setattr(dependencies, "_all_exceptions", lambda rows, rules, width: read.append(len(rules) and rows.count() * len(rules)) or count(rows, rules, width))
    rows = [(max(i, 20), i * i % 7, i * 5 % 11, i // 3 % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "key int, a int, b int, c int")
    found = listed(column_dependencies(df))
    assert found == plain(rows, df.columns) and ("key", None, "a") in found
    assert sum(read) < len(rows)


def test_metadata(spark, small_dir):
    rows = rows_of(small_dir, "xray_metadata")
    assert listed(metadata_dependencies(spark, small_dir)) == plain([tuple(r.values()) for r in rows], list(rows[0]))


def test_no_rows_are_counted_again(spark, monkeypatch):
    counted, count = [], dependencies._fewest_exceptions
    monkeypatch.setattr(dependencies, "_fewest_exceptions", lambda *given: counted.append(count(*given)) or counted[-1])
    # One in 128 rows breaks the rule, so few that no pass rules it out.
    rows = [(i % 300, i % 7, (i % 300 + i % 7) % 5 if i % 128 else 9, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "a int, b int, c int, id int")
    found = listed(column_dependencies(df, share=1))
    assert found == plain(rows, df.columns)
    passes = [least.get((0, 1, 2), 0) for least in counted]
    assert len(passes) == 3 and 0 < sum(passes) <= round(found["a", "b", "c"] * len(rows))
