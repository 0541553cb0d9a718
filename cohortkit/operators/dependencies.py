"""Columns whose value follows, with few exceptions, from one or two other columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import column
from cohortkit.workspace import stored

#: (first, second, dependent) by position; -1 stands for no column.
Rule = tuple[int, int, int]


def _dense(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _groups(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Small numbers, equal for rows that agree in both columns."""
    width = int(y.max()) + 1
    pairs = x * width + y
    return pairs if (int(x.max()) + 1) * width <= len(x) else _dense(pairs)


def _exceptions(groups: np.ndarray, dependent: np.ndarray) -> int:
    """Rows to remove so that equal groups have equal dependents: all but the most frequent value of each group."""
    height, width = int(groups.max()) + 1, int(dependent.max()) + 1
    if height * width <= 8 * len(groups):
        counts = np.bincount(dependent * height + groups, minlength=height * width)
        return len(groups) - int(counts.reshape(width, height).max(axis=0).sum())
    pairs = np.sort(groups * width + dependent)
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    group = pairs[starts] // width
    best = np.maximum.reduceat(np.diff(np.r_[starts, len(pairs)]), np.flatnonzero(np.r_[True, group[1:] != group[:-1]]))
    return len(pairs) - int(best.sum())


def _frequent_values(rows: DataFrame, width: int) -> list[np.ndarray]:
    """For each column, all values that fill more than one in 64 rows, and perhaps a few others."""
    columns = rows.select(*[F.col("codes")[c].alias(f"c{c}") for c in range(width)])
    return [np.array(values, np.int64) for values in columns.freqItems(columns.columns, 1 / 64).first()]


def _fewest_exceptions(rows: DataFrame, rules: list[Rule], frequent: list[np.ndarray], parts: range, of: int) -> dict[Rule, int]:
    """For every rule, a number of exceptions that these ``parts`` of the table, ``of`` so many, have at least.

    The exceptions of separate blocks of rows add up to no more than those of the table, so
    blocks are counted where they lie. Each row that a rule looks at is in one block only: with all
    rows that share its value in the first column of the determinant, or, where that value is
    frequent, in the second. So rare values are not torn apart. Rows with frequent values only are
    in blocks of any rows. For one rule, no row is in two parts, so the numbers of different parts
    add up as well. Columns that no rule of a block reads are sent as zeros, which take next to no room.
    """
    width = len(frequent)
    sides: dict[tuple[int, int], list[int]] = {}
    readers: defaultdict[int, set[int]] = defaultdict(set)
    for x, y, a in rules:
        sides.setdefault((x, y), []).append(a)
        for c in (x, y, a):
            readers[c] |= {-1, x, y}
    value = lambda c: F.col("codes")[c]
    rare = lambda c: ~value(c).isin(frequent[c].tolist()) if len(frequent[c]) else F.lit(True)
    among = lambda *key: F.pmod(F.xxhash64(*key), F.lit(of)).isin(list(parts))
    chosen = [F.when(among("codes"), F.lit(-1))]
    chosen += [F.when(among(F.lit(c), value(c)) & rare(c), F.lit(c)) for c in sorted({c for s in sides for c in s} - {-1})]
    dealt = rows.select(F.explode(F.array_compact(F.array(*chosen))).alias("family"), "codes")
    read = F.array(*[F.when(F.col("family").isin(sorted(readers[c])), value(c)).otherwise(0) for c in range(width)])
    dealt = dealt.select("family", F.when(F.col("family") >= 0, F.get("codes", F.col("family"))).alias("place"), read.alias("codes"))
    dealt = dealt.repartitionByRange("family", "place", F.xxhash64("codes")).sortWithinPartitions("family", "place")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[Rule] = Counter()
        for batch in batches:
            families = batch.column(0).to_numpy()
            table = batch.column(1).flatten().to_numpy().reshape(len(families), width)
            for family in np.unique(families).tolist():
                own = table[families == family].T
                block, often = [_dense(c) for c in own], [np.isin(c, f) for c, f in zip(own, frequent)]
                for (x, y), dependents in sides.items():
                    if family not in (-1, x, y):
                        continue
                    others = [c for c in ((x, y) if family < 0 else (x,) if family == y else ()) if c >= 0]
                    here = np.logical_and.reduce([often[c] for c in others]) if others else slice(None)
                    first, second = (block[c][here] if c >= 0 else np.zeros_like(block[0][here]) for c in (x, y))
                    if not len(first):
                        continue
                    groups = _groups(first, second)
                    if np.bincount(groups).max() > 1:
                        for a in dependents:
                            sums[x, y, a] += _exceptions(groups, block[a][here])
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*zip(*sums), sums.values())], ["x", "y", "a", "n"])

    found = dealt.select("family", "codes").mapInArrow(count, "x long, y long, a long, n long")
    return {(r.x, r.y, r.a): r.n for r in found.groupBy("x", "y", "a").agg(F.sum("n").alias("n")).collect()}


def _all_exceptions(rows: DataFrame, rules: list[Rule], width: int) -> dict[Rule, int]:
    """The exact number of exceptions to each rule, counted over all rows."""
    if not rules:
        return {}
    base = width + 1
    numbers = F.split(F.lit(",".join(str(((x + 1) * base + y + 1) * base + a) for x, y, a in rules)), ",").cast("array<int>")
    value = lambda at: F.when(at > 0, F.get("codes", at - 1))

    def cell(number):
        first, second = F.floor(number / base**2).cast("int"), (F.floor(number / base) % base).cast("int")
        return F.struct(number.alias("rule"), F.xxhash64(value(first), value(second)).alias("key"), F.get("codes", number % base).alias("dependent"))

    cells = rows.select(F.explode(F.transform(numbers, cell)).alias("c")).select("c.*")
    counts = cells.groupBy("rule", "key", "dependent").agg(F.count("*").alias("n"))
    groups = counts.groupBy("rule", "key").agg((F.sum("n") - F.max("n")).alias("n"))
    found = {r.rule: r.n for r in groups.groupBy("rule").agg(F.sum("n").alias("n")).collect()}
    return {(x, y, a): found.get(((x + 1) * base + y + 1) * base + a, 0) for x, y, a in rules}


def _single_exceptions(rows: DataFrame, x: int, dependents: list[int], frequent: np.ndarray) -> dict[Rule, int]:
    """The exact number of exceptions to the rules with one determining column.

    Only rows whose value in it occurs again are counted, since one that is alone with its value is
    no exception, and only the columns of these rules are moved.
    """
    rows = rows.select(F.array(*[F.col("codes")[c] for c in (x, *dependents)]).alias("codes"))
    value = F.col("codes")[0]
    often = value.isin(frequent.tolist()) if len(frequent) else F.lit(False)
    rare = rows.where(~often).withColumn("value", value)
    again = rare.groupBy("value").count().where("count > 1")
    sharing = rows.where(often).union(rare.join(again, "value", "left_semi").select("codes"))
    counts = _all_exceptions(sharing, [(0, -1, i) for i in range(1, len(dependents) + 1)], len(dependents) + 1)
    return {(x, -1, a): counts[0, -1, i] for i, a in enumerate(dependents, 1)}


def column_dependencies(df: DataFrame, most: float = 0.01, share: int = 2) -> DataFrame:
    """Find columns that one or two others determine, but for a share of ``most`` of the distinct rows.

    Returns ``column_1``, ``column_2`` (NULL for a single column), ``dependent`` and ``error``, the
    smallest share of rows to remove so that no exception is left. A rule is listed only if the
    dependent needs all of it: no single column of a pair is enough, and the dependent is not
    nearly constant. NULL equals NULL and NaN equals NaN.

    Most rules are ruled out by counts over blocks of rows, which can only be too low: all rules
    over few rows, and those still open over further rows, up to one in ``share``. What is left is
    counted over all rows. ``share`` changes the time taken and not the result. Values are compared by 64-bit hashes. What reaches the driver
    is one number per rule, however many rows there are.
    """
    names, width = df.columns, len(df.columns)
    rows = stored(df.select(F.array(*[F.xxhash64(column(n)) for n in names]).alias("codes")).distinct())
    total = rows.count()
    few = lambda n: n / total <= most
    found: dict[Rule, int] = {}
    if total:
        frequent = _frequent_values(rows, width)
        sides = [(-1, -1), *((x, -1) for x in range(width)), *combinations(range(width), 2)]
        rules = [(*s, a) for s in sides for a in range(width) if a not in s]

        least: Counter[Rule] = Counter()

        def possible(rules: list[Rule], parts: range) -> list[Rule]:
            if rules:
                least.update(_fewest_exceptions(rows, rules, frequent, parts, 8 * share))
            return [rule for rule in rules if few(least[rule])]

        rules = possible(possible(rules, range(1)), range(1, 4))
        constant = {a for (*_, a), n in _all_exceptions(rows, [r for r in rules if r[0] < 0], width).items() if few(n)}
        rules = [r for r in rules if r[0] >= 0 and r[2] not in constant]
        for x in sorted({x for x, y, _ in rules if y < 0}):
            single = _single_exceptions(rows, x, [a for first, y, a in rules if (first, y) == (x, -1)], frequent[x])
            found |= {rule: n for rule, n in single.items() if few(n)}
        pairs = [(x, y, a) for x, y, a in rules if y >= 0 and (x, -1, a) not in found and (y, -1, a) not in found]
        found |= {rule: n for rule, n in _all_exceptions(rows, possible(pairs, range(4, 8)), width).items() if few(n)}
    listed = [(names[x], names[y] if y >= 0 else None, names[a], n / total) for (x, y, a), n in sorted(found.items())]
    return df.sparkSession.createDataFrame(listed, "column_1 string, column_2 string, dependent string, error double")
