"""Cross-tabs that can be published without giving small counts away."""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where all totals lead: nothing adds them up.
_OUTSIDE = ("outside", None)


def _bridges(edges: set[tuple]) -> set[tuple]:
    """Edges on no cycle. A hidden number can be worked out from the published ones if and only if its edge is one."""
    around = defaultdict(list)
    for e in edges:
        around[e[0]].append((e[1], e))
        around[e[1]].append((e[0], e))
    order, low, found = {}, {}, set()
    for start in around:
        if start in order:
            continue
        order[start] = low[start] = len(order)
        stack = [(start, None, iter(around[start]))]
        while stack:
            node, came, rest = stack[-1]
            for other, e in rest:
                if e == came:
                    continue
                if other in order:
                    low[node] = min(low[node], order[other])
                else:
                    order[other] = low[other] = len(order)
                    stack.append((other, e, iter(around[other])))
                    break
            else:
                stack.pop()
                if came:
                    up = stack[-1][0]
                    low[up] = min(low[up], low[node])
                    if low[node] > order[up]:
                        found.add(came)
    return found


def _detour(edge: tuple, numbers: dict[tuple, int], around: dict, hidden: set[tuple]) -> list[tuple]:
    """The way between the ends of ``edge`` that leaves it out and hides the fewest further records."""
    start, end = edge
    best, heap, count = {start: 0}, [(0, 0, start, [])], 0
    while heap:
        cost, _, node, way = heapq.heappop(heap)
        if node == end:
            return way
        for other, e in around[node]:
            further = cost + (0 if e in hidden else numbers[e] + 1)
            if e != edge and further < best.get(other, further + 1):
                best[other], count = further, count + 1
                heapq.heappush(heap, (further, count, other, [*way, e]))
    raise ValueError("a table without totals cannot hide a count")


def hidden_numbers(numbers: dict[tuple, int], smallest: int) -> set[tuple]:
    """Which numbers to hide so that none from 1 to below ``smallest`` is known or can be worked out.

    Each number is an edge of a graph: a cell joins its row and its column, a total joins its
    row or column to the outside. Numbers add up at every row and column, so a hidden one is
    safe as long as it lies on a cycle of hidden ones. Cycles are closed where records are
    few; then every further number that is not needed is published again, the largest first.
    """
    small = {e for e, n in numbers.items() if 0 < n < smallest}
    around = defaultdict(list)
    for e in numbers:
        around[e[0]].append((e[1], e))
        around[e[1]].append((e[0], e))
    hidden = set(small)
    while open_ends := sorted(_bridges(hidden) & small, key=repr):
        hidden.update(_detour(open_ends[0], numbers, around, hidden))
    for e in sorted(hidden - small, key=lambda e: (-numbers[e], repr(e))):
        if not _bridges(hidden - {e}) & small:
            hidden.remove(e)
    if _bridges(hidden) & small:
        raise RuntimeError("a small count could be worked out")
    return hidden


def publishable_crosstab(records: DataFrame, row: str, col: str, smallest: int = 5) -> DataFrame:
    """Count records by two columns, with small counts hidden and others where sums would reveal them.

    One row per combination of a value of ``row`` and one of ``col``, NULL a value, with
    ``records``, ``{row}_total`` and ``{col}_total``. Counts of 1 to below ``smallest`` are
    NULL. Counting is distributed; only the finished table, as large as the two vocabularies,
    is checked on the driver.
    """
    counts = {(r[0], r[1]): r[2] for r in records.groupBy(row, col).agg(F.count("*")).collect()}
    rows, cols = ({k[i] for k in counts} for i in (0, 1))
    numbers = {(("row", a), ("col", b)): counts.get((a, b), 0) for a in rows for b in cols}
    numbers |= {(("row", a), _OUTSIDE): sum(counts.get((a, b), 0) for b in cols) for a in rows}
    numbers |= {(("col", b), _OUTSIDE): sum(counts.get((a, b), 0) for a in rows) for b in cols}
    shown = dict(numbers) | dict.fromkeys(hidden_numbers(numbers, smallest))
    table = [(a, b, shown[("row", a), ("col", b)], shown[("row", a), _OUTSIDE], shown[("col", b), _OUTSIDE]) for a in rows for b in cols]
    types = {f.name: f.dataType.simpleString() for f in records.schema}
    return records.sparkSession.createDataFrame(table, f"`{row}` {types[row]}, `{col}` {types[col]}, records long, `{row}_total` long, `{col}_total` long")
