"""Near-duplicate embeddings by descent over a neighbour graph."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.tables import settle

#: Vectors that are compared with each other in one piece of work.
BLOCK = 512
NEIGHBOURS = 8
#: Neighbour lists grow up to this many times their first length; beyond it, comparing all vectors is the surer way.
_LENGTHENED = 4
_TABLES = 6
#: Neighbour lists count as settled when a round changes no more than this share of them.
_SETTLED = 0.001
#: Vectors with links that recall is measured on, and the draws of so many vectors made to find them.
_LINKED, _DRAWS, _DRAWN = 100, 16, 1024
#: Numbers in the vectors that one pass of the recall measurement asks about: 32 MB in double precision.
_QUERY_VALUES = 1 << 22


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equal-length vectors as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _gather(dealt: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of each block together as lists."""
    lists = [F.collect_list(c).alias(c) for c in ("id", "vector", "fresh")]
    return dealt.groupBy(*keys, "block").agg(*lists).where(F.size("id") > 1)


def _cell_blocks(cells: DataFrame) -> DataFrame:
    """Gather the vectors of each cell; a cell of more than a block of rows is dealt into several."""
    rows, keys = settle(cells), ["label", "cell"]
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = rows.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64("id", *keys), F.col("blocks")))
    return _gather(dealt.withColumn("fresh", F.lit(True)), keys)


def _neighbour_blocks(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Gather each vector (``pivot``) with its neighbours in both directions, if any of them is fresh.

    Only narrow rows are exchanged to find these; vectors join them afterwards.
    """

    def end(pivot: str, member: str, fresh: Column) -> Column:
        return F.struct(F.col(pivot).alias("pivot"), F.col(member).alias("id"), fresh.alias("fresh"))

    ends = graph.select(F.inline(F.array(end("a", "b", F.col("fresh")), end("b", "a", F.col("fresh")), end("a", "a", F.lit(False)))))
    sizes = ends.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max("fresh").alias("any")).where("any")
    around = ends.join(sizes, "pivot").groupBy("pivot", "id", "blocks").agg(F.max("fresh").alias("fresh"))
    dealt = around.join(vectors.select("id", "vector"), "id").withColumn("block", F.pmod(F.xxhash64("id", "pivot"), F.col("blocks")))
    return _gather(dealt, ["pivot"])


def _nearest_within(blocks: DataFrame, count: int) -> DataFrame:
    """The ``count`` most similar members of its own block for every member, from pairs with a fresh member."""

    def run(batches):
        for batch in batches:
            for ids, vectors, fresh in zip(*batch.columns):
                ids, rows, fresh = ids.values.to_numpy(), _matrix(vectors.values), fresh.values.to_numpy(zero_copy_only=False)
                cosine = rows @ rows.T
                cosine[np.ix_(~fresh, ~fresh)] = -2
                np.fill_diagonal(cosine, -2)
                k = min(count, len(ids) - 1)
                best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                near = np.take_along_axis(cosine, best, 1).ravel()
                found = near > -2
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, k)[found]), pa.array(ids[best].ravel()[found]), pa.array(near[found])],
                                                 ["a", "b", "cosine"])

    return blocks.select("id", "vector", "fresh").mapInArrow(run, "a long, b long, cosine double").withColumn("fresh", F.lit(True))


def _best(edges: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest neighbours of each vector; those that were in its list before are not fresh."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    # a pair's cosine may differ in its last bits between blocks
    edges = edges.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
    return settle(edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank"))


def _cells(vectors: DataFrame, size: int, largest_label: int, seed: int = 11) -> DataFrame:
    """Deal the vectors of each label into cells by random planes, several times over."""
    planes = max(1, math.ceil(math.log2(max(2, largest_label / (BLOCK / 4)))))
    directions = np.random.default_rng(seed).normal(size=(size, _TABLES, planes))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                side = np.einsum("nd,dtp->ntp", _matrix(batch.column(2)), directions) > 0
                cells = side @ (1 << np.arange(planes))
                for t in range(_TABLES):
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells[:, t] * _TABLES + t)], ["id", "label", "vector", "cell"])

    return vectors.select("id", "label", "vector").mapInArrow(run, "id long, label long, vector array<float>, cell long")


def _changed(graph: DataFrame) -> float:
    """The share of neighbours that were not in the lists before."""
    return graph.agg(F.avg(F.col("fresh").cast("int"))).first()[0] or 0.0


def _recall(vectors: DataFrame, roots: DataFrame, threshold: float) -> float:
    """The share of a vector's true links that lie within its component, as a mean over vectors that have links.

    ``_DRAWN`` vectors are drawn and compared with all others. If fewer than ``_LINKED`` of them
    have links, more are drawn, up to ``_DRAWS`` times as many, in as few passes over the table
    as their size allows. If links are rarer still, the mean is over those found.
    """
    placed = settle(vectors.join(roots, vectors.id == roots.node, "left")
                    .select("id", "label", "vector", F.coalesce("root", "id").alias("root"), F.xxhash64("id").alias("turn")))
    rest, shares, left, draw = placed, [], _DRAWS * _DRAWN, _DRAWN
    while left > 0 and len(shares) < _LINKED:
        asked = rest.orderBy("turn").limit(min(draw, left)).toArrow().combine_chunks()
        if not asked.num_rows:
            break
        ids, labels, own_roots = (asked[c].to_numpy() for c in ("id", "label", "root"))
        queries = _matrix(pa.concat_arrays(asked["vector"].chunks))

        def run(batches, ids=ids, labels=labels, own_roots=own_roots, queries=queries):
            for batch in batches:
                if not batch.num_rows:
                    continue
                own, label, root = (batch.column(i).to_numpy() for i in (0, 1, 3))
                rows = _matrix(batch.column(2))
                for kind in np.unique(label):
                    mine, theirs = np.flatnonzero(label == kind), np.flatnonzero(labels == kind)
                    for start in range(0, len(theirs), _DRAWN):
                        at = theirs[start:start + _DRAWN]
                        linked = (rows[mine] @ queries[at].T >= threshold) & (own[mine, None] != ids[at])
                        within = (linked & (root[mine, None] == own_roots[at])).sum(0)
                        some = linked.any(0)
                        yield pa.RecordBatch.from_arrays([pa.array(ids[at][some]), pa.array(linked.sum(0)[some]), pa.array(within[some])],
                                                         ["id", "links", "within"])

        true = placed.select("id", "label", "vector", "root").mapInArrow(run, "id long, links long, within long")
        shares += [r["share"] for r in true.groupBy("id").agg((F.sum("within") / F.sum("links")).alias("share")).collect()]
        rest, left = placed.where(F.col("turn") > asked["turn"][-1].as_py()), left - asked.num_rows
        draw = max(_DRAWN, _QUERY_VALUES // queries.shape[1])
    return sum(shares) / len(shares) if shares else 1.0


def _block_pairs(rows: DataFrame, key: str, size: int, *columns: str) -> DataFrame:
    """Deal the rows of each ``key`` into blocks of about ``size`` and gather every pair of blocks (``i`` and ``j``).

    Each of ``columns`` becomes a list, and ``own`` tells the block that each row comes from.
    """
    rows = settle(rows)
    sizes = settle(rows.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks")))
    dealt = rows.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .groupBy(key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .agg(*[F.collect_list(c).alias(c) for c in (*columns, "own")]))


def _compare_all(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that join all vectors of a label that are linked, from comparing each with every other.

    Within a pair of blocks each vector is joined to the smallest id it can reach there, so that
    a tight cluster makes no more rows than it has vectors.
    """

    def run(batches):
        for batch in batches:
            for ids, vectors in zip(*batch.columns):
                ids, rows = ids.values.to_numpy(), _matrix(vectors.values)
                linked = rows @ rows.T >= threshold
                np.fill_diagonal(linked, False)
                some = np.flatnonzero(linked.any(1))
                ids, linked = ids[some], linked[np.ix_(some, some)]
                roots, before = ids, None
                while before is None or (roots != before).any():
                    before, roots = roots, np.array([min(own, roots[row].min()) for own, row in zip(roots, linked)], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(roots)], ["a", "b"])

    return _block_pairs(vectors, "label", 4 * BLOCK, "id", "vector").select("id", "vector").mapInArrow(run, "a long, b long").where("a <> b").distinct()


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """How many rows each vector is linked to, over all pairs of blocks of its component."""
    pairs = _block_pairs(members, "root", BLOCK, "id", "vector", "copies")

    def run(batches):
        for batch in batches:
            for i, j, *lists in zip(*batch.columns):
                ids, vectors, copies, own = (x.values for x in lists)
                rows, own = _matrix(vectors), own.to_numpy()
                linked = rows @ rows.T >= threshold
                np.fill_diagonal(linked, False)
                if i.as_py() != j.as_py():
                    linked &= own[:, None] != own
                yield pa.RecordBatch.from_arrays([ids, pa.array(linked @ copies.to_numpy())], ["id", "links"])

    return pairs.select("i", "j", "id", "vector", "copies", "own").mapInArrow(run, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, every component a finite number."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(embeddings: DataFrame, threshold: float = 0.98, recall: float = 0.99) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Takes ``vec_id``, ``embedding`` and ``label``; returns, for every row, ``vec_id``,
    ``n_links`` and ``component_id``, the smallest id reachable by links. Equal vectors are
    searched once. A first neighbour graph comes from random cells. In each round the
    neighbours of a vector are compared with each other, but for pairs that were neighbours
    there before, and keep the nearest, until hardly any list changes. Some vectors are then compared with the whole table; if less than ``recall``
    of their links is found, rounds go on with longer lists, and if the longest do not suffice,
    all vectors of a label are compared. Links are then counted over whole components.

    Vectors that are null, zero, or hold a null or non-finite number link with nothing, nor do
    rows without a label or vectors of different lengths. Other columns are not read.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"), F.col("label").cast("long").alias("label"))
    rows = rows.withColumn("label", F.when(usable(F.col("vector")), F.col("label")))
    classes = settle(rows.where("label is not null and vec_id is not null").groupBy("label", "vector")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    components = []
    for size in [r[0] for r in classes.select(F.size("vector")).distinct().collect()]:
        vectors = classes.where(F.size("vector") == size)
        largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
        count = NEIGHBOURS
        graph = _best(_nearest_within(_cell_blocks(_cells(vectors, size, largest)), count), count)
        while True:
            found = _nearest_within(_neighbour_blocks(graph, vectors), count)
            graph = _best(graph.withColumn("fresh", F.lit(False)).union(found), count)
            if _changed(graph) > _SETTLED:
                continue
            roots = connected_components(graph.where(F.col("cosine") >= threshold))
            if _recall(vectors, roots, threshold) >= recall:
                break
            if count >= _LENGTHENED * NEIGHBOURS:
                roots = connected_components(_compare_all(vectors, threshold))
                break
            count *= 2
            graph = graph.withColumn("fresh", F.lit(True))
        components.append(roots)
    if not components:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    roots = reduce(DataFrame.union, components)
    counts = _link_counts(classes.join(roots, classes.id == roots.node).select("root", "id", "vector", "copies"), threshold)
    placed = settle(classes.join(roots, classes.id == roots.node, "left").join(counts, "id", "left")
                   .select("label", "vector", F.coalesce("root", "id").alias("component_id"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.join(placed, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
