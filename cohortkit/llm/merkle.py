"""A Merkle manifest: one digest for a whole table, and a short proof for each of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortkit.functions.columns import column
from cohortkit.llm.tables import settle
from cohortkit.operators.ordering import sort_with_positions

#: Nodes that one parent covers.
FAN = 3


def row_leaf(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to. A changed leaf leads to another root."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s.before, digest, s.after), 256))


def _bucket(level: int) -> Column:
    """The number of the run that a node of ``level`` belongs to."""
    return F.floor(F.col("first") / FAN ** (level + 1)).cast("long").alias("bucket")


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes above ``level``: each covers the intervals of a run of nodes and hashes their digests.

    A tree with a single node left keeps its digest.
    """
    runs = nodes.groupBy("tree", "size", _bucket(level)).agg(F.array_sort(F.collect_list(F.struct("first", "last", "digest"))).alias("members"))
    digest = F.when(F.col("size") > FAN**level, F.sha2(F.array_join("members.digest", ""), 256)).otherwise(F.col("members")[0].digest)
    return runs.select("tree", "size", F.col("members")[0].first.alias("first"), F.element_at("members", -1).last.alias("last"), "members", digest.alias("digest"))


def _hand_down(above: DataFrame, nodes: DataFrame, level: int) -> DataFrame:
    """Give each node of ``level`` the path of the node that contains it, with its own siblings in front.

    Siblings are what is left of the parent's interval without the node's own.
    """
    parents = above.select(F.col("tree").alias("_tree"), _bucket(level).alias("_bucket"), F.col("first").alias("_first"), F.col("last").alias("_last"),
                           F.col("members").alias("_members"), "path", "subroot")
    inside = (F.col("_first") <= F.col("first")) & (F.col("last") <= F.col("_last"))
    joined = nodes.withColumn("bucket", _bucket(level)).join(parents, (F.col("tree") == F.col("_tree")) & (F.col("bucket") == F.col("_bucket")) & inside)
    before = F.filter("_members", lambda m: m.last <= F.col("first"))
    after = F.filter("_members", lambda m: m.first >= F.col("last"))
    step = F.struct(F.array_join(before.digest, "").alias("before"), F.array_join(after.digest, "").alias("after"))
    path = F.when(F.col("size") > FAN**level, F.concat(F.array(step), "path")).otherwise(F.col("path"))
    return joined.select(*nodes.columns, path.alias("path"), "subroot")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, from the leaves to one node a tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while FAN ** (len(levels) - 1) < largest:
        levels.append(settle(_parents(levels[-1], len(levels) - 1)))
    return levels


def merkle_manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Join the leaves of each group to a tree, and the trees' roots to one more.

    ``leaves`` has a ``digest`` and any further columns; leaves are ordered by ``key`` within
    their group, equal keys by digest, and groups by name with null first. Every node is
    labelled with the interval of leaf ranks that it covers. Returns every row with
    ``subroot`` (the group's root), ``root`` and ``path``: for each level the digests
    ``before`` and ``after`` the row's own, as ``fold`` takes them. Columns of ``leaves``
    with these names are replaced. No group or level meets in one task: rows are ranked by
    partition counts, and a node is joined to its own parent only. An empty table gives an
    empty result.
    """
    carried = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select(F.struct(*map(column, carried)).alias("row"), column(group).alias("group"), "digest", column(key).alias("key"))
    ranked = sort_with_positions(rows, [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")], "position").drop("key")
    ranked = settle(ranked.withColumn("part", F.spark_partition_id()))
    # One row per group and partition, so a large group is counted and joined in pieces.
    own = Window.partitionBy("group")
    pieces = (ranked.groupBy("group", "part").agg(F.min("position").alias("begin"), F.count("*").alias("rows"))
              .select(F.col("group").alias("_group"), F.col("part").alias("_part"), F.min("begin").over(own).alias("tree"), F.sum("rows").over(own).alias("size")))
    trees = ranked.join(pieces, F.col("group").eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
    rank = F.col("position") - F.col("tree")
    bottom = settle(trees.select("tree", "size", rank.alias("first"), (rank + 1).alias("last"), "digest", "row"))
    levels = _grown(bottom)

    roots = sort_with_positions(levels[-1].select(F.col("tree").alias("name"), "digest"), [F.col("name")], "position")
    last = F.col("position")
    upper = _grown(settle(roots.select(F.lit(0).alias("tree"), F.lit(roots.count()).alias("size"), (last - 1).alias("first"), last.alias("last"), "digest", "name")))
    top = upper[-1].select("digest").first()
    paths = upper[-1].withColumns({"path": F.array().cast("array<struct<before:string,after:string>>"), "subroot": F.lit("")})
    for level in range(len(upper) - 2, -1, -1):
        paths = _hand_down(paths, upper[level], level)

    down = levels[-1].join(paths.select(F.col("name").alias("tree"), "path"), "tree").withColumn("subroot", F.col("digest"))
    for level in range(len(levels) - 2, -1, -1):
        down = _hand_down(down, levels[level], level)
    return down.select("row.*", "subroot", F.lit(top and top[0]).cast("string").alias("root"), "path")
