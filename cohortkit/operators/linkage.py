"""Groups of ids that belong together, and members that groups share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.workspace import stored, written


def smallest_linked(links: DataFrame) -> DataFrame:
    """For every ``id`` in ``a`` or ``b`` of ``links``, the smallest one (``root``) that links lead to, itself included.

    In every pass an id takes the smallest label among its neighbours, hands it to the id that
    was its label so far, and then follows that label's own label. Whole groups so join at once,
    and long chains take few passes. Links and labels are stored between passes and never leave
    the executors; that also lets Spark split the join of an id with very many links. Links with
    a NULL end are ignored.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("root")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        own = F.struct("id", F.col("root").alias("was"), F.least("root", "near").alias("via"))
        handed = F.struct(F.col("root").alias("id"), F.lit(None).alias("was"), F.col("near").alias("via"))
        offers = labels.join(near, "id").select(F.inline(F.array(own, handed))).where("was is not null or via < id")
        closer = offers.groupBy("id").agg(F.max("was").alias("was"), F.min("via").alias("via"))
        onward = labels.select(F.col("id").alias("via"), F.col("root").alias("onward"))
        moved = written(closer.join(onward, "via").select("id", "was", F.least("via", "onward").alias("root")), "labels")
        labels = moved.select("id", "root")
        if moved.where("was <> root").isEmpty():
            return labels


def linked_groups(links: DataFrame) -> DataFrame:
    """The groups that links (columns ``a`` and ``b``) join, directly or through others.

    Returns ``id``, ``group_id`` (the group's smallest id) and ``group_size``.
    """
    labels = smallest_linked(links.where("a <> b")).withColumnRenamed("root", "group_id")
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("id", "group_id", "group_size")


def neighbour_links(records: DataFrame, value: str, most_apart: int = 1) -> DataFrame:
    """Links that join all ids with the same ``block`` and values at most ``most_apart`` apart.

    ``records`` has ``id``, ``block`` and the integer ``value``. Each id is linked to the
    smallest id of its block and value, and these smallest ids to each other, which joins the
    same groups as all pairs would with no more links than rows.
    """
    rows = records.where(F.col("id").isNotNull() & F.col("block").isNotNull() & F.col(value).isNotNull()).select("id", "block", F.col(value).alias("value")).distinct()
    firsts = rows.groupBy("block", "value").agg(F.min("id").alias("first"))
    own = rows.join(firsts, ["block", "value"]).select(F.col("first").alias("a"), F.col("id").alias("b"))
    near = firsts.select("block", F.col("first").alias("a"), F.explode(F.sequence(F.col("value") + 1, F.col("value") + most_apart)).alias("value"))
    return own.union(near.join(firsts, ["block", "value"]).select("a", F.col("first").alias("b"))).where("a <> b")


#: Entries of a sketch, as a power of two. Larger unions are estimated with a standard error of about 0.55 %.
SKETCH_ENTRIES = 15


def shared_members(df: DataFrame, group: str, member: str) -> DataFrame:
    """Estimates for every two groups: members of both, and members of at least one.

    Returns ``a`` and ``b`` (the smaller first), ``approx_shared`` and ``approx_either``. Rows
    without a group or member are left out. Each group is summed up in one sketch of bounded
    size in a single pass; pairs compare sketches, not members.
    """
    sketches = stored(df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("name")).agg(F.theta_sketch_agg(member, SKETCH_ENTRIES).alias("sketch")))
    a, b = (sketches.select(F.col("name").alias(n), F.col("sketch").alias(f"_{n}")) for n in ("a", "b"))
    either = F.theta_sketch_estimate(F.theta_union("_a", "_b", SKETCH_ENTRIES))
    both = F.theta_sketch_estimate(F.theta_intersection("_a", "_b"))
    return a.join(b, F.col("a") < F.col("b")).select("a", "b", F.least(both, either).alias("approx_shared"), either.alias("approx_either"))
