"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortkit.operators.linkage import smallest_linked


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a`` and ``b``) with its component.

    Returns ``node`` and ``root``, the smallest node reachable from it. Links with a null end are
    ignored; an empty table gives an empty result.
    """
    return smallest_linked(links).withColumnRenamed("id", "node")
