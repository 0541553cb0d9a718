"""Where jobs keep tables, checkpoints and exports.

Jobs write only below the shared folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. A local session without that setting gets a fresh
folder of its own, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PRODUCT_DIR = "cohortkit"

# Folders chosen for local sessions that name no checkpoint folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on first use in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder every executor can reach")
        key = sc.applicationId if sc is not None else "session"
        root = _LOCAL_ROOTS.get(key)
        if root is None:
            root = _LOCAL_ROOTS.setdefault(key, tempfile.mkdtemp(prefix="cohortkit-"))
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            pass
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared folder, where every later step reads them."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    Unlike the rows of ``stored``, these have the size of their files in later plans. A loop that
    joins its own earlier results needs that: the estimated size of a join is the product of its
    sides, so an estimate that is carried along doubles its digits in every pass.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str) -> str:
    """A stable location for a named output table; rerunning a job replaces it."""
    return os.path.join(shared_root(spark), _PRODUCT_DIR, "tables", name)


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for one run of a job (streaming state, staged inputs)."""
    return os.path.join(shared_root(spark), _PRODUCT_DIR, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
