"""A report per finding that follows record updates as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.sources.sinks import publish, read_current
from cohortkit.workspace import stored

IMAGE = ("patientid", "filename")
_TALLY = ["finding", "age"]
_VERSION = "received_at:timestamp_ntz, update_id:bigint, finding:string, age:int"


def _tallies(rows: DataFrame) -> DataFrame:
    """Records per finding and age: sums that can be added to and taken from."""
    return rows.groupBy(*_TALLY).agg(F.sum("n").alias("n")).where("n <> 0")


def start_report(records: DataFrame, state_dir: str, key: Sequence[str] = IMAGE) -> None:
    """Store what the report needs of ``records``, the metadata before any update."""
    session = records.sparkSession
    each = publish(records.groupBy(*key, *_TALLY).agg(F.count("*").alias("n")), f"{state_dir}/original")
    publish(_tallies(each), f"{state_dir}/tallies/0")
    publish(session.createDataFrame([], ", ".join([*[f"{k} string" for k in key], f"held struct<{_VERSION}>"])), f"{state_dir}/updated/0")


def follow_updates(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, key: Sequence[str] = IMAGE, trigger: dict | None = None) -> StreamingQuery:
    """Bring the report in ``state_dir`` up to date from the updates that land in ``source_dir``.

    Of an image's updates the latest received counts, then the one with the greatest number,
    in whatever order they arrive. A batch looks up the images it touches, takes their earlier
    records from the tallies and adds the new ones. It builds on the state before it only, so
    a batch that is repeated after a failure, or an update delivered twice, changes nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        session, names = batch.sparkSession, list(key)
        new = batch.groupBy(*names).agg(F.max_by(F.struct("received_at", "update_id", *_TALLY), F.struct("received_at", "update_id")).alias("new"))
        updated = read_current(session, f"{state_dir}/updated/{batch_id}")
        later = F.struct("new.received_at", "new.update_id") > F.struct("held.received_at", "held.update_id")
        wins = stored(new.join(updated, names, "left").where(F.col("held").isNull() | later))
        original = read_current(session, f"{state_dir}/original").join(wins.where("held is null"), names, "left_semi")
        changes = (wins.select("new.finding", "new.age", F.lit(1).alias("n"))
                   .union(wins.where("held is not null").select("held.finding", "held.age", F.lit(-1)))
                   .union(original.select(*_TALLY, -F.col("n"))))
        # State 0 is the metadata as it was; batch 0 makes state 1.
        publish(updated.join(wins, names, "left_anti").union(wins.select(*names, "new")), f"{state_dir}/updated/{batch_id + 1}")
        publish(_tallies(read_current(session, f"{state_dir}/tallies/{batch_id}").union(changes)), f"{state_dir}/tallies/{batch_id + 1}")
        publish(session.createDataFrame([(batch_id + 1,)], "state long"), f"{state_dir}/latest")

    updates = spark.readStream.schema(", ".join([*[f"{k} string" for k in key], _VERSION.replace(":", " ")])).parquet(source_dir)
    return updates.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start()


def read_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """Records and age mean, minimum and maximum per finding, after all updates followed so far."""
    try:
        latest = read_current(spark, f"{state_dir}/latest").first().state
    except FileNotFoundError:
        latest = 0
    tallies, aged = read_current(spark, f"{state_dir}/tallies/{latest}"), F.col("age").isNotNull()
    return tallies.groupBy("finding").agg(
        F.sum("n").alias("records"), F.try_divide(F.sum(F.col("age") * F.col("n")).cast("double"), F.sum(F.when(aged, F.col("n")))).alias("avg_age"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"))
