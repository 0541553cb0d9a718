from datetime import datetime

from cohortkit.streaming.jobs import run_to_end
from cohortkit.streaming.live_report import follow_updates, read_report, start_report


def test_follows_late_and_repeated_updates(spark, tmp_path):
    landing, state, checkpoint = (str(tmp_path / p) for p in ("landing", "state", "checkpoint"))
    start_report(spark.createDataFrame([("p", "1", "A", 40), ("p", "1", "A", 41), ("q", "2", "A", None), ("r", "3", None, 7)], "patientid string, filename string, finding string, age int"), state)
    report = lambda: {r.finding: tuple(r)[1:] for r in read_report(spark, state).collect()}
    assert report() == {"A": (3, 40.5, 40, 41), None: (1, 7.0, 7, 7)}

    def land(*updates):
        rows = [(i, datetime(2021, 1, day), *rest) for i, day, *rest in updates]
        spark.createDataFrame(rows, "update_id long, received_at timestamp_ntz, patientid string, filename string, finding string, age int").write.mode("append").parquet(landing)
        run_to_end(follow_updates(spark, landing, state, checkpoint))

    land((5, 9, "p", "1", "B", 50), (6, 9, "p", "1", "B", 51), (1, 2, "new", "1", "A", 20))
    assert report() == {"A": (2, 20.0, 20, 20), "B": (1, 51.0, 51, 51), None: (1, 7.0, 7, 7)}
    # An earlier version that arrives late, one delivered twice, and a last record that leaves its finding.
    land((2, 3, "p", "1", "C", 1), (6, 9, "p", "1", "B", 51), (7, 10, "r", "3", "A", 8))
    assert report() == {"A": (3, 14.0, 8, 20), "B": (1, 51.0, 51, 51)}
