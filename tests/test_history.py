"""Record versions against plain Python versions, on tables with NULLs and repeats."""

from collections import Counter, defaultdict
from datetime import datetime

from cohortkit.jobs import records
from cohortkit.operators.history import latest_versions, version_history
from cohortkit.sources.sinks import publish, read_current
from plain_tables import rows, same


def versions(folder):
    """Every version as (record, valid_from, valid_to)."""
    table, updates = rows(folder, "xray_metadata"), defaultdict(dict)
    for u in sorted(rows(folder, "record_updates"), key=lambda u: u["update_id"]):
        updates[u["patientid"], u["filename"]][u["received_at"]] = {c: u[c] for c in table[0]}
    out = [(r, None, min(updates[r["patientid"], r["filename"]], default=None)) for r in table]
    for own in updates.values():
        times = sorted(own)
        out += [(own[t], t, after) for t, after in zip(times, [*times[1:], None])]
    return out


def counted(found):
    return Counter(tuple(map(same, r)) for r in found)


def test_record_history_and_updated_table(spark, odd_dir):
    wanted = versions(odd_dir)
    assert counted(records.record_history(spark, odd_dir).collect()) == counted((*r.values(), a, b) for r, a, b in wanted)
    assert counted(records.apply_record_updates(spark, odd_dir).collect()) == counted(r.values() for r, _, end in wanted if end is None)


def test_findings_as_reported(spark, odd_dir):
    received = [u["received_at"] for u in rows(odd_dir, "record_updates")]
    months = range(min(received).year * 12 + min(received).month - 1, max(received).year * 12 + max(received).month + 1)
    found = Counter()
    for m in months:
        moment = datetime(m // 12, m % 12 + 1, 1)
        found.update((moment.date(), r["finding"]) for r, begin, end in versions(odd_dir) if (begin is None or begin <= moment) and (end is None or end > moment))
    assert {(r.as_of, r.finding): r.records for r in records.findings_as_reported(spark, odd_dir).collect()} == found


def test_updates_at_a_month_start_and_keys_with_null(spark):
    table = spark.createDataFrame([("a", None, 1), ("b", "x", 2), ("b", "x", 2)], "k string, l string, v int")
    late, early = datetime(2021, 2, 1), datetime(2021, 1, 5)
    updates = spark.createDataFrame([("a", None, 7, late, 1), ("a", None, 8, late, 2), ("c", "y", None, early, 3)], "k string, l string, v int, received_at timestamp_ntz, update_id long")
    once = latest_versions(table, updates, ["k", "l"])
    wanted = {("a", None, 8): 1, ("b", "x", 2): 2, ("c", "y", None): 1}
    assert counted(once.collect()) == counted(latest_versions(once, updates, ["k", "l"]).collect()) == wanted
    assert counted(version_history(table, updates, ["k", "l"]).collect()) == {("a", None, 1, None, late): 1, ("a", None, 8, late, None): 1, ("b", "x", 2, None, None): 2, ("c", "y", None, early, None): 1}


def test_a_failed_job_leaves_the_published_table(spark, tmp_path):
    path = str(tmp_path / "table")
    first = publish(spark.range(3), path)
    try:
        publish(spark.range(2).selectExpr("raise_error('stop') AS id"), path)
    except Exception as error:
        assert "stop" in str(error)
    assert read_current(spark, path).count() == 3
    publish(spark.range(5), path)
    assert (read_current(spark, path).count(), first.count()) == (5, 3)
