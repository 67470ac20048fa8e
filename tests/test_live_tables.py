"""Live sessions and the expiring table, cut into batches in different ways.

The records are made up for the test, late, repeated and impossible ones included."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chronolog.sources.tables import LOG_SCHEMA, UPDATES_SCHEMA
from chronolog.streaming.expiring_table import ExpiringTable, run_expiring_table
from chronolog.streaming.session_stream import LiveSessions, SessionConfig, run_sessions

START = datetime(2026, 3, 1)
T0 = int(START.timestamp() * 1000)


def _new(kind):
    return tempfile.mkdtemp(prefix=f"chronolog-{kind}-")


def _in_batches(job, df, column, ends):
    low = -1
    for i, end in enumerate(ends):
        job.process(df.filter(F.col(column).between(low + 1, end)), i)
        low = end
    return job


def _log(spark, *rows):
    """Rows of (seq, arrival in seconds, key, event time in ms after the start, or an exact one)."""
    made = [(i, 0, i, START + timedelta(seconds=s), k, t if t is None or abs(t) > 2**40 else T0 + t, None, "c", 0) for i, s, k, t in rows]
    return spark.createDataFrame(made, LOG_SCHEMA)


def test_a_late_record_joins_two_sessions_and_takes_one_back(spark):
    root = _new("sessions")
    sessions = lambda job: {(r["row_key"], r["session_start"] - T0, r["session_end"] - T0, r["records"]) for r in job.sessions().collect()}
    land = lambda df: df.coalesce(1).write.mode("append").parquet(f"{root}/log")
    land(_log(spark, (0, 1, "k", 0), (1, 8, "k", 8000), (2, 8, "other", 8000), (3, 9, None, 9000), (4, 9, "k", None)))
    job = run_sessions(spark, f"{root}/log", f"{root}/out")
    assert sessions(job) == {("k", 0, 5000, 1), ("k", 8000, 13000, 1), ("other", 8000, 13000, 1)}
    land(_log(spark, (5, 10, "k", 4000), (6, 11, "k", 13000)))  # the last one starts a new session
    job = run_sessions(spark, f"{root}/log", f"{root}/out")
    assert sessions(job) == {("k", 0, 13000, 3), ("k", 13000, 18000, 1), ("other", 8000, 13000, 1)}
    changes = job.changelog().filter("batch_id = 1").collect()
    assert {(r["session_start"] - T0, r["deleted"]) for r in changes} == {(0, False), (8000, True), (13000, False)}
    run_sessions(spark, f"{root}/log", f"{root}/out")
    assert job.changelog().count() == 6  # nothing new, nothing repeated
    assert {r["status"]: r["records"] for r in job.gate_counts().collect()} == {"kept": 5, "set_aside": 2}


def test_sessions_dont_depend_on_the_batches(spark):
    r = random.Random(4)
    rows = [(i, i, r.choice("ab"), r.choice([1000 * i - r.randrange(90_000), -(2**63), 2**63 - 1])) for i in range(250)]
    rows[0] = (0, 0, "a", 0)
    df, cfg = _log(spark, *rows), SessionConfig(gap_ms=5000, grace_ms=60_000)
    kept, newest = {"a": [], "b": []}, None
    for i, s, key, t in rows:
        if abs(t) < 2**40 and (newest is None or t >= newest - cfg.grace_ms):
            kept[key].append(t)
            newest = t if newest is None else max(t, newest)
    expected = set()
    for key, times in kept.items():
        times.sort()
        starts = [i for i, t in enumerate(times) if i == 0 or t - times[i - 1] >= cfg.gap_ms] + [len(times)]
        expected |= {(key, times[i] + T0, times[j - 1] + T0 + cfg.gap_ms, j - i) for i, j in zip(starts, starts[1:])}
    for ends in ([249], [30, 31, 120, 249]):
        job = _in_batches(LiveSessions(spark, _new("sessions"), cfg), df, "seq", ends)
        assert {tuple(x) for x in job.sessions().collect()} == expected
    assert job.state.latest("open", 3, df.sparkSession.read.parquet(job.state.path("open", 3)).schema).count() < len(expected)


def _updates(spark, rows):
    """Rows of (partition, offset, key, event time in seconds, or None for a tombstone)."""
    made = [(k, p, o, START + timedelta(days=1), None, None if t is None else (t if abs(t) > 2**40 else T0 + 1000 * t, "c", o, None)) for p, o, k, t in rows]
    return spark.createDataFrame(made, UPDATES_SCHEMA)


def _replayed(rows, keep):
    """Every change in order, found by going through the updates one by one."""
    changes, live, now = set(), {}, {}
    for p, o, key, t in sorted(set(rows), key=lambda x: x[:2]):
        if t is None:
            if live.pop((p, key), None) is not None:
                changes.add((p, key, o, "tombstone"))
            continue
        if t > 2**40:
            continue
        now[p] = max(t, now.get(p, t))
        if t >= now[p] - keep:
            live[p, key] = t
            changes.add((p, key, o, "value"))
        for (q, k), value in list(live.items()):
            if q == p and value < now[p] - keep:
                del live[q, k]
                changes.add((q, k, o, "expired"))
    return changes, live


def test_every_change_of_the_expiring_table(spark):
    r = random.Random(5)
    rows = [(r.randrange(2), o, r.choice("abcdef"), r.choice([o - r.randrange(60)] * 6 + [None, 2**63 - 1])) for o in range(300)]
    rows += rows[40:50] + rows[200:205]  # exported twice
    changes, live = _replayed(rows, 40)
    assert {c[3] for c in changes} == {"value", "tombstone", "expired"}
    df = _updates(spark, rows)
    for ends in ([299], [10, 100, 101, 299]):
        job = _in_batches(ExpiringTable(spark, _new("expiring"), keep_ms=40_000), df, "log_offset", ends)
        found = [(x["log_partition"], x["row_key"], x["log_offset"], x["change"]) for x in job.changelog().collect()]
        assert len(found) == len(set(found)) and set(found) == changes
        table = {(x["log_partition"], x["row_key"]): None if x["deleted"] else (x["event_time"] - T0) // 1000 for x in job.table().collect()}
        assert table == {c[:2]: live.get(c[:2]) for c in changes}


def test_the_expiring_table_goes_on_after_a_stop(spark):
    root = _new("expiring")
    for part in ([(0, 1, "a", 0), (0, 2, "b", 3000)], [(0, 2, "b", 3000), (0, 3, "c", 3601)], []):
        if part:
            _updates(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/log")
        job = run_expiring_table(spark, f"{root}/log", f"{root}/out")
    found = sorted((x["row_key"], x["log_offset"], x["change"]) for x in job.changelog().collect())
    assert found == [("a", 1, "value"), ("a", 3, "expired"), ("b", 2, "value"), ("c", 3, "value")]
