"""Tables that follow their logs: rows taken in piece by piece settle on the same result.

The records are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chronolog.plans import landing_queries as landing
from chronolog.sources.tables import LOG_SCHEMA, feed_lines
from chronolog.streaming.asof_stream import LiveJoin, LiveJoinConfig, tagged_streams
from chronolog.streaming.reconcile import reconcile
from chronolog.streaming.value_table import LiveValueTable
from compare import assert_same

START = datetime(2026, 3, 1)


def _log(spark, *rows):
    """Records (seq, arrival second, key, event time in ms, channel, value)."""
    made = [(i, 0, i, START + timedelta(seconds=s), k, t, None, c, v) for i, s, k, t, c, v in rows]
    return spark.createDataFrame(made, LOG_SCHEMA)


def test_landing_files_update_only_what_they_reach(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed, root = feed_lines(spark, data), tempfile.mkdtemp(prefix="chronolog-landing-")
    half = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    first = landing.land(spark, feed.filter(half), root).count()
    assert first == landing.joined_table(spark, root).count() > 0
    later = landing.land(spark, feed, root)
    known = feed.filter(half).select("source_file", "line_no").distinct()
    assert later.join(known, ["source_file", "line_no"]).count() < first
    assert_same(landing.joined_table(spark, root), data, landing.LANDING_TO_LATEST_SQL)
    assert landing.land(spark, feed, root).count() == 0


def test_value_table_writes_every_change_in_order(spark):
    """However the records are cut into batches."""
    lefts = [(1, 1, "a", 5000, "c", 10), (2, 4, "b", 5000, "c", None), (3, 5, "a", 7000, None, 1), (4, 6, "a", 5900, "d", 3)]
    rights = [(11, 2, "x", 4500, "c", 1), (12, 3, "y", 4900, "c", 2), (13, 5, "y", 4700, "c", 3), (14, 7, "z", 3999, "c", 4),
              (15, 8, "z", 4900, "c", 2), (16, 9, "z", 5000, "c", None)]
    expected = {
        (5000, "c", 10, None, 1), (5000, "c", 10, 1, 2), (5000, "c", 10, 2, 3), (5000, "c", None, 2, 4),
        (5000, "c", None, None, 5), (5900, "d", 3, None, 1),
    }
    for cuts in ([99], [3, 99]):
        job = LiveValueTable(spark, tempfile.mkdtemp(prefix="chronolog-values-"), LiveJoinConfig(lookback_ms=1000))
        since = 0
        for i, until in enumerate(cuts):
            part = [[r for r in rows if since < r[1] <= until] for rows in (lefts, rights)]
            job.process(tagged_streams(*[_log(spark, *rows) for rows in part]), i)
            since = until
        job.finish()
        changes = job.changelog().select("event_time", "key2", "x_val", "y_val", "revision")
        assert sorted(map(str, map(tuple, changes.collect()))) == sorted(map(str, expected))
        assert {tuple(r) for r in job.table().collect()} == {(5000, "c", 3000, 6000, None, None), (5900, "d", 3000, 6000, 3, None)}


def test_reconciling_twice_corrects_once(spark):
    hour = 3_600_000
    left = _log(spark, (1, 1, "a", 5 * hour, "c", 0), (2, 3, "a", hour, "c", 0), (3, 4, "a", 5 * hour + 1, "c", 0))
    right = _log(spark, (11, 2, "a", 5 * hour, "c", 7), (12, 5, "a", hour - 1, "c", 8))
    # Event times run ahead of arrival here by less than the gate allows.
    shift = F.col("ingest_time") + F.expr("INTERVAL 5 HOURS")
    left, right = (df.withColumn("event_time", F.col("event_time") + F.unix_millis(F.lit(START))).withColumn("ingest_time", shift) for df in (left, right))
    job = LiveJoin(spark, tempfile.mkdtemp(prefix="chronolog-reconcile-"))
    job.process(tagged_streams(left, right), 0)
    job.finish()
    added = reconcile(job, left, right).collect()
    assert [(r["seq"], r["live_right_val"], r["full_right_val"]) for r in added] == [(2, None, 8)]
    assert reconcile(job, left, right).count() == 0
    assert {r["seq"]: r["right_val"] for r in job.latest_answers().collect()} == {1: 7, 2: 8, 3: 7}


def test_changelog_has_every_update_and_late_records_none(spark):
    from chronolog.streaming.jobs import latest_value_changelog
    from chronolog.streaming.state import read_output
    from chronolog.streaming.jobs import CHANGELOG_ROW

    root = tempfile.mkdtemp(prefix="chronolog-sink-")
    rows = [(1, 1, "a", 50, "c", 1), (2, 2, "a", 40, "c", 2), (3, 3, "a", 50, "c", 3), (4, 4, "a", 60, "c", 4), (5, 5, "a", 55, "c", 5), (6, 6, "a", 70, None, 6)]
    for part in (rows[:3], rows[3:]):
        _log(spark, *part).coalesce(1).write.mode("append").parquet(f"{root}/log")
        latest_value_changelog(spark, f"{root}/log", f"{root}/out")
    found = {(r["seq"], r["revision"]) for r in read_output(spark, f"{root}/out", "changelog", CHANGELOG_ROW).collect()}
    assert found == {(1, 1), (3, 2), (4, 3), (6, 1)}


def test_times_at_the_ends_of_the_range_join(spark):
    from chronolog.operators.asof import asof_join
    from chronolog.operators.interval import interval_join

    ends = spark.createDataFrame([("k", 2**63 - 1), ("k", -(2**63)), ("k", 0)], "k string, t long")
    other = ends.withColumnRenamed("t", "u")
    found = asof_join(ends, other, on=["k"], left_time="t", right_time="u", right_columns={"v": "u"}, lookback_ms=5)
    assert {(r["t"], r["v"]) for r in found.collect()} == {(x, x) for x in (2**63 - 1, -(2**63), 0)}
    pairs = interval_join(ends, other, on=["k"], left_time="t", right_time="u", before_ms=5, after_ms=5)
    assert pairs.count() == 3
