"""The live join moves each record once, and its gate settles records where they lie.

The records are made up for the test."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

from chronolog.sources.tables import LOG_SCHEMA
from chronolog.streaming.asof_stream import RIGHT_STATE, LiveJoin, tagged_streams
from chronolog.streaming.gate import TIMES_SCHEMA, gate_records
from chronolog.streaming.state import row_type
from chronolog.streaming.value_table import GROUPS, LEFT_VALUE, RIGHT_VALUE, LiveValueTable

START = datetime(2026, 3, 1)
HOUR = 3_600_000


def _log(spark, rows):
    """Rows of (seq, partition, seconds of arrival, event time)."""
    made = [(i, p, i, START + timedelta(seconds=s), "k", t, None, "c", i) for i, p, s, t in rows]
    return spark.createDataFrame(made, LOG_SCHEMA)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_answers_take_one_shuffle(spark):
    lefts, rights = _log(spark, [(1, 0, 1, 1000)]), _log(spark, [(100, 0, 0, 500)])
    job = LiveJoin(spark, tempfile.mkdtemp(prefix="chronolog-once-"))
    answered = job._answers(job._unanswered(lefts), rights.select(RIGHT_STATE.names))
    assert _shuffles(answered) == 1
    assert [(r["seq"], r["ans_seq"], r["revisions"]) for r in answered.collect()] == [(1, 100, 1)]


def test_value_table_moves_its_groups_once_a_step(spark):
    job = LiveValueTable(spark, tempfile.mkdtemp(prefix="chronolog-once-"))
    lefts = spark.createDataFrame([(1000, "c", (START, 1, 7)), (1000, "c", (START, 2, 8))], row_type(event_time="long", key2="string", x=LEFT_VALUE))
    groups = job._open_groups(spark.createDataFrame([], GROUPS), lefts)
    assert _shuffles(groups) == 1
    found = row_type(key2="string", right_time="long", found=RIGHT_VALUE, new="boolean")
    rights = spark.createDataFrame([("c", 500, (500, START + timedelta(seconds=1), 3, 9), True)], found)
    joined = spark.createDataFrame(job._in_force(groups, rights).collect(), job._in_force(groups, rights).schema)
    steps = job._changes(joined, lefts, rights)
    assert steps._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(event_time") == 1
    changes = sorted((r["revision"], r["x"]["val"], r["y"] and r["y"]["val"]) for r in steps.filter("changed").collect())
    assert changes == [(1, 7, None), (2, 8, None), (3, 8, 9)]


def test_gate_equals_one_pass_in_arrival_order(spark):
    """Many records lie about as far back as the grace, some jump ahead, and one has the least time."""
    r = random.Random(5)
    t0 = int((START - datetime(1970, 1, 1)).total_seconds() * 1000)
    rows = [(0, 0, 0, -(2**63)), (1, 0, 1, -(2**63))]
    for i in range(2, 1500):
        at = r.randrange(1, 900)
        back = r.choice([0, 0, HOUR, HOUR, -HOUR // 2, -2 * HOUR]) + r.randrange(-60_000, 60_000)
        rows.append((i, r.randrange(2), at, r.choice([t0 + 1000 * at - back] * 30 + [None])))
    log = _log(spark, rows)
    before = {1: t0 + 60_000}
    expected, reached = {}, dict(before)
    for i, p, at, t in sorted(rows, key=lambda x: (x[2], x[0])):
        if t is None or t > t0 + 1000 * at + HOUR:
            expected[i] = "set_aside"
        elif p in reached and t < reached[p] - HOUR:
            expected[i] = "dropped"
        else:
            expected[i], reached[p] = "kept", max(t, reached.get(p, t))
    times = spark.createDataFrame(list(before.items()), TIMES_SCHEMA)
    gated = gate_records(tagged_streams(log, log.limit(0)), times, HOUR)
    found = [(x["seq"], x["status"]) for x in gated.collect()]
    assert len(found) == len(rows) and dict(found) == expected
    assert len(set(expected.values())) == 3
