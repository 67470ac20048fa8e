"""The live join when one log goes on and the other is quiet, over several runs.

The records are made up for the test."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from chronolog.sources.tables import LOG_SCHEMA
from chronolog.streaming.asof_stream import LiveJoinConfig, run_live_join

START = datetime(2026, 3, 1)


def _land(spark, root, log, rows):
    """Write (seq, seconds, val) as one more file of the log."""
    made = [(i, 0, i, START + timedelta(seconds=s), "k", 1000 * s, None, "c", v) for i, s, v in rows]
    spark.createDataFrame(made, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{log}")


def _run(spark, root, **settings):
    return run_live_join(spark, f"{root}/left", f"{root}/right", f"{root}/out", LiveJoinConfig(**settings))


def test_no_revision_is_taken_back_while_only_one_log_goes_on(spark):
    root = tempfile.mkdtemp(prefix="chronolog-quiet-")
    _land(spark, root, "right", [(100, 1, 7)])
    seen = set()
    for run in range(4):
        _land(spark, root, "left", [(run, 2 + run, run)])
        job = _run(spark, root)
        rows = [(r["seq"], r["revision"], r["right_seq"]) for r in job.revisions().collect()]
        assert len(rows) == len(set(rows)) and seen <= set(rows)
        seen = set(rows)
        assert seen == {(i, 1, 100) for i in range(run + 1)}
        assert all(len(os.listdir(f"{root}/out/state/{name}")) <= 2 for name in os.listdir(f"{root}/out/state"))
    again = _run(spark, root)
    assert {(r["seq"], r["revision"], r["right_seq"]) for r in again.revisions().collect()} == seen
    _land(spark, root, "right", [(101, 4, 8)])
    rows = {(r["seq"], r["revision"], r["right_seq"]) for r in _run(spark, root).revisions().collect()}
    assert rows == seen | {(2, 2, 101), (3, 2, 101)}
    assert {r["seq"] for r in job.finals().collect()} == {0, 1, 2, 3}


def test_a_quiet_log_holds_nothing_back_after_the_limit(spark):
    """Batches handed over one by one, with no end of the input."""
    from chronolog.streaming.asof_stream import LiveJoin, tagged_streams

    log = lambda *rows: spark.createDataFrame(
        [(i, 0, i, START + timedelta(seconds=s), "k", 1000 * s, None, "c", 0) for i, s in rows], LOG_SCHEMA
    )
    none = spark.createDataFrame([], LOG_SCHEMA)
    waits, doesnt = (
        LiveJoin(spark, tempfile.mkdtemp(prefix="chronolog-wait-"), LiveJoinConfig(max_wait_s=s)) for s in (3600, 0)
    )
    for job in (waits, doesnt):
        job.process(tagged_streams(log((1, 5)), log((100, 4))), 0)
        job.process(tagged_streams(log((2, 6)), none), 1)
        job.process(tagged_streams(log((3, 7)), none), 1)  # comes again after a stop, and is passed over
    assert {r["seq"] for r in doesnt.revisions().collect()} == {1, 2}
    assert waits.revisions().count() == 0
    waits.finish()
    assert {r["seq"] for r in waits.revisions().collect()} == {1, 2}
