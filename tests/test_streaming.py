"""Live jobs fed a few arrival days per micro-batch must equal their batch definitions.

The test splits each log into files of eight UTC days of arrival (files written
in day order, so a file stream picks them up in arrival order) and runs the
live jobs with one file per trigger. A second run stops half-way and restarts
from the checkpoint after the remaining files land.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chronolog.plans import stream_queries as sq
from chronolog.streaming.asof_stream import LiveJoinConfig, run_live_join
from chronolog.streaming.window_stream import WindowConfig, run_window_count
from compare import assert_same


DAYS_PER_FILE = 8
# Modification times of the feed files: one minute apart, in arrival order,
# since a file stream picks up new files in modification-time order.
MTIME_BASE = 1_700_000_000


def _write_in_order(table, path: str, index: int) -> None:
    pq.write_table(table, path)
    t = MTIME_BASE + 60 * index
    os.utime(path, (t, t))


def _split_by_arrival_day(src: str, dst: str, days: list) -> None:
    table = pq.read_table(src)
    day = pc.cast(pc.floor(pc.divide(pc.cast(pc.cast(table["ingest_time"], "int64"), "double"), 86_400e6)), "int64")
    os.makedirs(dst, exist_ok=True)
    for i in range(0, len(days), DAYS_PER_FILE):
        chunk = days[i : i + DAYS_PER_FILE]
        part = table.filter(pc.is_in(day, value_set=pa.array(chunk, pa.int64())))
        _write_in_order(part, os.path.join(dst, f"days-{i:04d}.parquet"), i)


@pytest.fixture(scope="module")
def feed(sf001):
    root = tempfile.mkdtemp(prefix="chronolog-feed-")
    days = set()
    for name in ("left_log", "right_log"):
        t = pq.read_table(os.path.join(sf001, f"{name}.parquet"), columns=["ingest_time"])
        ms = pc.cast(pc.cast(t["ingest_time"], "int64"), "double")
        days |= set(pc.cast(pc.floor(pc.divide(ms, 86_400e6)), "int64").to_pylist())
    days = sorted(days)
    for name in ("left_log", "right_log"):
        _split_by_arrival_day(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, name), days)
    return root, len(os.listdir(os.path.join(root, "left_log")))


def _run(spark, feed_root, mode):
    out = tempfile.mkdtemp(prefix="chronolog-live-")
    cfg = LiveJoinConfig(lookback_ms=5_000, grace_ms=3_600_000, mode=mode)
    return run_live_join(
        spark, f"{feed_root}/left_log", f"{feed_root}/right_log", out, cfg, max_files_per_trigger=1
    )


def test_live_asof_many_batches(spark, feed, sf001):
    root, n_files = feed
    job = _run(spark, root, "asof")
    assert job.last_batch == n_files - 1
    assert_same(job.latest_answers(), sf001, sq.STREAM_JOIN_LATEST_UPDATES_SQL)
    assert_same(job.finals(), sf001, sq.STREAM_JOIN_LATEST_FINAL_SQL)
    # Revisions: every left record's first answer plus later improvements; no
    # left record is revised twice within one batch.
    rev = job.revisions()
    assert rev.groupBy("seq", "revision").count().filter("count > 1").count() == 0
    counts = {(r["log"], r["status"]): r["records"] for r in job.gate_counts().collect()}
    assert counts.get(("left", "dropped"), 0) > 0


def test_live_pairs_many_batches(spark, feed, sf001):
    root, _ = feed
    job = _run(spark, root, "interval")
    assert_same(job.pairs(), sf001, sq.STREAM_JOIN_GRACE_SQL)


def test_live_window_many_batches(spark, feed, sf001):
    root, _ = feed
    out = tempfile.mkdtemp(prefix="chronolog-window-")
    job = run_window_count(spark, f"{root}/left_log", out, WindowConfig(5_000, 3_600_000), max_files_per_trigger=1)
    assert_same(job.finals(), sf001, sq.STREAM_WINDOW_GRACE_SQL)


def test_live_asof_restart(spark, feed, sf001):
    """Stop after half the files, add the rest, restart from the checkpoint."""
    root, n_files = feed
    half = tempfile.mkdtemp(prefix="chronolog-half-")
    names = sorted(os.listdir(f"{root}/left_log"))
    for log in ("left_log", "right_log"):
        os.makedirs(f"{half}/{log}")
        for i, f in enumerate(names[: len(names) // 2]):
            _write_in_order(pq.read_table(f"{root}/{log}/{f}"), f"{half}/{log}/{f}", i)
    out = tempfile.mkdtemp(prefix="chronolog-restart-")
    cfg = LiveJoinConfig(5_000, 3_600_000, "asof")
    first = run_live_join(spark, f"{half}/left_log", f"{half}/right_log", out, cfg, max_files_per_trigger=1)
    assert first.last_batch == len(names) // 2 - 1
    for log in ("left_log", "right_log"):
        for i, f in enumerate(names):
            if i >= len(names) // 2:
                _write_in_order(pq.read_table(f"{root}/{log}/{f}"), f"{half}/{log}/{f}", i)
    again = run_live_join(spark, f"{half}/left_log", f"{half}/right_log", out, cfg, max_files_per_trigger=1)
    assert again.last_batch == n_files - 1
    assert_same(again.latest_answers(), sf001, sq.STREAM_JOIN_LATEST_UPDATES_SQL)
    assert_same(again.finals(), sf001, sq.STREAM_JOIN_LATEST_FINAL_SQL)


def test_folder_tables_and_uneven_files(spark, feed, sf001):
    """A table may be a folder of part files, and one log may come in more files
    than the other: the results stay the same."""
    root = tempfile.mkdtemp(prefix="chronolog-folder-")
    pieces, _ = feed
    os.makedirs(f"{root}/right_log.parquet")
    os.makedirs(f"{root}/left_log.parquet")
    for i, name in enumerate(sorted(os.listdir(f"{pieces}/left_log"))):
        _write_in_order(pq.read_table(f"{pieces}/left_log/{name}"), f"{root}/left_log.parquet/part-{i:04d}.parquet", i)
    _write_in_order(pq.read_table(f"{sf001}/right_log.parquet"), f"{root}/right_log.parquet/part-0.parquet", 0)
    assert_same(sq.stream_copy(spark, root), sf001, sq.STREAM_COPY_SQL)
    assert_same(sq.stream_source(spark, root), sf001, sq.STREAM_SOURCE_SQL)
    job = run_live_join(
        spark, sq._log(root, "left_log"), sq._log(root, "right_log"), tempfile.mkdtemp(), LiveJoinConfig(), max_files_per_trigger=1
    )
    assert job.last_batch > 0
    assert_same(job.latest_answers(), sf001, sq.STREAM_JOIN_LATEST_UPDATES_SQL)
    assert_same(job.finals(), sf001, sq.STREAM_JOIN_LATEST_FINAL_SQL)
    assert_same(job.revisions().groupBy("seq").agg({"revision": "max"}).toDF("seq", "revisions"), sf001, sq.ASOF_ANSWER_CHURN_SQL)


def test_late_right_record_revises_six_left_records(spark):
    """Left records each second from 1 s to 14 s; a right record of 7 s that arrives last
    revises those of 7 s to 12 s, and one of 6.5 s after it none, however the input is cut."""
    from chronolog.sources.tables import LOG_SCHEMA
    from datetime import datetime, timedelta

    start = datetime(2026, 3, 1)
    row = lambda seq, time, at, val: (seq, 0, seq, start + timedelta(seconds=at), "k", time, None, "c", val)
    lefts = [row(i, 1000 * i, i, i) for i in range(1, 15)]
    rights = [row(100, 2000, 2, 1), row(101, 7000, 20, 2), row(102, 6500, 21, 3)]
    for cuts in (1, 3):
        root = tempfile.mkdtemp(prefix="chronolog-late-")
        for name, rows in (("left", lefts), ("right", rights)):
            for i in range(cuts):
                part = rows[i * len(rows) // cuts : (i + 1) * len(rows) // cuts]
                spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        job = run_live_join(spark, f"{root}/left", f"{root}/right", f"{root}/out", LiveJoinConfig(), max_files_per_trigger=1)
        found = {(r["seq"], r["right_seq"], r["revision"]) for r in job.revisions().collect()}
        first = {(i, 100, 1) for i in range(2, 8)}
        assert found == first | {(i, 101, 2 if i < 8 else 1) for i in range(7, 13)}


def test_reopened_changelog_keeps_updates_that_land_late(spark, sf001):
    root = tempfile.mkdtemp(prefix="chronolog-updates-")
    table = pq.read_table(f"{sf001}/table_updates.parquet").sort_by([("ingest_time", "descending")])
    half = table.num_rows // 2
    os.makedirs(f"{root}/table_updates.parquet")
    _write_in_order(table.slice(0, half), f"{root}/table_updates.parquet/a.parquet", 0)
    _write_in_order(table.slice(half), f"{root}/table_updates.parquet/b.parquet", 1)
    assert_same(sq.result_as_stream(spark, root), sf001, sq.RESULT_AS_STREAM_SQL)
