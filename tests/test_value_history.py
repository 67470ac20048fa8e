"""A value's history, loaded in parts and corrected. The records are made up for the test."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chronolog.plans.history_queries import SPAN, apply_records, history, points
from chronolog.sources.tables import LOG_SCHEMA
from chronolog.streaming.state import read_output

START = datetime(2026, 3, 1)


def _records(spark, *rows, correction=False):
    """Rows of (number, arrival in seconds, key, channel, event time, value)."""
    made = [(i, 0, i, START + timedelta(seconds=s), k, t, None, c, v) for i, s, k, c, t, v in rows]
    return points(spark.createDataFrame(made, LOG_SCHEMA), "seq", correction)


def _spans(spark, root):
    return {tuple(r) for r in history(spark, root).collect()}


def test_corrections_change_only_the_keys_they_name(spark):
    root = tempfile.mkdtemp(prefix="chronolog-history-")
    far = 2**63 - 1
    base = _records(
        spark,
        (1, 1, "k", "c", 10, 5), (2, 2, "k", "c", 20, 5), (3, 3, "k", "c", 30, 6), (4, 4, "k", "c", 30, 7),
        (5, 5, "k", None, -far - 1, 1), (6, 6, "k", None, far, None), (7, 7, None, "c", 1, 1), (8, 8, "k", "c", None, 1),
        (9, 9, "other", "c", 1, 1),
    )
    assert apply_records(base, root) == 6
    rest = {("k", None, -far - 1, far, 1), ("k", None, far, None, None), ("other", "c", 1, None, 1)}
    assert _spans(spark, root) == rest | {("k", "c", 10, 30, 5), ("k", "c", 30, None, 7)}
    # A correction inside a span splits it; one older than the record that it would replace does nothing.
    fixes = _records(spark, (1, 9, "k", "c", 20, None), (2, 3, "k", "c", 30, 99), (3, 9, "new", "c", 5, 2), correction=True)
    assert apply_records(fixes, root) == 2
    expected = rest | {("k", "c", 10, 20, 5), ("k", "c", 20, 30, None), ("k", "c", 30, None, 7), ("new", "c", 5, None, 2)}
    assert _spans(spark, root) == expected
    written = read_output(spark, root, "spans", SPAN).filter(F.col("batch_id") == 1)
    assert {(r["row_key"], r["key2"]) for r in written.collect()} == {("k", "c"), ("new", "c")}
    assert apply_records(fixes, root) == 0 and apply_records(base, root) == 0
    assert _spans(spark, root) == expected


def test_a_history_of_nothing(spark):
    root = tempfile.mkdtemp(prefix="chronolog-history-")
    assert apply_records(_records(spark), root) == 0
    assert history(spark, root).count() == 0
