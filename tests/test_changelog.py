"""Changelog maintenance: tombstones that retire old keys, and merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chronolog.plans import changelog_queries as cq
from chronolog.sources import tables


def test_appended_tombstones_retire_old_keys(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    updates = tables.table_updates(spark, data_dir)
    tomb = cq.retire_old_keys(updates)
    records = cq.tombstone_records(tomb, updates)
    # Offsets continue each partition's log and are unique.
    assert records.groupBy("log_partition", "log_offset").count().filter("count > 1").count() == 0
    ends = updates.groupBy("log_partition").agg(F.max("log_offset").alias("end"))
    assert records.join(ends, "log_partition").filter(F.col("log_offset") <= F.col("end")).count() == 0
    live_before = cq.compact(updates)
    cutoff = live_before.agg(F.max("event_time")).first()[0] - cq.RETENTION_MS
    after = cq.compact(updates.unionByName(records))
    assert after.filter(F.col("event_time") < cutoff).count() == 0
    assert after.count() == live_before.count() - tomb.count()
    assert tomb.count() > 0


def test_repeated_merge_changes_nothing(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    updates = tables.table_updates(spark, data_dir)
    stored = cq.compact(updates, until=cq.SNAPSHOT_AT).select("row_key", *cq.PAYLOAD_FIELDS, "log_offset")
    later = updates.filter(F.col("ingest_time") > F.lit(cq.SNAPSHOT_AT).cast("timestamp"))
    once = cq.upsert_merge(stored, later)
    twice = cq.upsert_merge(once, later)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    # Merging everything after the snapshot equals compacting the whole changelog.
    full = cq.compact(updates).select("row_key", *cq.PAYLOAD_FIELDS, "log_offset")
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0
