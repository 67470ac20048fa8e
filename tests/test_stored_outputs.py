"""Jobs that keep stored tables up to date, on small hand-written logs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from chronolog.plans import changelog_queries, latest_queries, maintenance_queries, repair_queries
from chronolog.sources.tables import LOG_SCHEMA
from chronolog.streaming.jobs import copy_stream

DAY = 86_400_000
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def log(spark, *records):
    """Made-up log records ``(seq, event_time, val)`` of one key and channel, which
    arrive in the order given."""
    rows = [
        (seq, 0, seq, START + dt.timedelta(seconds=i), "k", time, "site", "ch", val)
        for i, (seq, time, val) in enumerate(records)
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def history(df, source):
    return df.select("row_key", "key2", "event_time", "val", "ingest_time", F.lit(source).alias("src"), "seq", F.lit(0).alias("batch"))


def files(folder):
    return {p: sorted(os.listdir(f"{folder}/{p}")) for p in os.listdir(folder) if p.startswith("day_part")}


def test_patches_change_only_answers_and_days_in_reach(spark, tmp_path):
    out = str(tmp_path)
    left = log(spark, (1, 1_000, 0), (2, DAY + 1_000, 0), (3, DAY + 1_900, 0), (4, 2 * DAY + 500, 0))
    right = log(spark, (10, 900, 5), (11, DAY + 800, 6))
    repair_queries.store_answers(left, history(right, 0), out)
    before = files(f"{out}/result")
    # The first patch is newer than the answer of 2 and the only one near 3; the
    # second lies after 4, on the same day.
    patches = history(log(spark, (1, DAY + 950, 7), (2, 2 * DAY + 501, 8)), 1)
    changes = repair_queries.apply_patches(spark, patches, out)
    assert sorted((r["seq"], r["old"] and r["old"]["val"], r["new"]["val"]) for r in changes.collect()) == [(2, 6, 7), (3, None, 7)]

    after = files(f"{out}/result")
    assert {p for p in after if after[p] != before[p]} == {"day_part=1"} and set(after) == set(before)
    result = spark.read.parquet(f"{out}/result")
    assert sorted((r["seq"], r["right_val"]) for r in result.collect()) == [(1, 5), (2, 7), (3, 7), (4, None)]
    assert spark.read.parquet(f"{out}/right_history").count() == 4


def test_deduplicated_logs_are_logs_again(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for name in ("left_log", "right_log"):
        log(spark, (1, 100, 5), (2, 200, 6), (3, 200, 6), (4, 200, None)).write.parquet(f"{source}/{name}.parquet")
    got = latest_queries.dedupe_resent_records(spark, source, out).filter("log = 'left'").collect()
    assert sorted((r["seq"], r["copies"]) for r in got) == [(1, 1), (2, 2), (4, 1)]
    newest = latest_queries.latest_by_event_time(spark, out).collect()
    assert [(r["seq"], r["val"]) for r in newest] == [(4, None)]


def test_retired_keys_leave_the_changelog_they_are_appended_to(spark, sf001, tmp_path):
    changelog = f"{tmp_path}/table_updates.parquet"
    spark.read.parquet(f"{sf001}/table_updates.parquet").write.parquet(changelog)
    live = changelog_queries.changelog_compact(spark, str(tmp_path)).count()
    retired = changelog_queries.changelog_tombstones(spark, str(tmp_path), append_to=changelog).count()
    assert 0 < retired < live
    assert changelog_queries.changelog_compact(spark, str(tmp_path)).count() == live - retired


def test_trimmed_log_carries_the_newest_earlier_record(spark):
    right = log(spark, (1, 100, 1), (2, 300, 2), (3, 200, 3), (4, 300, 4), (5, DAY, 5))
    left, kept = maintenance_queries.trimmed_logs(right, right, dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc))
    assert [r["seq"] for r in left.collect()] == [5]
    assert sorted((r["seq"], r["carried"]) for r in kept.collect()) == [(4, True), (5, False)]


def test_latest_by_arrival_and_by_event_time_differ_on_late_records(spark):
    left = log(spark, (1, 2_000, 0), (2, 9_000, 0))
    right = log(spark, (1, 1_900, 5), (2, 1_500, 6), (3, 8_500, 7))
    got = maintenance_queries.changed_latest_values(left, right, 1_000).collect()
    assert [tuple(r) for r in got] == [(2_000, "ch", 6, 5)]


def test_live_jobs_take_a_streaming_dataframe(spark, tmp_path):
    log(spark, (1, 100, 5), (2, 200, 6)).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(f"{tmp_path}/in")
    assert sorted(r["seq"] for r in copy_stream(spark, stream, f"{tmp_path}/out").collect()) == [1, 2]


def test_patches_applied_twice_change_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="chronolog-patches-")
    assert repair_queries.backfill_corrections(spark, sf001, out).count() > 0
    stored = spark.read.parquet(f"{out}/right_history").count()
    patches = repair_queries.right_history(spark, sf001).filter(f"src = {repair_queries.FROM_PATCH}")
    assert repair_queries.apply_patches(spark, patches, out).count() == 0
    assert spark.read.parquet(f"{out}/right_history").count() == stored
