"""Upkeep of stored history: trimming the logs and rebuilding the latest-value table.

Both jobs write the new version in full before the name readers use is moved to
it, so a reader, or a run that fails half-way, always has one complete version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.functions.aggregates import newest_by_event_time
from chronolog.functions.time import ts_ms
from chronolog.operators.interval import interval_join
from chronolog.plans.asof_queries import latest_values, newest_per_time
from chronolog.plans.common import ARRIVAL, left_timed, right_timed
from chronolog.session import publish_table, run_dir
from chronolog.sources import tables

TRIM_BEFORE = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)
TABLE_LOOKBACK_MS = 1_000


def trimmed_logs(left: DataFrame, right: DataFrame, before: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Both logs from ``before`` on, with a column ``carried``. The right log also
    keeps the newest earlier record of each row key and channel (``carried`` is
    true), so every left record that stays finds the same newest right record."""
    cutoff = F.lit(int(before.timestamp() * 1000)).cast("long")
    recent = F.coalesce(F.col("event_time"), ts_ms("ingest_time")) >= cutoff
    kept = [log.filter(recent).withColumn("carried", F.lit(False)) for log in (left, right)]
    older = right.filter(F.col("row_key").isNotNull() & (F.col("event_time") < cutoff))
    newest = older.groupBy("row_key", "key2").agg(newest_by_event_time(F.struct(*right.columns)).alias("r"))
    carried = newest.select("r.*").withColumn("carried", F.lit(True))
    return kept[0], kept[1].unionByName(carried)


def trim_log_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both logs without old history that no remaining left record needs.

    The trimmed logs are written with all their columns to ``out_dir`` (a new folder
    under the shared folder by default) and published as ``trimmed_left_log`` and
    ``trimmed_right_log``. Returns the kept records' ids.
    """
    out_dir = out_dir or run_dir(spark, "trim_log_history")
    logs = trimmed_logs(tables.left_log(spark, data_dir), tables.right_log(spark, data_dir), TRIM_BEFORE)
    parts = [
        publish_table(spark, log, f"trimmed_{side}_log", f"{out_dir}/{side}_log.parquet").select(
            F.lit(side).alias("log"), "seq", "carried"
        )
        for side, log in zip(("left", "right"), logs)
    ]
    return parts[0].unionByName(parts[1])


def changed_latest_values(left: DataFrame, right: DataFrame, lookback_ms: int) -> DataFrame:
    """Left event times and channels whose right value differs between the record that
    arrived last and the one newest in event time."""
    groups = left.filter(F.col("key2").isNotNull()).select("event_time", "key2").distinct()
    reference = newest_per_time(right, "key2").withColumnRenamed("event_time", "right_time")
    pairs = interval_join(
        groups, reference, on=["key2"], left_time="event_time", right_time="right_time", before_ms=lookback_ms, after_ms=0
    )
    values = pairs.groupBy("event_time", "key2").agg(
        F.max_by("val", F.struct(*ARRIVAL)).alias("old_y_val"),
        F.max_by("val", F.struct("right_time", *ARRIVAL)).alias("new_y_val"),
    )
    return values.filter(~F.col("old_y_val").eqNullSafe(F.col("new_y_val")))


def rebuild_latest_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the latest-value table that change when "latest" means event time
    instead of arrival.

    The whole table under the event-time rule is written to ``out_dir`` (a new folder
    under the shared folder by default) and published as ``rebuilt_latest_value``.
    """
    left, right = left_timed(spark, data_dir), right_timed(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "rebuild_latest_table")
    publish_table(spark, latest_values(left, right), "rebuilt_latest_value", f"{out_dir}/table")
    return changed_latest_values(left, right, TABLE_LOOKBACK_MS)


TRIM_LOG_HISTORY_SQL = """
WITH c AS (SELECT epoch_ms(TIMESTAMPTZ '2026-03-24 00:00:00+00') AS cutoff),
old AS (SELECT seq, row_number() OVER (PARTITION BY row_key, key2
                                       ORDER BY event_time DESC, ingest_time DESC, seq DESC) AS rn
        FROM right_log, c WHERE row_key IS NOT NULL AND event_time < cutoff)
SELECT 'left' AS log, seq, false AS carried FROM left_log, c WHERE coalesce(event_time, epoch_ms(ingest_time)) >= cutoff
UNION ALL
SELECT 'right', seq, false FROM right_log, c WHERE coalesce(event_time, epoch_ms(ingest_time)) >= cutoff
UNION ALL
SELECT 'right', seq, true FROM old WHERE rn = 1
"""
REBUILD_LATEST_TABLE_SQL = """
WITH g AS (SELECT DISTINCT event_time, key2 FROM left_log WHERE event_time IS NOT NULL AND key2 IS NOT NULL),
p AS (SELECT g.event_time, g.key2, r.val,
             row_number() OVER (PARTITION BY g.event_time, g.key2 ORDER BY r.ingest_time DESC, r.seq DESC) AS arrived,
             row_number() OVER (PARTITION BY g.event_time, g.key2
                                ORDER BY r.event_time DESC, r.ingest_time DESC, r.seq DESC) AS newest
      FROM g JOIN right_log r ON r.key2 = g.key2 AND r.event_time BETWEEN g.event_time - 1000 AND g.event_time)
SELECT a.event_time, a.key2, a.val AS old_y_val, n.val AS new_y_val
FROM p a JOIN p n ON a.event_time = n.event_time AND a.key2 = n.key2 AND a.arrived = 1 AND n.newest = 1
WHERE a.val IS DISTINCT FROM n.val
"""
