"""Changelog jobs over the exported updates of the latest-value table.

The changelog is keyed by ``row_key``; within a key the update with the
greatest ``log_offset`` is the current one and a null payload is a tombstone.
Exported repeats share ``(log_partition, log_offset)`` and are exact copies, so
"last update per key" aggregates ignore them and counts use distinct offsets.
Every job is a grouped aggregate on ``row_key`` with partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.functions.keys import composite_key, split_group_row_key
from chronolog.functions.time import MS_PER_HOUR, event_ts
from chronolog.operators.scan import prefix_scan
from chronolog.session import run_dir
from chronolog.sources import tables

PAYLOAD_FIELDS = ["event_time", "key2", "x_val", "y_val"]

# Instants the snapshot jobs look at (UTC).
SNAPSHOT_AT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
LATER_SNAPSHOT_AT = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)
# Live keys whose event time is this far behind the newest live key are retired.
RETENTION_MS = MS_PER_HOUR
# Hash blocks that number a partition's tombstones in parallel.
TOMBSTONE_BLOCKS = 4096


def _instant(t: dt.datetime) -> Column:
    return F.lit(t).cast("timestamp")


def current_updates(updates: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Per row_key, its last update (greatest log_offset), optionally among those
    appended at or before ``until``. Columns: row_key, log_partition, log_offset, payload."""
    if until is not None:
        updates = updates.filter(F.col("ingest_time") <= _instant(until))
    last = F.max_by(F.struct("log_partition", "log_offset", "payload"), F.col("log_offset")).alias("u")
    return updates.groupBy("row_key").agg(last).select("row_key", "u.*")


def compact(updates: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """The table the changelog describes: live keys with their payload fields and offset."""
    cur = current_updates(updates, until)
    return cur.filter(F.col("payload").isNotNull()).select(
        "row_key", *[F.col(f"payload.{f}").alias(f) for f in PAYLOAD_FIELDS], "log_offset", "log_partition"
    )


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table: the last update per key, tombstoned keys removed."""
    return compact(tables.table_updates(spark, data_dir)).select("row_key", *PAYLOAD_FIELDS, "log_offset")


def changelog_as_of_time(spark: SparkSession, data_dir: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """The table as it stood at ``at``, rebuilt from updates appended by then."""
    return compact(tables.table_updates(spark, data_dir), until=at).select("row_key", *PAYLOAD_FIELDS)


def drop_null_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table without rows whose right value is null."""
    cur = compact(tables.table_updates(spark, data_dir))
    return cur.filter(F.col("y_val").isNotNull()).select("row_key", *PAYLOAD_FIELDS)


def retire_old_keys(updates: DataFrame, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Tombstones for live keys older than the newest live key by more than ``retention_ms``.

    The cutoff is one number for the whole table; it is computed as a scalar
    subquery, so no row is joined against it and nothing gathers on one task.
    """
    live = compact(updates)
    cutoff = live.select(F.max("event_time") - F.lit(retention_ms)).scalar()
    return live.filter(F.col("event_time") < cutoff).select("row_key", "log_partition")


def tombstone_records(tombstones: DataFrame, updates: DataFrame) -> DataFrame:
    """Tombstones as changelog records (null payload) ready to append.

    Each gets the next free offset of its key's partition, after the
    partition's end offset in ``updates``, so it is the key's last update.
    Offsets are numbered with a prefix count per partition over hashed blocks
    of keys, so no partition's tombstones meet in one task.
    """
    window_type = tables.UPDATES_SCHEMA["time_window"].dataType
    ends = updates.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("_end"))
    blocks = F.pmod(F.xxhash64("row_key"), F.lit(TOMBSTONE_BLOCKS))
    ranked = prefix_scan(
        tombstones.withColumn("_blk", blocks),
        partition_by=["log_partition"],
        order_by=["_blk", "row_key"],
        value=F.lit(1).cast("long"),
        op="sum",
        output="_rank",
        block=F.col("_blk"),
    )
    # One row per log partition: a small, fixed number.
    return ranked.join(F.broadcast(ends), "log_partition", "left").select(
        "row_key",
        "log_partition",
        (F.coalesce(F.col("_end"), F.lit(0)) + F.col("_rank") - 1).alias("log_offset"),
        F.current_timestamp().alias("ingest_time"),
        F.lit(None).cast(window_type).alias("time_window"),
        F.lit(None).cast(tables.PAYLOAD_TYPE).alias("payload"),
    )


def changelog_tombstones(spark: SparkSession, data_dir: str, append_to: str | None = None) -> DataFrame:
    """Live keys too old to keep, as the tombstones that would delete them.

    The tombstone records are appended to the changelog folder ``append_to``; by
    default that is a copy of the changelog in a new folder under the shared folder.
    """
    updates = tables.table_updates(spark, data_dir)
    out_dir = run_dir(spark, "changelog_tombstones")
    # Listed first: once they are appended, the keys are no longer live.
    retire_old_keys(updates).write.parquet(f"{out_dir}/retired")
    tomb = spark.read.parquet(f"{out_dir}/retired")
    if append_to is None:
        append_to = f"{out_dir}/table_updates.parquet"
        updates.write.parquet(append_to)
    tombstone_records(tomb, updates).write.mode("append").parquet(append_to)
    return tomb


def changelog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many keys received each number of updates, and how many of them end tombstoned."""
    upd = tables.table_updates(spark, data_dir)
    per_key = upd.groupBy("row_key").agg(
        F.count_distinct("log_offset").alias("updates"),
        F.max_by(F.col("payload").isNull(), F.col("log_offset")).alias("dead"),
    )
    return per_key.groupBy("updates").agg(
        F.count(F.lit(1)).alias("keys"), F.sum(F.col("dead").cast("long")).alias("tombstoned")
    )


def _snapshot_value(at: dt.datetime) -> Column:
    seen = F.col("ingest_time") <= _instant(at)
    return F.max_by(F.when(seen, F.col("payload")), F.when(seen, F.col("log_offset")))


def _same(a: Column, b: Column) -> Column:
    cond = F.lit(True)
    for f in PAYLOAD_FIELDS:
        cond = cond & a[f].eqNullSafe(b[f])
    return cond


def snapshot_diff(updates: DataFrame, earlier: dt.datetime, later: dt.datetime) -> DataFrame:
    """Keys added, removed or changed between the tables at two instants.

    Both snapshots come out of one aggregation per key, so no join is needed.
    """
    g = updates.groupBy("row_key").agg(_snapshot_value(earlier).alias("old"), _snapshot_value(later).alias("new"))
    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(old.isNotNull() & new.isNotNull() & ~_same(old, new), "changed")
    )
    return (
        g.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("row_key", "change", F.col("old.y_val").alias("old_y_val"), F.col("new.y_val").alias("new_y_val"))
    )


def changelog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between the tables at two instants a week apart."""
    return snapshot_diff(tables.table_updates(spark, data_dir), SNAPSHOT_AT, LATER_SNAPSHOT_AT)


def upsert_merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge changelog updates into a stored table, key by key.

    ``stored`` has row_key, the payload fields and log_offset; ``updates`` has
    row_key, log_offset and payload. Per key the last update in log_offset
    order decides: a payload replaces or inserts the row, a tombstone deletes
    it; keys without updates keep their stored row. Merging the same updates
    again gives the same table.
    """
    as_rows = stored.select(
        "row_key",
        "log_offset",
        F.struct(*[F.col(f) for f in PAYLOAD_FIELDS]).alias("payload"),
        F.lit(0).alias("_from_update"),
    )
    incoming = updates.select("row_key", "log_offset", "payload", F.lit(1).alias("_from_update"))
    rank = F.struct("_from_update", "log_offset")
    merged = as_rows.unionByName(incoming).groupBy("row_key").agg(
        F.max_by(F.struct("payload", "log_offset"), rank).alias("m")
    )
    return merged.filter(F.col("m.payload").isNotNull()).select(
        "row_key", *[F.col(f"m.payload.{f}").alias(f) for f in PAYLOAD_FIELDS], F.col("m.log_offset").alias("log_offset")
    )


def changelog_upsert_merge(
    spark: SparkSession, data_dir: str, at: dt.datetime = SNAPSHOT_AT, table_dir: str | None = None
) -> DataFrame:
    """Bring the table stored at ``at`` up to date with the updates appended after it.

    The stored table is written to ``<table_dir>/v0`` first (a new folder under
    the shared folder by default); the merged table is written as its next
    version ``v1`` beside it and read back.
    """
    table_dir = table_dir or run_dir(spark, "changelog_upsert_merge")
    upd = tables.table_updates(spark, data_dir)
    compact(upd, until=at).select("row_key", *PAYLOAD_FIELDS, "log_offset").write.mode("overwrite").parquet(
        f"{table_dir}/v0"
    )
    stored = spark.read.parquet(f"{table_dir}/v0")
    later = upd.filter(F.col("ingest_time") > _instant(at))
    upsert_merge(stored, later).write.mode("overwrite").parquet(f"{table_dir}/v1")
    return spark.read.parquet(f"{table_dir}/v1")


def unwindow_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each update's key without its window, rebuilt as ``<event time>_<channel>``."""
    upd = tables.table_updates(spark, data_dir).dropDuplicates(["log_partition", "log_offset"])
    head, tail = split_group_row_key("row_key")
    tomb = F.col("payload").isNull()
    from_value = composite_key(F.col("payload.event_time"), F.col("payload.key2"))
    from_key = F.concat(head, F.lit("_"), tail)
    return upd.select(
        "log_partition",
        "log_offset",
        F.when(tomb, from_key).otherwise(from_value).alias("new_key"),
        tomb.alias("is_tombstone"),
    )


def updates_with_time(updates: DataFrame) -> DataFrame:
    """Live updates timed by their payload's own event time."""
    return updates.filter(F.col("payload").isNotNull()).select(
        "row_key",
        "log_partition",
        "log_offset",
        event_ts("payload.event_time").alias("row_time"),
        *[F.col(f"payload.{f}").alias(f) for f in ("key2", "x_val", "y_val")],
    )


def log_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """End offset and record count of each partition of the three logs."""
    # Only exported updates may repeat an offset.
    logs = [
        ("left", tables.left_log(spark, data_dir), F.count("log_offset")),
        ("right", tables.right_log(spark, data_dir), F.count("log_offset")),
        ("updates", tables.table_updates(spark, data_dir), F.count_distinct("log_offset")),
    ]
    parts = [
        df.groupBy(F.lit(name).alias("log"), "log_partition").agg(
            (F.max("log_offset") + 1).alias("end_offset"), records.alias("records")
        )
        for name, df, records in logs
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


_DEDUPED = "(SELECT DISTINCT * FROM table_updates)"
_LAST = f"""(SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY log_offset DESC) AS rn
            FROM {_DEDUPED} {{where}})"""
_FIELDS = "payload.event_time AS event_time, payload.key2 AS key2, payload.x_val AS x_val, payload.y_val AS y_val"

CHANGELOG_COMPACT_SQL = f"""
SELECT row_key, {_FIELDS}, log_offset FROM {_LAST.format(where='')} WHERE rn = 1 AND payload IS NOT NULL
"""
CHANGELOG_AS_OF_TIME_SQL = f"""
SELECT row_key, {_FIELDS} FROM {_LAST.format(where="WHERE ingest_time <= TIMESTAMPTZ '2026-03-15 00:00:00+00'")}
WHERE rn = 1 AND payload IS NOT NULL
"""
DROP_NULL_AGGREGATES_SQL = f"""
SELECT row_key, {_FIELDS} FROM {_LAST.format(where='')} WHERE rn = 1 AND payload IS NOT NULL AND payload.y_val IS NOT NULL
"""
CHANGELOG_TOMBSTONES_SQL = f"""
WITH live AS (SELECT row_key, log_partition, payload.event_time AS et FROM {_LAST.format(where='')}
              WHERE rn = 1 AND payload IS NOT NULL)
SELECT row_key, log_partition FROM live WHERE et < (SELECT max(et) FROM live) - 3600000
"""
CHANGELOG_CHURN_SQL = f"""
WITH k AS (SELECT row_key, count(*) AS updates,
                  bool_or(payload IS NULL AND rn = 1) AS dead FROM {_LAST.format(where='')} GROUP BY row_key)
SELECT updates, count(*) AS keys, sum(CASE WHEN dead THEN 1 ELSE 0 END) AS tombstoned FROM k GROUP BY updates
"""
CHANGELOG_SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT row_key, payload FROM {_LAST.format(where="WHERE ingest_time <= TIMESTAMPTZ '2026-03-15 00:00:00+00'")}
           WHERE rn = 1 AND payload IS NOT NULL),
     b AS (SELECT row_key, payload FROM {_LAST.format(where="WHERE ingest_time <= TIMESTAMPTZ '2026-03-22 00:00:00+00'")}
           WHERE rn = 1 AND payload IS NOT NULL)
SELECT coalesce(a.row_key, b.row_key) AS row_key,
       CASE WHEN a.row_key IS NULL THEN 'added' WHEN b.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.payload.y_val AS old_y_val, b.payload.y_val AS new_y_val
FROM a FULL OUTER JOIN b ON a.row_key = b.row_key
WHERE a.row_key IS NULL OR b.row_key IS NULL
   OR a.payload.event_time IS DISTINCT FROM b.payload.event_time OR a.payload.key2 IS DISTINCT FROM b.payload.key2
   OR a.payload.x_val IS DISTINCT FROM b.payload.x_val OR a.payload.y_val IS DISTINCT FROM b.payload.y_val
"""
CHANGELOG_UPSERT_MERGE_SQL = f"""
WITH stored AS (SELECT row_key, payload, log_offset
                FROM {_LAST.format(where="WHERE ingest_time <= TIMESTAMPTZ '2026-03-15 00:00:00+00'")}
                WHERE rn = 1 AND payload IS NOT NULL),
     later AS (SELECT row_key, payload, log_offset
               FROM {_LAST.format(where="WHERE ingest_time > TIMESTAMPTZ '2026-03-15 00:00:00+00'")} WHERE rn = 1),
     merged AS (SELECT coalesce(later.row_key, stored.row_key) AS row_key,
                       CASE WHEN later.row_key IS NOT NULL THEN later.payload ELSE stored.payload END AS payload,
                       CASE WHEN later.row_key IS NOT NULL THEN later.log_offset ELSE stored.log_offset END AS log_offset
                FROM stored FULL OUTER JOIN later ON stored.row_key = later.row_key)
SELECT row_key, {_FIELDS}, log_offset FROM merged WHERE payload IS NOT NULL
"""
UNWINDOW_KEY_SQL = f"""
SELECT log_partition, log_offset,
       CASE WHEN payload IS NULL
            THEN split_part(row_key, '|+|', 1) || '_' || substr(row_key, strpos(row_key, '|+|') + 3)
            ELSE CAST(payload.event_time AS VARCHAR) || '_' || coalesce(payload.key2, 'null') END AS new_key,
       payload IS NULL AS is_tombstone
FROM {_DEDUPED}
"""
LOG_END_OFFSETS_SQL = """
SELECT log, log_partition, max(log_offset) + 1 AS end_offset, count(DISTINCT log_offset) AS records FROM (
  SELECT 'left' AS log, log_partition, log_offset FROM left_log
  UNION ALL SELECT 'right', log_partition, log_offset FROM right_log
  UNION ALL SELECT 'updates', log_partition, log_offset FROM table_updates
) GROUP BY log, log_partition
"""
