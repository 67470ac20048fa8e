"""Per-record jobs: event time, keys and metadata of log records, and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.functions.keys import composite_key as composite_key_of
from chronolog.functions.keys import group_row_key as group_row_key_of
from chronolog.functions.time import delay_ms, event_ts, floor_div, floor_to
from chronolog.operators.scan import prefix_scan
from chronolog.session import run_dir
from chronolog.sources import tables

TABLE_WINDOW_MS = 3_000
# Arrival blocks of the replay scan: one second of append time.
REPLAY_BLOCK_US = 1_000_000


def assign_event_time(spark: SparkSession, data_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Each left record's event time as a timestamp; records without one are rejected.

    The rejected records are written to ``reject_dir`` (a new folder under the
    shared folder by default).
    """
    left = tables.left_log(spark, data_dir)
    reject_dir = reject_dir or f"{run_dir(spark, 'assign_event_time')}/rejects"
    left.filter(F.col("event_time").isNull()).write.mode("overwrite").parquet(reject_dir)
    return left.filter(F.col("event_time").isNotNull()).select("seq", event_ts("event_time").alias("event_ts"))


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regrouping key ``<epoch ms>_<channel>`` of each left record."""
    left = tables.left_log(spark, data_dir).filter(F.col("event_time").isNotNull())
    return left.select("seq", composite_key_of("event_time", "key2").alias("out_key"))


def group_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table key ``<epoch ms>|+|<channel>`` and 3 s window of each left time and channel."""
    left = tables.left_log(spark, data_dir).filter(F.col("event_time").isNotNull())
    groups = left.select("event_time", "key2").distinct()
    start = floor_to("event_time", TABLE_WINDOW_MS)
    return groups.select(
        "event_time",
        "key2",
        group_row_key_of("event_time", "key2").alias("table_key"),
        start.alias("window_start"),
        (start + F.lit(TABLE_WINDOW_MS)).alias("window_end"),
    )


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left records keyed by channel; a null channel cannot be routed and is dropped."""
    left = tables.left_log(spark, data_dir).filter(F.col("key2").isNotNull())
    return left.select("seq", F.col("key2").alias("new_key"), F.col("row_key").alias("old_key"))


def record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each left record's key, record time, append time and ingest delay."""
    left = tables.left_log(spark, data_dir)
    return left.select(
        "seq",
        "row_key",
        event_ts("event_time").alias("row_time"),
        "ingest_time",
        delay_ms("ingest_time", "event_time").alias("delay_ms"),
    )


def with_arrival_position(log: DataFrame, output: str = "position") -> DataFrame:
    """Add the 1-based rank of each record in arrival order (append time, then id).

    A global rank is a prefix count; it runs as a segmented scan over
    one-second blocks of append time, so no task holds the whole log.
    """
    return prefix_scan(
        log,
        partition_by=[],
        order_by=["ingest_time", "seq"],
        value=F.lit(1).cast("long"),
        op="sum",
        output=output,
        block=floor_div(F.unix_micros("ingest_time"), REPLAY_BLOCK_US),
    )


def replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right log from its first record, duplicates and nulls kept, in arrival order."""
    return with_arrival_position(tables.right_log(spark, data_dir))


COMPOSITE_KEY_SQL = """
SELECT seq, CAST(event_time AS VARCHAR) || '_' || coalesce(key2, 'null') AS out_key
FROM left_log WHERE event_time IS NOT NULL
"""
GROUP_ROW_KEY_SQL = """
SELECT DISTINCT event_time, key2, CAST(event_time AS VARCHAR) || '|+|' || coalesce(key2, 'null') AS table_key,
       event_time - event_time % 3000 AS window_start, event_time - event_time % 3000 + 3000 AS window_end
FROM left_log WHERE event_time IS NOT NULL
"""
REKEY_SQL = "SELECT seq, key2 AS new_key, row_key AS old_key FROM left_log WHERE key2 IS NOT NULL"
RECORD_METADATA_SQL = """
SELECT seq, row_key, make_timestamp(event_time * 1000) AS row_time, ingest_time,
       epoch_ms(ingest_time) - event_time AS delay_ms
FROM left_log
"""
ASSIGN_EVENT_TIME_SQL = """
SELECT seq, make_timestamp(event_time * 1000) AS event_ts FROM left_log WHERE event_time IS NOT NULL
"""
REPLAY_LOG_SQL = """
SELECT *, row_number() OVER (ORDER BY ingest_time, seq) AS position FROM right_log
"""
