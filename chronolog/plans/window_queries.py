"""Time-window jobs over the left log: tumbling, hopping and session windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chronolog.functions.time import event_ts, floor_div, ts_ms
from chronolog.sources import tables

TUMBLE_MS = 5_000
HOP_SIZE_MS = 10_000
HOP_SLIDE_MS = 5_000
SESSION_GAP_MS = 5_000
# Event-time blocks of the session scan.
SESSION_BLOCK_MS = 60 * 60_000


def _keyed_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    left = tables.left_log(spark, data_dir)
    return left.filter(F.col("row_key").isNotNull() & F.col("event_time").isNotNull())


def _window_ms(w: str = "window"):
    return ts_ms(F.col(f"{w}.start")).alias("window_start"), ts_ms(F.col(f"{w}.end")).alias("window_end")


def window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and largest value of left records per row key in fixed 5 s windows."""
    left = _keyed_timed(spark, data_dir)
    g = left.groupBy("row_key", F.window(event_ts("event_time"), f"{TUMBLE_MS} milliseconds").alias("window"))
    return g.agg(F.count(F.lit(1)).alias("records"), F.max("val").alias("max_val")).select(
        "row_key", *_window_ms(), "records", "max_val"
    )


def window_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left records per row key in 10 s windows advancing every 5 s."""
    left = _keyed_timed(spark, data_dir)
    w = F.window(event_ts("event_time"), f"{HOP_SIZE_MS} milliseconds", f"{HOP_SLIDE_MS} milliseconds")
    g = left.groupBy("row_key", w.alias("window"))
    return g.agg(F.count(F.lit(1)).alias("records")).select("row_key", *_window_ms(), "records")


def sessions(df: DataFrame, *, key: str, time: str, gap_ms: int, block_ms: int = SESSION_BLOCK_MS) -> DataFrame:
    """Session windows: a row starts a session when it is ``gap_ms`` or more after
    the previous row of its key in time order.

    Spark's ``session_window`` merges sessions in one sorted pass per key,
    which puts a hot key in one task, and it merges sessions that touch, so a
    record exactly ``gap_ms`` after the previous one would stay in its
    session. Here the rows are shuffled once, on key and time block, and each block
    is reduced to its own sessions. Those pieces, at most one per gap of time
    whatever the number of rows, are then chained per key.
    Returns key, session_start, session_end (last time + gap) and records.
    """
    in_block = Window.partitionBy(key, "_block").orderBy(time)
    pieces = (
        _starts(df.select(key, time, floor_div(time, block_ms).alias("_block")), in_block, F.col(time), F.col(time), gap_ms)
        .groupBy(key, "_block", "session_start")
        .agg(F.max(time).alias("_last"), F.count(F.lit(1)).alias("_rows"))
        .withColumnRenamed("session_start", "_first")
    )
    chained = _starts(pieces, Window.partitionBy(key).orderBy("_first"), F.col("_first"), F.col("_last"), gap_ms)
    return chained.groupBy(key, "session_start").agg(
        (F.max("_last") + F.lit(gap_ms)).alias("session_end"), F.sum("_rows").alias("records")
    )


def _starts(df: DataFrame, order: WindowSpec, first: Column, last: Column, gap_ms: int) -> DataFrame:
    """Add ``session_start``: the newest row's ``first`` that lies ``gap_ms`` or more
    after the ``last`` of the row before it."""
    before = F.lag(last).over(order)
    begins = F.when(before.isNull() | (first - before >= gap_ms), first)
    return df.withColumn("_begins", begins).withColumn(
        "session_start", F.max("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def window_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each row key's left records that end after 5 s without a record."""
    return sessions(_keyed_timed(spark, data_dir), key="row_key", time="event_time", gap_ms=SESSION_GAP_MS)


_KEYED = "(SELECT * FROM left_log WHERE row_key IS NOT NULL AND event_time IS NOT NULL)"

WINDOW_TUMBLING_SQL = f"""
SELECT row_key, event_time - event_time % 5000 AS window_start, event_time - event_time % 5000 + 5000 AS window_end,
       count(*) AS records, max(val) AS max_val FROM {_KEYED} GROUP BY 1, 2, 3
"""
WINDOW_HOPPING_SQL = f"""
SELECT row_key, ws AS window_start, ws + 10000 AS window_end, count(*) AS records FROM (
  SELECT row_key, event_time - event_time % 5000 AS ws FROM {_KEYED}
  UNION ALL SELECT row_key, event_time - event_time % 5000 - 5000 FROM {_KEYED}
) GROUP BY 1, 2, 3
"""
WINDOW_SESSION_SQL = f"""
WITH s AS (
  SELECT row_key, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= 5000 THEN 1 ELSE 0 END AS st
  FROM {_KEYED} WINDOW w AS (PARTITION BY row_key ORDER BY event_time)),
g AS (SELECT *, sum(st) OVER (PARTITION BY row_key ORDER BY event_time, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT row_key, min(event_time) AS session_start, max(event_time) + 5000 AS session_end, count(*) AS records
FROM g GROUP BY row_key, sid
"""
