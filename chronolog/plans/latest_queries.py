"""Latest-value jobs: one record per key chosen by event time or by arrival.

All of them are grouped aggregates with ``max_by``/``min_by``, which Spark
evaluates in two phases (partial per task, final after the shuffle), so a hot
key costs one partial row per task rather than one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.functions.aggregates import first_by_arrival, latest_by_arrival as last_arrived, newest_by_event_time
from chronolog.functions.time import event_ts, floor_to
from chronolog.session import run_dir, save_table
from chronolog.sources import tables

# A resent record repeats these.
RESENT_FIELDS = ["row_key", "event_time", "key1", "key2", "val"]


def _keyed(df: DataFrame, need_time: bool = True) -> DataFrame:
    cond = F.col("row_key").isNotNull()
    if need_time:
        cond = cond & F.col("event_time").isNotNull()
    return df.filter(cond)


def latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key and channel, the whole right record with the greatest event time."""
    right = _keyed(tables.right_log(spark, data_dir))
    rec = newest_by_event_time(F.struct("seq", "event_time", "key1", "val")).alias("r")
    return right.groupBy("row_key", "key2").agg(rec).select("row_key", "key2", "r.*")


def latest_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key and channel, the right value that arrived last, null or out of order alike."""
    right = _keyed(tables.right_log(spark, data_dir), need_time=False)
    rec = last_arrived(F.struct("seq", "val")).alias("r")
    return right.groupBy("row_key", "key2").agg(rec).select("row_key", "key2", "r.*")


def arrival_order_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys and channels whose last-arriving right record is not the newest in event time."""
    right = _keyed(tables.right_log(spark, data_dir))
    rec = F.struct("seq", "val")
    g = right.groupBy("row_key", "key2").agg(
        last_arrived(rec).alias("a"), newest_by_event_time(rec).alias("t")
    )
    return g.filter(F.col("a.seq") != F.col("t.seq")).select(
        "row_key",
        "key2",
        F.col("a.seq").alias("arrival_seq"),
        F.col("a.val").alias("arrival_val"),
        F.col("t.seq").alias("time_seq"),
        F.col("t.val").alias("time_val"),
    )


def downsample_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key and channel, the newest right record in each minute of event time."""
    right = _keyed(tables.right_log(spark, data_dir))
    rec = newest_by_event_time(F.struct("event_time", "val")).alias("r")
    return right.groupBy("row_key", "key2", floor_to("event_time", 60_000).alias("minute_start")).agg(rec).select(
        "row_key", "key2", "minute_start", "r.*"
    )


def latest_reading_table(left: DataFrame) -> DataFrame:
    """Per row key and channel: record count and the reading with the newest event time."""
    g = _keyed(left).groupBy("row_key", "key2").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("event_time").alias("last_event_time"),
        newest_by_event_time("val").alias("last_val"),
    )
    return g.withColumn("row_time", event_ts("last_event_time"))


def materialize_table(spark: SparkSession, data_dir: str, table_name: str = "latest_reading") -> DataFrame:
    """A named table per row key and channel, timed by its latest event time
    (``row_time``), saved under the shared folder and read back."""
    df = latest_reading_table(tables.left_log(spark, data_dir))
    return save_table(spark, df, table_name, f"{run_dir(spark, table_name)}/table")


def dedupe_log(df: DataFrame, log: str) -> DataFrame:
    """Collapse producer resends: equal key, time and values (null-safe). The first
    arrival is kept with all its columns, so the result is a log again."""
    position = F.struct("seq", "log_partition", "log_offset", "ingest_time")
    g = df.groupBy(*RESENT_FIELDS).agg(first_by_arrival(position).alias("r"), F.count(F.lit(1)).alias("copies"))
    return g.select(F.lit(log).alias("log"), "r.*", *RESENT_FIELDS, "copies")


def dedupe_resent_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both logs without producer resends, each record's first arrival kept.

    The deduplicated records are written as one table per log
    (``<out_dir>/left_log.parquet`` and ``right_log.parquet``; a new folder under
    the shared folder by default), so other jobs can take ``out_dir`` as their input.
    """
    out_dir = out_dir or run_dir(spark, "dedupe_resent_records")
    for log in ("left", "right"):
        dedupe_log(tables.read_table(spark, data_dir, f"{log}_log"), log).write.mode("overwrite").parquet(
            f"{out_dir}/{log}_log.parquet"
        )
    parts = [spark.read.parquet(f"{out_dir}/{log}_log.parquet") for log in ("left", "right")]
    return parts[0].unionByName(parts[1]).select("log", "seq", *RESENT_FIELDS, "copies")


_NEWEST_RIGHT = "row_number() OVER (PARTITION BY row_key, key2 ORDER BY event_time DESC, ingest_time DESC, seq DESC)"
_LAST_RIGHT = "row_number() OVER (PARTITION BY row_key, key2 ORDER BY ingest_time DESC, seq DESC)"

LATEST_BY_EVENT_TIME_SQL = f"""
SELECT row_key, key2, seq, event_time, key1, val FROM (
  SELECT *, {_NEWEST_RIGHT} AS rn FROM right_log WHERE row_key IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1
"""
LATEST_BY_ARRIVAL_SQL = f"""
SELECT row_key, key2, seq, val FROM (
  SELECT *, {_LAST_RIGHT} AS rn FROM right_log WHERE row_key IS NOT NULL
) WHERE rn = 1
"""
ARRIVAL_ORDER_MISMATCH_SQL = f"""
WITH r AS (SELECT *, {_NEWEST_RIGHT} AS tn, {_LAST_RIGHT} AS an
           FROM right_log WHERE row_key IS NOT NULL AND event_time IS NOT NULL)
SELECT a.row_key, a.key2, a.seq AS arrival_seq, a.val AS arrival_val, t.seq AS time_seq, t.val AS time_val
FROM r a JOIN r t ON a.row_key = t.row_key AND a.key2 IS NOT DISTINCT FROM t.key2 AND a.an = 1 AND t.tn = 1
WHERE a.seq <> t.seq
"""
DOWNSAMPLE_LAST_SQL = """
SELECT row_key, key2, minute_start, event_time, val FROM (
  SELECT *, event_time - event_time % 60000 AS minute_start,
         row_number() OVER (PARTITION BY row_key, key2, event_time - event_time % 60000
                            ORDER BY event_time DESC, ingest_time DESC, seq DESC) AS rn
  FROM right_log WHERE row_key IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1
"""
MATERIALIZE_TABLE_SQL = """
SELECT row_key, key2, records, event_time AS last_event_time, val AS last_val,
       make_timestamp(event_time * 1000) AS row_time FROM (
  SELECT *, count(*) OVER (PARTITION BY row_key, key2) AS records,
         row_number() OVER (PARTITION BY row_key, key2 ORDER BY event_time DESC, ingest_time DESC, seq DESC) AS rn
  FROM left_log WHERE row_key IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1
"""
DEDUPE_RESENT_RECORDS_SQL = """
SELECT log, seq, row_key, event_time, key1, key2, val, copies FROM (
  SELECT *, count(*) OVER g AS copies, row_number() OVER (g ORDER BY ingest_time, seq) AS rn FROM (
    SELECT 'left' AS log, * FROM left_log UNION ALL SELECT 'right' AS log, * FROM right_log)
  WINDOW g AS (PARTITION BY log, row_key, event_time, key1, key2, val)
) WHERE rn = 1
"""
