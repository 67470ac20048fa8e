"""The history of a value: per row key and channel, the spans of event time it was in force.

The folder of a history holds two tables, to which each load appends. ``points`` has the
value that each event time got, with the arrival that decided it. ``spans`` has all spans of the
row keys and channels that a load changed; those of the last such load count. Records
that were loaded before, or that later ones overrule, change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.functions.time import MS_PER_HOUR, floor_div
from chronolog.operators.scan import prefix_scan
from chronolog.session import run_dir
from chronolog.sources import tables
from chronolog.streaming.state import read_output, read_progress, row_type, write_output, write_progress

KEY = ["row_key", "key2"]
ARRIVED = row_type(ingest_time="timestamp", correction="boolean", number="long")
POINT = row_type(row_key="string", key2="string", event_time="long", arrived=ARRIVED, val="integer")
SPAN = row_type(row_key="string", key2="string", valid_from="long", valid_to="long", val="integer")


def points(records: DataFrame, number: str, correction: bool) -> DataFrame:
    """Log records or corrections as input of ``apply_records``. ``number`` tells apart those
    that arrive at the same time, among which corrections come last."""
    arrived = F.struct("ingest_time", F.lit(correction).alias("correction"), F.col(number).alias("number"))
    rows = records.filter(F.col("row_key").isNotNull() & F.col("event_time").isNotNull())
    return rows.select(*KEY, "event_time", arrived.alias("arrived"), "val")


def _last_to_arrive(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("arrived", "val"), "arrived").alias("p")
    return rows.groupBy(*KEY, "event_time").agg(newest).select(*KEY, "event_time", "p.*")


def _of_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose row key and channel are in ``keys``."""
    named = keys.select(F.col("row_key").alias("named_key"), F.col("key2").alias("named_channel"))
    return rows.join(named, (F.col("row_key") == F.col("named_key")) & F.col("key2").eqNullSafe(F.col("named_channel")), "left_semi")


def _neighbour(rows: DataFrame, value: Column, output: str, position: Column) -> DataFrame:
    """Add ``value`` of the row before each in the order of ``position``, within its key.
    Blocks of time spread a busy key over many tasks."""
    return prefix_scan(
        rows,
        partition_by=KEY,
        order_by=[position],
        value=value,
        op="last",
        output=output,
        block=floor_div(position, MS_PER_HOUR),
        include_current=False,
    )


def spans(values: DataFrame) -> DataFrame:
    """One row for each stretch of equal values of ``values (row_key, key2, event_time, val)``,
    which holds an event time once per key."""
    before = _neighbour(values, F.struct("val"), "before", F.col("event_time"))
    starts = before.filter(F.col("before").isNull() | ~F.col("before.val").eqNullSafe(F.col("val"))).drop("before")
    # In the turned order the next start comes before; unlike a minus sign, this turns every long.
    ends = _neighbour(starts, F.col("event_time"), "valid_to", F.bitwise_not("event_time"))
    return ends.withColumnRenamed("event_time", "valid_from").select(SPAN.names)


def apply_records(records: DataFrame, root: str) -> int:
    """Bring the history in ``root`` up to date with ``records``, as ``points`` returns them.
    Writes the spans only of row keys and channels whose points change, and
    returns the number of changed points."""
    spark = records.sparkSession
    done = read_progress(spark, root)[0]
    load = done + 1
    stored = read_output(spark, root, "points", POINT).filter(F.col("batch_id") <= done).drop("batch_id")
    came = _last_to_arrive(records)
    if done >= 0:
        concerned = _of_keys(stored, came.select(*KEY).distinct())
        both = concerned.withColumn("new", F.lit(False)).unionByName(came.withColumn("new", F.lit(True)))
        # On equal arrivals the stored point stays.
        newest = F.max_by(F.struct("arrived", "val", "new"), F.struct("arrived", ~F.col("new"))).alias("p")
        came = both.groupBy(*KEY, "event_time").agg(newest).select(*KEY, "event_time", "p.*").filter("new").drop("new")
    write_output(came, root, "points", load)
    changed = read_output(spark, root, "points", POINT).filter(F.col("batch_id") == load).drop("batch_id")
    count = changed.count()
    if count:
        whole = changed if done < 0 else _last_to_arrive(_of_keys(stored, changed.select(*KEY).distinct()).unionByName(changed))
        write_output(spans(whole.drop("arrived")), root, "spans", load)
        write_progress(spark, root, load, load)
    return count


def history(spark: SparkSession, root: str) -> DataFrame:
    """The spans in force: for each row key and channel, those of the last load that changed it."""
    rows = read_output(spark, root, "spans", SPAN).filter(F.col("batch_id") <= read_progress(spark, root)[0])
    last = rows.groupBy(F.col("row_key").alias("k"), F.col("key2").alias("c")).agg(F.max("batch_id").alias("last"))
    own = (F.col("row_key") == F.col("k")) & F.col("key2").eqNullSafe(F.col("c")) & (F.col("batch_id") == F.col("last"))
    return rows.join(last, own, "left_semi").select(SPAN.names)


def right_value_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per row key and channel of the right log, each value with the span of event time it was in
    force, after all corrections. Written to ``out_dir``, by default a new folder under the
    shared one."""
    root = out_dir or run_dir(spark, "right_value_history")
    apply_records(points(tables.right_log(spark, data_dir), "seq", correction=False), root)
    apply_records(points(tables.right_patch(spark, data_dir), "patch_seq", correction=True), root)
    return history(spark, root)


RIGHT_VALUE_HISTORY_SQL = """
WITH a AS (
  SELECT row_key, key2, event_time, val, {'i': ingest_time, 'p': 0, 's': seq} AS arrived FROM right_log
  UNION ALL SELECT row_key, key2, event_time, val, {'i': ingest_time, 'p': 1, 's': patch_seq} FROM right_patch),
p AS (SELECT row_key, key2, event_time, max({'a': arrived, 'v': val}).v AS val FROM a
      WHERE row_key IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER w AS i, lag(val) OVER w AS before FROM p WINDOW w AS (PARTITION BY row_key, key2 ORDER BY event_time)),
s AS (SELECT * FROM n WHERE i = 1 OR val IS DISTINCT FROM before)
SELECT row_key, key2, event_time AS valid_from, lead(event_time) OVER (PARTITION BY row_key, key2 ORDER BY event_time) AS valid_to, val FROM s
"""
