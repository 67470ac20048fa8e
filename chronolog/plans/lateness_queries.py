"""Lateness and skew audits: how disordered and delayed the logs are, and how
their keys are spread, to size grace periods and plan partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolog.functions.time import MS_PER_HOUR, delay_ms, floor_div, utc_day_of_ms, utc_day_of_ts
from chronolog.operators.scan import prefix_scan
from chronolog.sources import tables

# A record more than this far behind its event time is "late".
LATE_AFTER_MS = 5_000
# Records whose event time runs ahead of their append time by more than this
# are set aside as bad clocks before any stream time is computed.
FUTURE_LIMIT_MS = MS_PER_HOUR
# Graces the drop audit compares: one minute, one hour, one day.
GRACES_MS = (60_000, 3_600_000, 86_400_000)
# Arrival blocks of the running scans: one minute of append time.
ARRIVAL_BLOCK_US = 60_000_000
ARRIVAL = ["ingest_time", "seq"]
HOT_KEYS = 10
# Relative standard deviation of the distinct-key sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def arrival_block() -> Column:
    return floor_div(F.unix_micros("ingest_time"), ARRIVAL_BLOCK_US)


def newest_earlier_time(df: DataFrame, partition_by: list[str], output: str = "stream_time") -> DataFrame:
    """Add the greatest event time among earlier arrivals of the same partition."""
    return prefix_scan(
        df,
        partition_by=partition_by,
        order_by=ARRIVAL,
        value=F.col("event_time"),
        op="max",
        output=output,
        block=arrival_block(),
        include_current=False,
    )


def classify(df: DataFrame) -> DataFrame:
    """Label records 'out_of_order' (behind the newest earlier arrival of their
    row key), else 'late' (appended over 5 s after their event time), else
    'on_time'; with delay_ms."""
    keyed = df.filter(F.col("row_key").isNotNull() & F.col("event_time").isNotNull())
    seen = newest_earlier_time(keyed, ["row_key"], "_newest")
    d = delay_ms("ingest_time", "event_time")
    # More than LATE_AFTER_MS after the event, counting the append time's
    # digits below the millisecond that the truncated delay leaves out.
    sub_ms = F.pmod(F.unix_micros("ingest_time"), F.lit(1000)) > 0
    late = (d > LATE_AFTER_MS) | ((d == LATE_AFTER_MS) & sub_ms)
    cls = (
        F.when(F.col("event_time") < F.col("_newest"), "out_of_order")
        .when(late, "late")
        .otherwise("on_time")
    )
    return seen.withColumn("class", cls).withColumn("delay_ms", d).drop("_newest")


def classify_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each left record labelled out of order, late or on time."""
    return classify(tables.left_log(spark, data_dir)).select("seq", "class", "delay_ms")


def _logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"left": tables.left_log(spark, data_dir), "right": tables.right_log(spark, data_dir)}


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per log, UTC day of arrival and lateness class."""
    out = None
    for log, df in _logs(spark, data_dir).items():
        c = classify(df).groupBy(F.lit(log).alias("log"), utc_day_of_ts("ingest_time").alias("day"), "class").agg(
            F.count(F.lit(1)).alias("records")
        )
        out = c if out is None else out.unionByName(c)
    return out


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of ingest delay per log."""
    out = None
    qs = [0.5, 0.9, 0.99, 0.999]
    for log, df in _logs(spark, data_dir).items():
        d = df.filter(F.col("event_time").isNotNull()).select(delay_ms("ingest_time", "event_time").alias("d"))
        a = d.agg(
            F.count(F.lit(1)).alias("records"),
            F.percentile_approx("d", qs, QUANTILE_ACCURACY).alias("p"),
        ).select(
            F.lit(log).alias("log"),
            "records",
            *[F.col("p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])],
        )
        out = a if out is None else out.unionByName(a)
    return out


def with_stream_time(df: DataFrame) -> DataFrame:
    """Records with a plausible event time, with the stream time of their partition
    at their arrival: the greatest event time among earlier arrivals."""
    ok = F.col("event_time").isNotNull() & (
        F.col("event_time") <= F.unix_millis("ingest_time") + F.lit(FUTURE_LIMIT_MS)
    )
    return newest_earlier_time(df.filter(ok), ["log_partition"])


def grace_drop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records graces of a minute, an hour and a day would drop, per log."""
    out = None
    for log, df in _logs(spark, data_dir).items():
        st = with_stream_time(df)
        aggs = [F.count(F.lit(1)).alias("records")]
        for g in GRACES_MS:
            dropped = F.col("event_time") < F.col("stream_time") - F.lit(g)
            aggs.append(F.sum(dropped.cast("long")).alias(f"d{g}"))
        a = st.agg(*aggs)
        rows = F.explode(
            F.array(*[F.struct(F.lit(g).cast("long").alias("grace_ms"), F.col(f"d{g}").alias("dropped")) for g in GRACES_MS])
        )
        a = a.select(F.lit(log).alias("log"), "records", rows.alias("g")).select(
            "log", "g.grace_ms", F.coalesce("g.dropped", F.lit(0)).alias("dropped"), "records"
        )
        out = a if out is None else out.unionByName(a)
    return out


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten row keys with the most left records and their share of all left records.

    Counting is a partial aggregation; only the ten winners and the total (one
    row) meet in the final window of eleven rows.
    """
    counts = tables.left_log(spark, data_dir).groupBy("row_key").agg(F.count(F.lit(1)).alias("records"))
    top = (
        counts.filter(F.col("row_key").isNotNull())
        .orderBy(F.desc("records"), F.col("row_key").cast("binary"))
        .limit(HOT_KEYS)
        .withColumn("_total", F.lit(None).cast("long"))
    )
    total = counts.agg(F.sum("records").alias("_total")).select(
        F.lit(None).cast("string").alias("row_key"), F.lit(None).cast("long").alias("records"), "_total"
    )
    both = top.unionByName(total)
    all_rows = Window.partitionBy()
    ranked = Window.partitionBy().orderBy(F.desc("records"), F.col("row_key").cast("binary"))
    return (
        both.withColumn("_total", F.max("_total").over(all_rows))
        .filter(F.col("records").isNotNull())
        .select(
            F.row_number().over(ranked).alias("rank"),
            "row_key",
            "records",
            (F.col("records") / F.col("_total")).alias("share"),
        )
    )


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct row keys per log and UTC day of event time (HyperLogLog++)."""
    out = None
    for log, df in _logs(spark, data_dir).items():
        a = (
            df.filter(F.col("row_key").isNotNull() & F.col("event_time").isNotNull())
            .groupBy(F.lit(log).alias("log"), utc_day_of_ms("event_time").alias("day"))
            .agg(F.approx_count_distinct("row_key", DISTINCT_RSD).alias("keys"))
        )
        out = a if out is None else out.unionByName(a)
    return out


_CLASSIFY = """
SELECT *, CASE WHEN event_time < max(event_time) OVER (PARTITION BY row_key ORDER BY ingest_time, seq
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               THEN 'out_of_order'
               WHEN epoch_us(ingest_time) - event_time * 1000 > 5000000 THEN 'late' ELSE 'on_time' END AS class,
       epoch_ms(ingest_time) - event_time AS delay_ms
FROM {t} WHERE row_key IS NOT NULL AND event_time IS NOT NULL
"""
CLASSIFY_LATENESS_SQL = f"SELECT seq, class, delay_ms FROM ({_CLASSIFY.format(t='left_log')})"
LATENESS_PROFILE_SQL = f"""
SELECT log, CAST(make_timestamp(epoch_us(ingest_time)) AS DATE) AS day, class, count(*) AS records FROM (
  SELECT 'left' AS log, * FROM ({_CLASSIFY.format(t='left_log')})
  UNION ALL SELECT 'right' AS log, * FROM ({_CLASSIFY.format(t='right_log')})
) GROUP BY 1, 2, 3
"""
_STREAM_TIME = """
SELECT *, max(event_time) OVER (PARTITION BY log_partition ORDER BY ingest_time, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
FROM {t} WHERE event_time IS NOT NULL AND event_time <= epoch_ms(ingest_time) + 3600000
"""
GRACE_DROP_COUNT_SQL = f"""
SELECT log, grace_ms, count(*) FILTER (WHERE event_time < st - grace_ms) AS dropped, count(*) AS records FROM (
  SELECT 'left' AS log, * FROM ({_STREAM_TIME.format(t='left_log')})
  UNION ALL SELECT 'right' AS log, * FROM ({_STREAM_TIME.format(t='right_log')})
) CROSS JOIN (VALUES (60000), (3600000), (86400000)) g(grace_ms)
GROUP BY 1, 2
"""
HOT_KEY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY records DESC, CAST(row_key AS BLOB)) AS INTEGER) AS rank, row_key, records,
       records / (SELECT count(*) FROM left_log) AS share
FROM (SELECT row_key, count(*) AS records FROM left_log WHERE row_key IS NOT NULL GROUP BY row_key)
ORDER BY records DESC, CAST(row_key AS BLOB) LIMIT 10
"""
