"""Interval-join jobs: pairs of left and right records close in event time,
and aggregates of those pairs per left event time and channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.functions.time import floor_to
from chronolog.operators.interval import interval_join
from chronolog.plans.common import left_timed, right_timed

PAST_MS = 5_000
NEAR_MS = 1_000


def _sides(spark: SparkSession, data_dir: str, left_extra=(), right_extra=()):
    """Timed left and right records with side-prefixed column names."""
    left = left_timed(spark, data_dir).select(
        "row_key",
        F.col("seq").alias("left_seq"),
        F.col("event_time").alias("left_time"),
        *[F.col(c).alias(f"left_{c}") for c in left_extra],
    )
    right = right_timed(spark, data_dir).select(
        "row_key",
        F.col("seq").alias("right_seq"),
        F.col("event_time").alias("right_time"),
        *[F.col(c).alias(f"right_{c}") for c in right_extra],
    )
    return left, right


def pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    before_ms: int,
    after_ms: int,
    how: str = "inner",
    left_extra=(),
    right_extra=(),
) -> DataFrame:
    """Left and right records of the same row key with
    ``left_time - before_ms <= right_time <= left_time + after_ms``."""
    left, right = _sides(spark, data_dir, left_extra, right_extra)
    return interval_join(
        left,
        right,
        on=["row_key"],
        left_time="left_time",
        right_time="right_time",
        before_ms=before_ms,
        after_ms=after_ms,
        how=how,
    )


def past_pairs(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Pairs whose right record lies in the 5 s up to the left record."""
    return pairs(spark, data_dir, before_ms=PAST_MS, after_ms=0, **kw)


def interval_join_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left and right records of one row key within 5 s of each other either way."""
    return pairs(spark, data_dir, before_ms=PAST_MS, after_ms=PAST_MS).select("left_seq", "right_seq")


def interval_join_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each left record with every right record of its row key from the 5 s before it."""
    return past_pairs(spark, data_dir).select("left_seq", "right_seq")


def interval_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs within 1 s either way; unmatched left records kept with a null partner."""
    return pairs(spark, data_dir, before_ms=NEAR_MS, after_ms=NEAR_MS, how="left").select(
        "left_seq", "right_seq"
    )


def filter_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symmetric 5 s join without the pairs whose right record is in the future."""
    sym = pairs(spark, data_dir, before_ms=PAST_MS, after_ms=PAST_MS)
    return sym.filter(F.col("left_time") >= F.col("right_time")).select(
        "left_seq", "right_seq", (F.col("left_time") - F.col("right_time")).alias("lag_ms")
    )


def filter_null_or_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1 s left join, keeping rows with no partner or a partner not in the future.

    As a batch query this loses a left record whose only partners are in its
    future: its one joined row is a future pair, which the filter removes.
    """
    joined = pairs(spark, data_dir, before_ms=NEAR_MS, after_ms=NEAR_MS, how="left")
    return joined.filter(
        F.col("right_seq").isNull() | (F.col("right_time") <= F.col("left_time"))
    ).select("left_seq", "right_seq")


def filter_fields_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-only pairs whose channels are equal, null equal to null."""
    p = past_pairs(spark, data_dir, left_extra=["key2"], right_extra=["key2"])
    return p.filter(F.col("left_key2").eqNullSafe(F.col("right_key2"))).select(
        "left_seq", "right_seq", F.col("left_key2").alias("key2")
    )


def project_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each past-only pair as one flat row of left fields (_1) and right fields (_2)."""
    fields = ["key1", "key2", "val"]
    p = past_pairs(spark, data_dir, left_extra=fields, right_extra=fields)
    return p.select(
        "left_seq",
        "right_seq",
        F.col("left_time").alias("event_time_1"),
        *[F.col(f"left_{c}").alias(f"{c}_1") for c in fields],
        F.col("right_time").alias("event_time_2"),
        *[F.col(f"right_{c}").alias(f"{c}_2") for c in fields],
    )


def _by_left_group(p: DataFrame):
    return p.groupBy(F.col("left_time").alias("event_time"), F.col("left_key2").alias("key2"))


def group_by_unwindowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-only pairs per left event time and channel: count, largest left and right values."""
    p = past_pairs(spark, data_dir, left_extra=["key2", "val"], right_extra=["val"])
    return _by_left_group(p).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.max("left_val").alias("max_x_val"),
        F.max("right_val").alias("max_y_val"),
    )


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest right value per left event time and channel over the 1 s left join."""
    p = pairs(
        spark, data_dir, before_ms=NEAR_MS, after_ms=NEAR_MS, how="left", left_extra=["key2"], right_extra=["val"]
    )
    return _by_left_group(p).agg(F.max("right_val").alias("max_y_val"))


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of past-only pairs per left event time and channel."""
    p = past_pairs(spark, data_dir, left_extra=["key2"])
    return _by_left_group(p).agg(F.count(F.lit(1)).alias("pairs"))


def agg_collect_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right values of each group's past-only pairs in arrival order, nulls left out."""
    p = past_pairs(
        spark,
        data_dir,
        left_extra=["key2", "ingest_time"],
        right_extra=["val", "ingest_time"],
    )
    item = F.when(
        F.col("right_val").isNotNull(),
        F.struct(
            F.col("right_ingest_time").alias("a"),
            F.col("right_seq").alias("b"),
            F.col("left_ingest_time").alias("c"),
            F.col("left_seq").alias("d"),
            F.col("right_val").alias("v"),
        ),
    )
    return _by_left_group(p).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"]).alias("right_vals")
    )


def array_last_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, the non-null right value whose record arrived last among its pairs."""
    p = past_pairs(spark, data_dir, left_extra=["key2"], right_extra=["val", "ingest_time"])
    arrival = F.when(F.col("right_val").isNotNull(), F.struct("right_ingest_time", "right_seq"))
    return _by_left_group(p).agg(F.max_by("right_val", arrival).alias("last_y_val"))


def restamp_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-only pairs timed by their left record, counted per row key in 5 s windows."""
    p = past_pairs(spark, data_dir)
    return p.groupBy("row_key", floor_to("left_time", 5_000).alias("window_start")).agg(
        F.count(F.lit(1)).alias("pairs")
    )


_PAIRS_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.event_time AS lt, r.event_time AS rt,
       l.key2 AS lk2, r.key2 AS rk2, l.val AS lval, r.val AS rval, l.key1 AS lk1, r.key1 AS rk1,
       l.ingest_time AS li, r.ingest_time AS ri, l.row_key
FROM left_log l JOIN right_log r ON l.row_key = r.row_key
 AND r.event_time BETWEEN l.event_time - {before} AND l.event_time + {after}
WHERE l.event_time IS NOT NULL
"""
_PAST = _PAIRS_SQL.format(before=5000, after=0)
_LEFT_NEAR = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.event_time AS lt, r.event_time AS rt,
       l.key2 AS lk2, r.val AS rval
FROM left_log l LEFT JOIN right_log r ON l.row_key = r.row_key
 AND r.event_time BETWEEN l.event_time - 1000 AND l.event_time + 1000
WHERE l.event_time IS NOT NULL
"""

INTERVAL_JOIN_SYMMETRIC_SQL = f"SELECT left_seq, right_seq FROM ({_PAIRS_SQL.format(before=5000, after=5000)})"
INTERVAL_JOIN_PAST_SQL = f"SELECT left_seq, right_seq FROM ({_PAST})"
INTERVAL_JOIN_LEFT_SQL = f"SELECT left_seq, right_seq FROM ({_LEFT_NEAR})"
FILTER_PAST_ONLY_SQL = (
    f"SELECT left_seq, right_seq, lt - rt AS lag_ms FROM ({_PAIRS_SQL.format(before=5000, after=5000)}) "
    "WHERE lt >= rt"
)
FILTER_NULL_OR_PAST_SQL = f"SELECT left_seq, right_seq FROM ({_LEFT_NEAR}) WHERE right_seq IS NULL OR rt <= lt"
FILTER_FIELDS_EQUAL_SQL = f"SELECT left_seq, right_seq, lk2 AS key2 FROM ({_PAST}) WHERE lk2 IS NOT DISTINCT FROM rk2"
PROJECT_ALIASED_SQL = f"""
SELECT left_seq, right_seq, lt AS event_time_1, lk1 AS key1_1, lk2 AS key2_1, lval AS val_1,
       rt AS event_time_2, rk1 AS key1_2, rk2 AS key2_2, rval AS val_2 FROM ({_PAST})
"""
GROUP_BY_UNWINDOWED_SQL = f"""
SELECT lt AS event_time, lk2 AS key2, count(*) AS pairs, max(lval) AS max_x_val, max(rval) AS max_y_val
FROM ({_PAST}) GROUP BY lt, lk2
"""
AGG_MAX_SQL = f"SELECT lt AS event_time, lk2 AS key2, max(rval) AS max_y_val FROM ({_LEFT_NEAR}) GROUP BY lt, lk2"
AGG_COUNT_SQL = f"SELECT lt AS event_time, lk2 AS key2, count(*) AS pairs FROM ({_PAST}) GROUP BY lt, lk2"
AGG_COLLECT_LIST_SQL = f"""
SELECT lt AS event_time, lk2 AS key2,
       coalesce(list(rval ORDER BY ri, right_seq, li, left_seq) FILTER (WHERE rval IS NOT NULL), []) AS right_vals
FROM ({_PAST}) GROUP BY lt, lk2
"""
ARRAY_LAST_ELEMENT_SQL = f"""
SELECT lt AS event_time, lk2 AS key2,
       arg_max(rval, (ri, right_seq)) FILTER (WHERE rval IS NOT NULL) AS last_y_val
FROM ({_PAST}) GROUP BY lt, lk2
"""
RESTAMP_EVENT_TIME_SQL = f"""
SELECT row_key, lt - (lt % 5000) AS window_start, count(*) AS pairs FROM ({_PAST}) GROUP BY 1, 2
"""
