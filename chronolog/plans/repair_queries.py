"""Late data and corrections: which as-of answers a late or corrected right
record can change, and how answers evolve as data arrives.

A right record at time ``p`` can only change the answers of left records of
the same row key and channel with time in ``[p, p + W]``. Every job here first
narrows the left side to those records with an interval semi-join, and then
works on their candidate right records inside the lookback only, so the cost
follows the size of the corrections, not of the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolog.functions.time import MS_PER_DAY, floor_div, utc_hour_of_ts
from chronolog.operators.asof import asof_join
from chronolog.operators.interval import interval_join
from chronolog.plans.common import left_timed, right_timed
from chronolog.session import run_dir
from chronolog.sources import tables

BACKFILL_LOOKBACK_MS = 1_000
REPAIR_LOOKBACK_MS = 5_000
REVISION_LOOKBACK_MS = 5_000

# Day folders of the stored as-of result and right history.
DAY_PARTS = 366

# Source rank of a right record: the log first, a patch after it when both
# were appended at the same instant.
FROM_LOG, FROM_PATCH = 0, 1


def right_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right log and its patches as one history.

    Columns: row_key, key2, event_time, val, ingest_time, src, seq, batch
    (the patch batch; -1 for the original log)."""
    cols = ["row_key", "key2", "event_time", "val", "ingest_time"]
    log = right_timed(spark, data_dir).select(
        *cols, F.lit(FROM_LOG).alias("src"), "seq", F.lit(-1).alias("batch")
    )
    patches = tables.right_patch(spark, data_dir).filter(F.col("event_time").isNotNull())
    patch = patches.select(
        *cols, F.lit(FROM_PATCH).alias("src"), F.col("patch_seq").alias("seq"), F.col("patch_batch").alias("batch")
    )
    return log.unionByName(patch)


def _newest(prefix: str = "") -> Column:
    """Order of candidates: event time, then arrival (append time, source, id)."""
    return F.struct(
        *[F.col(f"{prefix}{c}").alias(c) for c in ("event_time", "ingest_time", "src", "seq", "val")]
    )


def reachable_left(left: DataFrame, changes: DataFrame, lookback_ms: int) -> DataFrame:
    """Left records whose lookback window holds a changed right record of
    their row key and channel (channel null-safe)."""
    ch = changes.select("row_key", "key2", F.col("event_time").alias("_ct"))
    return interval_join(
        left,
        ch,
        on=["row_key"],
        match=["key2"],
        left_time="event_time",
        right_time="_ct",
        before_ms=lookback_ms,
        after_ms=0,
        how="semi",
    )


def candidates(left: DataFrame, history: DataFrame, lookback_ms: int) -> DataFrame:
    """(left record, right candidate) pairs: same row key, channel null-safe,
    right time within ``[t - lookback, t]``. Right columns are prefixed ``r_``."""
    r = history.select(
        "row_key", "key2", *[F.col(c).alias(f"r_{c}") for c in history.columns if c not in ("row_key", "key2")]
    )
    return interval_join(
        left,
        r,
        on=["row_key"],
        match=["key2"],
        left_time="event_time",
        right_time="r_event_time",
        before_ms=lookback_ms,
        after_ms=0,
    )


def corrected_answers(left: DataFrame, history: DataFrame, patches: DataFrame, lookback_ms: int) -> DataFrame:
    """Left records that take another right record once ``patches`` join ``history``:
    every column of ``left`` with the ``old`` and ``new`` answer. Only left records a
    patch can reach are recomputed."""
    touched = reachable_left(left, patches, lookback_ms)
    both = history.withColumn("late", F.lit(False)).unionByName(patches.withColumn("late", F.lit(True)))
    found = candidates(touched.select("seq", "row_key", "key2", "event_time"), both, lookback_ms).groupBy("seq").agg(
        F.max(F.when(~F.col("r_late"), _newest("r_"))).alias("old"), F.max(_newest("r_")).alias("new")
    )
    return touched.join(found.filter(~F.col("old").eqNullSafe(F.col("new"))), "seq")


def _day_part(ms: Column) -> Column:
    """The folder a time belongs to: its UTC day, counted modulo ``DAY_PARTS``, which
    bounds the number of folders whatever times the records carry."""
    return F.pmod(floor_div(ms, MS_PER_DAY), F.lit(DAY_PARTS)).cast("int")


def _parts_of(times: DataFrame, *columns: Column) -> list[int]:
    """The folders of the given times; at most ``DAY_PARTS`` numbers."""
    parts = times.select(F.explode(F.array(*[_day_part(c) for c in columns])).alias("part")).distinct()
    return [r["part"] for r in parts.collect()]


def _by_day(df: DataFrame):
    rows = df.withColumn("day_part", _day_part(F.col("event_time"))).hint("rebalance", F.col("day_part"))
    return rows.write.partitionBy("day_part").option("partitionOverwriteMode", "dynamic")


def store_answers(left: DataFrame, history: DataFrame, out_dir: str, lookback_ms: int = BACKFILL_LOOKBACK_MS) -> None:
    """Write the right history and the as-of result of all left records, in day folders."""
    _by_day(history).parquet(f"{out_dir}/right_history")
    answers = asof_join(
        left.select("seq", "row_key", "event_time", "key2", "val"),
        history,
        on=["row_key"],
        match=["key2"],
        left_time="event_time",
        right_time="event_time",
        right_columns={"right_seq": "seq", "right_event_time": "event_time", "right_val": "val"},
        right_order=["ingest_time", "src", "seq"],
        lookback_ms=lookback_ms,
        how="left",
    )
    _by_day(answers).parquet(f"{out_dir}/result")


def apply_patches(spark: SparkSession, patches: DataFrame, out_dir: str, lookback_ms: int = BACKFILL_LOOKBACK_MS) -> DataFrame:
    """Correct what :func:`store_answers` wrote in ``out_dir``.

    Reads only the days the patches can reach, rewrites only the day folders of the
    result in which an answer changes, and appends the patches to the history. Those that
    are in it already are passed over. Returns the changed answers, also written to ``changes``."""
    time, reach = F.col("event_time"), F.lit(lookback_ms)
    near = _parts_of(patches, time - reach, time, time + reach)
    result = spark.read.parquet(f"{out_dir}/result")
    history = spark.read.parquet(f"{out_dir}/right_history")
    in_reach = F.col("day_part").isin(near)
    applied = history.filter(in_reach & (F.col("src") == FROM_PATCH)).select("seq")
    patches = patches.join(applied, "seq", "left_anti")
    left = result.filter(in_reach).select("seq", "row_key", "key2", "event_time")
    found = corrected_answers(left, history.filter(in_reach).drop("day_part"), patches, lookback_ms)
    found.write.mode("overwrite").parquet(f"{out_dir}/changes")
    changes = spark.read.parquet(f"{out_dir}/changes")

    answer = {"right_seq": "seq", "right_event_time": "event_time", "right_val": "val"}
    fixed = result.filter(F.col("day_part").isin(_parts_of(changes, time))).join(changes.select("seq", "new"), "seq", "left")
    for column, source in answer.items():
        fixed = fixed.withColumn(column, F.when(F.col("new").isNull(), F.col(column)).otherwise(F.col(f"new.{source}")))
    _by_day(fixed.select(result.columns)).mode("overwrite").parquet(f"{out_dir}/result")
    _by_day(patches).mode("append").parquet(f"{out_dir}/right_history")
    return changes


def backfill_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every left record whose as-of answer changes when the corrections are applied.

    The as-of result of the uncorrected log is stored under ``out_dir`` first (a new
    folder under the shared folder by default), then corrected in place; see
    :func:`apply_patches`.
    """
    out_dir = out_dir or run_dir(spark, "backfill_corrections")
    history = right_history(spark, data_dir)
    store_answers(left_timed(spark, data_dir), history.filter(F.col("src") == FROM_LOG), out_dir)
    changes = apply_patches(spark, history.filter(F.col("src") == FROM_PATCH), out_dir)
    old, new = F.col("old"), F.col("new")
    differs = ~(old["event_time"].eqNullSafe(new["event_time"]) & old["val"].eqNullSafe(new["val"]))
    return changes.filter(differs).select(
        "seq",
        old["event_time"].alias("old_right_event_time"),
        old["val"].alias("old_right_val"),
        new["event_time"].alias("new_right_event_time"),
        new["val"].alias("new_right_val"),
    )


def patch_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction batch: its patches, and how many left answers change when
    the batches are applied in order.

    Per reachable left record the candidates are grouped by the batch that
    brings them (-1 for the log); a running maximum over batches gives the
    answer after each batch, and a change is counted where it differs from the
    answer after the previous batch.
    """
    history = right_history(spark, data_dir)
    patches = history.filter(F.col("src") == FROM_PATCH)
    left = left_timed(spark, data_dir).select("seq", "row_key", "key2", "event_time")
    touched = reachable_left(left, patches, BACKFILL_LOOKBACK_MS)
    c = candidates(touched, history, BACKFILL_LOOKBACK_MS)
    per_batch = c.groupBy("seq", "r_batch").agg(F.max(_newest("r_")).alias("best"))
    so_far = Window.partitionBy("seq").orderBy("r_batch").rowsBetween(Window.unboundedPreceding, 0)
    steps = per_batch.withColumn("answer", F.max("best").over(so_far))
    prev = F.lag("answer").over(Window.partitionBy("seq").orderBy("r_batch"))
    steps = steps.withColumn("prev", prev)
    moved = ~(
        F.col("answer.event_time").eqNullSafe(F.col("prev.event_time")) & F.col("answer.val").eqNullSafe(F.col("prev.val"))
    )
    changed = steps.filter((F.col("r_batch") >= 0) & moved).groupBy(F.col("r_batch").alias("patch_batch")).agg(
        F.count(F.lit(1)).alias("changed")
    )
    counts = tables.right_patch(spark, data_dir).groupBy("patch_batch").agg(F.count(F.lit(1)).alias("patches"))
    return counts.join(changed, "patch_batch", "left").select(
        "patch_batch", "patches", F.coalesce("changed", F.lit(0)).cast("long").alias("changed")
    )


def asof_repair_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each late right record, the left records whose answer it may change:
    from its time up to the next right record of its key and channel, within 5 s.

    The next right record is found with the as-of join run on negated time
    (strictly), i.e. the nearest later record.
    """
    history = right_history(spark, data_dir).filter(F.col("row_key").isNotNull())
    late = (
        tables.right_patch(spark, data_dir)
        .filter(F.col("event_time").isNotNull() & F.col("row_key").isNotNull())
        .select("patch_seq", "row_key", "key2", "event_time")
    )
    nxt = asof_join(
        late.withColumn("_neg", -F.col("event_time")),
        history.withColumn("_neg", -F.col("event_time")),
        on=["row_key"],
        match=["key2"],
        left_time="_neg",
        right_time="_neg",
        right_columns={"next_time": "event_time"},
        right_order=["event_time"],
        lookback_ms=None,
        how="left",
        strict=True,
    )
    y = nxt.select(
        "patch_seq", "row_key", F.col("key2").alias("y_key2"), F.col("event_time").alias("y_time"), "next_time"
    )
    left = left_timed(spark, data_dir).select("seq", "row_key", "key2", "event_time")
    pairs = interval_join(
        left,
        y,
        on=["row_key"],
        left_time="event_time",
        right_time="y_time",
        before_ms=REPAIR_LOOKBACK_MS,
        after_ms=0,
    )
    keep = F.col("key2").eqNullSafe(F.col("y_key2")) & (
        F.col("next_time").isNull() | (F.col("event_time") < F.col("next_time"))
    )
    return pairs.filter(keep).select("patch_seq", "seq", "event_time")


def asof_revisions_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs hour by hour of arrival; per hour, each left record whose
    as-of answer appears or changes.

    A candidate right record can affect a left record's answer from the later
    of their two arrival hours on. Candidates are grouped per left record and
    hour; a running maximum over hours is the answer after each hour, and an
    hour is reported where it differs from the previous answer.
    """
    left = left_timed(spark, data_dir).select(
        "seq", "row_key", "key2", "event_time", utc_hour_of_ts("ingest_time").alias("left_hour")
    )
    right = right_timed(spark, data_dir).select(
        "row_key", "key2", "event_time", "val", "ingest_time", F.lit(FROM_LOG).alias("src"), "seq",
        utc_hour_of_ts("ingest_time").alias("hour"),
    )
    c = candidates(left, right, REVISION_LOOKBACK_MS)
    c = c.withColumn("batch_hour", F.greatest("left_hour", "r_hour"))
    per_hour = c.groupBy("seq", "batch_hour").agg(F.max(_newest("r_")).alias("best"))
    so_far = Window.partitionBy("seq").orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, 0)
    steps = per_hour.withColumn("answer", F.max("best").over(so_far))
    steps = steps.withColumn("prev", F.lag("answer").over(Window.partitionBy("seq").orderBy("batch_hour")))
    changed = F.col("prev").isNull() | (F.col("answer.seq") != F.col("prev.seq"))
    return steps.filter(changed).select(
        "batch_hour",
        "seq",
        F.col("answer.seq").alias("right_seq"),
        F.col("answer.event_time").alias("right_event_time"),
        F.col("answer.val").alias("right_val"),
    )


_HISTORY = """
SELECT row_key, key2, event_time, val, ingest_time, 0 AS src, seq, -1 AS batch FROM right_log WHERE event_time IS NOT NULL
UNION ALL
SELECT row_key, key2, event_time, val, ingest_time, 1, patch_seq, patch_batch FROM right_patch WHERE event_time IS NOT NULL
"""
_ANSWER_FROM = """
SELECT l.seq, r.event_time AS ret, r.val AS rval FROM (SELECT * FROM left_log WHERE event_time IS NOT NULL) l
LEFT JOIN (
  SELECT * FROM (
    SELECT l.seq AS lseq, r.*, row_number() OVER (PARTITION BY l.seq
                                 ORDER BY r.event_time DESC, r.ingest_time DESC, r.src DESC, r.seq DESC) AS rn
    FROM left_log l JOIN ({hist}) r ON l.row_key = r.row_key AND l.key2 IS NOT DISTINCT FROM r.key2
      AND r.event_time BETWEEN l.event_time - 1000 AND l.event_time
    WHERE l.event_time IS NOT NULL) WHERE rn = 1
) r ON l.seq = r.lseq
"""
BACKFILL_CORRECTIONS_SQL = f"""
WITH o AS ({_ANSWER_FROM.format(hist="SELECT * FROM (" + _HISTORY + ") WHERE batch = -1")}),
     n AS ({_ANSWER_FROM.format(hist=_HISTORY)})
SELECT o.seq, o.ret AS old_right_event_time, o.rval AS old_right_val,
       n.ret AS new_right_event_time, n.rval AS new_right_val
FROM o JOIN n ON o.seq = n.seq
WHERE o.ret IS DISTINCT FROM n.ret OR o.rval IS DISTINCT FROM n.rval
"""
ASOF_REPAIR_RANGE_SQL = f"""
WITH h AS ({_HISTORY}),
y AS (SELECT p.patch_seq, p.row_key, p.key2, p.event_time,
             (SELECT min(h.event_time) FROM h WHERE h.row_key = p.row_key AND h.key2 IS NOT DISTINCT FROM p.key2
                AND h.event_time > p.event_time) AS nxt
      FROM right_patch p WHERE p.event_time IS NOT NULL AND p.row_key IS NOT NULL)
SELECT y.patch_seq, l.seq, l.event_time FROM y JOIN left_log l
  ON l.row_key = y.row_key AND l.key2 IS NOT DISTINCT FROM y.key2
 AND l.event_time >= y.event_time AND l.event_time <= y.event_time + 5000
 AND (y.nxt IS NULL OR l.event_time < y.nxt)
"""
ASOF_REVISIONS_BY_BATCH_SQL = """
WITH l AS (SELECT seq, row_key, key2, event_time, make_timestamp(epoch_us(ingest_time) - epoch_us(ingest_time) % 3600000000) AS lh
           FROM left_log WHERE event_time IS NOT NULL),
r AS (SELECT seq, row_key, key2, event_time, val, ingest_time, make_timestamp(epoch_us(ingest_time) - epoch_us(ingest_time) % 3600000000) AS rh
      FROM right_log WHERE event_time IS NOT NULL),
c AS (SELECT l.seq, greatest(l.lh, r.rh) AS h, r.seq AS rseq, r.event_time AS ret, r.val AS rval, r.ingest_time AS ri
      FROM l JOIN r ON l.row_key = r.row_key AND l.key2 IS NOT DISTINCT FROM r.key2
       AND r.event_time BETWEEN l.event_time - 5000 AND l.event_time),
hrs AS (SELECT DISTINCT seq, h FROM c),
a AS (SELECT hrs.seq, hrs.h, c.rseq, c.ret, c.rval,
             row_number() OVER (PARTITION BY hrs.seq, hrs.h ORDER BY c.ret DESC, c.ri DESC, c.rseq DESC) AS rn
      FROM hrs JOIN c ON c.seq = hrs.seq AND c.h <= hrs.h),
b AS (SELECT *, lag(rseq) OVER (PARTITION BY seq ORDER BY h) AS prev FROM a WHERE rn = 1)
SELECT h AS batch_hour, seq, rseq AS right_seq, ret AS right_event_time, rval AS right_val
FROM b WHERE prev IS NULL OR prev <> rseq
"""
PATCH_IMPACT_SUMMARY_SQL = f"""
WITH h AS ({_HISTORY}),
bs AS (SELECT DISTINCT patch_batch AS b FROM right_patch),
ans AS (
  SELECT bs.b, l.seq, r.event_time AS ret, r.val AS rval FROM bs CROSS JOIN (SELECT * FROM left_log WHERE event_time IS NOT NULL) l
  LEFT JOIN LATERAL (
    SELECT h.event_time, h.val FROM h WHERE h.row_key = l.row_key AND h.key2 IS NOT DISTINCT FROM l.key2
      AND h.event_time BETWEEN l.event_time - 1000 AND l.event_time AND h.batch <= bs.b
    ORDER BY h.event_time DESC, h.ingest_time DESC, h.src DESC, h.seq DESC LIMIT 1) r ON true
  UNION ALL
  SELECT -1, l.seq, r.event_time, r.val FROM (SELECT * FROM left_log WHERE event_time IS NOT NULL) l
  LEFT JOIN LATERAL (
    SELECT h.event_time, h.val FROM h WHERE h.row_key = l.row_key AND h.key2 IS NOT DISTINCT FROM l.key2
      AND h.event_time BETWEEN l.event_time - 1000 AND l.event_time AND h.batch = -1
    ORDER BY h.event_time DESC, h.ingest_time DESC, h.src DESC, h.seq DESC LIMIT 1) r ON true),
steps AS (SELECT *, lag(ret) OVER (PARTITION BY seq ORDER BY b) AS pret, lag(rval) OVER (PARTITION BY seq ORDER BY b) AS prval
          FROM ans)
SELECT p.patch_batch, p.patches, coalesce(c.changed, 0) AS changed
FROM (SELECT patch_batch, count(*) AS patches FROM right_patch GROUP BY 1) p
LEFT JOIN (SELECT b, count(*) AS changed FROM steps WHERE b >= 0 AND (ret IS DISTINCT FROM pret OR rval IS DISTINCT FROM prval)
           GROUP BY b) c ON c.b = p.patch_batch
"""
