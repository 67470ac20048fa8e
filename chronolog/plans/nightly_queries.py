"""Jobs that run once a night and add the records that arrived on that day.

A record arrives on the UTC date of its ``ingest_time``. A job may load one night or many at
once, with the same result. Days must be complete when they are loaded; a day that is
in the table already is passed over.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.functions.time import MS_PER_DAY, floor_div, ts_ms, utc_day_of_ts
from chronolog.operators.asof import asof_join
from chronolog.plans.common import left_timed, right_timed
from chronolog.session import run_dir
from chronolog.streaming.state import output_path, read_output, read_progress, row_type, write_output, write_progress

RIGHT = row_type(row_key="string", key2="string", event_time="long", ingest_time="timestamp", seq="long", val="integer")
RIGHT_BY_DAY = row_type(**{f.name: f.dataType for f in RIGHT}, event_day="long")
ENRICHED = row_type(
    seq="long", day="date", row_key="string", event_time="long", key2="string", val="integer",
    right_seq="long", right_event_time="long", right_val="integer",
)
DELAYS = row_type(log="string", day="date", records="long", sketch="binary")
# Rank errors fall with k: at 16384, 0.0004 of the count in 99 of 100 sketches.
SKETCH_K = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def _arrival_day() -> Column:
    return F.unix_date(utc_day_of_ts("ingest_time"))


def _new_days(df: DataFrame, after: int, through: int | None) -> DataFrame:
    """The records of the days to load. The plain bound on ``ingest_time`` reaches the scan."""
    rows = df.filter(F.col("ingest_time") >= F.timestamp_seconds(F.lit((after + 1) * 86_400))) if after >= 0 else df
    rows = rows.withColumn("arrived", _arrival_day())
    return rows if through is None else rows.filter(F.col("arrived") <= through)


def _earlier_right(spark: SparkSession, root: str, load: int, event_days: list[int]) -> DataFrame:
    """Of the right records in earlier loads, those that can be the newest before a left record
    of ``event_days``: all records of these days, and the newest of each key from every other."""
    schema = lambda name: RIGHT_BY_DAY if name == "right_by_day" else RIGHT
    by_day, newest = (read_output(spark, root, n, schema(n)).filter(F.col("batch_id") < load) for n in ("right_by_day", "right_newest"))
    return by_day.filter(F.col("event_day").isin(event_days)).select(RIGHT.names).unionByName(newest.select(RIGHT.names))


def _store_right(right: DataFrame, root: str, load: int) -> None:
    """Store a load's right records by day of event time, and the newest of each key and day in
    a table that every night reads. Records with impossible times, before 1970 or over a day ahead
    of their arrival, all go to that table: they would make a folder for each odd day."""
    day = floor_div("event_time", MS_PER_DAY)
    rows = right.withColumn("event_day", day).withColumn("usual", F.col("event_day").between(0, F.col("arrived") + 1))
    usual = rows.filter("usual").select(RIGHT_BY_DAY.names).hint("rebalance", "event_day")
    usual.write.mode("overwrite").partitionBy("event_day").parquet(output_path(root, "right_by_day", load))
    best = F.max_by(F.struct(*RIGHT.names), F.struct("event_time", "ingest_time", "seq"))
    newest = rows.filter("usual").groupBy("row_key", "key2", "event_day").agg(best.alias("r")).select("r.*")
    write_output(newest.unionByName(rows.filter("not usual").select(RIGHT.names)), root, "right_newest", load)


def _known_by_night(left: DataFrame, right: DataFrame, first: int, nights: int) -> tuple[DataFrame, DataFrame]:
    """Give left and right rows a ``span`` on which they join if the right one arrived no
    later than the left one's night.

    Nights 0 to n are made up of spans of 1, 2, 4 ... nights, one for each bit of n + 1. A left
    record asks each of its spans, and a right record is in at most one of each length.
    For a single night there is one span and no copy of any row."""
    lengths = range(nights.bit_length())
    until = F.col("arrived") - F.lit(first - 1)
    asked = [F.when(F.shiftright(until, k) % 2 == 1, F.struct(F.lit(k).alias("k"), (F.shiftright(until, k) - 1).alias("i"))) for k in lengths]
    came = F.greatest(F.col("arrived") - F.lit(first), F.lit(0))
    within = [F.when(F.shiftright(came, k) % 2 == 0, F.struct(F.lit(k).alias("k"), F.shiftright(came, k).alias("i"))) for k in lengths]
    spread = lambda df, spans: df.withColumn("span", F.explode(F.array_compact(F.array(*spans))))
    return spread(left, asked), spread(right, within)


def _newest(left: DataFrame, known: DataFrame, match: list[str]) -> DataFrame:
    """``left`` with the newest of the ``known`` right records before it, as ``right_*``."""
    names = ("event_time", "ingest_time", "seq", "val", "arrived")
    return asof_join(
        left,
        known,
        on=["row_key"],
        match=["key2", *match],
        left_time="event_time",
        right_time="event_time",
        right_columns={f"right_{c}": c for c in names},
        right_order=["ingest_time", "seq"],
        how="left",
    )


def enrich_nights(left: DataFrame, right: DataFrame, root: str, through: date | None = None) -> DataFrame:
    """Add the left records that arrived since the last load, up to the day ``through``, to the
    enriched table in ``root``; returns the table.

    Each gets the newest right record, by event time and then arrival, of its row key and
    channel at or before its time that had arrived by that day. Of the right history, a
    night reads the days of event time on which it has left records, and the newest record
    of each key on the other days. Earlier rows stay as they are."""
    spark = left.sparkSession
    step, done = read_progress(spark, root)
    load = step + 1
    last = None if through is None else (through - date(1970, 1, 1)).days
    new_left, new_right = (_new_days(df.filter(F.col("event_time").isNotNull()), done, last) for df in (left, right))
    new_right = new_right.filter(F.col("row_key").isNotNull())
    days = new_left.select("arrived").union(new_right.select("arrived")).agg(F.min("arrived"), F.max("arrived")).first()
    if days[0] is None:
        return enriched_table(spark, root)
    first, final = days
    new_left = new_left.select("seq", "arrived", "row_key", "event_time", "key2", "val")
    known = new_right.select(*RIGHT.names, "arrived")
    if load:
        # At most one value for each day since 1970: other times are in the table of newest records.
        event_day = floor_div("event_time", MS_PER_DAY)
        asked = new_left.select(event_day.alias("d")).filter(F.col("d").between(0, final + 1)).distinct()
        known = known.unionByName(_earlier_right(spark, root, load, [r["d"] for r in asked.collect()]).withColumn("arrived", F.lit(first)))
    found = enriched = _newest(new_left, known, [])
    try:
        if final > first:
            found.persist()
            # Few left records meet a right one that came on a later night: only these ask for what was known.
            later = F.coalesce(F.col("right_arrived") > F.col("arrived"), F.lit(False))
            early = found.filter(later).select(*new_left.columns, F.monotonically_increasing_id().alias("copy"))
            asked = _newest(*_known_by_night(early, known, first, final - first + 1), ["span"])
            own, answer = early.columns, [c for c in asked.columns if c.startswith("right_")]
            then = asked.groupBy(*own).agg(F.max(F.struct(*answer)).alias("r")).select(*own, "r.*")
            enriched = found.filter(~later).unionByName(then.select(found.columns))
        enriched = enriched.withColumn("day", F.date_from_unix_date("arrived")).select(ENRICHED.names)
        write_output(enriched, root, "enriched", load)
    finally:
        found.unpersist()
    _store_right(new_right, root, load)
    write_progress(spark, root, load, final)
    return enriched_table(spark, root)


def enriched_table(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all finished loads."""
    return read_output(spark, root, "enriched", ENRICHED).filter(F.col("batch_id") <= read_progress(spark, root)[0]).drop("batch_id")


def nightly_enrichment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each left record with the newest right record known on the night of its arrival, however
    old. Written to ``out_dir``, by default a new folder under the shared one; given
    again, the folder gets the nights that it lacks."""
    return enrich_nights(left_timed(spark, data_dir), right_timed(spark, data_dir), out_dir or run_dir(spark, "nightly_enrichment"))


NIGHTLY_ENRICHMENT_SQL = """
WITH l AS (SELECT *, CAST(make_timestamp(epoch_us(ingest_time)) AS DATE) AS day FROM left_log WHERE event_time IS NOT NULL),
r AS (SELECT *, CAST(make_timestamp(epoch_us(ingest_time)) AS DATE) AS day FROM right_log WHERE event_time IS NOT NULL),
best AS (
  SELECT l.seq, max({'t': r.event_time, 'i': r.ingest_time, 's': r.seq, 'v': r.val}) AS b
  FROM l JOIN r ON l.row_key = r.row_key AND l.key2 IS NOT DISTINCT FROM r.key2 AND r.event_time <= l.event_time AND r.day <= l.day
  GROUP BY l.seq)
SELECT l.seq, l.day, l.row_key, l.event_time, l.key2, l.val, b.s AS right_seq, b.t AS right_event_time, b.v AS right_val
FROM l LEFT JOIN best ON l.seq = best.seq
"""


def summarize_delays(logs: dict[str, DataFrame], root: str, through: date | None = None) -> None:
    """Store one quantile sketch of ingest delay for each log and arrival day since the last
    load, up to the day ``through``."""
    spark = next(iter(logs.values())).sparkSession
    step, done = read_progress(spark, root)
    last = None if through is None else (through - date(1970, 1, 1)).days
    delays = None
    for log, df in logs.items():
        rows = _new_days(df.filter(F.col("event_time").isNotNull()), done, last)
        # A delay beyond the range of a long counts as the greatest one.
        delay = F.coalesce(F.try_subtract(ts_ms("ingest_time"), F.col("event_time")), F.lit(2**63 - 1))
        rows = rows.select(F.lit(log).alias("log"), "arrived", delay.alias("delay"))
        delays = rows if delays is None else delays.unionByName(rows)
    sketches = delays.groupBy("log", F.date_from_unix_date("arrived").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_bigint("delay", SKETCH_K).alias("sketch")
    )
    write_output(sketches, root, "delays", step + 1)
    newest = spark.read.schema(DELAYS).parquet(output_path(root, "delays", step + 1)).agg(F.max(F.unix_date("day"))).first()[0]
    if newest is not None:
        write_progress(spark, root, step + 1, newest)


def delay_percentiles(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per log and stored day, the number of records and percentiles of ingest delay over the
    ``days`` days that end with it, from the stored sketches alone."""
    stored = read_output(spark, root, "delays", DELAYS).filter(F.col("batch_id") <= read_progress(spark, root)[0])
    ends = stored.select("log", "day")
    reach = stored.select("log", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "records", "sketch")
    merged = reach.join(ends, ["log", "day"], "left_semi").groupBy("log", "day").agg(
        F.sum("records").alias("records"), F.kll_merge_agg_bigint("sketch", SKETCH_K).alias("sketch")
    )
    return merged.select("log", "day", "records", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(n) for n, q in QUANTILES.items()])


def delay_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percentiles of ingest delay over the week before each day, per log, to see when a
    grace period no longer suffices. The daily sketches are kept in ``out_dir``."""
    root = out_dir or run_dir(spark, "delay_trend")
    summarize_delays({"left": left_timed(spark, data_dir), "right": right_timed(spark, data_dir)}, root)
    return delay_percentiles(spark, root)
