"""Per-partition stream time and the grace gate of a live log.

Stream time is kept per log partition, as a log consumer sees it: the
greatest event time among the records of that partition that arrived earlier
(or up to and including the record). A record far enough behind its
partition's stream time is dropped. Records with no event time, or one that
runs ahead of their append time by more than an hour, are set aside first and
never move the stream time.

Within a micro-batch the stream time of every record is a running maximum in
arrival order, computed with :func:`prefix_scan` so that a busy partition is
split into arrival blocks. The stream time each partition reached in earlier
batches enters as a seed row ahead of the batch's own records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolog.functions.time import MS_PER_HOUR, floor_div, shifted
from chronolog.operators.scan import prefix_scan

FUTURE_LIMIT_MS = MS_PER_HOUR
ARRIVAL_BLOCK_US = 60_000_000
MAX_STRETCHES = 20_000  # of arrivals, for each log partition in a micro-batch

TIMES_SCHEMA = T.StructType(
    [T.StructField("log_partition", T.IntegerType()), T.StructField("stream_time", T.LongType())]
)

KEPT, DROPPED, SET_ASIDE = "kept", "dropped", "set_aside"


def plausible_time() -> Column:
    """A record has an event time no more than an hour ahead of its append time."""
    return F.col("event_time").isNotNull() & (
        F.col("event_time") <= F.unix_millis("ingest_time") + F.lit(FUTURE_LIMIT_MS)
    )


def with_stream_time(
    records: DataFrame, prev_times: DataFrame, *, include_self: bool, eligible: Column
) -> DataFrame:
    """Add ``stream_time``: the partition's greatest event time among eligible
    records arrived before each record (and the record itself with
    ``include_self``), seeded by ``prev_times`` (log_partition, stream_time).
    Ineligible records get a null stream time."""
    ok = records.filter(eligible).withColumn("_seed", F.lit(False))
    seeds = prev_times.select(
        "log_partition",
        F.col("stream_time").alias("event_time"),
        F.lit("0001-01-01 00:00:00").cast("timestamp").alias("ingest_time"),
        F.lit(-(2**63)).cast("long").alias("seq"),
        F.lit(True).alias("_seed"),
    )
    scanned = prefix_scan(
        ok.unionByName(seeds, allowMissingColumns=True),
        partition_by=["log_partition"],
        order_by=["ingest_time", "seq", *(["log"] if "log" in records.columns else [])],
        value=F.col("event_time"),
        op="max",
        output="stream_time",
        block=floor_div(F.unix_micros("ingest_time"), ARRIVAL_BLOCK_US),
        include_current=include_self,
    )
    kept = scanned.filter(~F.col("_seed")).drop("_seed")
    aside = records.filter(~F.coalesce(eligible, F.lit(False))).withColumn("stream_time", F.lit(None).cast("long"))
    return kept.unionByName(aside)


def advance_times(prev_times: DataFrame, kept: DataFrame) -> DataFrame:
    """Stream time per partition after a batch."""
    new = kept.groupBy("log_partition").agg(F.max("event_time").alias("stream_time"))
    return prev_times.unionByName(new).groupBy("log_partition").agg(F.max("stream_time").alias("stream_time"))


def gate_records(records: DataFrame, prev_times: DataFrame, grace_ms: int) -> DataFrame:
    """Add ``status``: kept, dropped (over ``grace_ms`` behind the stream time of earlier
    arrivals) or set aside.

    The greatest event time before and within each stretch of arrivals settles nearly every
    record where it lies. Only those for which the order within their stretch matters
    are shuffled, with the records that may drop them."""
    ok = F.coalesce(plausible_time(), F.lit(False))
    arrived = F.unix_micros("ingest_time")
    # The stretches are broadcast: a long history has longer ones, not more.
    first, last = records.filter(ok).agg(F.min(arrived), F.max(arrived)).first()
    width = ARRIVAL_BLOCK_US if first is None else max(ARRIVAL_BLOCK_US, (last - first) // MAX_STRETCHES + 1)
    timed = records.withColumn("_block", F.when(ok, floor_div(arrived, width)))
    seeds = prev_times.select("log_partition", F.lit(-(2**63)).cast("long").alias("_block"), F.col("stream_time").alias("_most"))
    most = timed.filter(ok).groupBy("log_partition", "_block").agg(F.max("event_time").alias("_most")).unionByName(seeds)
    earlier = Window.partitionBy("log_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    most = most.withColumn("_before", F.max("_most").over(earlier))

    # Without earlier records there is no limit: a null becomes the least time.
    limit = lambda time: shifted(time, -grace_ms)
    status = (
        F.when(~ok, SET_ASIDE)
        .when(F.col("event_time") < limit("_before"), DROPPED)
        .when(F.col("event_time") >= limit(F.greatest("_before", "_most")), KEPT)
    )
    labelled = _with_stretch(timed, most, "left").withColumn("status", status)
    open_ = labelled.filter(F.col("status").isNull())
    least = open_.groupBy("log_partition", "_block").agg(F.min("event_time").alias("_least"))
    ahead = _with_stretch(timed, least, "inner").filter(F.col("event_time") > shifted("_least", grace_ms))
    order = ["ingest_time", "seq", "log"]
    both = open_.withColumn("_ahead", F.lit(None).cast("long")).unionByName(
        ahead.select("log_partition", "_block", *order, F.col("event_time").alias("_ahead")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("log_partition", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    settled = both.withColumn("_reached", F.max("_ahead").over(so_far)).filter(F.col("_ahead").isNull())
    late = F.col("event_time") < limit("_reached")
    settled = settled.withColumn("status", F.when(late, DROPPED).otherwise(KEPT))
    columns = [*records.columns, "status"]
    return labelled.filter(F.col("status").isNotNull()).select(columns).unionByName(settled.select(columns))


def _with_stretch(records: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    """``records`` with the other columns of their stretch of arrivals."""
    s = stretches.withColumnsRenamed({"log_partition": "_s_partition", "_block": "_s_block"})
    same = F.col("log_partition").eqNullSafe(F.col("_s_partition")) & (F.col("_block") == F.col("_s_block"))
    return records.join(F.broadcast(s), same, how).drop("_s_partition", "_s_block")
