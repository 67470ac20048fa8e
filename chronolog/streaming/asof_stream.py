"""Live joins of the left and right logs with a grace period.

Both logs are read as streams and unioned; every micro-batch is handled by
``LiveJoin.process`` with the distributed batch operators:

1. records wait until both logs have been read past their arrival, but not for a log
   that has been quiet for a while; then the grace gate labels each kept, dropped or
   set aside using its partition's stream time (:mod:`chronolog.streaming.gate`);
2. left records, new and buffered, meet the right records of their key and channel
   within the lookback; both are shuffled once, by key and stretch of time;
3. in arrival order, each right record newer than the answer so far is a revision;
4. left records that no later record can change (time behind the stream time
   by more than the grace) leave the buffer and are emitted as final; right
   records older than the stream time minus grace and lookback are evicted.

In pair mode (``interval``) the same buffers produce every past-only pair
within the lookback once: a new left record pairs with all buffered and new
right records, a buffered left record with the new right records only.

At the end of a run, a further step takes in the records that still wait. Every step
has its own number, output folders (revisions, finals, pairs, gate counts) and version of
the buffers, so a repeated step replaces its own output and a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolog.functions.time import floor_div, shifted
from chronolog.operators.asof import BUCKETS_PER_LOOKBACK, MIN_BUCKET_MS
from chronolog.operators.interval import interval_join
from chronolog.sources.tables import LOG_SCHEMA
from chronolog.streaming.gate import KEPT, TIMES_SCHEMA, advance_times, gate_records
from chronolog.streaming.state import BatchState, read_output, read_progress, write_output, write_progress

ANSWER_TYPE = T.StructType(
    [
        T.StructField("event_time", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("val", T.IntegerType()),
        T.StructField("key1", T.StringType()),
    ]
)
LEFT_STATE = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("key2", T.StringType()),
        T.StructField("val", T.IntegerType()),
        T.StructField("key1", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("ans", ANSWER_TYPE),
        T.StructField("revisions", T.LongType()),
    ]
)
LEFT_FIELDS = [f for f in LEFT_STATE.fieldNames() if f not in ("ans", "revisions")]
RIGHT_STATE = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("key2", T.StringType()),
        T.StructField("val", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("key1", T.StringType()),
    ]
)
ANSWER_ROW = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("key2", T.StringType()),
        T.StructField("val", T.IntegerType()),
        T.StructField("right_seq", T.LongType()),
        T.StructField("right_event_time", T.LongType()),
        T.StructField("right_val", T.IntegerType()),
    ]
)
REVISION_ROW = T.StructType(
    [*ANSWER_ROW.fields, T.StructField("revision", T.LongType()), T.StructField("emitted_at", T.TimestampType())]
)
HELD_ROW = T.StructType([T.StructField("log", T.StringType()), *LOG_SCHEMA.fields])
READ_TO = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("read_to", T.TimestampType()),
        T.StructField("first_at", T.DoubleType()),
        T.StructField("last_at", T.DoubleType()),
    ]
)
PAIR_ROW = T.StructType([T.StructField("left_seq", T.LongType()), T.StructField("right_seq", T.LongType())])
COUNT_ROW = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)


@dataclass(frozen=True)
class LiveJoinConfig:
    lookback_ms: int = 5_000
    grace_ms: int = 3_600_000
    mode: str = "asof"  # "asof": revisions and finals; "interval": pairs
    partitions: int = 0  # of the logs, if known: the latest-value table frees nothing before all have sent records
    max_wait_s: float = 300  # after which a log without new records holds back the other no longer


def tagged_streams(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both logs as one stream with a ``log`` column ('left' or 'right')."""
    cols = [f.name for f in LOG_SCHEMA.fields]
    return left.select(F.lit("left").alias("log"), *cols).unionByName(right.select(F.lit("right").alias("log"), *cols))


def with_keys_of(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys (null-safe) occur in ``other``."""
    ks = other.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(ks[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(ks, cond, "left_semi")


def _answer_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{f.name}").alias(f.name) for f in ANSWER_TYPE.fields])


def _answer_row(df: DataFrame, *more: str) -> DataFrame:
    return df.select(
        "seq",
        "row_key",
        "event_time",
        "key2",
        "val",
        F.col("ans.seq").alias("right_seq"),
        F.col("ans.event_time").alias("right_event_time"),
        F.col("ans.val").alias("right_val"),
        *more,
    )


def newest_revision() -> Column:
    """Of a left record's revisions, the last one, without ``seq``."""
    order = ["revision", "right_event_time", "right_seq"]
    return F.max(F.struct(*order, *[c for c in ANSWER_ROW.fieldNames() if c not in ("seq", *order)]))


class LiveJoin:
    """State and outputs of one live join, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, cfg: LiveJoinConfig = LiveJoinConfig()):
        self.spark, self.root, self.cfg = spark, root.rstrip("/"), cfg
        self.state = BatchState(spark, f"{self.root}/state")
        self.last_step, self.last_batch = read_progress(spark, self.root)
        self._fresh = False

    # -- one micro-batch -------------------------------------------------
    def _in_turn(self, batch: DataFrame, step: int, ending: bool) -> DataFrame:
        """The records whose turn has come: those that arrived before the point up to
        which both logs have been read in their partition, so files of uneven size or number
        change nothing. A log that brought nothing for ``max_wait_s`` is not waited for. The
        other records are held."""
        st, now = self.state, time.time()
        held = st.read("held", step, HELD_ROW).withColumn("_new", F.lit(False))
        batch = batch.select(*HELD_ROW.fieldNames()).withColumn("_new", F.lit(True)).unionByName(held).persist()
        new = batch.filter("_new").groupBy("log", "log_partition").agg(F.max("ingest_time").alias("read_to"))
        new = new.withColumns({"first_at": F.lit(now), "last_at": F.lit(now)})
        both = st.read("read_to", step, READ_TO).unionByName(new).groupBy("log", "log_partition")
        ends = [F.max("read_to").alias("read_to"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
        st.write(both.agg(*ends), "read_to", step)
        waited = F.lit(now - self.cfg.max_wait_s)
        active = F.col("last_at") > waited
        reached = st.latest("read_to", step, READ_TO).groupBy("log_partition").agg(
            F.min(F.when(active, F.col("read_to"))).alias("_reached"),
            # Nobody to wait for: one log alone is active, and the other one had its time.
            ((F.count_if(active) < 2) & ((F.count("*") == 2) | (F.min("first_at") <= waited))).alias("_alone"),
            (F.count("*") == 2).alias("_both"),
        )
        # One row per log partition.
        timed = batch.join(F.broadcast(reached), "log_partition", "left")
        in_turn = F.col("_alone") | (F.col("_both") & (F.col("ingest_time") < F.col("_reached")))
        ready = F.lit(ending) | F.coalesce(in_turn, F.lit(False))
        st.write(timed.filter(~ready).select(*HELD_ROW.fieldNames()), "held", step)
        self._read = batch
        return timed.filter(ready).select(*HELD_ROW.fieldNames())

    def finish(self) -> None:
        """Take in the records still held once the input has ended, as a step of its own.
        Records that come in a later run count as arrived after these."""
        if self.last_step >= 0 and not self.state.latest("held", self.last_step, HELD_ROW).isEmpty():
            self._step(self.spark.createDataFrame([], HELD_ROW), self.last_step + 1, self.last_batch, ending=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch. One that was finished, but not yet checked off when the
        job stopped, comes again and is passed over."""
        if batch_id > self.last_batch:
            self._step(batch, self.last_step + 1, batch_id)

    def _step(self, batch: DataFrame, step: int, of_batch: int, ending: bool = False) -> None:
        cfg, st = self.cfg, self.state
        times = st.read("times", step, TIMES_SCHEMA)

        # The first batch starts from empty buffers: nothing to revise.
        self._fresh = step == 0
        batch = self._in_turn(batch, step, ending)
        gated = gate_records(batch, times, cfg.grace_ms).persist()
        try:
            write_output(
                gated.groupBy("log", "status").agg(F.count(F.lit(1)).alias("records")), self.root, "counts", step
            )
            self._read.unpersist()
            kept = gated.filter(F.col("status") == KEPT)
            new_times = advance_times(times, kept)
            self._take_in(kept, new_times, step)
            st.write(new_times, "times", step)
            write_progress(self.spark, self.root, step, of_batch)
            self.last_step, self.last_batch = step, of_batch
        finally:
            gated.unpersist()
            self._read.unpersist()

    def _take_in(self, kept: DataFrame, new_times: DataFrame, step: int) -> None:
        """Join the records that passed the gate with each other and the buffers."""
        open_left = self.state.read("left", step, LEFT_STATE)
        right_buf = self.state.read("right", step, RIGHT_STATE)
        new_left = kept.filter(F.col("log") == "left")
        new_right = kept.filter(F.col("log") == "right").select(*RIGHT_STATE.fieldNames())
        fresh_left = self._unanswered(new_left)
        lefts = fresh_left if self._fresh else open_left.unionByName(fresh_left)
        rights = new_right if self._fresh else right_buf.unionByName(new_right)
        if self.cfg.mode == "interval":
            self._pairs(open_left, right_buf, new_left, new_right, step)
            self._evict(lefts, rights, new_times, step)
            return
        answered = self._answers(lefts, rights).persist()
        try:
            write_output(self._revisions(answered), self.root, "revisions", step)
            ans = F.when(F.col("ans_event_time").isNotNull(), _answer_struct("ans_")).alias("ans")
            self._evict(
                answered.select(*LEFT_FIELDS, ans, "revisions", F.col("last_at").isNotNull().alias("_emit")), rights, new_times, step
            )
        finally:
            answered.unpersist()

    def _unanswered(self, new_left: DataFrame) -> DataFrame:
        return new_left.select(
            *LEFT_FIELDS, F.lit(None).cast(ANSWER_TYPE).alias("ans"), F.lit(0).cast("long").alias("revisions")
        )

    def _answers(self, lefts: DataFrame, rights: DataFrame) -> DataFrame:
        """Left records with their answers after this batch: ``ans_*``, ``revisions``,
        ``last_at`` (when a first or changed answer came, else null) and ``before``, the
        answers that this batch gave and replaced.

        Records are taken in arrival order within the batch too: each arrival that
        gives a left record a newer answer than all before is a revision, so the way
        the input is cut into batches doesn't show.

        Both logs are shuffled once, by key and stretch of time. A right record also goes to
        the next stretch if it reaches into it, so each left record finds there all that it can
        meet. Answers are flat columns, which take little room when cached."""
        reach = self.cfg.lookback_ms
        width = max(BUCKETS_PER_LOOKBACK * reach, MIN_BUCKET_MS)
        block, within = floor_div("event_time", width), F.pmod("event_time", F.lit(width)).cast("long")
        # Left records without a key meet nothing; they are spread by number.
        asking = lefts.withColumns({"_block": F.when(F.col("row_key").isNull(), F.col("seq")).otherwise(block), "_within": within})
        copies = F.when(within + F.lit(reach) >= F.lit(width), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        came = rights.filter(F.col("row_key").isNotNull()).select("row_key", "key2", "event_time", _answer_struct().alias("_right"), F.explode(copies).alias("_next"))
        came = came.select(
            "row_key", "key2", "_right", (block + F.col("_next")).alias("_block"), (within - F.col("_next") * F.lit(width)).alias("_within")
        )
        until = Window.partitionBy("row_key", "key2", "_block").orderBy("_within").rangeBetween(Window.unboundedPreceding, 0)
        met = asking.unionByName(came, allowMissingColumns=True).withColumn("_met", F.collect_list("_right").over(until))
        met = met.filter(F.col("_right").isNull()).withColumn("_since", shifted("event_time", -reach))
        newer = lambda r: (r["event_time"] >= F.col("_since")) & (F.col("ans").isNull() | (r > F.col("ans")))
        met = met.withColumn("_met", F.filter("_met", newer)).withColumn("_newest", F.array_max("_met"))

        arrival = lambda time, seq, log: F.struct(time.alias("time"), seq.alias("seq"), F.lit(log).alias("log"))
        own = arrival(F.col("ingest_time"), F.col("seq"), 0)
        step = lambda r: F.struct(F.greatest(own, arrival(r["ingest_time"], r["seq"], 1)).alias("at"), r.alias("ans"))

        def follow(steps: Column, new: Column) -> Column:
            last = F.get(steps, F.size(steps) - 1)
            return (
                F.when(last["ans"] >= new["ans"], steps)
                .when(last["at"] == new["at"], F.concat(F.slice(steps, F.lit(1), F.size(steps) - 1), F.array(new)))
                .otherwise(F.concat(steps, F.array(new)))
            )

        newest = F.array(step(F.col("_newest")))
        in_order = F.array_sort(F.transform("_met", step))
        # Mostly the newest record was there first, and nothing came before it.
        steps = F.when(F.col("_newest").isNull(), F.slice(newest, 1, 0)).when(
            arrival(F.col("_newest.ingest_time"), F.col("_newest.seq"), 1) < own, newest
        ).otherwise(F.aggregate(in_order, F.slice(in_order, 1, 0), follow))
        met = met.withColumn("_steps", steps).withColumn("_count", F.size("_steps"))
        ans = F.coalesce("_newest", "ans")
        return met.select(
            *LEFT_FIELDS,
            *[ans[c].alias(f"ans_{c}") for c in ANSWER_TYPE.fieldNames()],
            (F.col("revisions") + F.col("_count")).alias("revisions"),
            F.get("_steps", F.col("_count") - 1)["at"]["time"].alias("last_at"),
            F.when(F.col("_count") > 1, F.slice("_steps", F.lit(1), F.col("_count") - 1)).alias("before"),
        )

    def _revisions(self, answered: DataFrame) -> DataFrame:
        """One row for each first or changed answer."""
        kept = ["seq", "row_key", "event_time", "key2", "val"]
        came = answered.filter(F.col("last_at").isNotNull())
        last = came.select(*kept, _answer_struct("ans_").alias("ans"), "revisions", F.col("last_at").alias("emitted_at"))
        replaced = came.filter(F.col("before").isNotNull()).select(
            *kept, (F.col("revisions") - F.size("before")).alias("_first"), F.posexplode("before").alias("_n", "_step")
        )
        replaced = replaced.select(*kept, F.col("_step.ans").alias("ans"), (F.col("_first") + F.col("_n")).alias("revisions"), F.col("_step.at.time").alias("emitted_at"))
        return _answer_row(last.unionByName(replaced).withColumnRenamed("revisions", "revision"), "revision", "emitted_at")

    def _pairs(self, open_left, right_buf, new_left, new_right, step) -> None:
        cfg = self.cfg

        def pairs(lefts, rights):
            l = lefts.select(F.col("seq").alias("left_seq"), "row_key", F.col("event_time").alias("lt"))
            r = rights.select(F.col("seq").alias("right_seq"), "row_key", F.col("event_time").alias("rt"))
            return interval_join(
                l, r, on=["row_key"], left_time="lt", right_time="rt", before_ms=cfg.lookback_ms, after_ms=0
            ).select("left_seq", "right_seq")

        if self._fresh:
            both = pairs(new_left, new_right)
        else:
            near_right = with_keys_of(right_buf, new_left, ["row_key"]).unionByName(new_right)
            both = pairs(new_left, near_right).unionByName(
                pairs(with_keys_of(open_left, new_right, ["row_key"]), new_right)
            )
        write_output(both, self.root, "pairs", step)

    def _evict(self, open_next, rights, new_times, step) -> None:
        cfg, st = self.cfg, self.state
        # The partition count of a log is small and fixed, so its stream times
        # are broadcast to the buffers.
        t = F.broadcast(new_times.withColumnRenamed("stream_time", "_st"))
        lefts = open_next.join(t, "log_partition", "left")
        done = F.col("_st").isNotNull() & (F.col("event_time") < F.col("_st") - F.lit(cfg.grace_ms))
        lefts = lefts.withColumn("_done", done)
        if cfg.mode != "interval":
            write_output(_answer_row(lefts.filter("_done")), self.root, "final", step)
            self.on_answers(lefts, new_times, step)
        st.write(lefts.filter(~F.col("_done")).select(*LEFT_STATE.fieldNames()), "left", step)
        keep_r = F.col("_st").isNull() | (
            F.col("event_time") >= F.col("_st") - F.lit(cfg.grace_ms + cfg.lookback_ms)
        )
        kept_rights = rights.filter(F.col("row_key").isNotNull()).join(t, "log_partition", "left").filter(keep_r)
        st.write(kept_rights.select(*RIGHT_STATE.fieldNames()), "right", step)

    def on_answers(self, lefts: DataFrame, new_times: DataFrame, step: int) -> None:
        """Called once per batch with the open left records and their answers
        (``_emit`` marks new or revised answers, ``_done`` final ones)."""

    # -- results -----------------------------------------------------------
    def revisions(self) -> DataFrame:
        """Every revision, corrections included (:mod:`chronolog.streaming.reconcile`)."""
        both = [read_output(self.spark, self.root, name, REVISION_ROW) for name in ("revisions", "corrections")]
        return both[0].unionByName(both[1]).drop("batch_id")

    def latest_answers(self) -> DataFrame:
        """Compacted revisions: the last answer of every left record that has one."""
        rev = self.revisions()
        last = rev.groupBy("seq").agg(newest_revision().alias("r"))
        return last.select("seq", "r.*").select(ANSWER_ROW.fieldNames())

    def finals(self, drain: bool = True) -> DataFrame:
        """Left records emitted once their answer could no longer change; with
        ``drain`` the records still buffered when the input ended are added."""
        out = read_output(self.spark, self.root, "final", ANSWER_ROW).drop("batch_id")
        if drain and self.last_step >= 0:
            rest = self.state.latest("left", self.last_step, LEFT_STATE)
            out = out.unionByName(_answer_row(rest))
        return out

    def pairs(self) -> DataFrame:
        return read_output(self.spark, self.root, "pairs", PAIR_ROW).drop("batch_id")

    def gate_counts(self) -> DataFrame:
        """Records per log and gate status (kept, dropped, set aside), over all batches."""
        c = read_output(self.spark, self.root, "counts", COUNT_ROW)
        return c.groupBy("log", "status").agg(F.sum("records").alias("records"))


def run_live_join(
    spark: SparkSession,
    left_path,
    right_path,
    root: str,
    cfg: LiveJoinConfig = LiveJoinConfig(),
    max_files_per_trigger: int | None = None,
    kind: type[LiveJoin] = LiveJoin,
) -> LiveJoin:
    """Run the live join, or another ``kind`` of it, over everything available in the two log folders and stop.

    ``root`` holds the checkpoint, the state and the outputs; running again
    with the same ``root`` continues from the checkpoint.
    """
    from chronolog.streaming.jobs import open_log_stream

    stream = tagged_streams(
        open_log_stream(spark, left_path, max_files_per_trigger=max_files_per_trigger),
        open_log_stream(spark, right_path, max_files_per_trigger=max_files_per_trigger),
    )
    job = kind(spark, root, cfg)
    q = (
        stream.writeStream.foreachBatch(job.process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    job.finish()
    return job
