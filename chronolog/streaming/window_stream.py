"""Windowed count of a live log with a grace period per window.

Records are counted per row key in tumbling windows aligned to epoch 0. A
window accepts records until its end plus the grace falls at or behind its
partition's stream time (the greatest event time among kept records arrived
so far, the record itself included); a later record for it is dropped and
counted. Each micro-batch adds its counts to the open windows, emits the
windows whose grace has passed as final and frees their state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolog.functions.time import floor_to
from chronolog.streaming.gate import DROPPED, KEPT, SET_ASIDE, TIMES_SCHEMA, advance_times, plausible_time, with_stream_time
from chronolog.streaming.state import BatchState, read_output, read_progress, write_output, write_progress

WINDOW_STATE = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)
WINDOW_ROW = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)
COUNT_ROW = T.StructType([T.StructField("status", T.StringType()), T.StructField("records", T.LongType())])


@dataclass(frozen=True)
class WindowConfig:
    size_ms: int = 5_000
    grace_ms: int = 3_600_000


class LiveWindowCount:
    def __init__(self, spark: SparkSession, root: str, cfg: WindowConfig = WindowConfig()):
        self.spark, self.root, self.cfg = spark, root.rstrip("/"), cfg
        self.state = BatchState(spark, f"{self.root}/state")
        self.last_batch = read_progress(spark, self.root)[1]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cfg, st = self.cfg, self.state
        times = st.read("times", batch_id, TIMES_SCHEMA)
        open_w = st.read("windows", batch_id, WINDOW_STATE)
        eligible = plausible_time() & F.col("row_key").isNotNull()
        timed = with_stream_time(batch, times, include_self=True, eligible=eligible)
        start = floor_to("event_time", cfg.size_ms)
        status = (
            F.when(~F.coalesce(eligible, F.lit(False)), SET_ASIDE)
            .when(start + F.lit(cfg.size_ms + cfg.grace_ms) <= F.col("stream_time"), DROPPED)
            .otherwise(KEPT)
        )
        gated = timed.withColumn("status", status).withColumn("window_start", start).persist()
        try:
            write_output(gated.groupBy("status").agg(F.count(F.lit(1)).alias("records")), self.root, "counts", batch_id)
            kept = gated.filter(F.col("status") == KEPT)
            new_times = advance_times(times, kept)
            counts = kept.groupBy("log_partition", "row_key", "window_start").agg(F.count(F.lit(1)).alias("records"))
            merged = open_w.unionByName(counts).groupBy("log_partition", "row_key", "window_start").agg(
                F.sum("records").alias("records")
            )
            # The partition count of a log is small and fixed: broadcast its stream times.
            t = F.broadcast(new_times.withColumnRenamed("stream_time", "_st"))
            closed = F.col("window_start") + F.lit(cfg.size_ms + cfg.grace_ms) <= F.col("_st")
            merged = merged.join(t, "log_partition", "left").withColumn("_closed", F.coalesce(closed, F.lit(False)))
            merged = merged.persist()
            write_output(merged.filter("_closed").select(*WINDOW_ROW.fieldNames()), self.root, "final", batch_id)
            st.write(merged.filter(~F.col("_closed")).select(*WINDOW_STATE.fieldNames()), "windows", batch_id)
            merged.unpersist()
            st.write(new_times, "times", batch_id)
            write_progress(self.spark, self.root, batch_id, batch_id)
            self.last_batch = batch_id
        finally:
            gated.unpersist()

    def finals(self, drain: bool = True) -> DataFrame:
        out = read_output(self.spark, self.root, "final", WINDOW_ROW).drop("batch_id")
        if drain and self.last_batch >= 0:
            rest = self.state.latest("windows", self.last_batch, WINDOW_STATE)
            out = out.unionByName(rest.select(*WINDOW_ROW.fieldNames()))
        return out

    def gate_counts(self) -> DataFrame:
        c = read_output(self.spark, self.root, "counts", COUNT_ROW)
        return c.groupBy("status").agg(F.sum("records").alias("records"))


def run_window_count(
    spark: SparkSession, log_path, root: str, cfg: WindowConfig = WindowConfig(), max_files_per_trigger=None
) -> LiveWindowCount:
    from chronolog.streaming.jobs import open_log_stream

    job = LiveWindowCount(spark, root, cfg)
    q = (
        open_log_stream(spark, log_path, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(job.process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return job
