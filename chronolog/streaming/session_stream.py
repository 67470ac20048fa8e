"""Live sessions of a log, revised and joined as late records arrive.

A session is a run of a row key's records without a gap of ``gap_ms`` between them. Each
micro-batch publishes the sessions that it opens or changes to a keyed changelog, and takes
back the ones whose start is no longer one: a late record may extend a session to an
earlier start or join two. A session leaves the state once no record within the grace can reach it.

A row key's records must all lie in one log partition, as in a keyed log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolog.functions.time import floor_div, shifted
from chronolog.streaming.gate import DROPPED, KEPT, SET_ASIDE, TIMES_SCHEMA, advance_times, plausible_time, with_stream_time
from chronolog.streaming.jobs import Location, open_log_stream, run_batches
from chronolog.streaming.state import BatchState, read_output, row_type, write_output

OPEN = row_type(log_partition="integer", row_key="string", first="long", last="long", records="long")
CHANGE = row_type(row_key="string", session_start="long", session_end="long", records="long", deleted="boolean")
COUNT = row_type(status="string", records="long")


@dataclass(frozen=True)
class SessionConfig:
    gap_ms: int = 5_000
    grace_ms: int = 3_600_000


class LiveSessions:
    def __init__(self, spark: SparkSession, root: str, cfg: SessionConfig = SessionConfig()):
        self.spark, self.root, self.cfg = spark, root.rstrip("/"), cfg
        self.state = BatchState(spark, f"{self.root}/state")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cfg, st = self.cfg, self.state
        times = st.read("times", batch_id, TIMES_SCHEMA)
        eligible = F.coalesce(plausible_time() & F.col("row_key").isNotNull(), F.lit(False))
        late = F.col("event_time") < shifted("stream_time", -cfg.grace_ms)
        status = F.when(~eligible, SET_ASIDE).when(F.col("stream_time").isNotNull() & late, DROPPED).otherwise(KEPT)
        gated = with_stream_time(batch, times, include_self=False, eligible=eligible).withColumn("status", status).persist()
        kept = gated.filter(F.col("status") == KEPT)
        # Records of one key in the same slice of time, as long as the gap, are in one session.
        came = kept.groupBy("log_partition", "row_key", floor_div("event_time", cfg.gap_ms)).agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("records")
        )
        pieces = st.read("open", batch_id, OPEN).withColumn("old", F.lit(True)).unionByName(came.select(*OPEN.names, F.lit(False).alias("old")))
        merged = self._chained(pieces).persist()
        try:
            write_output(gated.groupBy("status").agg(F.count(F.lit(1)).alias("records")), self.root, "counts", batch_id)
            write_output(self._changes(merged), self.root, "changelog", batch_id)
            new_times = advance_times(times, kept)
            st.write(new_times, "times", batch_id)
            # One row for each partition of the log.
            within = F.broadcast(new_times).withColumnRenamed("log_partition", "p")
            reachable = shifted("last", cfg.gap_ms) > shifted("stream_time", -cfg.grace_ms)
            still = merged.join(within, F.col("p") == F.col("log_partition")).filter(reachable)
            st.write(still.select(OPEN.names), "open", batch_id)
        finally:
            merged.unpersist()
            gated.unpersist()

    def _chained(self, pieces: DataFrame) -> DataFrame:
        """Join pieces with less than the gap between them. ``starts`` are those of the
        sessions published before, and ``changed`` tells whether a record was added."""
        order = Window.partitionBy("log_partition", "row_key").orderBy("first", "last")
        before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = pieces.withColumn("before", before).withColumn(
            "begins", F.when(F.col("before").isNull() | (F.col("first") >= shifted("before", self.cfg.gap_ms)), F.col("first"))
        )
        start = F.max("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
        return begins.withColumn("start", start).groupBy("log_partition", "row_key", "start").agg(
            F.max("last").alias("last"),
            F.sum("records").alias("records"),
            F.collect_list(F.when(F.col("old"), F.col("first"))).alias("starts"),
            F.bool_or(~F.col("old")).alias("changed"),
        ).withColumnRenamed("start", "first")

    def _changes(self, merged: DataFrame) -> DataFrame:
        touched = merged.filter("changed")
        now = touched.select("row_key", F.col("first").alias("session_start"), shifted("last", self.cfg.gap_ms).alias("session_end"), "records")
        gone = touched.select("row_key", "first", F.explode("starts").alias("session_start")).filter("session_start <> first")
        taken_back = gone.select("row_key", "session_start", F.lit(True).alias("deleted"))
        return now.withColumn("deleted", F.lit(False)).unionByName(taken_back, allowMissingColumns=True).select(CHANGE.names)

    def changelog(self) -> DataFrame:
        """Every published change; ``batch_id`` orders the changes of a session."""
        return read_output(self.spark, self.root, "changelog", CHANGE)

    def sessions(self) -> DataFrame:
        """The sessions that stand: the last change of each start, unless it was taken back."""
        newest = F.max_by(F.struct("session_end", "records", "deleted"), "batch_id").alias("s")
        last = self.changelog().groupBy("row_key", "session_start").agg(newest)
        return last.filter("not s.deleted").select("row_key", "session_start", "s.session_end", "s.records")

    def gate_counts(self) -> DataFrame:
        """Records kept, dropped behind the grace, or set aside."""
        return read_output(self.spark, self.root, "counts", COUNT).groupBy("status").agg(F.sum("records").alias("records"))


def run_sessions(spark: SparkSession, log: Location, root: str, cfg: SessionConfig = SessionConfig()) -> LiveSessions:
    """Take in everything that the log holds beyond the last run; see ``LiveSessions``."""
    job = LiveSessions(spark, root, cfg)
    run_batches(open_log_stream(spark, log), root, job.process)
    return job
