"""A live copy of a table's changelog that deletes its own old keys.

Updates are taken partition by partition in log order. Stream time is the greatest event time
among a partition's values so far; a key goes once its value is more than ``keep_ms`` behind
it, and a value that comes so late is dropped. Every change of the table is written to a
keyed changelog at the log position that caused it, so that the changes don't depend on how
the log is cut into micro-batches. The state holds the live keys only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.functions.time import floor_div, shifted
from chronolog.operators.asof import asof_join
from chronolog.operators.scan import prefix_scan
from chronolog.sources.tables import UPDATES_SCHEMA
from chronolog.streaming.gate import DROPPED, KEPT, SET_ASIDE, plausible_time
from chronolog.streaming.jobs import Location, open_log_stream, run_batches
from chronolog.streaming.state import BatchState, read_output, row_type, write_output

KEY = ["log_partition", "row_key"]
LIVE = row_type(log_partition="integer", row_key="string", log_offset="long", event_time="long", x_val="integer", y_val="integer")
POSITION = row_type(log_partition="integer", read_to="long", stream_time="long")
CHANGE = row_type(**{f.name: f.dataType for f in LIVE}, change="string")
COUNT = row_type(status="string", updates="long")
VALUE, TOMBSTONE, EXPIRED = "value", "tombstone", "expired"
OFFSETS_PER_BLOCK = 10_000


def _scan(rows: DataFrame, keys: list[str], value: Column, op: str, output: str, include_current: bool) -> DataFrame:
    """A running aggregate in log order."""
    return prefix_scan(
        rows,
        partition_by=keys,
        order_by=["log_offset"],
        value=value,
        op=op,
        output=output,
        block=floor_div("log_offset", OFFSETS_PER_BLOCK),
        include_current=include_current,
    )


class ExpiringTable:
    def __init__(self, spark: SparkSession, root: str, keep_ms: int = 3_600_000):
        self.spark, self.root, self.keep_ms = spark, root.rstrip("/"), keep_ms
        self.state = BatchState(spark, f"{self.root}/state")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        st = self.state
        position = st.read("position", batch_id, POSITION)
        judged = self._judged(batch, position).persist()
        ops = judged.filter(F.col("status").isin(KEPT, TOMBSTONE)).select(*LIVE.names, (F.col("status") == KEPT).alias("has_value"), F.lit(True).alias("new"))
        known = st.read("live", batch_id, LIVE).withColumn("has_value", F.lit(True)).withColumn("new", F.lit(False))
        ops = self._with_end(ops.unionByName(known), judged).persist()
        try:
            write_output(judged.groupBy("status").agg(F.count(F.lit(1)).alias("updates")), self.root, "counts", batch_id)
            last = ops.groupBy(*KEY).agg(F.max_by(F.struct(*LIVE.names[2:], "has_value", "ends"), "log_offset").alias("r")).select(*KEY, "r.*")
            write_output(self._changes(ops, last), self.root, "changelog", batch_id)
            st.write(last.filter("has_value and ends is null").select(LIVE.names), "live", batch_id)
            reached = judged.groupBy("log_partition").agg(F.max("log_offset").alias("read_to"), F.max("stream_time").alias("stream_time"))
            both = position.unionByName(reached).groupBy("log_partition")
            st.write(both.agg(F.max("read_to").alias("read_to"), F.max("stream_time").alias("stream_time")), "position", batch_id)
        finally:
            ops.unpersist()
            judged.unpersist()

    def _judged(self, batch: DataFrame, position: DataFrame) -> DataFrame:
        """The updates beyond what was read before, each once, with stream time and status."""
        before = F.broadcast(position.toDF("p", "read_to", "time_before"))  # one row for each partition
        rows = batch.select("log_partition", "row_key", "log_offset", "ingest_time", F.col("payload").isNull().alias("gone"), "payload.*")
        rows = rows.join(before, F.col("p") == F.col("log_partition"), "left").filter("read_to is null or log_offset > read_to")
        counts = F.coalesce(plausible_time(), F.lit(False))
        timed = _scan(rows.dropDuplicates(["log_partition", "log_offset"]), ["log_partition"], F.when(counts, F.col("event_time")), "max", "seen", True)
        timed = timed.withColumn("stream_time", F.greatest("seen", "time_before"))
        late = F.col("event_time") < shifted("stream_time", -self.keep_ms)
        return timed.withColumn("status", F.when(F.col("gone"), TOMBSTONE).when(~counts, SET_ASIDE).when(late, DROPPED).otherwise(KEPT))

    def _with_end(self, ops: DataFrame, judged: DataFrame) -> DataFrame:
        """Add ``ends``: where stream time first leaves the value behind, if it does.

        That is the least stream time above a limit. With all times turned round it is the
        greatest below one, which an as-of join finds."""
        turned = lambda c: F.bitwise_not(c)  # unlike a minus sign, defined for every long
        steps = judged.filter("stream_time is not null").groupBy("log_partition", "stream_time").agg(F.min("log_offset").alias("ends"))
        return asof_join(
            ops.withColumn("limit", F.when(F.col("has_value"), turned(shifted("event_time", self.keep_ms)))),
            steps.withColumn("step", turned(F.col("stream_time"))),
            on=["log_partition"],
            left_time="limit",
            right_time="step",
            right_columns={"ends": "ends"},
            how="left",
            strict=True,
        ).drop("limit")

    def _changes(self, ops: DataFrame, last: DataFrame) -> DataFrame:
        """New values, tombstones of keys that had one, and values left behind by stream time
        before the next update of their key."""
        earlier = _scan(ops, KEY, F.struct("has_value", "ends"), "last", "earlier", False)
        had, ended = F.coalesce("earlier.has_value", F.lit(False)), F.coalesce(F.col("earlier.ends") < F.col("log_offset"), F.lit(False))
        change = lambda df, kind, at="log_offset": df.select(*KEY, F.col(at).alias("log_offset"), F.lit(kind).alias("change"))
        deleted = (
            change(earlier.filter(~F.col("has_value") & had & ~ended), TOMBSTONE)
            .unionByName(change(earlier.filter(had & ended), EXPIRED, "earlier.ends"))
            .unionByName(change(last.filter("has_value and ends is not null"), EXPIRED, "ends"))
        )
        values = ops.filter("new and has_value").select(*LIVE.names, F.lit(VALUE).alias("change"))
        return values.unionByName(deleted, allowMissingColumns=True).select(CHANGE.names)

    def changelog(self) -> DataFrame:
        """Every change of the table; ``log_offset`` orders the changes of a key."""
        return read_output(self.spark, self.root, "changelog", CHANGE)

    def table(self) -> DataFrame:
        """Every key that ever had a value, with the value it has, or marked as deleted."""
        newest = F.max_by(F.struct("change", "event_time", "x_val", "y_val"), "log_offset").alias("r")
        last = self.changelog().groupBy(*KEY).agg(newest)
        return last.select(*KEY, (F.col("r.change") != VALUE).alias("deleted"), "r.event_time", "r.x_val", "r.y_val")

    def update_counts(self) -> DataFrame:
        """Updates taken in by status; ``dropped`` are those that came too late."""
        return read_output(self.spark, self.root, "counts", COUNT).groupBy("status").agg(F.sum("updates").alias("updates"))


def run_expiring_table(spark: SparkSession, log: Location, root: str, keep_ms: int = 3_600_000) -> ExpiringTable:
    """Take in everything that the changelog holds beyond the last run; see ``ExpiringTable``."""
    job = ExpiringTable(spark, root, keep_ms)
    run_batches(open_log_stream(spark, log, UPDATES_SCHEMA), root, job.process)
    return job
