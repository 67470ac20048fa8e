"""The latest-value table kept current from both live logs.

One row per left event time and channel: the value of the group's last left record, and
the right value in force, which is that of the newest right record of the channel within
the lookback before. Both change as records arrive. Each step

1. joins all open groups to their right record of now, with one as-of join;
2. takes apart only the groups whose right record came after their first left record:
   their candidates show in which order the value changed;
3. writes every change, in arrival order, to the table's changelog. A group without a
   right record appears at once, with a null value.

Groups that no partition's stream time lets any record reach are freed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolog.functions.time import floor_to
from chronolog.operators.asof import asof_join
from chronolog.operators.interval import interval_join
from chronolog.streaming.asof_stream import LiveJoin
from chronolog.streaming.state import read_output, row_type, write_output

WINDOW_MS = 3_000
LEFT_VALUE = row_type(ingest_time="timestamp", seq="long", val="integer")
RIGHT_VALUE = row_type(event_time="long", ingest_time="timestamp", seq="long", val="integer")
GROUPS = row_type(event_time="long", key2="string", x=LEFT_VALUE, y=RIGHT_VALUE, revisions="long")
RIGHTS = row_type(key2="string", right_time="long", found=RIGHT_VALUE)
CHANGES = row_type(event_time="long", key2="string", x_val="integer", y_val="integer", revision="long", emitted_at="timestamp")
GROUP = ["event_time", "key2"]


def _arrival(value: str, log: int):
    return F.struct(F.col(f"{value}.ingest_time").alias("time"), F.col(f"{value}.seq").alias("seq"), F.lit(log).alias("log"))


class LiveValueTable(LiveJoin):
    """State and changelog of the table; records wait and pass the gate as in the live join."""

    def _take_in(self, kept: DataFrame, new_times: DataFrame, step: int) -> None:
        named = kept.filter(F.col("key2").isNotNull())
        lefts = named.filter(F.col("log") == "left").select(*GROUP, F.struct("ingest_time", "seq", "val").alias("x"))
        found = F.struct("event_time", "ingest_time", "seq", "val")
        new_rights = named.filter(F.col("log") == "right").select("key2", F.col("event_time").alias("right_time"), found.alias("found"))
        old = self.state.read("groups", step, GROUPS)
        old_rights = self.state.read("rights", step, RIGHTS)
        rights = old_rights.withColumn("new", F.lit(False)).unionByName(new_rights.withColumn("new", F.lit(True))).persist()

        groups = self._in_force(self._open_groups(old, lefts), rights).persist()
        steps = self._changes(groups, lefts, rights).persist()
        try:
            written = steps.filter("changed").select(
                *GROUP, F.col("x.val").alias("x_val"), F.col("y.val").alias("y_val"), "revision", F.col("at.time").alias("emitted_at")
            )
            write_output(written, self.root, "changelog", step)
            # One row per log partition.
            times = new_times.agg(F.count("*").alias("partitions"), F.min("stream_time").alias("least")).first()
            everyone = times["partitions"] >= max(self.cfg.partitions, 1)
            horizon = F.lit(times["least"] - self.cfg.grace_ms if everyone else None).cast("long")
            still = lambda time, reach: F.coalesce(F.col(time) >= horizon - F.lit(reach), F.lit(True))
            now = steps.groupBy(*GROUP).agg(F.max("x").alias("x"), F.max("y").alias("y"), F.max("revision").alias("revisions"))
            self.state.write(now.filter(still("event_time", 0)), "groups", step)
            self.state.write(rights.filter(still("right_time", self.cfg.lookback_ms)).drop("new"), "rights", step)
        finally:
            for df in (steps, groups, rights):
                df.unpersist()

    def _open_groups(self, old: DataFrame, lefts: DataFrame) -> DataFrame:
        """The groups kept so far and those of ``lefts``, with the first record that each got now."""
        both = old.withColumn("first", F.lit(None).cast(LEFT_VALUE)).unionByName(
            lefts.withColumnRenamed("x", "first"), allowMissingColumns=True
        )
        return both.groupBy(*GROUP).agg(*[F.max(c).alias(c) for c in ("x", "y", "revisions")], F.min("first").alias("first"))

    def _in_force(self, groups: DataFrame, rights: DataFrame) -> DataFrame:
        """``groups`` with the right record in force now (``newest``), and whether it came
        only after the group was there (``later``)."""
        joined = asof_join(
            groups,
            rights.withColumns({"ingest_time": F.col("found.ingest_time"), "seq": F.col("found.seq")}),
            on=["key2"],
            left_time="event_time",
            right_time="right_time",
            right_columns={"newest": "found"},
            right_order=["ingest_time", "seq"],
            lookback_ms=self.cfg.lookback_ms,
            how="left",
        )
        known = F.when(F.col("x").isNull(), _arrival("newest", 1) < _arrival("first", 0)).otherwise(
            F.col("newest").eqNullSafe(F.col("y"))
        )
        return joined.withColumn("later", F.col("newest").isNotNull() & ~known)

    def _changes(self, groups: DataFrame, lefts: DataFrame, rights: DataFrame) -> DataFrame:
        """Every group as it was (``at`` null), then after each arrival; ``changed`` marks
        those that changed a value."""
        before = groups.select(
            *GROUP,
            F.lit(None).cast("struct<time: timestamp, seq: bigint, log: int>").alias("at"),
            "x",
            F.when(F.col("later"), F.col("y")).otherwise(F.col("newest")).alias("y"),
            F.coalesce("revisions", F.lit(0)).alias("revisions"),
        )
        came = lefts.select(*GROUP, _arrival("x", 0).alias("at"), "x")
        met = interval_join(
            groups.filter("later").select(*GROUP, "x", "first"),
            rights,
            on=["key2"],
            left_time="event_time",
            right_time="right_time",
            before_ms=self.cfg.lookback_ms,
            after_ms=0,
        ).filter(F.col("new") | F.col("x").isNull())
        # A group of this step begins with its first left record.
        since = F.when(F.col("x").isNull(), _arrival("first", 0))
        turned = met.select(*GROUP, F.greatest(_arrival("found", 1), since).alias("at"), F.col("found").alias("y"))
        rows = before.unionByName(came, allowMissingColumns=True).unionByName(turned, allowMissingColumns=True)
        in_order = Window.partitionBy(*GROUP).orderBy(F.col("at").asc_nulls_first())
        so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
        # What came at the same moment counts as one arrival: each of its rows sees all of it.
        reached = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumns({"x": F.max("x").over(reached), "y": F.max("y").over(reached)})
        values = F.struct(F.col("x").isNotNull().alias("there"), F.col("x.val").alias("x_val"), F.col("y.val").alias("y_val"))
        rows = rows.withColumn("values", values)
        moved = F.col("at").isNotNull() & (F.col("values") != F.lag("values").over(in_order))
        rows = rows.withColumn("changed", moved)
        count = F.max("revisions").over(so_far) + F.sum(F.col("changed").cast("long")).over(so_far)
        return rows.withColumn("revision", count)

    def changelog(self) -> DataFrame:
        """Every change of the table, numbered per left event time and channel."""
        return read_output(self.spark, self.root, "changelog", CHANGES).drop("batch_id")

    def table(self) -> DataFrame:
        """The table as it stands."""
        last = self.changelog().groupBy(*GROUP).agg(F.max_by(F.struct("x_val", "y_val"), "revision").alias("v"))
        start = floor_to("event_time", WINDOW_MS)
        return last.select(*GROUP, start.alias("window_start"), (start + WINDOW_MS).alias("window_end"), "v.x_val", "v.y_val")
