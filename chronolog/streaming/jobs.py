"""Streaming jobs over the logs: typed sources, copies, changelog sinks.

Every job reads its input with ``readStream`` under the declared schema, runs
with a checkpoint under ``root`` and writes one output folder per batch id
(``foreachBatch`` with overwrite), so a retried batch replaces its own rows
and a restart from the checkpoint continues without losing or repeating any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolog.functions.time import event_ts, floor_div
from chronolog.operators.scan import prefix_scan
from chronolog.sources.tables import LOG_SCHEMA, UPDATES_SCHEMA
from chronolog.streaming.gate import ARRIVAL_BLOCK_US
from chronolog.streaming.state import BatchState, read_output, row_type, write_output


Location = str | tuple[str, str] | DataFrame


def open_log_stream(
    spark: SparkSession, location: Location, schema: T.StructType = LOG_SCHEMA, max_files_per_trigger=None
) -> DataFrame:
    """A log as a stream under its declared schema.

    ``location`` is a folder of Parquet files, or ``(folder, glob)`` for the
    files of a folder whose names match ``glob``, or a streaming DataFrame with the
    columns of ``schema`` from any other source.
    """
    if isinstance(location, DataFrame):
        return location.select(schema.names)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if isinstance(location, tuple):
        folder, glob = location
        return reader.option("pathGlobFilter", glob).parquet(folder)
    return reader.parquet(location)


def run_batches(stream: DataFrame, root: str, handler) -> None:
    """Hand everything available to ``handler (batch, batch_id)`` and stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


SOURCE_ROW = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("key1", T.StringType()),
        T.StructField("key2", T.StringType()),
        T.StructField("val", T.IntegerType()),
    ]
)


def typed_sources(spark: SparkSession, paths: dict[str, Location], root: str) -> DataFrame:
    """Open named logs as typed streams timed by ``event_time``.

    Records without an event time are set aside under ``<root>/rejects``.
    Returns the accepted records read back from ``<root>/records``.
    """
    streams = [open_log_stream(spark, p).withColumn("log", F.lit(name)) for name, p in paths.items()]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = F.col("event_time").isNotNull()
        write_output(
            batch.filter(ok).select("log", "seq", "row_key", event_ts("event_time").alias("event_ts"), "key1", "key2", "val"),
            root,
            "records",
            batch_id,
        )
        write_output(batch.filter(~ok), root, "rejects", batch_id)

    run_batches(union, root, handle)
    return read_output(spark, root, "records", SOURCE_ROW).drop("batch_id")


def copy_stream(spark: SparkSession, path: Location, root: str) -> DataFrame:
    """Copy a log to an append-only folder, event time and all columns unchanged.

    Records without an event time go to ``<root>/rejects``. Returns the copy.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = F.col("event_time").isNotNull()
        write_output(batch.filter(ok), root, "copy", batch_id)
        write_output(batch.filter(~ok), root, "rejects", batch_id)

    run_batches(open_log_stream(spark, path), root, handle)
    return read_output(spark, root, "copy", LOG_SCHEMA).drop("batch_id")


CHANGELOG_ROW = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("key2", T.StringType()),
        T.StructField("revision", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("val", T.IntegerType()),
    ]
)


BEST = row_type(event_time="long", ingest_time="timestamp", seq="long", val="integer")
NEWEST = row_type(row_key="string", key2="string", best=BEST, revision="long")


def latest_value_changelog(spark: SparkSession, path: Location, root: str) -> DataFrame:
    """Maintain the newest record per row key and channel of a live log and
    write every update of that table to a keyed changelog.

    Records are taken in arrival order: each one newer than all before it, by event time and
    then arrival, is an update; ``revision`` counts the updates of its key. Returns
    the changelog compacted to the last revision per key.
    """
    state, keys = BatchState(spark, f"{root}/state"), ["row_key", "key2"]

    def running(rows: DataFrame, value: Column, op: str, output: str, include_current: bool) -> DataFrame:
        return prefix_scan(
            rows,
            partition_by=keys,
            order_by=["ingest_time", "seq"],
            value=value,
            op=op,
            output=output,
            block=floor_div(F.unix_micros("ingest_time"), ARRIVAL_BLOCK_US),
            include_current=include_current,
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        came = batch.select(*keys, "ingest_time", "seq", F.struct(*BEST.names).alias("best"), F.lit(1).cast("long").alias("updates"))
        known = state.read("newest", batch_id, NEWEST).select(
            *keys,
            F.lit("0001-01-01 00:00:00").cast("timestamp").alias("ingest_time"),
            F.lit(-(2**63)).cast("long").alias("seq"),
            "best",
            F.col("revision").alias("updates"),
        )
        rows = known.withColumn("known", F.lit(True)).unionByName(came.withColumn("known", F.lit(False)))
        newer = running(rows, F.col("best"), "max", "before", False).filter(F.col("before").isNull() | (F.col("best") > F.col("before")))
        steps = running(newer, F.col("updates"), "sum", "revision", True).persist()
        try:
            updates = steps.filter(~F.col("known")).select(*keys, "revision", "best.seq", "best.event_time", "best.val")
            write_output(updates, root, "changelog", batch_id)
            newest = steps.groupBy(*keys).agg(F.max("best").alias("best"), F.max("revision").alias("revision"))
            state.write(newest, "newest", batch_id)
        finally:
            steps.unpersist()

    run_batches(open_log_stream(spark, path).filter(F.col("event_time").isNotNull() & F.col("row_key").isNotNull()), root, handle)
    log_rows = read_output(spark, root, "changelog", CHANGELOG_ROW)
    last = log_rows.groupBy(*keys).agg(F.max_by(F.struct(*CHANGELOG_ROW.fieldNames()), "revision").alias("c"))
    return last.select("c.*")


REOPENED_ROW = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("row_time", T.TimestampType()),
        T.StructField("key2", T.StringType()),
        T.StructField("x_val", T.IntegerType()),
        T.StructField("y_val", T.IntegerType()),
    ]
)


def reopen_changelog(spark: SparkSession, path: Location, root: str) -> DataFrame:
    """Re-open a table changelog as a stream timed by each update's own event time.

    Exported repeats (same partition and offset) are dropped however far apart they
    arrive, so the state holds the position of every update read. Tombstones are
    left out. Returns the stream's output read back.
    """
    updates = open_log_stream(spark, path, UPDATES_SCHEMA)
    deduped = updates.dropDuplicates(["log_partition", "log_offset"])
    live = deduped.filter(F.col("payload").isNotNull()).select(
        "row_key",
        "log_partition",
        "log_offset",
        event_ts("payload.event_time").alias("row_time"),
        *[F.col(f"payload.{f}").alias(f) for f in ("key2", "x_val", "y_val")],
    )
    q = (
        live.writeStream.format("parquet")
        .option("path", f"{root}/stream")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(REOPENED_ROW).parquet(f"{root}/stream")
