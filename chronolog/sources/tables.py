"""Declared schemas of the keyed logs and readers that apply them.

Every table is read under its declared ``StructType`` so that a changed file
fails at analysis instead of silently changing a column's type, and so that
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A record of the left or right log: key, event time (epoch ms as sent by the
# producer), three value fields, and the log position it was appended at.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("key1", T.StringType()),
        T.StructField("key2", T.StringType()),
        T.StructField("val", T.IntegerType()),
    ]
)

# Corrections and re-ingested history for the right log, in delivery batches.
PATCH_SCHEMA = T.StructType(
    [
        T.StructField("patch_seq", T.LongType()),
        T.StructField("patch_batch", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("key1", T.StringType()),
        T.StructField("key2", T.StringType()),
        T.StructField("val", T.IntegerType()),
    ]
)

# Raw landing lines: "<json key> TAB <json object>", one row per line.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The value of the latest-value table keyed by left event time and channel.
PAYLOAD_TYPE = T.StructType(
    [
        T.StructField("event_time", T.LongType()),
        T.StructField("key2", T.StringType()),
        T.StructField("x_val", T.IntegerType()),
        T.StructField("y_val", T.IntegerType()),
    ]
)

WINDOW_TYPE = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

# Changelog of the windowed latest-value table; a null payload is a tombstone.
UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("time_window", WINDOW_TYPE),
        T.StructField("payload", PAYLOAD_TYPE),
    ]
)

SCHEMAS = {
    "left_log": LOG_SCHEMA,
    "right_log": LOG_SCHEMA,
    "right_patch": PATCH_SCHEMA,
    "feed_lines": FEED_SCHEMA,
    "table_updates": UPDATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the keyed-log tables from ``data_dir`` under its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def left_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "left_log")


def right_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "right_log")


def right_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "right_patch")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def table_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_updates")
