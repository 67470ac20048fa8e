"""Inputs shared by the named jobs: the logs with event time, arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.sources import tables

# Arrival order of a log record: append time, then record id.
ARRIVAL = ("ingest_time", "seq")

# The right record an as-of answer reports, under its output names.
ANSWER_COLUMNS = {"right_seq": "seq", "right_event_time": "event_time", "right_val": "val"}

LEFT_ANSWER_COLUMNS = ["seq", "row_key", "event_time", "key2", "val"]


def timed(df: DataFrame) -> DataFrame:
    """Records that have an event time; the others take no part in time joins."""
    return df.filter(F.col("event_time").isNotNull())


def left_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed(tables.left_log(spark, data_dir))


def right_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed(tables.right_log(spark, data_dir))
