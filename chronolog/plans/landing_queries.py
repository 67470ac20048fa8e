"""From raw landing lines to the joined table, kept up to date as files land.

The folder of the job holds the loaded lines (typed records per topic, and rejected lines with
their reason) and the joined table as a changelog: each load appends the rows it changes, and
the newest one of each left line counts. The lines are added last. A load that fails before
finds them new again and writes the same rows once more, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.operators.asof import asof_join
from chronolog.operators.interval import interval_join
from chronolog.plans import ingest_queries
from chronolog.session import run_dir
from chronolog.sources import ingest, tables
from chronolog.streaming.state import read_output, row_type, write_output

LOOKBACK_MS = 5_000
LEFT_TOPIC, RIGHT_TOPIC = "left", "right"
LINE = ["source_file", "line_no"]
RECORD = [*LINE, "row_key", "event_time", "key2", "val"]
JOINED = row_type(
    source_file="string", line_no="long", row_key="string", event_time="long", key2="string", val="integer",
    right_event_time="long", right_val="integer",
)


def land(spark: SparkSession, feed: DataFrame, root: str, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Load the new lines of ``feed`` and append the rows of the joined table that they
    change: new left records, and earlier ones that a new right record can reach.
    Returns these rows. Lines loaded before are skipped."""
    earlier = read_output(spark, root, "joined", JOINED).agg(F.max("batch_id")).first()[0]
    load = 0 if earlier is None else earlier + 1
    write_output(ingest.new_lines(spark, feed, f"{root}/lines"), root, "landed", load)
    landed = spark.read.schema(ingest.LOADED_SCHEMA).parquet(f"{root}/landed/batch_id={load}").drop("outcome", "folder_part")
    new = landed.filter(F.col("reason").isNull())
    low, high = new.agg(F.min("event_time"), F.max("event_time")).first()
    if low is not None:
        # Only records near the new ones in time are read.
        old = ingest.loaded_lines(spark, f"{root}/lines").filter(
            (F.col("outcome") == "accepted") & F.col("event_time").between(max(low - lookback_ms, -(2**63)), min(high + lookback_ms, 2**63 - 1))
        )
        of = lambda df, topic: df.filter(F.col("topic") == topic).select(*RECORD)
        new_right = of(new, RIGHT_TOPIC)
        reached = interval_join(
            of(old, LEFT_TOPIC),
            new_right.select("row_key", "key2", F.col("event_time").alias("right_time")),
            on=["row_key"],
            match=["key2"],
            left_time="event_time",
            right_time="right_time",
            before_ms=lookback_ms,
            after_ms=0,
            how="semi",
        )
        joined = asof_join(
            of(new, LEFT_TOPIC).unionByName(reached),
            of(old, RIGHT_TOPIC).unionByName(new_right),
            on=["row_key"],
            match=["key2"],
            left_time="event_time",
            right_time="event_time",
            right_columns={"right_event_time": "event_time", "right_val": "val"},
            right_order=LINE,
            lookback_ms=lookback_ms,
            how="left",
        )
        write_output(joined, root, "joined", load)
    ingest.append_lines(landed, f"{root}/lines")
    return read_output(spark, root, "joined", JOINED).filter(F.col("batch_id") == load).drop("batch_id")


def joined_table(spark: SparkSession, root: str) -> DataFrame:
    """The joined table: the newest row of each left line."""
    rows = read_output(spark, root, "joined", JOINED)
    return rows.groupBy(*LINE).agg(F.max_by(F.struct(*JOINED.names[2:]), "batch_id").alias("r")).select(*LINE, "r.*")


def landing_to_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each accepted left landing line with the newest right record of its key and channel
    from the 5 s before it. Written to ``out_dir``, by default a new folder under the
    shared one; given again, the folder is brought up to date."""
    root = out_dir or run_dir(spark, "landing_to_latest")
    land(spark, tables.feed_lines(spark, data_dir), root)
    return joined_table(spark, root)


LANDING_TO_LATEST_SQL = f"""
WITH rec AS ({ingest_queries.INGEST_KEYED_RECORDS_SQL}), l AS (SELECT * FROM rec WHERE topic = 'left'), r AS (SELECT * FROM rec WHERE topic = 'right')
SELECT l.source_file, l.line_no, l.row_key, l.event_time, l.key2, l.val,
       max({{'t': r.event_time, 'f': r.source_file, 'n': r.line_no, 'v': r.val}}).t AS right_event_time,
       max({{'t': r.event_time, 'f': r.source_file, 'n': r.line_no, 'v': r.val}}).v AS right_val
FROM l LEFT JOIN r ON l.row_key = r.row_key AND l.key2 = r.key2 AND r.event_time BETWEEN l.event_time - 5000 AND l.event_time
GROUP BY ALL
"""
