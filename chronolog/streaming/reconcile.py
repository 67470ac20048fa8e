"""Corrections of the live as-of join from the full logs.

Records beyond the grace never reach the live join. This job computes the answers of all
left records again from the logs, compares them with the newest live revisions and
appends the differences to the live join's output as further revisions. It compares with
its own earlier corrections too, so running it again, also after a failure, adds only
what is missing. A live revision after a correction counts as the newer one; the next
run looks at it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolog.operators.asof import asof_join
from chronolog.streaming.asof_stream import REVISION_ROW, LiveJoin, newest_revision
from chronolog.streaming.state import read_output, write_output

CORRECTION_ROW = T.StructType(
    [*REVISION_ROW.fields, T.StructField("live_right_event_time", T.LongType()), T.StructField("live_right_val", T.IntegerType())]
)
OWN = ["seq", "row_key", "event_time", "key2", "val"]
ANSWER = ["right_seq", "right_event_time", "right_val"]


def reconcile(job: LiveJoin, left: DataFrame, right: DataFrame) -> DataFrame:
    """Correct the live answers of ``job`` by the full logs and return the corrections
    that this call added (``seq``, ``live_*`` and ``full_*`` answer)."""
    full = asof_join(
        left.select(*OWN),
        right,
        on=["row_key"],
        match=["key2"],
        left_time="event_time",
        right_time="event_time",
        right_columns={"right_seq": "seq", "right_event_time": "event_time", "right_val": "val"},
        right_order=["ingest_time", "seq"],
        lookback_ms=job.cfg.lookback_ms,
    )
    live = job.revisions().groupBy("seq").agg(newest_revision().alias("live"))
    both = full.select("seq", F.struct(*OWN[1:], *ANSWER).alias("full")).join(live, "seq", "full")
    same = F.lit(True)
    for c in ("right_event_time", "right_val"):
        same = same & F.col(f"full.{c}").eqNullSafe(F.col(f"live.{c}"))
    rows = both.filter(~same).select(
        "seq",
        *[F.coalesce(f"full.{c}", f"live.{c}").alias(c) for c in OWN[1:]],
        *[F.col(f"full.{c}").alias(c) for c in ANSWER],
        (F.coalesce("live.revision", F.lit(0)) + 1).alias("revision"),
        F.current_timestamp().alias("emitted_at"),
        F.col("live.right_event_time").alias("live_right_event_time"),
        F.col("live.right_val").alias("live_right_val"),
    )
    earlier = lambda: read_output(job.spark, job.root, "corrections", CORRECTION_ROW)
    last = earlier().agg(F.max("batch_id")).first()[0]
    run = 0 if last is None else last + 1
    write_output(rows, job.root, "corrections", run)
    return earlier().filter(F.col("batch_id") == run).select(
        "seq",
        "live_right_event_time",
        "live_right_val",
        F.col("right_event_time").alias("full_right_event_time"),
        F.col("right_val").alias("full_right_val"),
    )

