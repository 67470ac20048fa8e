"""Unifies row keys and channels that differ only in case or outer spaces.

Producers that spell a key differently write records that belong together but never join, and
whose keys may lie in different log partitions. The repair writes both logs again with clean
keys, partitioned by them, and lists the left records whose as-of answer changes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.operators.asof import asof_join
from chronolog.operators.scan import prefix_scan
from chronolog.plans.common import ARRIVAL, timed
from chronolog.plans.lateness_queries import arrival_block
from chronolog.session import run_dir
from chronolog.sources import tables

KEYS = ["row_key", "key2"]
PARTITIONS = 12
LOOKBACK_MS = 5_000


def clean(text: str | Column) -> Column:
    """The text without outer spaces and with A-Z in lower case; all else stays."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def with_clean_keys(log: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Every record of ``log`` with clean keys, in the partition of its clean row key and with the
    offset that its arrival gives it there. The spelling it came with is kept in
    ``row_key_as_sent`` and ``key2_as_sent``. Records without a row key are spread by ``seq``."""
    rows = log.withColumns({f"{k}_as_sent": F.col(k) for k in KEYS} | {k: clean(k) for k in KEYS})
    placed = F.when(F.col("row_key").isNull(), F.xxhash64("seq")).otherwise(F.xxhash64("row_key"))
    rows = rows.withColumn("log_partition", F.pmod(placed, F.lit(partitions)).cast("int"))
    before = prefix_scan(
        rows.drop("log_offset"),
        partition_by=["log_partition"],
        order_by=ARRIVAL,
        value=F.lit(1),
        op="sum",
        output="log_offset",
        block=arrival_block(),
        include_current=False,
    )
    offset = F.coalesce("log_offset", F.lit(0)).cast("long")
    return before.withColumn("log_offset", offset).select(*log.columns, *[f"{k}_as_sent" for k in KEYS])


def _answers(left: DataFrame, right: DataFrame, columns: dict[str, str], how: str) -> DataFrame:
    return asof_join(
        left,
        right,
        on=["row_key"],
        match=["key2"],
        left_time="event_time",
        right_time="event_time",
        right_columns=columns,
        right_order=ARRIVAL,
        lookback_ms=LOOKBACK_MS,
        how=how,
    )


def changed_answers(left: DataFrame, right: DataFrame, folder: str) -> DataFrame:
    """The left records of two logs with clean keys that had another answer, or none, before.

    A clean key finds all that the key as sent found, and maybe more. So the answer has
    changed exactly where the new one was sent under another spelling, and only for those,
    written to ``folder``, is the old answer looked up."""
    sent = [f"{k}_as_sent" for k in KEYS]
    found = {"new_right_seq": "seq", "new_right_val": "val"} | {f"found_{k}": k for k in sent}
    answered = _answers(timed(left).select("seq", *KEYS, *sent, "event_time"), timed(right), found, "inner")
    same = F.lit(True)
    for k in sent:
        same = same & F.col(k).eqNullSafe(F.col(f"found_{k}"))
    answered.filter(~same).select("seq", *sent, "event_time", "new_right_seq", "new_right_val").write.parquet(folder)
    changed = left.sparkSession.read.parquet(folder)

    as_sent = lambda df: df.drop(*KEYS).withColumnsRenamed(dict(zip(sent, KEYS)))
    before = as_sent(timed(right)).join(as_sent(changed).select("row_key").distinct(), "row_key", "left_semi")
    old = _answers(as_sent(changed), before, {"old_right_seq": "seq", "old_right_val": "val"}, "left")
    return old.select("seq", "old_right_seq", "old_right_val", "new_right_seq", "new_right_val")


def repair_key_spelling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``left_log`` and ``right_log`` with clean keys to ``out_dir``, by default a new folder
    under the shared one, and return the left records whose answer changes."""
    root = out_dir or run_dir(spark, "repair_key_spelling")
    logs = []
    for name in ("left_log", "right_log"):
        path = tables.table_path(root, name)
        with_clean_keys(tables.read_table(spark, data_dir, name)).hint("rebalance", "log_partition").write.parquet(path)
        logs.append(spark.read.parquet(path))
    return changed_answers(*logs, f"{root}/changed")


REPAIR_KEY_SPELLING_SQL = """
WITH l AS (SELECT *, lower(trim(row_key, ' ')) AS k, lower(trim(key2, ' ')) AS c FROM left_log),
r AS (SELECT *, lower(trim(row_key, ' ')) AS k, lower(trim(key2, ' ')) AS c FROM right_log),
both_ AS (
  SELECT l.seq, {'t': r.event_time, 'i': r.ingest_time, 's': r.seq, 'v': r.val} AS a,
         l.row_key = r.row_key AND l.key2 IS NOT DISTINCT FROM r.key2 AS exact
  FROM l JOIN r ON l.k = r.k AND l.c IS NOT DISTINCT FROM r.c AND r.event_time BETWEEN l.event_time - 5000 AND l.event_time),
m AS (SELECT seq, max(CASE WHEN exact THEN a END) AS o, max(a) AS n FROM both_ GROUP BY seq)
SELECT seq, o.s AS old_right_seq, o.v AS old_right_val, n.s AS new_right_seq, n.v AS new_right_val FROM m WHERE o.s IS DISTINCT FROM n.s
"""
