"""Every job with a SQL definition equals DuckDB's answer over the same tables.

The SQL is written independently of the Spark plans (range joins ranked per
record, window functions over whole partitions) and runs on the small scale
and on the table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from chronolog.plans import (
    lateness_queries,
)
from compare import duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lateness_quantiles_rank_error(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["log"]: r for r in lateness_queries.lateness_quantiles(spark, data_dir).collect()}
    for log in ("left", "right"):
        d = duck(
            data_dir,
            f"SELECT epoch_ms(ingest_time) - event_time AS d FROM {log}_log WHERE event_time IS NOT NULL",
        )["d"]
        n = len(d)
        assert got[log]["records"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            v = got[log][col]
            assert v in set(d), f"{col} is not an actual delay"
            assert (d <= v).sum() >= (q - 0.001) * n
            assert (d < v).sum() <= (q + 0.001) * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_keys_within_five_percent(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = lateness_queries.distinct_keys_approx(spark, data_dir).toPandas()
    exact = duck(
        data_dir,
        """SELECT log, CAST(make_timestamp(event_time * 1000) AS DATE) AS day, count(DISTINCT row_key) AS n FROM (
             SELECT 'left' AS log, * FROM left_log UNION ALL SELECT 'right', * FROM right_log)
           WHERE row_key IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2""",
    )
    exact["day"] = exact["day"].astype(str)
    got["day"] = got["day"].astype(str)
    m = exact.merge(got, on=["log", "day"], how="outer")
    assert len(m) == len(exact) == len(got)
    assert ((m["keys"] - m["n"]).abs() <= 0.05 * m["n"]).all()


def test_hot_keys_tie_break_in_binary_order(spark, tmp_path):
    import pandas as pd

    from chronolog.sources.tables import LOG_SCHEMA

    # Made-up keys: equal counts tie, and binary order puts "B" before "a".
    keys = ["a"] * 3 + ["B"] * 3 + ["a "] * 3 + ["c"] * 5 + [None] * 6
    pdf = pd.DataFrame(
        {
            "seq": range(len(keys)),
            "log_partition": 0,
            "log_offset": range(len(keys)),
            "ingest_time": pd.Timestamp("2026-03-01", tz="UTC"),
            "row_key": keys,
            "event_time": 0,
            "key1": "s",
            "key2": "c",
            "val": 1,
        }
    )
    spark.createDataFrame(pdf, LOG_SCHEMA).write.parquet(str(tmp_path / "left_log.parquet"))
    got = [(r["rank"], r["row_key"], r["records"], r["share"]) for r in lateness_queries.hot_key_report(spark, str(tmp_path)).collect()]
    assert sorted(got) == [(1, "c", 5, 0.25), (2, "B", 3, 0.15), (3, "a", 3, 0.15), (4, "a ", 3, 0.15)]
