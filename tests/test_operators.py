"""Operators on small hand-built logs: a sample of one key (left rows
every second with rising values, two right rows) and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from chronolog.functions.time import floor_div
from chronolog.operators.asof import asof_join
from chronolog.operators.interval import interval_join
from chronolog.operators.scan import prefix_scan

SCHEMA = "seq long, row_key string, event_time long, key2 string, val int, ingest_time timestamp"
T0 = 1_552_680_000_000


def _log(spark, rows, first_seq):
    data = []
    for i, r in enumerate(rows):
        t, v = r[0], r[1]
        key2 = r[2] if len(r) > 2 else "k2"
        row_key = r[3] if len(r) > 3 else "rk1"
        data.append((first_seq + i, row_key, T0 + t if t is not None else None, key2, v, None))
    df = spark.createDataFrame(data, SCHEMA)
    return df.withColumn("ingest_time", F.timestamp_seconds(F.col("seq")))


@pytest.fixture(scope="module")
def x(spark):
    return _log(spark, [(1000 * i, i) for i in range(14)], 100)


@pytest.fixture(scope="module")
def y(spark):
    return _log(spark, [(0, 10), (5000, 50)], 1000)


def _asof(left, right, **kw):
    kw.setdefault("on", ["row_key"])
    kw.setdefault("match", ["key2"])
    return asof_join(
        left,
        right,
        left_time="event_time",
        right_time="event_time",
        right_columns={"y_val": "val", "y_seq": "seq"},
        right_order=["ingest_time", "seq"],
        **kw,
    )


def _answers(df):
    return sorted((r["event_time"] - T0, r["y_val"]) for r in df.collect())


def _pairs(left, right, before, after, how="inner"):
    l = left.select("row_key", F.col("seq").alias("l_seq"), F.col("event_time").alias("lt"))
    r = right.select("row_key", F.col("seq").alias("r_seq"), F.col("event_time").alias("rt"))
    return interval_join(l, r, on=["row_key"], left_time="lt", right_time="rt", before_ms=before, after_ms=after, how=how)


def test_symmetric_interval_join_gives_17_pairs(x, y):
    assert _pairs(x, y, 5000, 5000).count() == 17


def test_past_only_interval_join_gives_12_pairs(x, y):
    p = _pairs(x, y, 5000, 0)
    assert p.count() == 12
    assert p.filter(F.col("rt") > F.col("lt")).count() == 0


def test_join_to_latest_5s(x, y):
    got = _answers(_asof(x, y, lookback_ms=5000))
    assert got == [(1000 * i, 10) for i in range(5)] + [(1000 * i, 50) for i in range(5, 11)]


def test_join_to_latest_1s(x, y):
    assert _answers(_asof(x, y, lookback_ms=1000)) == [(0, 10), (1000, 10), (5000, 50), (6000, 50)]


def test_left_join_keeps_every_left_row_including_4000(x, y):
    got = dict(_answers(_asof(x, y, lookback_ms=1000, how="left")))
    assert len(got) == 14
    assert got[4000] is None and got[0] == 10 and got[6000] == 50


def test_unbounded_asof(x, y):
    got = _answers(_asof(x, y, lookback_ms=None))
    assert got == [(1000 * i, 10) for i in range(5)] + [(1000 * i, 50) for i in range(5, 14)]


def test_strict_asof_excludes_equal_time(x, y):
    got = dict(_answers(_asof(x, y, lookback_ms=None, strict=True)))
    assert 0 not in got and got[5000] == 10 and got[6000] == 50


def test_late_and_out_of_order_right_rows(spark, x, y):
    late = _log(spark, [(7000, 70), (6500, 65)], 2000)
    got = dict(_answers(_asof(x, y.unionByName(late), lookback_ms=5000)))
    assert [got[t] for t in range(7000, 13000, 1000)] == [70] * 6
    assert got[5000] == 50 and got[6000] == 50 and len(got) == 13


def test_newest_by_time_beats_larger_value(spark):
    # The newest right row wins even when an older one holds a larger value.
    left = _log(spark, [(1000, 1)], 1)
    right = _log(spark, [(0, 90), (1000, 5)], 10)
    assert _answers(_asof(left, right, lookback_ms=5000)) == [(1000, 5)]


def test_equal_times_later_arrival_wins(spark):
    left = _log(spark, [(1000, 1)], 1)
    right = _log(spark, [(500, 7), (500, 8)], 10)
    assert _answers(_asof(left, right, lookback_ms=5000)) == [(1000, 8)]


def test_bounds_are_inclusive(spark):
    left = _log(spark, [(10_000, 1)], 1)
    for t, ok in ((5_000, True), (10_000, True), (4_999, False), (10_001, False)):
        right = _log(spark, [(t, 3)], 10)
        assert (len(_answers(_asof(left, right, lookback_ms=5000))) == 1) is ok


def test_match_field_narrows_the_answer(spark):
    left = _log(spark, [(3000, 1, "a")], 1)
    right = _log(spark, [(1000, 11, "a"), (2000, 22, "b")], 10)
    assert _answers(_asof(left, right, lookback_ms=5000)) == [(3000, 11)]


def test_null_row_keys_never_match(spark):
    left = _log(spark, [(3000, 1, "a", None)], 1)
    right = _log(spark, [(1000, 11, "a", None)], 10)
    assert _asof(left, right, lookback_ms=5000).count() == 0
    assert _answers(_asof(left, right, lookback_ms=5000, how="left")) == [(3000, None)]


def test_right_log_loaded_twice(x, y):
    twice = y.unionByName(y)
    assert _pairs(x, twice, 5000, 0).count() == 24
    assert _answers(_asof(x, twice, lookback_ms=5000)) == _answers(_asof(x, y, lookback_ms=5000))


def test_asof_across_many_buckets(spark):
    # Right rows far apart in time: the answer is carried across empty buckets.
    left = _log(spark, [(3_600_000 * h, h) for h in range(1, 6)], 1)
    right = _log(spark, [(0, 100)], 50)
    got = _answers(_asof(left, right, lookback_ms=None, bucket_ms=60_000))
    assert got == [(3_600_000 * h, 100) for h in range(1, 6)]


def test_prefix_scan_matches_a_plain_window(spark):
    rows = [(k, t, (t * 7919) % 1000) for k in ("a", "b", None) for t in range(0, 500_000, 1_777)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    for op in ("max", "sum", "last"):
        for inc in (True, False):
            got = prefix_scan(
                df, partition_by=["k"], order_by=["t"], value=F.col("v"), op=op, output="o",
                block=F.floor(F.col("t") / 10_000), include_current=inc,
            )
            w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0 if inc else -1)
            fn = {"max": F.max("v"), "sum": F.sum("v"), "last": F.last("v", ignorenulls=True)}[op]
            exp = df.withColumn("o", fn.over(w))
            assert sorted(map(tuple, got.collect()), key=lambda r: (r[0] or "", r[1])) == sorted(
                map(tuple, exp.collect()), key=lambda r: (r[0] or "", r[1])
            ), (op, inc)


def test_late_boundary_counts_sub_millisecond_digits(spark):
    from chronolog.plans.lateness_queries import classify

    rows = [
        (1, "k", T0, 5_000_000, 0),  # appended exactly 5 s after: on time
        (2, "k", T0 + 10, 5_000_500, 1),  # 5 s and half a millisecond after: late
        (3, "k", T0 + 20, 5_001_000, 2),  # 5.001 s after: late
    ]
    df = spark.createDataFrame(rows, "seq long, row_key string, event_time long, delay_us long, i int")
    df = df.withColumn("ingest_time", F.timestamp_micros(F.col("event_time") * 1000 + F.col("delay_us")))
    got = {r["seq"]: (r["class"], r["delay_ms"]) for r in classify(df).collect()}
    assert got == {1: ("on_time", 5000), 2: ("late", 5000), 3: ("late", 5001)}


def test_sessions_equal_spark_session_window_off_the_boundary(spark):
    from chronolog.functions.time import event_ts, ts_ms
    from chronolog.plans.window_queries import sessions

    # Gaps just under and just over 5 s, equal times, and tiny scan blocks.
    times = {"a": [0, 4_999, 9_998, 14_999, 14_999, 30_000, 34_999, 40_000], "b": [100, 5_099, 5_099, 60_000]}
    rows = [(k, T0 + t, i, i) for k, ts in times.items() for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "row_key string, event_time long, seq long, i int")
    df = df.withColumn("ingest_time", F.timestamp_seconds(F.col("seq")))
    got = sessions(df, key="row_key", time="event_time", gap_ms=5_000, block_ms=7_000)
    ref = df.groupBy("row_key", F.session_window(event_ts("event_time"), "5 seconds").alias("s")).agg(
        F.count(F.lit(1)).alias("records")
    )
    ref = ref.select("row_key", ts_ms("s.start").alias("session_start"), ts_ms("s.end").alias("session_end"), "records")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ref.collect()))


def test_a_gap_of_exactly_the_timeout_starts_a_new_session(spark):
    # Spark's session_window merges sessions that touch; here a record the
    # full gap after the previous one opens a new session.
    from chronolog.plans.window_queries import sessions

    rows = [("a", T0, 1), ("a", T0 + 5_000, 2), ("b", T0, 3), ("b", T0 + 4_999, 4)]
    df = spark.createDataFrame(rows, "row_key string, event_time long, seq long")
    df = df.withColumn("ingest_time", F.timestamp_seconds(F.col("seq")))
    got = sorted(map(tuple, sessions(df, key="row_key", time="event_time", gap_ms=5_000).collect()))
    assert got == [("a", T0, T0 + 5_000, 1), ("a", T0 + 5_000, T0 + 10_000, 1), ("b", T0, T0 + 9_999, 2)]


def test_floor_div_is_exact_for_any_long(spark):
    values = [-(2**62) - 1, -1001, -1000, -1, 0, 999, 1000, 2**53 + 1, 9_007_199_254_740_999_999, 2**63 - 1, None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 3, 1000):
        got = [tuple(r) for r in df.select("v", floor_div("v", n)).collect()]
        assert got == [(v, None if v is None else v // n) for v in values]
