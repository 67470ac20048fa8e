"""As-of and interval joins against brute force on random small logs.

Bucket widths far below the lookback put most rows near bucket edges, where
copying right rows into the next bucket and chaining buckets must be exact.
Keys and channels include nulls; times repeat, so ties are common.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chronolog.operators.asof import asof_join
from chronolog.operators.interval import interval_join

SCHEMA = "seq long, k string, c string, t long, v int, a long"


def _rows(rng, n, first_seq):
    keys = ["x", "y", None]
    chans = ["p", "q", None]
    return [
        (first_seq + i, rng.choice(keys), rng.choice(chans), rng.choice([None] + list(range(0, 60))), rng.randint(0, 9),
         rng.randint(0, 5))
        for i in range(n)
    ]


def _brute_asof(left, right, lookback, strict, how):
    out = []
    for l in left:
        best = None
        if l[1] is not None and l[3] is not None:
            for r in right:
                if r[1] != l[1] or r[2] != l[2] or r[3] is None:
                    continue
                if (r[3] < l[3] if strict else r[3] <= l[3]) and (lookback is None or r[3] >= l[3] - lookback):
                    rank = (r[3], r[5], r[0])
                    if best is None or rank > best[0]:
                        best = (rank, r)
        if best is not None:
            out.append((l[0], best[1][0]))
        elif how == "left":
            out.append((l[0], None))
    return sorted(out, key=lambda x: (x[0], x[1] if x[1] is not None else -1))


@pytest.mark.parametrize("seed", [1, 2])
def test_asof_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    left_rows, right_rows = _rows(rng, 80, 0), _rows(rng, 60, 1000)
    left = spark.createDataFrame(left_rows, SCHEMA)
    right = spark.createDataFrame(right_rows, SCHEMA)
    for lookback in (None, 0, 11):
        for strict in (False, True):
            for how in ("inner", "left"):
                for bucket in (2, None):
                    got = asof_join(
                        left.select("seq", "k", "c", "t"),
                        right,
                        on=["k"],
                        match=["c"],
                        left_time="t",
                        right_time="t",
                        right_columns={"r_seq": "seq"},
                        right_order=["a", "seq"],
                        lookback_ms=lookback,
                        how=how,
                        strict=strict,
                        bucket_ms=bucket,
                    )
                    rows = sorted(
                        ((r["seq"], r["r_seq"]) for r in got.collect()),
                        key=lambda x: (x[0], x[1] if x[1] is not None else -1),
                    )
                    assert rows == _brute_asof(left_rows, right_rows, lookback, strict, how), (lookback, strict, how, bucket)


@pytest.mark.parametrize("seed", [4])
def test_interval_join_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    left_rows, right_rows = _rows(rng, 80, 0), _rows(rng, 60, 1000)
    left = spark.createDataFrame(left_rows, SCHEMA).select(F.col("seq").alias("ls"), "k", F.col("t").alias("lt"))
    right = spark.createDataFrame(right_rows, SCHEMA).select(F.col("seq").alias("rs"), "k", F.col("t").alias("rt"))
    for before, after in ((0, 0), (3, 0), (7, 2)):
        for how in ("inner", "left", "semi"):
            for bucket in (1, None):
                got = interval_join(
                    left, right, on=["k"], left_time="lt", right_time="rt", before_ms=before, after_ms=after,
                    how=how, bucket_ms=bucket,
                )
                pairs = [
                    (l[0], r[0])
                    for l in left_rows
                    for r in right_rows
                    if l[1] is not None and l[1] == r[1] and l[3] is not None and r[3] is not None
                    and l[3] - before <= r[3] <= l[3] + after
                ]
                if how == "semi":
                    exp = sorted({p[0] for p in pairs})
                    assert sorted(r["ls"] for r in got.collect()) == exp
                    continue
                if how == "left":
                    matched = {p[0] for p in pairs}
                    pairs += [(l[0], None) for l in left_rows if l[0] not in matched]
                exp = sorted(pairs, key=lambda x: (x[0], x[1] if x[1] is not None else -1))
                rows = sorted(((r["ls"], r["rs"]) for r in got.collect()), key=lambda x: (x[0], x[1] if x[1] is not None else -1))
                assert rows == exp, (before, after, how, bucket)
