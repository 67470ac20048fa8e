"""Nightly jobs: night by night or all at once, twice or once, the tables are the same.

The records are made up for the test."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chronolog.plans import nightly_queries as nightly
from chronolog.sources.tables import LOG_SCHEMA
from chronolog.streaming.state import read_output
from compare import duck

START = datetime(2026, 3, 1)
DAY = 86_400_000


def _log(spark, seed, n):
    """Records of five days, many of which arrive days late, with ties, nulls and odd times."""
    r = random.Random(seed)
    t0 = int(START.timestamp() * 1000)
    made = []
    for i in range(n):
        late = r.choice([0, 0, r.randrange(3)])
        arrived = START + timedelta(days=r.randrange(5), seconds=r.randrange(86_400))
        t = int(arrived.timestamp() * 1000) - late * DAY - r.choice([0, 1000, 7000])
        t = r.choice([t] * 20 + [0, None, 2**63 - 1, -(2**63), t + 400 * DAY, t0 + DAY])
        made.append((i, 0, i, arrived, r.choice(["a", "a", "b", None]), t, None, r.choice(["x", None]), r.choice([i, None])))
    return spark.createDataFrame(made, LOG_SCHEMA)


def _expected(left, right):
    out = {}
    for x in left:
        if x["event_time"] is None:
            continue
        known = [
            y
            for y in right
            if x["row_key"] is not None
            and (y["row_key"], y["key2"]) == (x["row_key"], x["key2"])
            and y["event_time"] is not None
            and y["event_time"] <= x["event_time"]
            and y["ingest_time"].date() <= x["ingest_time"].date()
        ]
        best = max(known, key=lambda y: (y["event_time"], y["ingest_time"], y["seq"]), default=None)
        out[x["seq"]] = (x["ingest_time"].date(), best and best["seq"], best and best["val"])
    return out


def test_repeated_left_records_each_keep_their_row(spark):
    """Also when two nights are loaded at once, and the newest right record came a night too late."""
    row = lambda i, day, t, v: (i, 0, i, START + timedelta(days=day), "k", t, None, "c", v)
    left = spark.createDataFrame([row(1, 0, 5000, 1)] * 2 + [row(2, 1, 5000, 2)] * 2, LOG_SCHEMA)
    right = spark.createDataFrame([row(10, 0, 1000, 7), row(11, 1, 4000, 8)], LOG_SCHEMA)
    table = nightly.enrich_nights(left, right, tempfile.mkdtemp(prefix="chronolog-repeated-"))
    assert sorted((r["seq"], r["right_seq"]) for r in table.collect()) == [(1, 10), (1, 10), (2, 11), (2, 11)]


def test_enriched_night_by_night_or_at_once(spark):
    left, right = _log(spark, 1, 300), _log(spark, 2, 200)
    expected = _expected(left.collect(), right.collect())
    rows = lambda df: {r["seq"]: (r["day"], r["right_seq"], r["right_val"]) for r in df.collect()}
    at_once, nights = tempfile.mkdtemp(prefix="chronolog-once-"), tempfile.mkdtemp(prefix="chronolog-nights-")
    table = nightly.enrich_nights(left, right, at_once)
    assert table.count() == len(expected) and rows(table) == expected
    for day in (1, 2, 2, 4, 5):
        table = nightly.enrich_nights(left, right, nights, through=date(2026, 3, day))
        assert rows(table) == {k: v for k, v in expected.items() if v[0] <= date(2026, 3, day)}
    assert nightly.enrich_nights(left, right, nights).count() == len(expected)


def test_no_records_give_an_empty_table(spark):
    none = spark.createDataFrame([], LOG_SCHEMA)
    assert nightly.enrich_nights(none, none, tempfile.mkdtemp(prefix="chronolog-none-")).count() == 0
    root = tempfile.mkdtemp(prefix="chronolog-none-")
    nightly.summarize_delays({"left": none}, root)
    assert nightly.delay_percentiles(spark, root).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weekly_delays_within_rank_error(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = nightly.delay_trend(spark, data_dir).toPandas()
    for log in ("left", "right"):
        all_ = duck(
            data_dir,
            f"""SELECT CAST(make_timestamp(epoch_us(ingest_time)) AS DATE) AS day, epoch_ms(ingest_time) - event_time AS d
                FROM {log}_log WHERE event_time IS NOT NULL""",
        )
        all_["day"] = all_["day"].dt.date
        mine = got[got["log"] == log].set_index("day")
        assert set(mine.index) == set(all_["day"]) and mine.index.is_unique
        for day, row in mine.iterrows():
            d = all_["d"][(all_["day"] <= day) & (all_["day"] > day - timedelta(days=7))]
            assert row["records"] == len(d)
            for name, q in nightly.QUANTILES.items():
                assert (d <= row[name]).sum() >= (q - 0.001) * len(d) and (d < row[name]).sum() <= (q + 0.001) * len(d)


def test_a_new_day_adds_only_its_own_delays(spark):
    log, root = _log(spark, 3, 200).filter("event_time is not null"), tempfile.mkdtemp(prefix="chronolog-days-")
    for day in (2, 2, 3, 5):
        nightly.summarize_delays({"left": log}, root, through=date(2026, 3, day))
    stored = read_output(spark, root, "delays", nightly.DELAYS).groupBy("batch_id").agg(F.count("*").alias("n")).collect()
    assert sorted(r["n"] for r in stored) == [1, 2, 2]
    assert nightly.delay_percentiles(spark, root).agg(F.max("records")).first()[0] == log.count()
