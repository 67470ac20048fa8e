"""Logs with unified keys. The records are made up for the test."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from chronolog.plans.spelling_queries import repair_key_spelling
from chronolog.sources.tables import LOG_SCHEMA

START = datetime(2026, 3, 1)


def test_records_of_one_key_meet_in_one_partition(spark):
    root = tempfile.mkdtemp(prefix="chronolog-spelling-")
    keys = {"left_log": ["Unit-1", "unit-1", None, "Ünit", "unit-1\t"], "right_log": [" unit-1", "UNIT-1 ", None, "ünit", "unit-1"]}
    for name, spelled in keys.items():
        made = [(i, i, 7, START + timedelta(seconds=i), k, 1000 + i, None, "C" if i else "c ", i) for i, k in enumerate(spelled)]
        spark.createDataFrame(made, LOG_SCHEMA).write.parquet(f"{root}/{name}.parquet")
    found = {r["seq"]: tuple(r)[1:] for r in repair_key_spelling(spark, root, f"{root}/out").collect()}
    # Left 0 and 1 find no record under their own spelling. Only A-Z and spaces are unified.
    assert found == {0: (None, None, 0, 0), 1: (None, None, 1, 1)}
    written = {name: spark.read.parquet(f"{root}/out/{name}.parquet").collect() for name in keys}
    for name, rows in written.items():
        assert sorted(r["row_key_as_sent"] or "" for r in rows) == sorted(k or "" for k in keys[name])
        for p in {r["log_partition"] for r in rows}:
            own = sorted((r["ingest_time"], r["log_offset"]) for r in rows if r["log_partition"] == p)
            assert [o for _, o in own] == list(range(len(own)))
    assert len({r["log_partition"] for rows in written.values() for r in rows if r["row_key"] == "unit-1"}) == 1
