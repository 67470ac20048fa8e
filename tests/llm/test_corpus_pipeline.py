"""The stages of the corpus pipeline on documents without ids, or with the same one.

All texts here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from corpus_pipeline import drop_benchmark_passages, drop_repeated_lines, keep_good_quality, keep_one_of_each_group


def words(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abdegiklmnorstu"), draw.integers(2, 8))) for _ in range(n))


def texts_left(spark, stage, texts: list[str], doc_id: int | None, folder="") -> list[str]:
    docs = spark.createDataFrame([(doc_id, t, "en", "s", len(t)) for t in texts], "doc_id long, text string, lang string, source string, n_chars int")
    left = stage(spark, docs.coalesce(1), str(folder))
    assert left.schema == docs.schema
    rows = left.collect()
    assert all(r["doc_id"] == doc_id and r["n_chars"] == len(r["text"]) for r in rows)
    return sorted(r["text"] for r in rows)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_are_judged_one_by_one(spark, tmp_path, doc_id):
    good = [words(i, 60) for i in range(4)]
    assert texts_left(spark, keep_good_quality, [*good, "few words"], doc_id) == sorted(good)

    near = good[0] + " more"
    assert texts_left(spark, keep_one_of_each_group, [*good, near, good[1]], doc_id) == sorted(good)

    passage = "\n".join(words(20 + i, 20) for i in range(3))
    own = [good[0] + "\n" + passage, good[1] + "\n" + passage]
    assert texts_left(spark, drop_repeated_lines, own, doc_id) == sorted([own[0], good[1]])

    spark.createDataFrame([("q", good[2])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert texts_left(spark, drop_benchmark_passages, good, doc_id, tmp_path) == sorted([good[0], good[1], good[3]])


def test_common_words_are_no_benchmark_passage(spark, tmp_path):
    items = [("q1", "the"), ("q2", "seven small words make one whole item")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = f"the {words(1, 30)} the end"
    assert texts_left(spark, drop_benchmark_passages, [clean, f"{words(2, 30)} {items[1][1]}"], 1, tmp_path) == [clean]
