"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolog.llm.tables import Steps


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside it."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v > m").select("v", "m")
    return moved.union(least.select("u", "m")).toDF("a", "b")


def components(links: DataFrame, steps: Steps, name: str) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)`` that isn't the
    smallest of its component; ``root`` is that smallest node.

    Alternates two contractions, each a partial minimum per node and a join that
    can split a hot node, until the links no longer change. The number of turns
    grows with the logarithm of the longest path."""
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    turn, now = 0, steps.write(_small_star(links).distinct(), f"{name}-0")
    before, after = None, state(now)
    while before != after:
        turn += 1
        now = steps.write(_small_star(_large_star(now).distinct()).distinct(), f"{name}-{turn}")
        steps.drop(f"{name}-{turn - 1}")
        before, after = after, state(now)
    return now.toDF("node", "root")
