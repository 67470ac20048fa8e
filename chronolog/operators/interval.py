"""Interval join: pair rows of equal keys whose times lie within given bounds.

A join on the key alone puts a hot key into one task and compares all of its
left rows with all of its right rows. Here the equi-join key also holds a time
bucket: each left row sits in the bucket of its time, and each right row is
copied into every bucket whose left rows it can reach (two or three when the
bucket is as wide as the larger bound). The sort-merge join then compares only
rows of nearby times, and adaptive execution can split what skew remains.
Every pair is produced exactly once because a left row lives in one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolog.functions.time import floor_div, shifted

_BLK = "_ij_block"


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    match: Sequence[str] = (),
    left_time: str,
    right_time: str,
    before_ms: int,
    after_ms: int,
    how: str = "inner",
    bucket_ms: int | None = None,
) -> DataFrame:
    """All pairs with equal, non-null ``on`` keys and
    ``left_time - before_ms <= right_time <= left_time + after_ms``.

    ``on`` names key columns of ``left``; ``right`` must carry them under the
    same names. ``match`` names columns, also on both sides, that must be equal
    with null equal to null. All other column names must differ between the
    sides. The
    result has the left columns followed by the right ones, keys once.
    ``how='left'`` also keeps left rows without a partner (right columns null),
    including those with a null key or time. ``how='semi'`` returns each left
    row that has a partner, once, with the left columns only.
    """
    if how not in ("inner", "left", "semi"):
        raise ValueError("how must be 'inner', 'left' or 'semi'")
    if before_ms < 0 or after_ms < 0:
        raise ValueError("bounds must be non-negative")
    keys = list(on)
    both = keys + list(match)
    clash = (set(left.columns) & set(right.columns)) - set(both)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    bucket = bucket_ms or max(before_ms, after_ms, 1000)

    joinable = F.lit(True)
    for k in keys + [left_time]:
        joinable = joinable & F.col(k).isNotNull()
    r_ok = F.lit(True)
    for k in keys + [right_time]:
        r_ok = r_ok & F.col(k).isNotNull()

    lb = left.filter(joinable).withColumn(_BLK, floor_div(left_time, bucket))
    renamed = {k: f"_ij_r_{k}" for k in both}
    rb = right.filter(r_ok)
    for k, r in renamed.items():
        rb = rb.withColumnRenamed(k, r)
    first = floor_div(shifted(right_time, -after_ms), bucket)
    last = floor_div(shifted(right_time, before_ms), bucket)
    rb = rb.withColumn(f"_ij_r{_BLK}", F.explode(F.sequence(first, last)))

    cond = lb[_BLK] == rb[f"_ij_r{_BLK}"]
    for k in keys:
        cond = cond & (lb[k] == rb[renamed[k]])
    for k in match:
        cond = cond & lb[k].eqNullSafe(rb[renamed[k]])
    cond = cond & rb[right_time].between(shifted(lb[left_time], -before_ms), shifted(lb[left_time], after_ms))
    if how == "semi":
        return lb.join(rb, cond, "left_semi").drop(_BLK)
    joined = lb.join(rb, cond, how).drop(_BLK, f"_ij_r{_BLK}", *renamed.values())
    if how == "left":
        rest = left.filter(~joinable)
        for f in right.schema.fields:
            if f.name not in both:
                rest = rest.withColumn(f.name, F.lit(None).cast(f.dataType))
        joined = joined.unionByName(rest)
    return joined
