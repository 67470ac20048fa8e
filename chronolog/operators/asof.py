"""As-of join: each left row takes the newest right row at or before its time.

Spark has no native as-of join, and the textbook rewrite (an interval join
followed by "keep the newest pair") materialises every pair in the lookback.
Here both inputs are tagged and unioned, and a running ``last`` over the right
rows, ordered by event time, hands every left row its newest earlier right row
in a single shuffle:

* the window is partitioned by the join keys **and a time bucket**, so a hot
  key spreads over many tasks;
* with a finite lookback ``W`` the bucket is at least ``W`` wide and a right
  row within ``W`` of the next bucket is copied into it, so each bucket holds
  every candidate of its left rows and one window pass is exact;
* with no lookback the buckets are chained by :func:`prefix_scan`: every
  bucket starts from the newest right row of all earlier buckets.

Equal event times: in the inclusive join a right row at exactly the left time
counts, in the strict join it does not. Among right rows with equal times the
later one in ``right_order`` (arrival order) wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolog.functions.time import floor_div, shifted
from chronolog.operators.scan import prefix_scan

# Bucket width without a lookback: the buckets are chained, one carry row each.
DEFAULT_BUCKET_MS = 60_000
# With a lookback W, buckets of this many W (at least MIN_BUCKET_MS) wide: a
# right row is copied into the next bucket with probability about 1/this.
BUCKETS_PER_LOOKBACK = 4
MIN_BUCKET_MS = 10_000

_T = "_asof_t"
_SIDE = "_asof_side"
_ORD = "_asof_ord"
_L = "_asof_left"
_R = "_asof_right"
_RT = "_asof_right_t"
_ANS = "_asof_answer"
_BLK = "_asof_block"


def _all_not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str] = (),
    match: Sequence[str] = (),
    left_time: str,
    right_time: str,
    right_columns: Mapping[str, str],
    right_order: Sequence[str] = (),
    lookback_ms: int | None = None,
    how: str = "inner",
    strict: bool = False,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Join each left row to the newest right row at or before its time.

    ``on`` columns must be equal and not null; ``match`` columns must be
    equal with null equal to null. Both lists name columns present on both
    sides. The answer is the right row with the greatest ``right_time`` that
    is at most ``left_time`` (strictly less with ``strict``) and, with
    ``lookback_ms``, at least ``left_time - lookback_ms``. Ties on time go to
    the row that is last in ``right_order``.

    The result has every left column plus ``right_columns`` (output name to
    right column). ``how='inner'`` keeps left rows with an answer;
    ``how='left'`` keeps every left row, with nulls when there is none. A left
    row with a null key or time never has an answer.

    ``bucket_ms`` sets the time bucket that splits each key's rows across
    tasks; by default four lookbacks (at least 10 s) with a lookback, and one
    minute without.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if lookback_ms is not None and lookback_ms < 0:
        raise ValueError("lookback_ms must be non-negative")
    keys = list(on) + list(match)
    left_cols = left.columns
    clash = set(right_columns) & set(left_cols)
    if clash:
        raise ValueError(f"right output columns clash with left columns: {sorted(clash)}")
    if bucket_ms is None:
        bucket_ms = DEFAULT_BUCKET_MS if lookback_ms is None else max(BUCKETS_PER_LOOKBACK * lookback_ms, MIN_BUCKET_MS)
    bucket = max(bucket_ms, lookback_ms or 0, 1)

    joinable = _all_not_null(list(on) + [left_time])
    lrows = left.filter(joinable) if how == "inner" else left
    unmatched = None
    if how == "left":
        # Rows that cannot match skip the shuffle; a null key would otherwise
        # pile up in one partition.
        unmatched = left.filter(~joinable)
        lrows = left.filter(joinable)

    right_side, left_side = (1, 0) if strict else (0, 1)
    l_tagged = lrows.select(
        *[F.col(k) for k in keys],
        F.col(left_time).alias(_T),
        F.lit(left_side).alias(_SIDE),
        F.lit(None).alias(_ORD),
        F.struct(*[F.col(c) for c in left_cols]).alias(_L),
        F.lit(None).alias(_R),
    )
    r_payload = F.struct(
        F.col(right_time).alias(_RT), *[F.col(src).alias(dst) for dst, src in right_columns.items()]
    )
    r_tagged = right.filter(_all_not_null(list(on) + [right_time])).select(
        *[F.col(k) for k in keys],
        F.col(right_time).alias(_T),
        F.lit(right_side).alias(_SIDE),
        F.struct(*[F.col(c) for c in right_order]).alias(_ORD),
        F.lit(None).alias(_L),
        r_payload.alias(_R),
    )
    # Types of the null placeholders follow the other side.
    l_tagged = l_tagged.withColumn(_ORD, F.lit(None).cast(r_tagged.schema[_ORD].dataType)).withColumn(
        _R, F.lit(None).cast(r_tagged.schema[_R].dataType)
    )
    r_tagged = r_tagged.withColumn(_L, F.lit(None).cast(l_tagged.schema[_L].dataType))

    order = [F.col(_T), F.col(_SIDE), F.col(_ORD)]
    if lookback_ms is not None:
        # A right row also serves the next bucket when it is within the lookback of it.
        first = floor_div(_T, bucket)
        last = floor_div(shifted(_T, lookback_ms), bucket)
        r_blocks = r_tagged.withColumn(_BLK, F.explode(F.sequence(first, last)))
        l_blocks = l_tagged.withColumn(_BLK, floor_div(_T, bucket))
        w = Window.partitionBy(*keys, _BLK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        scanned = l_blocks.unionByName(r_blocks).withColumn(_ANS, F.last(_R, ignorenulls=True).over(w))
        scanned = scanned.drop(_BLK)
    else:
        scanned = prefix_scan(
            l_tagged.unionByName(r_tagged),
            partition_by=keys,
            order_by=order,
            value=F.col(_R),
            op="last",
            output=_ANS,
            block=floor_div(_T, bucket),
        )

    answers = scanned.filter(F.col(_SIDE) == left_side)
    ans = F.col(_ANS)
    if lookback_ms is not None:
        ans = F.when(ans[_RT] >= shifted(_T, -lookback_ms), ans)
    answers = answers.withColumn(_ANS, ans)
    if how == "inner":
        answers = answers.filter(F.col(_ANS).isNotNull())
    out = answers.select(
        *[F.col(f"{_L}.{c}").alias(c) for c in left_cols],
        *[F.col(f"{_ANS}.{dst}").alias(dst) for dst in right_columns],
    )
    if unmatched is not None:
        r_types = {f.name: f.dataType for f in r_tagged.schema[_R].dataType.fields}
        out = out.unionByName(
            unmatched.select(
                *[F.col(c) for c in left_cols],
                *[F.lit(None).cast(r_types[dst]).alias(dst) for dst in right_columns],
            )
        )
    return out
