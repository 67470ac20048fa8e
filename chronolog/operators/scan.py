"""Segmented prefix scans that stay parallel on hot keys.

A running aggregate over an ordered partition ("the greatest event time among
earlier arrivals of this key", "the newest right record so far") is naturally a
window with an unbounded-preceding frame. Partitioned by the key alone, one hot
key puts all of its rows into one task. ``prefix_scan`` instead cuts the order
into blocks (for example one minute of arrival time):

1. every (key, block) is summarised by one aggregate;
2. a window over the summaries, partitioned by key and ordered by block, gives
   each block the aggregate of all earlier blocks (the *carry*); the summary
   table has one row per non-empty (key, block), bounded by the time span and
   the number of keys, not by the rows per key;
3. one carry row per (key, block) is unioned in front of that block's rows and
   a window partitioned by (key, block) finishes the scan.

The data itself is shuffled once, on (key, block), so a hot key spreads over
as many tasks as it has blocks. The operators are associative (max, sum, and
"last non-null"), which is what makes the split exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "_scan_block"
_VAL = "_scan_value"
_KIND = "_scan_kind"

OPS = ("max", "min", "sum", "last")


def _window_fn(op: str, c: str) -> Column:
    if op == "max":
        return F.max(c)
    if op == "min":
        return F.min(c)
    if op == "sum":
        return F.sum(c)
    if op == "last":
        return F.last(c, ignorenulls=True)
    raise ValueError(f"unknown scan operator {op!r}; expected one of {OPS}")


def prefix_scan(
    df: DataFrame,
    *,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    op: str,
    output: str,
    block: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add ``output``: ``op`` of ``value`` over the rows ordered before each row.

    ``partition_by`` columns group null-safely. ``order_by`` must be a total
    order within a partition, and ``block`` a non-decreasing function of it
    (typically the leading order column divided by a block width). With
    ``include_current`` the row itself takes part; otherwise only earlier rows
    do. Null values never take part; ``last`` returns the value of the last
    earlier row whose value is not null.
    """
    if op not in OPS:
        raise ValueError(f"unknown scan operator {op!r}; expected one of {OPS}")
    keys = list(partition_by)
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    rows = df.withColumn(_BLK, block).withColumn(_VAL, value)

    # 1. One summary per (key, block), with partial aggregation before the shuffle.
    #    Rows without a value (left rows of an as-of join, say) add nothing to it.
    if op == "last":
        summary = F.max_by(F.col(_VAL), F.when(F.col(_VAL).isNotNull(), F.struct(*order)))
    elif op == "sum":
        summary = F.sum(_VAL)
    elif op == "max":
        summary = F.max(_VAL)
    else:
        summary = F.min(_VAL)
    blocks = rows.groupBy(*keys, _BLK).agg(summary.alias(_VAL))

    # 2. The carry of each block: the aggregate of all earlier blocks.
    earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.withColumn(_VAL, _window_fn(op, _VAL).over(earlier)).withColumn(_KIND, F.lit(0))

    # 3. The carry row leads its block; finish the scan inside the block.
    end = Window.currentRow if include_current else -1
    in_block = (
        Window.partitionBy(*keys, _BLK)
        .orderBy(F.col(_KIND), *order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    unioned = rows.withColumn(_KIND, F.lit(1)).unionByName(carry, allowMissingColumns=True)
    scanned = unioned.withColumn(output, _window_fn(op, _VAL).over(in_block))
    return scanned.filter(F.col(_KIND) == 1).drop(_BLK, _VAL, _KIND)
