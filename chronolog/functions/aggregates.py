"""Latest-value aggregates, usable in ``groupBy(...).agg(...)`` and over windows.

``latest_by_arrival`` is the value that arrived last, even when it is null or
older in event time; on out-of-order data it is not the as-of answer, which
``newest_by_event_time`` gives. In SQL the same are
``max_by(v, struct(ingest_time, seq))`` and
``max_by(v, struct(event_time, ingest_time, seq))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arrival_order(ingest_time: str = "ingest_time", seq: str = "seq") -> Column:
    """Arrival order of a log record: append time, then record id."""
    return F.struct(_c(ingest_time), _c(seq))


def event_time_order(event_time: str = "event_time", ingest_time: str = "ingest_time", seq: str = "seq") -> Column:
    """Event-time order with arrival as the tie-break: the later arrival wins a tie."""
    return F.struct(_c(event_time), _c(ingest_time), _c(seq))


def latest_by_arrival(value: Column | str, ingest_time: str = "ingest_time", seq: str = "seq") -> Column:
    """The value of the record that arrived last."""
    return F.max_by(_c(value), arrival_order(ingest_time, seq))


def first_by_arrival(value: Column | str, ingest_time: str = "ingest_time", seq: str = "seq") -> Column:
    """The value of the record that arrived first."""
    return F.min_by(_c(value), arrival_order(ingest_time, seq))


def newest_by_event_time(
    value: Column | str, event_time: str = "event_time", ingest_time: str = "ingest_time", seq: str = "seq"
) -> Column:
    """The value of the record with the greatest event time, ties to the later arrival."""
    return F.max_by(_c(value), event_time_order(event_time, ingest_time, seq))
