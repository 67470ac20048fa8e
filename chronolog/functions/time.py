"""Event-time helpers. All of them are time-zone independent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer floor of ``c / n`` for a long column, exact over its whole range."""
    c = _c(c)
    return F.call_function("div", c, F.lit(n)) - F.when(c % F.lit(n) < 0, F.lit(1)).otherwise(F.lit(0))


def shifted(c: Column | str, ms: int) -> Column:
    """A time, which must not be null, moved by ``ms`` but not beyond the range of a long."""
    return F.coalesce(F.try_add(_c(c), F.lit(ms)), F.lit(2**63 - 1 if ms > 0 else -(2**63)))


def floor_to(c: Column | str, n: int) -> Column:
    """``c`` rounded down to a multiple of ``n``; a value on a multiple stays."""
    return floor_div(c, n) * F.lit(n)


def event_ts(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (an instant; 0 is 1970-01-01 00:00:00 UTC)."""
    return F.timestamp_millis(_c(ms))


def ts_ms(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, finer precision truncated."""
    return F.unix_millis(_c(ts))


def delay_ms(ingest_time: Column | str, event_time: Column | str) -> Column:
    """Ingest delay: append time truncated to the millisecond minus event time."""
    return ts_ms(ingest_time) - _c(event_time)


def utc_day_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def utc_day_of_ts(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_c(ts)), MS_PER_DAY * 1000).cast("int"))


def utc_hour_of_ts(ts: Column | str) -> Column:
    """Start of the UTC hour a timestamp falls in."""
    return F.timestamp_micros(floor_to(F.unix_micros(_c(ts)), MS_PER_HOUR * 1000))
