"""chronolog: event-time analytics on keyed logs with PySpark.

The centre of the library is the *as-of join*: each record of a left log is
paired with the newest record of a right log at or before its event time,
optionally within a lookback window. Around it sit interval joins,
latest-value aggregates, time windows with grace periods, lateness audits,
typed ingest of raw landing files, changelog compaction and backfill, in batch
and in Structured Streaming. Everything is written with the public DataFrame
API so that Catalyst plans it and the work is partitioned across a cluster.
"""

from chronolog.operators.asof import asof_join
from chronolog.operators.interval import interval_join
from chronolog.operators.scan import prefix_scan

__all__ = ["asof_join", "interval_join", "prefix_scan"]
