"""Live jobs over the logs, run over everything available and then stopped.

Each job runs a Structured Streaming query with a checkpoint in a new folder
under the session's shared folder (``spark.checkpoint.dir``) and returns its
written output read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.plans.common import left_timed, right_timed
from chronolog.session import run_dir
from chronolog.streaming import jobs
from chronolog.streaming.app import start_app
from chronolog.streaming.asof_stream import LiveJoinConfig, run_live_join
from chronolog.streaming.expiring_table import run_expiring_table
from chronolog.streaming.reconcile import reconcile
from chronolog.streaming.session_stream import run_sessions
from chronolog.streaming.value_table import LiveValueTable
from chronolog.streaming.window_stream import WindowConfig, run_window_count

LOOKBACK_MS = 5_000
VALUE_LOOKBACK_MS = 1_000
GRACE_MS = 3_600_000


def _log(data_dir: str, name: str):
    """The stream location of the table ``<data_dir>/<name>.parquet``, which may be a
    file or a folder of part files: as a pattern, the path stands for both."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs opened as named, typed streams timed by event_time."""
    paths = {"left": _log(data_dir, "left_log"), "right": _log(data_dir, "right_log")}
    return jobs.typed_sources(spark, paths, run_dir(spark, "stream_source"))


def stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left stream persisted as a new stream, event times unchanged."""
    return jobs.copy_stream(spark, _log(data_dir, "left_log"), run_dir(spark, "stream_copy"))


def changelog_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the newest-right-record table, written to a keyed changelog."""
    return jobs.latest_value_changelog(spark, _log(data_dir, "right_log"), run_dir(spark, "changelog_sink"))


def result_as_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported table changelog re-opened as a stream timed by each update's event time."""
    return jobs.reopen_changelog(spark, _log(data_dir, "table_updates"), run_dir(spark, "result_as_stream"))


def _live(spark: SparkSession, data_dir: str, name: str, mode: str):
    cfg = LiveJoinConfig(lookback_ms=LOOKBACK_MS, grace_ms=GRACE_MS, mode=mode)
    return run_live_join(
        spark, _log(data_dir, "left_log"), _log(data_dir, "right_log"), run_dir(spark, name), cfg
    )


def stream_join_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live as-of join with revisions; the result is each left record's last revision."""
    return _live(spark, data_dir, "stream_join_latest_updates", "asof").latest_answers()


def revision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw revisions of the live as-of join, in the order of the arrivals that caused them."""
    rev = _live(spark, data_dir, "revision_stream", "asof").revisions()
    return rev.orderBy("emitted_at", "seq", "revision")


def asof_answer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many revisions the live as-of join emits per left record until its answer settles."""
    rev = _live(spark, data_dir, "asof_answer_churn", "asof").revisions()
    return rev.groupBy("seq").agg(F.max("revision").alias("revisions"))


def stream_join_latest_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live left as-of join emitting each left record once, when its answer is final."""
    return _live(spark, data_dir, "stream_join_latest_final", "asof").finals()


def stream_join_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live past-only interval join accepting late records within the grace."""
    return _live(spark, data_dir, "stream_join_grace", "interval").pairs()


def stream_latest_value_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-value table kept current live: per left event time and channel, the last
    left value and the right value in force within the second before."""
    cfg = LiveJoinConfig(lookback_ms=VALUE_LOOKBACK_MS, grace_ms=GRACE_MS)
    root = run_dir(spark, "stream_latest_value_table")
    return run_live_join(spark, _log(data_dir, "left_log"), _log(data_dir, "right_log"), root, cfg, kind=LiveValueTable).table()


def live_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrections of the live as-of join by the full logs: left records whose live
    answer is missing or wrong because records came beyond the grace."""
    job = _live(spark, data_dir, "live_batch_reconcile", "asof")
    return reconcile(job, left_timed(spark, data_dir), right_timed(spark, data_dir))


def live_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per log the live as-of join kept, dropped behind the 1 h grace, or
    set aside (no event time, or over an hour ahead of arrival), to watch the grace."""
    return _live(spark, data_dir, "live_gate_counts", "asof").gate_counts()


def join_to_latest_app_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision the live application writes to its keyed output changelog."""
    app = start_app(spark, _log(data_dir, "left_log"), _log(data_dir, "right_log"), run_dir(spark, "app"))
    return app.changelog()


def stream_window_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 5 s windowed count per row key, accepting late records for an hour after a window ends."""
    job = run_window_count(
        spark, _log(data_dir, "left_log"), run_dir(spark, "stream_window_grace"), WindowConfig(5_000, GRACE_MS)
    )
    return job.finals()


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row key's bursts of left records, followed live: sessions that end after 5 s without
    a record, extended and joined by records up to an hour late."""
    return run_sessions(spark, _log(data_dir, "left_log"), run_dir(spark, "live_sessions")).sessions()


def live_table_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported latest-value table kept live for an hour: every key that had a value, with
    the one it has when the input ends, or marked as deleted."""
    return run_expiring_table(spark, _log(data_dir, "table_updates"), run_dir(spark, "live_table_expiry")).table()


_KEPT = """
WITH a AS (SELECT 'left' AS log, * FROM left_log UNION ALL SELECT 'right' AS log, * FROM right_log),
ok AS (SELECT * FROM a WHERE event_time IS NOT NULL AND event_time <= epoch_ms(ingest_time) + 3600000),
st AS (SELECT *, max(event_time) OVER (PARTITION BY log_partition ORDER BY ingest_time, seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM ok),
kept AS (SELECT * FROM st WHERE st IS NULL OR event_time >= st - 3600000),
kl AS (SELECT * FROM kept WHERE log = 'left'), kr AS (SELECT * FROM kept WHERE log = 'right')
"""
_KEPT_ANSWER = _KEPT + """,
best AS (SELECT * FROM (
  SELECT kl.seq, r.seq AS right_seq, r.event_time AS right_event_time, r.val AS right_val,
         row_number() OVER (PARTITION BY kl.seq ORDER BY r.event_time DESC, r.ingest_time DESC, r.seq DESC) AS rn
  FROM kl JOIN kr r ON kl.row_key = r.row_key AND kl.key2 IS NOT DISTINCT FROM r.key2
   AND r.event_time BETWEEN kl.event_time - 5000 AND kl.event_time) WHERE rn = 1)
"""
STREAM_JOIN_LATEST_UPDATES_SQL = _KEPT_ANSWER + """
SELECT kl.seq, kl.row_key, kl.event_time, kl.key2, kl.val, best.right_seq, best.right_event_time, best.right_val
FROM kl JOIN best ON kl.seq = best.seq
"""
ASOF_ANSWER_CHURN_SQL = _KEPT + """,
met AS (SELECT kl.seq, r.event_time AS rt, r.ingest_time AS ri, r.seq AS rs,
               CASE WHEN (r.ingest_time, r.seq) >= (kl.ingest_time, kl.seq) THEN r.ingest_time ELSE kl.ingest_time END AS came,
               CASE WHEN (r.ingest_time, r.seq) >= (kl.ingest_time, kl.seq) THEN r.seq ELSE -1 END AS who
        FROM kl JOIN kr r ON kl.row_key = r.row_key AND kl.key2 IS NOT DISTINCT FROM r.key2
         AND r.event_time BETWEEN kl.event_time - 5000 AND kl.event_time),
arrived AS (SELECT seq, came, who, max({'t': rt, 'i': ri, 's': rs}) AS found FROM met GROUP BY ALL),
best AS (SELECT *, max(found) OVER (PARTITION BY seq ORDER BY came, who ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
         FROM arrived)
SELECT seq, count(*) AS revisions FROM best WHERE before IS NULL OR found > before GROUP BY seq
"""
STREAM_LATEST_VALUE_TABLE_SQL = _KEPT + """,
g AS (SELECT event_time, key2, max({'i': ingest_time, 's': seq, 'v': val}).v AS x_val FROM kl WHERE key2 IS NOT NULL GROUP BY 1, 2)
SELECT g.event_time, g.key2, g.event_time - g.event_time % 3000 AS window_start,
       g.event_time - g.event_time % 3000 + 3000 AS window_end, g.x_val,
       max({'t': r.event_time, 'i': r.ingest_time, 's': r.seq, 'v': r.val}).v AS y_val
FROM g LEFT JOIN kr r ON g.key2 = r.key2 AND r.event_time BETWEEN g.event_time - 1000 AND g.event_time
GROUP BY g.event_time, g.key2, g.x_val
"""
LIVE_BATCH_RECONCILE_SQL = _KEPT_ANSWER + """,
whole AS (SELECT l.seq, max({'t': r.event_time, 'i': r.ingest_time, 's': r.seq, 'v': r.val}) AS a
          FROM left_log l JOIN right_log r ON l.row_key = r.row_key AND l.key2 IS NOT DISTINCT FROM r.key2
           AND r.event_time BETWEEN l.event_time - 5000 AND l.event_time GROUP BY l.seq)
SELECT coalesce(whole.seq, best.seq) AS seq, best.right_event_time AS live_right_event_time, best.right_val AS live_right_val,
       whole.a.t AS full_right_event_time, whole.a.v AS full_right_val
FROM whole FULL JOIN best ON whole.seq = best.seq
WHERE whole.a.t IS DISTINCT FROM best.right_event_time OR whole.a.v IS DISTINCT FROM best.right_val
"""
STREAM_JOIN_LATEST_FINAL_SQL = _KEPT_ANSWER + """
SELECT kl.seq, kl.row_key, kl.event_time, kl.key2, kl.val, best.right_seq, best.right_event_time, best.right_val
FROM kl LEFT JOIN best ON kl.seq = best.seq
"""
LIVE_GATE_COUNTS_SQL = """
WITH a AS (SELECT 'left' AS log, * FROM left_log UNION ALL SELECT 'right' AS log, * FROM right_log),
p AS (SELECT *, event_time IS NOT NULL AND event_time <= epoch_ms(ingest_time) + 3600000 AS ok FROM a),
st AS (SELECT *, max(CASE WHEN ok THEN event_time END) OVER (PARTITION BY log_partition ORDER BY ingest_time, seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM p)
SELECT log, CASE WHEN NOT coalesce(ok, false) THEN 'set_aside'
                 WHEN event_time < st - 3600000 THEN 'dropped' ELSE 'kept' END AS status, count(*) AS records
FROM st GROUP BY 1, 2
"""
STREAM_JOIN_GRACE_SQL = _KEPT + """
SELECT kl.seq AS left_seq, kr.seq AS right_seq FROM kl JOIN kr ON kl.row_key = kr.row_key
 AND kr.event_time BETWEEN kl.event_time - 5000 AND kl.event_time
"""
STREAM_WINDOW_GRACE_SQL = """
WITH ok AS (SELECT * FROM left_log WHERE event_time IS NOT NULL AND row_key IS NOT NULL
              AND event_time <= epoch_ms(ingest_time) + 3600000),
st AS (SELECT *, event_time - event_time % 5000 AS ws,
              max(event_time) OVER (PARTITION BY log_partition ORDER BY ingest_time, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM ok)
SELECT row_key, ws AS window_start, count(*) AS records FROM st WHERE ws + 5000 + 3600000 > st GROUP BY 1, 2
"""
STREAM_SOURCE_SQL = """
SELECT 'left' AS log, seq, row_key, make_timestamp(event_time * 1000) AS event_ts, key1, key2, val
FROM left_log WHERE event_time IS NOT NULL
UNION ALL
SELECT 'right', seq, row_key, make_timestamp(event_time * 1000), key1, key2, val FROM right_log WHERE event_time IS NOT NULL
"""
STREAM_COPY_SQL = "SELECT * FROM left_log WHERE event_time IS NOT NULL"
CHANGELOG_SINK_SQL = """
WITH r AS (SELECT *, {'t': event_time, 'i': ingest_time, 's': seq, 'v': val} AS best FROM right_log
           WHERE event_time IS NOT NULL AND row_key IS NOT NULL),
o AS (SELECT *, max(best) OVER (PARTITION BY row_key, key2 ORDER BY ingest_time, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r)
SELECT row_key, key2, count(*) AS revision, max(best).s AS seq, max(best).t AS event_time, max(best).v AS val
FROM o WHERE before IS NULL OR best > before GROUP BY 1, 2
"""
RESULT_AS_STREAM_SQL = """
SELECT DISTINCT row_key, log_partition, log_offset, make_timestamp(payload.event_time * 1000) AS row_time,
       payload.key2 AS key2, payload.x_val AS x_val, payload.y_val AS y_val
FROM table_updates WHERE payload IS NOT NULL
"""
LIVE_SESSIONS_SQL = """
WITH ok AS (SELECT * FROM left_log WHERE row_key IS NOT NULL AND event_time <= epoch_ms(ingest_time) + 3600000),
st AS (SELECT *, max(event_time) OVER (PARTITION BY log_partition ORDER BY ingest_time, seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM ok),
s AS (SELECT row_key, event_time, lag(event_time) OVER (PARTITION BY row_key ORDER BY event_time) AS before
      FROM st WHERE st IS NULL OR event_time >= st - 3600000),
g AS (SELECT *, max(CASE WHEN before IS NULL OR event_time - before >= 5000 THEN event_time END)
                OVER (PARTITION BY row_key ORDER BY event_time) AS session_start FROM s)
SELECT row_key, session_start, max(event_time) + 5000 AS session_end, count(*) AS records FROM g GROUP BY 1, 2
"""
LIVE_TABLE_EXPIRY_SQL = """
WITH u AS (SELECT DISTINCT row_key, log_partition, log_offset, payload, payload IS NULL AS gone, payload.event_time AS t,
                  coalesce(payload.event_time <= epoch_ms(ingest_time) + 3600000, false) AS ok FROM table_updates),
st AS (SELECT *, max(CASE WHEN ok THEN t END) OVER (PARTITION BY log_partition ORDER BY log_offset) AS st,
              max(CASE WHEN ok THEN t END) OVER (PARTITION BY log_partition) AS final FROM u),
last AS (SELECT log_partition, row_key, max({'o': log_offset, 'gone': gone, 'p': payload}) AS l, any_value(final) AS final
         FROM st WHERE gone OR (ok AND t >= st - 3600000) GROUP BY 1, 2 HAVING NOT bool_and(gone)),
d AS (SELECT *, l.gone OR l.p.event_time < final - 3600000 AS deleted FROM last)
SELECT log_partition, row_key, deleted, CASE WHEN NOT deleted THEN l.p.event_time END AS event_time,
       CASE WHEN NOT deleted THEN l.p.x_val END AS x_val, CASE WHEN NOT deleted THEN l.p.y_val END AS y_val FROM d
"""
