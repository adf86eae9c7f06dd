"""Batch jobs over the captured change events of the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.jobs.common import read_table
from tidemill.operators.changes import apply_changes, backlog_by_hour, first_arrivals, latest_state, status_periods
from tidemill.session import new_run_id, session_conf, work_path

STATE_CUTOFF_MS = 1715731200000  # 2024-05-15 00:00:00 UTC

# Earliest-received row of each log_seq; rows received at the same instant are
# ordered by their other columns, NULL first.
FIRST_ROW = """
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, CAST(count(*) OVER (PARTITION BY log_seq) AS INTEGER) AS n_copies,
           row_number() OVER (PARTITION BY log_seq ORDER BY received_at, shard NULLS FIRST,
             log_file NULLS FIRST, log_pos NULLS FIRST, op NULLS FIRST, event_ms NULLS FIRST, id NULLS FIRST,
             task_id NULLS FIRST, status NULLS FIRST, file_size NULLS FIRST, update_time NULLS FIRST) AS rk
    FROM file_changes)
  WHERE rk = 1"""

# First arrivals with the arrival instant written as a UTC wall-clock timestamp.
FIRST_ARRIVALS_SQL = f"SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at) FROM ({FIRST_ROW})"

_LAST_EVENT = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_seq DESC) AS rk
    FROM ({FIRST_ROW}) {{where}})
  WHERE rk = 1 AND op <> 'DELETE'"""

STATE_AS_OF_SQL = f"""
SELECT id, task_id, status, file_size, update_time, log_seq AS last_log_seq, event_ms AS last_event_ms
FROM ({_LAST_EVENT.format(where="WHERE event_ms < 1715731200000")})
"""

CURRENT_STATE_SQL = f"""
SELECT id, task_id, status, file_size, update_time, log_seq AS last_log_seq, event_ms AS last_event_ms
FROM ({_LAST_EVENT.format(where="")})
"""

APPLIED_SNAPSHOT_SQL = f"""
WITH snap AS (
  SELECT *, CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000 ELSE update_time END AS inst
  FROM monitored_files),
ev AS ({FIRST_ROW}),
app AS (
  SELECT ev.* FROM ev LEFT JOIN snap ON ev.id = snap.id
  WHERE snap.id IS NULL OR snap.inst IS NULL OR snap.inst < ev.event_ms),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_seq DESC) AS rk FROM app) WHERE rk = 1)
SELECT coalesce(s.id, w.id) AS id,
       CASE WHEN w.id IS NOT NULL THEN w.task_id ELSE s.task_id END AS task_id,
       s.host, s.file_path,
       CASE WHEN w.id IS NOT NULL THEN w.file_size ELSE s.file_size END AS file_size,
       CASE WHEN w.id IS NOT NULL THEN w.status ELSE s.status END AS status,
       s.checksum, s.create_time,
       CASE WHEN w.id IS NOT NULL THEN w.update_time ELSE s.update_time END AS update_time,
       s.file_day, s.ack_time, s.remark
FROM snap s FULL JOIN win w ON s.id = w.id
WHERE w.id IS NULL OR w.op <> 'DELETE'
"""


def dedupe_redelivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change event (its first arrival) with the number of stored copies."""
    return first_arrivals(read_table(spark, data_dir, "file_changes"))


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every monitored file as of 2024-05-15 00:00 UTC, rebuilt from the changes."""
    return latest_state(read_table(spark, data_dir, "file_changes"), before_ms=STATE_CUTOFF_MS)


def apply_changes_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source snapshot brought up to date with the changes newer than its rows, written as a new snapshot."""
    current = apply_changes(read_table(spark, data_dir, "monitored_files"), read_table(spark, data_dir, "file_changes"))
    path = work_path(spark, "snapshots", new_run_id())
    # An id with very many changes is then split over tasks, at the price of one more exchange.
    with session_conf(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}):
        current.write.parquet(path)
    return spark.read.parquet(path)


def current_file_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every monitored file after all captured changes (greatest log_seq wins, deletes remove)."""
    return latest_state(read_table(spark, data_dir, "file_changes"))


STATUS_HISTORY_SQL = f"""
WITH ev AS (
  SELECT id, log_seq, event_ms, op = 'DELETE' AS gone, CASE WHEN op <> 'DELETE' THEN status END AS status
  FROM ({FIRST_ROW})),
turns AS (
  SELECT *, lead(event_ms) OVER w AS next_ms,
         CASE WHEN lag(log_seq) OVER w IS NOT NULL AND lag(gone) OVER w = gone
                   AND lag(status) OVER w IS NOT DISTINCT FROM status THEN 0 ELSE 1 END AS turn
  FROM ev WINDOW w AS (PARTITION BY id ORDER BY log_seq)),
periods AS (SELECT *, sum(turn) OVER (PARTITION BY id ORDER BY log_seq) AS period FROM turns)
SELECT id, any_value(status) AS status, min(log_seq) AS first_log_seq, arg_min(event_ms, log_seq) AS valid_from_ms,
       arg_max_null(next_ms, log_seq) AS valid_to_ms, count(*) AS n_events
FROM periods WHERE NOT gone GROUP BY id, period
"""


def file_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table of monitored files: every period a file spent in one status."""
    path = work_path(spark, "history", new_run_id())
    status_periods(read_table(spark, data_dir, "file_changes")).write.parquet(path)
    return spark.read.parquet(path)


BACKLOG_SQL = f"""
WITH periods AS ({STATUS_HISTORY_SQL}),
hours AS (
  SELECT unnest(range(CAST(ceil(min(valid_from_ms) / 3600000.0) AS BIGINT), CAST(ceil(max(valid_from_ms) / 3600000.0) AS BIGINT) + 1)) * 3600000 AS h
  FROM periods)
SELECT epoch_ms(h) AS at_hour, status, count(*) AS n_files
FROM hours JOIN periods ON valid_from_ms <= h AND (valid_to_ms IS NULL OR valid_to_ms > h)
GROUP BY h, status
"""


def file_backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many files stood in each status at every full hour."""
    return backlog_by_hour(file_status_history(spark, data_dir))
