"""Jobs over the table of submitted load requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import epoch_ms, format_local, ms_to_local, text_to_ms
from tidemill.jobs.common import (
    CREATE_TIME,
    FILE_TIME_COLUMNS,
    LANDING_TABLE,
    UPDATE_TIME,
    make_target,
    new_database,
    read_table,
    source,
)
from tidemill.jobs.landing_checks import STALE_LANDED_IDS_SQL
from tidemill.operators.landing import stale_ids
from tidemill.operators.requests import expand_hours, late_runs, request_windows as merged_windows, uncovered_hours
from tidemill.operators.shape import conform_to_table, stringify_columns, untimed_rows
from tidemill.plans.loads import full_load
from tidemill.plans.requests import final_rows, plan_requests, request_outcomes, request_status, untimed_selected
from tidemill.session import work_path
from tidemill.sinks.tables import overwrite_partitions, table_schema

PERIOD_START_MS = 1714521600000  # 2024-05-01 00:00 UTC
PERIOD_HOURS = 672               # through 2024-05-28 23:00 UTC
LATE_AFTER_MINUTES = 120

# Which source table feeds each full-load target.
FULL_LOAD_SOURCES = {"snap_monitored_files": "monitored_files", "dim_monitor_tasks": "monitor_tasks"}

EXPANDED_HOURS_SQL = """
WITH items AS (
  SELECT request_id, unnest(string_split(count_time, ',')) AS item,
         generate_subscripts(string_split(count_time, ','), 1) AS item_no
  FROM load_requests)
SELECT request_id, CAST(item_no AS INTEGER) AS item_no, item,
       CASE WHEN regexp_full_match(item, '[0-9]{10}') THEN try_strptime(item, '%Y%m%d%H') END AS hour_start
FROM items
"""

_VALID_HOUR_REQUESTS = f"""
  hours AS ({EXPANDED_HOURS_SQL}),
  valid AS (
    SELECT r.* FROM load_requests r
    WHERE r.extract_type = 1
      AND NOT EXISTS (SELECT 1 FROM hours h WHERE h.request_id = r.request_id AND h.hour_start IS NULL))"""

REQUEST_WINDOWS_SQL = f"""
WITH {_VALID_HOUR_REQUESTS},
hs AS (
  SELECT DISTINCT h.request_id, epoch_ms(h.hour_start) // 3600000 AS hh
  FROM hours h JOIN valid v USING (request_id) WHERE v.partition_condition IS NULL),
isl AS (SELECT *, hh - row_number() OVER (PARTITION BY request_id ORDER BY hh) AS grp FROM hs)
SELECT request_id, make_timestamp(min(hh) * 3600000000) AS window_start,
       make_timestamp((max(hh) + 1) * 3600000000) AS window_end
FROM isl GROUP BY request_id, grp
"""

MISSING_HOURS_SQL = f"""
WITH {_VALID_HOUR_REQUESTS},
period AS (SELECT TIMESTAMP '2024-05-01 00:00:00' + INTERVAL (h) HOUR AS hour_start FROM range(672) t(h))
SELECT hour_start FROM period
WHERE hour_start NOT IN (SELECT h.hour_start FROM hours h JOIN valid USING (request_id))
"""

LATE_RUNS_SQL = """
WITH r AS (
  SELECT request_id, requested_at,
         CASE WHEN regexp_full_match(count_time, '[0-9]{10}') THEN try_strptime(count_time, '%Y%m%d%H') END AS h
  FROM load_requests WHERE extract_type = 1 AND partition_condition IS NULL)
SELECT request_id, h AS batch_hour,
       CAST(floor((epoch_ms(requested_at) - epoch_ms(h) - 3600000) / 60000) AS BIGINT) AS delay_minutes
FROM r
WHERE h IS NOT NULL AND floor((epoch_ms(requested_at) - epoch_ms(h) - 3600000) / 60000) >= 120
"""

REQUEST_OUTCOMES_SQL = f"""
WITH hours AS ({EXPANDED_HOURS_SQL}),
st AS (
  SELECT r.*,
    CASE WHEN r.extract_type IS NULL OR r.extract_type NOT IN (0, 1) THEN 'bad_type'
         WHEN EXISTS (SELECT 1 FROM hours h WHERE h.request_id = r.request_id AND h.hour_start IS NULL) THEN 'bad_hour'
    END AS reason
  FROM load_requests r),
files AS (
  SELECT id,
         CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000 ELSE update_time END AS inst,
         CASE WHEN regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(create_time, '%Y-%m-%d-%H') END AS created
  FROM monitored_files),
hour_hits AS (
  SELECT h.request_id, count(DISTINCT f.id) AS n
  FROM (SELECT DISTINCT request_id, hour_start FROM hours WHERE hour_start IS NOT NULL) h
  JOIN files f ON f.created = h.hour_start
              OR (f.inst >= epoch_ms(h.hour_start) AND f.inst < epoch_ms(h.hour_start) + 3600000)
  GROUP BY h.request_id),
conds AS (
  SELECT request_id, unnest(string_split(partition_condition, '||')) AS cond
  FROM load_requests WHERE partition_condition IS NOT NULL)
SELECT st.request_id,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status, reason,
       CAST(CASE WHEN reason IS NOT NULL THEN NULL
            WHEN extract_type = 0 AND target_table = 'snap_monitored_files' THEN (SELECT count(*) FROM monitored_files)
            WHEN extract_type = 0 AND target_table = 'dim_monitor_tasks' THEN (SELECT count(*) FROM monitor_tasks)
            WHEN partition_condition IS NOT NULL THEN {{condition_total}}
            ELSE coalesce((SELECT n FROM hour_hits WHERE hour_hits.request_id = st.request_id), 0) END AS BIGINT) AS n_rows
FROM st
"""


def expand_batch_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch-hour item of every request, with the UTC hour it names (NULL if invalid)."""
    return expand_hours(read_table(spark, data_dir, "load_requests"))


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid hour request's hours merged into the fewest half-open windows."""
    return merged_windows(read_table(spark, data_dir, "load_requests"))


def missing_hour_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of May 1-28 that no valid incremental request covered."""
    return uncovered_hours(read_table(spark, data_dir, "load_requests"), PERIOD_START_MS, PERIOD_HOURS)


def late_request_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly runs submitted two hours or more after their batch hour ended."""
    return late_runs(read_table(spark, data_dir, "load_requests"), LATE_AFTER_MINUTES)


def scheduled_request_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and row count of every submitted load request, after writing their targets."""
    return run_load_requests(spark, data_dir)[0]


def run_load_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Run every submitted load request; returns the outcomes and the landing table written.

    Requests are validated before anything is read.  The loaded requests'
    targets are then written as running them in ``requested_at`` order would
    leave them: full loads replace their snapshot, and each incremental batch
    replaces the day partitions it touches, so a day keeps the rows of the last
    request that touched it.  Each target is written once.
    """
    requests = read_table(spark, data_dir, "load_requests")
    # validation reads only the request table; sources are read for loaded requests only
    status = request_status(requests).persist()
    try:
        return _run_validated(spark, data_dir, requests, status)
    finally:
        status.unpersist()


def _run_validated(spark: SparkSession, data_dir: str, requests: DataFrame,
                   status: DataFrame) -> tuple[DataFrame, str]:
    loaded = requests.join(status.where(F.col("status") == "loaded").select("request_id"), "request_id", "left_semi")
    full_targets = {r[0] for r in loaded.where(F.col("extract_type") == 0).select("target_table").distinct().collect()}
    database = new_database(spark)
    # each full load writes its source once; the rows it wrote are the request's count
    counts = {}
    for target in sorted(full_targets & set(FULL_LOAD_SOURCES)):
        report = full_load(spark, source(data_dir, FULL_LOAD_SOURCES[target]),
                           make_target(spark, data_dir, database, target))
        counts[target] = report.n_rows
    files = read_table(spark, data_dir, "monitored_files")
    incremental = loaded.where(F.col("extract_type") == 1)
    plan = plan_requests(incremental, files, CREATE_TIME, UPDATE_TIME)
    try:
        # one row per request: small enough to keep on the driver once computed
        outcome_rows = request_outcomes(requests, plan, counts, status=status).collect()
        landing = make_target(spark, data_dir, database, LANDING_TABLE)
        into_landing = incremental.where(F.col("target_table") == LANDING_TABLE)
        final = stringify_columns(final_rows(plan, into_landing, files), exclude=("dt",))
        overwrite_partitions(conform_to_table(final, table_schema(spark, landing)), landing)
        # rows a condition selected but no time column can place in a day partition;
        # the cube tells whether there are any before the source is read for them
        if plan.untimed_selected_count() > 0:
            untimed = untimed_rows(untimed_selected(plan, files), FILE_TIME_COLUMNS)
            untimed.write.mode("append").parquet(work_path(spark, "warehouse", database, "request_quarantine"))
    finally:
        plan.release()
    schema = "request_id bigint, status string, reason string, n_rows bigint"
    return spark.createDataFrame(outcome_rows, schema), landing


RERUN_HOURS_SQL = f"""
WITH files AS (
  SELECT CAST(id AS VARCHAR) AS id,
         CASE WHEN update_time IS NULL
              THEN epoch_ms(CASE WHEN regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
                                 THEN try_strptime(create_time, '%Y-%m-%d-%H') END)
              WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000 ELSE update_time END AS inst
  FROM monitored_files),
reasons AS (
  SELECT strftime(hour_start, '%Y%m%d%H') AS batch_hour, true AS missing, false AS late, NULL AS id FROM ({MISSING_HOURS_SQL})
  UNION ALL
  SELECT strftime(batch_hour, '%Y%m%d%H'), false, true, NULL FROM ({LATE_RUNS_SQL})
  UNION ALL
  SELECT strftime(epoch_ms(inst), '%Y%m%d%H'), false, false, id
  FROM files JOIN ({STALE_LANDED_IDS_SQL}) USING (id) WHERE inst BETWEEN -62135596800000 AND 253402300799999)
SELECT batch_hour, bool_or(missing) AS is_missing, bool_or(late) AS is_late, count(DISTINCT id) AS n_stale_ids
FROM reasons GROUP BY batch_hour
"""


def request_rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours to load again, each once: no valid request covered them, they ran late, or landed rows are stale.

    A stale row counts for the hour of its source row's update, or creation if it was never updated.
    """
    stale = stale_ids(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "file_changes"))
    changed = F.when(F.col("update_time").isNotNull(), epoch_ms("update_time", UPDATE_TIME.unit)).otherwise(
        text_to_ms("create_time", CREATE_TIME.pattern))
    files = read_table(spark, data_dir, "monitored_files").select(F.col("id").cast("string").alias("id"), changed.alias("ms"))
    reason = lambda ms, missing, late, n: [format_local(ms_to_local(ms), "yyyyMMddHH").alias("batch_hour"),
                                           F.lit(missing).alias("missing"), F.lit(late).alias("late"), n.alias("n")]
    none = F.lit(0).cast("bigint")
    refresh = (files.join(stale, "id", "left_semi").distinct().select(*reason(F.col("ms"), False, False, none + 1))
                    .where(F.col("batch_hour").isNotNull()))
    missed = missing_hour_batches(spark, data_dir).select(*reason(F.unix_millis("hour_start"), True, False, none))
    late = late_request_runs(spark, data_dir).select(*reason(F.unix_millis("batch_hour"), False, True, none))
    return (refresh.unionByName(missed).unionByName(late).groupBy("batch_hour")
                   .agg(F.bool_or("missing").alias("is_missing"), F.bool_or("late").alias("is_late"),
                        F.sum("n").alias("n_stale_ids")))
