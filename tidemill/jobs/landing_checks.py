"""Jobs over the landing table as earlier hourly loads left it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.jobs.change_checks import FIRST_ARRIVALS_SQL, FIRST_ROW
from tidemill.jobs.common import FILE_TIME_COLUMNS, landing_with_history, new_database, read_table
from tidemill.functions.times import epoch_ms
from tidemill.operators import landing as ops
from tidemill.operators.contents import partition_fingerprints
from tidemill.plans.cleanup import clean_landing
from tidemill.plans.updates import apply_changes, reload_silent_changes
from tidemill.session import work_path
from tidemill.sinks.tables import table_spec

# Landing columns that hold integers as text, and the type each reads back as.
LANDED_INTEGER_COLUMNS = {"id": "bigint", "task_id": "bigint", "file_size": "bigint",
                          "update_time": "bigint", "file_day": "int"}

# Which source table each target table is loaded from.
TARGET_SOURCES = {
    "ods_monitored_files": "monitored_files",
    "snap_monitored_files": "monitored_files",
    "ods_file_brief": "monitored_files",
    "dim_monitor_tasks": "monitor_tasks",
    "ods_monitor_tasks": "monitor_tasks",
}

_LANDED_VERSION = ("CASE WHEN regexp_full_match(update_time, '-?[0-9]+') "
                   "THEN TRY_CAST(update_time AS BIGINT) END")

LATEST_LANDED_SQL = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT DISTINCT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC, {_LANDED_VERSION} DESC NULLS LAST,
    task_id DESC NULLS LAST, host DESC NULLS LAST, file_path DESC NULLS LAST, file_size DESC NULLS LAST,
    status DESC NULLS LAST, checksum DESC NULLS LAST, create_time DESC NULLS LAST,
    update_time DESC NULLS LAST, file_day DESC NULLS LAST, ack_time DESC NULLS LAST, remark DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT * FROM landed_files))
WHERE rk = 1
"""

DUPLICATE_LANDED_IDS_SQL = """
SELECT id, CAST(count(DISTINCT dt) AS INTEGER) AS n_partitions, min(dt) AS first_dt, max(dt) AS last_dt
FROM landed_files GROUP BY id HAVING count(DISTINCT dt) >= 2
"""

SOURCE_LANDING_RECONCILE_SQL = """
WITH src AS (
  SELECT CAST(id AS VARCHAR) AS id,
         CAST(coalesce(
           strftime(epoch_ms(CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000
                                  ELSE update_time END), '%Y%m%d'),
           strftime(CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
                         THEN try_strptime(create_time, '%Y-%m-%d-%H') END, '%Y%m%d')) AS INTEGER) AS dt
  FROM monitored_files),
s AS (SELECT * FROM src WHERE dt IS NOT NULL),
l AS (SELECT DISTINCT id, dt FROM landed_files WHERE id IS NOT NULL),
days AS (SELECT dt FROM s UNION SELECT dt FROM l)
SELECT days.dt,
  (SELECT count(*) FROM s WHERE s.dt = days.dt) AS n_source,
  (SELECT count(*) FROM l WHERE l.dt = days.dt) AS n_landed,
  (SELECT count(*) FROM s WHERE s.dt = days.dt AND NOT EXISTS (SELECT 1 FROM l WHERE l.dt = s.dt AND l.id = s.id)) AS n_missing,
  (SELECT count(*) FROM l WHERE l.dt = days.dt AND NOT EXISTS (SELECT 1 FROM s WHERE s.dt = l.dt AND s.id = l.id)) AS n_extra
FROM days
"""

LANDED_TYPED_SQL = """
SELECT
  CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS id,
  CASE WHEN regexp_full_match(task_id, '-?[0-9]+') THEN TRY_CAST(task_id AS BIGINT) END AS task_id,
  host, file_path,
  CASE WHEN regexp_full_match(file_size, '-?[0-9]+') THEN TRY_CAST(file_size AS BIGINT) END AS file_size,
  status, checksum, create_time,
  CASE WHEN regexp_full_match(update_time, '-?[0-9]+') THEN TRY_CAST(update_time AS BIGINT) END AS update_time,
  CASE WHEN regexp_full_match(file_day, '-?[0-9]+') THEN TRY_CAST(file_day AS INTEGER) END AS file_day,
  ack_time, remark, dt,
  coalesce((id IS NOT NULL AND NOT coalesce(regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL, false))
    OR (task_id IS NOT NULL AND NOT coalesce(regexp_full_match(task_id, '-?[0-9]+') AND TRY_CAST(task_id AS BIGINT) IS NOT NULL, false))
    OR (file_size IS NOT NULL AND NOT coalesce(regexp_full_match(file_size, '-?[0-9]+') AND TRY_CAST(file_size AS BIGINT) IS NOT NULL, false))
    OR (update_time IS NOT NULL AND NOT coalesce(regexp_full_match(update_time, '-?[0-9]+') AND TRY_CAST(update_time AS BIGINT) IS NOT NULL, false))
    OR (file_day IS NOT NULL AND NOT coalesce(regexp_full_match(file_day, '-?[0-9]+') AND TRY_CAST(file_day AS INTEGER) IS NOT NULL, false)), false) AS bad_cast
FROM landed_files
"""

SNAPSHOT_DIFF_SQL = f"""
WITH old AS ({LATEST_LANDED_SQL}),
new AS (
  SELECT CAST(id AS VARCHAR) AS id, CAST(task_id AS VARCHAR) AS task_id, host, file_path,
         CAST(file_size AS VARCHAR) AS file_size, status, checksum, create_time,
         CAST(update_time AS VARCHAR) AS update_time, file_day, ack_time, remark
  FROM monitored_files)
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type
FROM old o FULL JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.task_id IS DISTINCT FROM n.task_id OR o.host IS DISTINCT FROM n.host
   OR o.file_path IS DISTINCT FROM n.file_path OR o.file_size IS DISTINCT FROM n.file_size
   OR o.status IS DISTINCT FROM n.status OR o.checksum IS DISTINCT FROM n.checksum
   OR o.create_time IS DISTINCT FROM n.create_time OR o.update_time IS DISTINCT FROM n.update_time
   OR o.file_day IS DISTINCT FROM n.file_day OR o.ack_time IS DISTINCT FROM n.ack_time
   OR o.remark IS DISTINCT FROM n.remark
"""

STALE_LANDED_IDS_SQL = f"""
WITH latest AS ({LATEST_LANDED_SQL}),
l AS (
  SELECT id, dt AS landed_dt,
         CASE WHEN length(update_time) = 10 THEN {_LANDED_VERSION} * 1000 ELSE {_LANDED_VERSION} END AS at
  FROM latest),
ev AS (SELECT log_seq, CAST(id AS VARCHAR) AS id, event_ms FROM ({FIRST_ARRIVALS_SQL}))
SELECT l.id, l.landed_dt, count(*) AS n_events, max(ev.event_ms) AS last_event_ms
FROM l JOIN ev ON ev.id = l.id AND ev.event_ms > l.at
WHERE l.at IS NOT NULL
GROUP BY l.id, l.landed_dt
"""


# Positional mapping of source columns onto target columns, types in the catalog's notation.
SCHEMA_MAPPING_SQL = """
WITH src AS (
  SELECT 'monitored_files' AS source_table, row_number() OVER () AS position, column_name, column_type
  FROM (DESCRIBE monitored_files)
  UNION ALL
  SELECT 'monitor_tasks', row_number() OVER (), column_name, column_type FROM (DESCRIBE monitor_tasks)),
typed AS (
  SELECT source_table, CAST(position AS INTEGER) AS position, column_name,
    CASE column_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
      WHEN 'TINYINT' THEN 'tinyint' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BLOB' THEN 'binary'
      WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR[]' THEN 'array<string>'
      WHEN 'STRUCT(team VARCHAR, oncall VARCHAR)' THEN 'struct<team:string,oncall:string>'
      ELSE lower(column_type) END AS source_type
  FROM src),
pairs(target_table, source_table) AS (VALUES
  ('ods_monitored_files', 'monitored_files'), ('snap_monitored_files', 'monitored_files'),
  ('ods_file_brief', 'monitored_files'), ('dim_monitor_tasks', 'monitor_tasks'), ('ods_monitor_tasks', 'monitor_tasks')),
s AS (SELECT p.target_table, t.position, t.column_name, t.source_type FROM pairs p JOIN typed t USING (source_table)),
t AS (SELECT DISTINCT table_name AS target_table, position, column_name, data_type FROM target_columns
      WHERE NOT is_partition AND table_name IN (SELECT target_table FROM pairs))
SELECT coalesce(s.target_table, t.target_table) AS target_table, coalesce(s.position, t.position) AS position,
       s.column_name AS source_column, s.source_type, t.column_name AS target_column, t.data_type AS target_type,
       CASE WHEN t.column_name IS NULL THEN 'no_target' WHEN s.column_name IS NULL THEN 'no_source'
            WHEN s.source_type = replace(t.data_type, ' ', '') THEN 'same' ELSE 'cast' END AS action
FROM s FULL JOIN t ON s.target_table = t.target_table AND s.position = t.position
"""


def landing_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed version of each id across day partitions and repeated rows."""
    return ops.latest_versions(read_table(spark, data_dir, "landed_files"))


def landing_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids landed in more than one day partition."""
    return ops.duplicate_ids(read_table(spark, data_dir, "landed_files"))


def reconcile_source_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day partition: source rows, landed ids, and ids missing or extra in the landing."""
    return ops.reconcile(read_table(spark, data_dir, "monitored_files"),
                         read_table(spark, data_dir, "landed_files"), FILE_TIME_COLUMNS)


def landing_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table read back into integer types, with a flag for text that does not convert."""
    return ops.to_typed(read_table(spark, data_dir, "landed_files"), LANDED_INTEGER_COLUMNS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids inserted, updated or deleted in the source since their latest landed version."""
    return ops.snapshot_diff(read_table(spark, data_dir, "monitored_files"),
                             read_table(spark, data_dir, "landed_files"))


def stale_landed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ids with change events later than their landed version."""
    return ops.stale_ids(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "file_changes"))


def approx_distinct_ids_per_dt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ids per landing day partition."""
    return ops.approx_distinct_per_partition(read_table(spark, data_dir, "landed_files"))


def target_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source table's columns map by position onto each target table.

    Partition columns are left out.  ``action`` is ``same``, ``cast``,
    ``no_target`` (a source column with no place: the load must fail) or
    ``no_source``.
    """
    catalog = read_table(spark, data_dir, "target_columns")
    rows = []
    for target, src_name in TARGET_SOURCES.items():
        spec = table_spec(catalog, target)
        tgt_cols = list(spec.data_columns())
        src_cols = [(f.name, f.dataType.simpleString()) for f in read_table(spark, data_dir, src_name).schema.fields]
        for pos in range(1, max(len(tgt_cols), len(src_cols)) + 1):
            s = src_cols[pos - 1] if pos <= len(src_cols) else (None, None)
            t = tgt_cols[pos - 1] if pos <= len(tgt_cols) else (None, None)
            if t[0] is None:
                action = "no_target"
            elif s[0] is None:
                action = "no_source"
            else:
                action = "same" if s[1] == t[1].replace(" ", "") else "cast"
            rows.append((target, pos, s[0], s[1], t[0], t[1], action))
    schema = ("target_table string, position int, source_column string, source_type string, "
              "target_column string, target_type string, action string")
    return spark.createDataFrame(rows, schema).withColumn("position", F.col("position").cast("int"))


LANDING_PARTITION_AUDIT_SQL = """
WITH copies AS (SELECT *, count(*) AS n FROM landed_files GROUP BY ALL)
SELECT dt, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows, count(DISTINCT id) AS n_ids,
       max(CASE WHEN regexp_full_match(update_time, '-?[0-9]+')
                THEN CASE WHEN length(update_time) = 10 THEN TRY_CAST(update_time AS BIGINT) * 1000
                          ELSE TRY_CAST(update_time AS BIGINT) END END) AS last_update_ms
FROM copies GROUP BY dt
"""


LANDED_VERSION_LAG_SQL = f"""
WITH latest AS ({LATEST_LANDED_SQL}),
l AS (
  SELECT id, dt,
         CASE WHEN length(update_time) = 10 THEN {_LANDED_VERSION} * 1000 ELSE {_LANDED_VERSION} END AS landed
  FROM latest),
s AS (
  SELECT CAST(id AS VARCHAR) AS id,
         CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000 ELSE update_time END AS src
  FROM monitored_files)
SELECT dt, count(*) AS n_ids, count(*) FILTER (WHERE src > landed) AS n_behind,
       max(CASE WHEN src > landed THEN src - landed END) AS max_lag_ms
FROM l JOIN s USING (id)
WHERE landed IS NOT NULL AND src IS NOT NULL
GROUP BY dt
"""


def landed_version_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: landed ids whose source row has changed since, and the largest lag."""
    return ops.version_lag(read_table(spark, data_dir, "landed_files"),
                           read_table(spark, data_dir, "monitored_files"), epoch_ms(F.col("update_time")))


def landing_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day partition: rows, distinct rows, distinct ids and newest landed update."""
    return ops.partition_audit(read_table(spark, data_dir, "landed_files"))


CLEAN_LANDING_SQL = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC,
    CASE WHEN length(update_time) = 10 THEN {_LANDED_VERSION} * 1000 ELSE {_LANDED_VERSION} END DESC NULLS LAST,
    task_id DESC NULLS LAST, host DESC NULLS LAST, file_path DESC NULLS LAST, file_size DESC NULLS LAST,
    status DESC NULLS LAST, checksum DESC NULLS LAST, create_time DESC NULLS LAST,
    update_time DESC NULLS LAST, file_day DESC NULLS LAST, ack_time DESC NULLS LAST, remark DESC NULLS LAST) AS rk
  FROM landed_files WHERE id IN (SELECT CAST(id AS VARCHAR) FROM monitored_files))
WHERE rk = 1
"""


def landing_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table after its outdated rows, repeats and rows deleted at the source are moved out."""
    database = new_database(spark)
    target = landing_with_history(spark, data_dir, database)
    ids = read_table(spark, data_dir, "monitored_files").select(F.col("id").cast("string").alias("id"))
    clean_landing(spark, target, ids, removed=f"{database}.removed_files")
    return spark.table(target)


CHANGED_LANDING_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_seq DESC) AS rk FROM ({FIRST_ROW})) WHERE rk = 1),
ranked AS (
  SELECT *, CASE WHEN length(update_time) = 10 THEN {_LANDED_VERSION} * 1000 ELSE {_LANDED_VERSION} END AS inst FROM landed_files),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC, inst DESC NULLS LAST,
      task_id DESC NULLS LAST, host DESC NULLS LAST, file_path DESC NULLS LAST, file_size DESC NULLS LAST,
      status DESC NULLS LAST, checksum DESC NULLS LAST, create_time DESC NULLS LAST,
      update_time DESC NULLS LAST, file_day DESC NULLS LAST, ack_time DESC NULLS LAST, remark DESC NULLS LAST) AS rk
    FROM ranked) WHERE rk = 1),
hit AS (
  SELECT e.id, e.op, e.event_ms, e.task_id, e.status, e.file_size, e.update_time,
         l.host, l.file_path, l.checksum, l.create_time, l.file_day, l.ack_time, l.remark,
         CASE WHEN length(CAST(e.update_time AS VARCHAR)) = 10 THEN e.update_time * 1000 ELSE e.update_time END AS inst,
         CASE WHEN regexp_full_match(l.create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(l.create_time, '%Y-%m-%d-%H') END AS created
  FROM last e LEFT JOIN latest l ON l.id = CAST(e.id AS VARCHAR)
  WHERE l.id IS NULL OR l.inst IS NULL OR l.inst < e.event_ms)
SELECT * FROM landed_files WHERE id IS NULL OR id NOT IN (SELECT CAST(id AS VARCHAR) FROM hit)
UNION ALL
SELECT CAST(id AS VARCHAR), CAST(task_id AS VARCHAR), host, file_path, CAST(file_size AS VARCHAR), status, checksum, create_time,
       CAST(update_time AS VARCHAR), file_day, ack_time, remark,
       CAST(strftime(coalesce(epoch_ms(inst), created, epoch_ms(event_ms)), '%Y%m%d') AS INTEGER)
FROM hit WHERE op <> 'DELETE'
"""


def apply_changes_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table brought up to date from the captured changes, rewriting only files that hold a changed id."""
    target = landing_with_history(spark, data_dir, new_database(spark))
    apply_changes(spark, target, read_table(spark, data_dir, "file_changes"), FILE_TIME_COLUMNS)
    return spark.table(target)


FILE_COLUMNS = ("id", "task_id", "host", "file_path", "file_size", "status", "checksum", "create_time", "update_time",
                "file_day", "ack_time", "remark")

SILENT_CHANGES_SQL = f"""
WITH old AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC, inst DESC NULLS LAST,
      task_id DESC NULLS LAST, host DESC NULLS LAST, file_path DESC NULLS LAST, file_size DESC NULLS LAST,
      status DESC NULLS LAST, checksum DESC NULLS LAST, create_time DESC NULLS LAST,
      update_time DESC NULLS LAST, file_day DESC NULLS LAST, ack_time DESC NULLS LAST, remark DESC NULLS LAST) AS rk
    FROM (SELECT *, CASE WHEN length(update_time) = 10 THEN {_LANDED_VERSION} * 1000 ELSE {_LANDED_VERSION} END AS inst FROM landed_files))
  WHERE rk = 1),
new AS (
  SELECT CAST(id AS VARCHAR) AS id, CAST(task_id AS VARCHAR) AS task_id, host, file_path, CAST(file_size AS VARCHAR) AS file_size,
         status, checksum, create_time, CAST(update_time AS VARCHAR) AS update_time, file_day, ack_time, remark,
         update_time AS stored, CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000 ELSE update_time END AS inst
  FROM monitored_files)
SELECT * FROM (
  SELECT new.id, list_filter([{", ".join(f"CASE WHEN new.{c} IS DISTINCT FROM old.{c} THEN '{c}' END" for c in FILE_COLUMNS)}],
                             lambda x: x IS NOT NULL) AS changed_columns,
         new.stored AS source_update_time, old.update_time AS landed_update_time
  FROM new JOIN old USING (id) WHERE new.inst IS NULL OR new.inst <= old.inst)
WHERE len(changed_columns) > 0
"""


def silent_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that changed without a later update time, reloaded into the landing table."""
    database = new_database(spark)
    target = landing_with_history(spark, data_dir, database)
    return reload_silent_changes(spark, target, read_table(spark, data_dir, "monitored_files"), epoch_ms(F.col("update_time")),
                                 FILE_TIME_COLUMNS, work_path(spark, "warehouse", database, "quarantine"))


def landing_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and a fingerprint of the contents of every landing day partition."""
    return partition_fingerprints(read_table(spark, data_dir, "landed_files"))
