"""Ready-made load jobs over the monitored-file tables.

Each function takes ``(spark, data_dir)``, runs a load into a fresh target
table and returns the target's contents afterwards.  The ``*_SQL`` constants
state the same results in DuckDB SQL over the tables registered under their
names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemill.functions.times import TimeColumn
from tidemill.jobs.common import (
    FILE_TIME_COLUMNS,
    LANDING_TABLE,
    SNAPSHOT_TABLE,
    UPDATE_TIME,
    landing_with_history,
    make_target,
    new_database,
    read_table,
    source,
    table_path,
)
from tidemill.operators.audit import extract_audit as audit_extract
from tidemill.operators.audit import partition_counts
from tidemill.operators.shape import SchemaMismatch
from tidemill.plans.loads import incremental_extract, incremental_load, landing_rows, full_load, run_pipeline
from tidemill.session import work_path, new_run_id
from tidemill.sinks.tables import TableSpec, counted_write, create_table, table_schema

ONE_HOUR = ["2024051014"]
ONE_DAY = [f"20240510{h:02d}" for h in range(24)]
THREE_HOURS = ["2024051013", "2024051014", "2024051015"]
EMPTY_HOUR = ["2024070100"]
ONE_WEEK = [f"202405{d:02d}{h:02d}" for d in range(6, 13) for h in range(24)]
QUARTER_MORNINGS = [f"2024{m:02d}{d:02d}{h:02d}" for m, days in ((1, 31), (2, 29), (3, 31))
                    for d in range(1, days + 1) for h in range(12)]

# The task table's time columns, and all forms in which the source writes creation times.
TASK_TIME_COLUMNS = (TimeColumn("start_date", unit="date"), TimeColumn("created_at", unit="timestamp"))
MIXED_TIME_COLUMNS = (TimeColumn("create_time", "yyyy-M-d-H"),
                      TimeColumn("create_time", "yyyy-MM-dd HH:mm:ss'.0'", strict=True), UPDATE_TIME)

# User-written slice conditions of the condition-driven load (SQL text).
DAY_CONDITIONS = [
    "update_time >= 1715472000000 AND update_time < 1715558400000",
    "create_time LIKE '2024-05-12-%'",
]

# Declared schema of the monitored-file source table.
MONITORED_FILES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("task_id", T.LongType()),
    T.StructField("host", T.StringType()), T.StructField("file_path", T.StringType()),
    T.StructField("file_size", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("checksum", T.StringType()), T.StructField("create_time", T.StringType()),
    T.StructField("update_time", T.LongType()), T.StructField("file_day", T.StringType()),
    T.StructField("ack_time", T.StringType()), T.StructField("remark", T.StringType()),
])

# Source rows with their update instant (10-character values are seconds) and
# parsed creation hour (only exact, zero-padded, real yyyy-MM-dd-HH text).
FILES_WITH_TIMES_SQL = """
files AS (
  SELECT *,
         CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000
              ELSE update_time END AS inst,
         CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(create_time, '%Y-%m-%d-%H') END AS created
  FROM monitored_files)"""

# A source row as a landing row: twelve texts, then the UTC day partition.
LANDING_ROW_SQL = """
  CAST(id AS VARCHAR) AS id, CAST(task_id AS VARCHAR) AS task_id, host, file_path,
  CAST(file_size AS VARCHAR) AS file_size, status, checksum, create_time,
  CAST(update_time AS VARCHAR) AS update_time, file_day, ack_time, remark,
  CAST(coalesce(strftime(epoch_ms(inst), '%Y%m%d'), strftime(created, '%Y%m%d')) AS INTEGER) AS dt"""

HOUR_BATCH_LANDING_SQL = f"""
WITH {FILES_WITH_TIMES_SQL}
SELECT {LANDING_ROW_SQL}
FROM files
WHERE create_time = '2024-05-10-14' OR (inst >= 1715349600000 AND inst < 1715353200000)
"""

DAY_BATCH_LANDING_SQL = f"""
WITH {FILES_WITH_TIMES_SQL}
SELECT {LANDING_ROW_SQL}
FROM files
WHERE create_time IN (SELECT printf('2024-05-10-%02d', h) FROM range(24) t(h))
   OR (inst >= 1715299200000 AND inst < 1715385600000)
"""

REPEAT_BATCH_LANDING_SQL = f"""
WITH {FILES_WITH_TIMES_SQL},
hours AS (SELECT printf('2024-05-10-%02d', h) AS txt, 1715299200000 + h * 3600000 AS lo
          FROM range(13, 16) t(h))
SELECT {LANDING_ROW_SQL}
FROM files JOIN hours
  ON files.create_time = hours.txt OR files.update_time BETWEEN hours.lo AND hours.lo + 3599000
"""

CONDITION_BATCH_LANDING_SQL = f"""
WITH {FILES_WITH_TIMES_SQL},
slices AS (
  SELECT * FROM files WHERE update_time >= 1715472000000 AND update_time < 1715558400000
  UNION ALL
  SELECT * FROM files WHERE starts_with(create_time, '2024-05-12-'))
SELECT {LANDING_ROW_SQL} FROM slices
"""

CONDITION_EXTRACT_AUDIT_SQL = """
SELECT (SELECT count(*) FROM monitored_files WHERE update_time >= 1715472000000 AND update_time < 1715558400000)
     + (SELECT count(*) FROM monitored_files WHERE starts_with(create_time, '2024-05-12-')) AS n_rows,
       2 AS n_slices
"""

SHANGHAI_DAY_LANDING_SQL = f"""
WITH files AS (
  SELECT *,
         CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000
              ELSE update_time END AS inst,
         CASE WHEN regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(create_time, '%Y-%m-%d-%H') END AS created
  FROM monitored_files)
SELECT CAST(id AS VARCHAR) AS id, CAST(task_id AS VARCHAR) AS task_id, host, file_path,
  CAST(file_size AS VARCHAR) AS file_size, status, checksum, create_time,
  CAST(update_time AS VARCHAR) AS update_time, file_day, ack_time, remark,
  CAST(coalesce(strftime(epoch_ms(inst + 8 * 3600000), '%Y%m%d'), strftime(created, '%Y%m%d')) AS INTEGER) AS dt
FROM files
WHERE create_time IN (SELECT printf('2024-05-10-%02d', h) FROM range(24) t(h))
   OR (inst >= 1715270400000 AND inst < 1715356800000)
"""

DAY_BATCH_DT_COUNTS_SQL = f"""
SELECT dt, count(*) AS n_rows FROM ({DAY_BATCH_LANDING_SQL}) GROUP BY dt
"""

DAY_REPLACE_LANDING_SQL = f"""
WITH batch AS ({DAY_BATCH_LANDING_SQL})
SELECT * FROM landed_files WHERE dt NOT IN (SELECT dt FROM batch)
UNION ALL
SELECT * FROM batch
"""

DAY_MERGE_LANDING_SQL = f"""
WITH batch AS ({DAY_BATCH_LANDING_SQL})
SELECT * FROM landed_files
WHERE dt NOT IN (SELECT dt FROM batch) OR id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT * FROM batch
"""

EMPTY_HOUR_LANDING_SQL = "SELECT * FROM landed_files"

SEQUENTIAL_REPLACE_LANDING_SQL = f"""
WITH {FILES_WITH_TIMES_SQL},
hours AS (SELECT h, printf('2024-05-10-%02d', h) AS txt, 1715299200000 + h * 3600000 AS lo
          FROM range(24) t(h)),
runs AS (
  SELECT hours.h, {LANDING_ROW_SQL}
  FROM files JOIN hours ON files.create_time = hours.txt OR (files.inst >= hours.lo AND files.inst < hours.lo + 3600000)),
last_run AS (SELECT dt, max(h) AS h FROM runs GROUP BY dt)
SELECT runs.* EXCLUDE (h) FROM runs JOIN last_run USING (dt, h)
"""

FILES_SNAPSHOT_SQL = """
SELECT id, task_id, host, file_path AS path, file_size AS bytes, status AS state, checksum AS md5,
       create_time AS created, update_time AS updated,
       CASE WHEN regexp_full_match(file_day, '-?[0-9]+') THEN TRY_CAST(file_day AS INTEGER) END AS day,
       ack_time AS acked, remark AS note
FROM monitored_files
"""

TASKS_DIMENSION_SQL = "SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM monitor_tasks"

FILES_SOURCE_SQL = "SELECT * FROM monitored_files"


def _landing_target(spark: SparkSession, data_dir: str) -> str:
    return make_target(spark, data_dir, new_database(spark), LANDING_TABLE)


def incremental_load_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the rows created or updated in hour 2024-05-10 14:00 UTC in an empty landing table."""
    target = _landing_target(spark, data_dir)
    incremental_load(spark, source(data_dir, "monitored_files"), target, FILE_TIME_COLUMNS,
                     write="replace", hours=ONE_HOUR)
    return spark.table(target)


def incremental_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2024-05-10 (24 hours) through one merged filter: each source row once."""
    target = _landing_target(spark, data_dir)
    incremental_load(spark, source(data_dir, "monitored_files"), target, FILE_TIME_COLUMNS,
                     write="replace", hours=ONE_DAY)
    return spark.table(target)


def incremental_load_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hours read one slice per hour with windows closed at HH:59:59.000 (repeats kept)."""
    target = _landing_target(spark, data_dir)
    incremental_load(spark, source(data_dir, "monitored_files"), target, FILE_TIME_COLUMNS,
                     write="replace", hours=THREE_HOURS, overlap="repeat", end="last_second")
    return spark.table(target)


def incremental_load_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the rows of two user-written conditions, one read slice per condition."""
    database = new_database(spark)
    target = make_target(spark, data_dir, database, LANDING_TABLE)
    incremental_load(spark, source(data_dir, "monitored_files"), target, FILE_TIME_COLUMNS,
                     write="replace", predicates=DAY_CONDITIONS,
                     quarantine=work_path(spark, "warehouse", database, "quarantine"))
    return spark.table(target)


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and slices read by the condition-sliced extract."""
    batch, n_slices = incremental_extract(spark, source(data_dir, "monitored_files"), FILE_TIME_COLUMNS,
                              predicates=DAY_CONDITIONS)
    return audit_extract(batch, n_slices)


def batch_dt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows the 2024-05-10 backfill sends to each day partition (nothing is written)."""
    batch, _ = incremental_extract(spark, source(data_dir, "monitored_files"), FILE_TIME_COLUMNS, hours=ONE_DAY)
    return partition_counts(landing_rows(batch, FILE_TIME_COLUMNS), "dt")


def incremental_load_shanghai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the local day 2024-05-10 in Asia/Shanghai: windows and days in UTC+8."""
    target = _landing_target(spark, data_dir)
    incremental_load(spark, source(data_dir, "monitored_files"), target, FILE_TIME_COLUMNS,
                     write="replace", hours=ONE_DAY, tz="Asia/Shanghai")
    return spark.table(target)


def incremental_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024-05-10 backfill into the existing landing table, replacing the days it touches."""
    target = landing_with_history(spark, data_dir, new_database(spark))
    incremental_load(spark, source(data_dir, "monitored_files"), target, FILE_TIME_COLUMNS,
                     write="replace", hours=ONE_DAY)
    return spark.table(target)


def incremental_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024-05-10 backfill upserted by id into the existing landing table."""
    target = landing_with_history(spark, data_dir, new_database(spark))
    incremental_load(spark, source(data_dir, "monitored_files"), target, FILE_TIME_COLUMNS,
                     write="merge", keys=["id"], hours=ONE_DAY, run_id=new_run_id())
    return spark.table(target)


def empty_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """An hourly load of an hour without rows: the landing table must not change."""
    target = landing_with_history(spark, data_dir, new_database(spark))
    incremental_load(spark, source(data_dir, "monitored_files"), target, FILE_TIME_COLUMNS,
                     write="replace", hours=EMPTY_HOUR)
    return spark.table(target)


def sequential_hour_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 24 hourly loads of 2024-05-10 in replace mode, one after another."""
    target = _landing_target(spark, data_dir)
    src = source(data_dir, "monitored_files")
    for hour in ONE_DAY:
        incremental_load(spark, src, target, FILE_TIME_COLUMNS, write="replace", hours=[hour])
    return spark.table(target)


def sequential_hour_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 24 hourly loads of 2024-05-10 as upserts by id: no hour's rows are lost."""
    target = _landing_target(spark, data_dir)
    src = source(data_dir, "monitored_files")
    run = new_run_id()
    for hour in ONE_DAY:
        incremental_load(spark, src, target, FILE_TIME_COLUMNS, write="merge", keys=["id"],
                         hours=[hour], run_id=f"{run}-{hour}")
    return spark.table(target)


def full_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source table into the typed snapshot; of a database it would be read as 16 key ranges."""
    target = make_target(spark, data_dir, new_database(spark), SNAPSHOT_TABLE)
    full_load(spark, source(data_dir, "monitored_files"), target, column="id", n=16)
    return spark.table(target)


def full_load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the task table into its dimension with every type kept; of a database it would be read as 5 key ranges."""
    target = make_target(spark, data_dir, new_database(spark), "dim_monitor_tasks")
    full_load(spark, source(data_dir, "monitor_tasks"), target, column="task_id", n=5, lower=1)
    return spark.table(target)


def full_load_tasks_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the task table into a target of int, bigint, double and string columns only."""
    target = make_target(spark, data_dir, new_database(spark), "ods_monitor_tasks")
    full_load(spark, source(data_dir, "monitor_tasks"), target)
    return spark.table(target)


def full_load_short_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full load into a target with too few columns: refused before anything is written.

    Returns one row: the target, whether the load was refused, the reason, and
    the target's row count afterwards (0: nothing was written).
    """
    target = make_target(spark, data_dir, new_database(spark), "ods_file_brief")
    refused, reason = False, None
    try:
        full_load(spark, source(data_dir, "monitored_files"), target, column="id", n=4)
    except SchemaMismatch as exc:
        refused, reason = True, str(exc)
    rows_after = spark.table(target).count()
    return spark.createDataFrame(
        [("ods_file_brief", refused, reason, rows_after)],
        "target_table string, refused boolean, reason string, rows_after bigint")


def custom_source_sink_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load whose reader and writer are user callables: Parquet in, a new Parquet folder out."""
    out = work_path(spark, "custom_sink", new_run_id())
    path = table_path(data_dir, "monitored_files")

    def user_source(s: SparkSession) -> DataFrame:
        return s.read.schema(MONITORED_FILES_SCHEMA).parquet(path)

    def user_sink(batch: DataFrame) -> int:
        return counted_write(batch, lambda rows: rows.write.mode("errorifexists").parquet(out))

    run_pipeline(spark, user_source, user_sink)
    return spark.read.schema(MONITORED_FILES_SCHEMA).parquet(out)


def day_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source rows of the 24 hours of 2024-05-10 as the incremental extract reads them."""
    batch, _ = incremental_extract(spark, source(data_dir, "monitored_files"), FILE_TIME_COLUMNS, hours=ONE_DAY)
    return batch


HOUR_LOAD_AUDIT_SQL = f"SELECT count(*) AS n_rows FROM ({HOUR_BATCH_LANDING_SQL})"


def hour_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the hourly load of 2024-05-10 14:00 writes, counted on the write itself."""
    from tidemill.operators.audit import load_audit
    from tidemill.sinks.tables import overwrite_partitions

    target = _landing_target(spark, data_dir)
    batch, _ = incremental_extract(spark, source(data_dir, "monitored_files"), FILE_TIME_COLUMNS, hours=ONE_HOUR)
    rows = landing_rows(batch, FILE_TIME_COLUMNS, target=table_schema(spark, target))
    return load_audit(rows, lambda df: overwrite_partitions(df, target))


def conformed_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source rows given the snapshot table's names and types by position (nothing is written)."""
    from tidemill.operators.shape import conform_to_table
    from tidemill.sinks.tables import table_spec

    spec = table_spec(read_table(spark, data_dir, "target_columns"), SNAPSHOT_TABLE)
    schema = T.DataType.fromDDL(", ".join(f"`{n}` {t}" for n, t in spec.columns))
    return conform_to_table(read_table(spark, data_dir, "monitored_files"), schema)


MIXED_PATTERN_WEEK_SQL = """
WITH files AS (
  SELECT *,
         CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000 ELSE update_time END AS inst,
         CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_strptime(create_time, '%Y-%m-%d-%H')
              WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.]0')
              THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S.0') END AS created
  FROM monitored_files)
SELECT CAST(id AS VARCHAR) AS id, CAST(task_id AS VARCHAR) AS task_id, host, file_path,
  CAST(file_size AS VARCHAR) AS file_size, status, checksum, create_time,
  CAST(update_time AS VARCHAR) AS update_time, file_day, ack_time, remark,
  CAST(coalesce(strftime(epoch_ms(inst), '%Y%m%d'), strftime(created, '%Y%m%d')) AS INTEGER) AS dt
FROM files
WHERE (created >= TIMESTAMP '2024-05-06' AND created < TIMESTAMP '2024-05-13')
   OR (inst >= 1714953600000 AND inst < 1715558400000)
"""

# Ids and day partitions of the tasks started or created in the mornings of the first quarter.
QUARTER_TASK_DAYS_SQL = """
SELECT CAST(task_id AS VARCHAR) AS task_id,
       CAST(strftime(coalesce(created_at AT TIME ZONE 'UTC', start_date), '%Y%m%d') AS INTEGER) AS dt
FROM monitor_tasks
WHERE start_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
   OR (CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
       AND hour(created_at AT TIME ZONE 'UTC') < 12)
"""


def incremental_load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tasks started on a day, or created in a morning, of the first quarter of 2024, as text."""
    database, tasks = new_database(spark), source(data_dir, "monitor_tasks")
    columns = tuple((c, "string") for c in tasks.scan(spark).columns)
    target = create_table(spark, f"{database}.landed_tasks", TableSpec((*columns, ("dt", "int")), ("dt",)),
                          work_path(spark, "warehouse", database, "landed_tasks"))
    incremental_load(spark, tasks, target, TASK_TIME_COLUMNS, write="replace", hours=QUARTER_MORNINGS)
    return spark.table(target)


def incremental_load_mixed_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week, 2024-05-06 to 12, with creation times read in every form the source writes."""
    target = _landing_target(spark, data_dir)
    incremental_load(spark, source(data_dir, "monitored_files"), target, MIXED_TIME_COLUMNS,
                     write="replace", hours=ONE_WEEK)
    return spark.table(target)
