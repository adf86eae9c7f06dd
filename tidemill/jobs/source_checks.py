"""Jobs that read, filter and profile the source table without writing a target.

They answer the questions a load depends on: which rows an hour selects, which
day partition each row goes to, how the time columns are encoded, how the key
space is shaped for parallel reads, and how large each hourly batch will be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import hour_window_ms
from tidemill.operators.timecols import format_epoch_columns, parse_time_columns, reformat_time_columns
from tidemill.jobs.common import ACK_TIME, CREATE_TIME, FILE_DAY, FILE_TIME_COLUMNS, UPDATE_TIME, read_table, source
from tidemill.operators.profile import (
    cross_day_counts,
    encoding_profile,
    hourly_batch_sizes as batch_sizes,
    invalid_time_values,
    last_second_rows,
    multi_window_rows as windows_twice,
    update_lag_quantiles as lag_quantiles,
)
from tidemill.operators.shape import day_partition, untimed_rows
from tidemill.operators.splits import adaptive_key_ranges as halving_ranges
from tidemill.operators.splits import approx_split_points as quantile_splits
from tidemill.operators.splits import column_bounds
from tidemill.operators.text_ranges import range_number, text_key_ranges as ranges_of_keys
from tidemill.operators.time_patterns import time_patterns
from tidemill.operators.windows import filter_epoch_window, filter_pattern_window

FILTER_HOUR = "2024051014"
DAY_HOURS = [f"20240510{h:02d}" for h in range(24)]
PERIOD_START_MS = 1714521600000  # 2024-05-01 00:00 UTC
PERIOD_HOURS = 672               # through 2024-05-28 23:00 UTC

# Update instant of a source row: 10-character values are seconds.
_INSTANT = ("CASE WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN update_time * 1000 "
            "ELSE update_time END")
# Start of the creation hour when create_time is exact, zero-padded yyyy-MM-dd-HH.
_CREATED = ("CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') "
            "THEN try_strptime(create_time, '%Y-%m-%d-%H') END")

EPOCH_HOUR_ROWS_SQL = f"""
SELECT * FROM monitored_files
WHERE {_INSTANT} >= 1715349600000 AND {_INSTANT} < 1715353200000
"""

ACK_HOUR_ROWS_SQL = """
SELECT * FROM monitored_files WHERE ack_time BETWEEN '20240510140000' AND '20240510145959'
"""

ROW_DAY_PARTITION_SQL = f"""
SELECT id, CAST(coalesce(strftime(epoch_ms({_INSTANT}), '%Y%m%d'), strftime({_CREATED}, '%Y%m%d')) AS INTEGER) AS dt
FROM monitored_files
"""

KEY_BOUNDS_SQL = "SELECT min(id) AS lo, max(id) AS hi, count(*) AS n_rows FROM monitored_files"

SHANGHAI_UPDATE_TEXT_SQL = f"""
SELECT id, strftime(epoch_ms({_INSTANT} + 8 * 3600000), '%Y%m%d%H%M%S') AS update_text FROM monitored_files
"""

CREATE_HOUR_MS_SQL = f"SELECT id, epoch_ms({_CREATED}) AS create_ms FROM monitored_files"

INVALID_TIME_TEXT_SQL = """
SELECT id, 'create_time' AS column_name, create_time AS value FROM monitored_files
WHERE create_time IS NOT NULL AND (NOT regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
      OR try_strptime(create_time, '%Y-%m-%d-%H') IS NULL)
UNION ALL
SELECT id, 'file_day', file_day FROM monitored_files
WHERE file_day IS NOT NULL AND (NOT regexp_full_match(file_day, '[0-9]{8}') OR try_strptime(file_day, '%Y%m%d') IS NULL)
UNION ALL
SELECT id, 'ack_time', ack_time FROM monitored_files
WHERE ack_time IS NOT NULL AND (NOT regexp_full_match(ack_time, '[0-9]{14}')
      OR try_strptime(ack_time, '%Y%m%d%H%M%S') IS NULL)
"""

ACK_TEXT_SQL = """
SELECT id, CASE WHEN regexp_full_match(ack_time, '[0-9]{14}')
                THEN strftime(try_strptime(ack_time, '%Y%m%d%H%M%S'), '%Y-%m-%d %H:%M:%S') END AS ack_text
FROM monitored_files
"""

LAST_SECOND_ROWS_SQL = f"""
SELECT id, update_time, make_timestamp(({_INSTANT} - ({_INSTANT}) % 3600000) * 1000) AS window_hour
FROM monitored_files
WHERE (({_INSTANT}) % 3600000 + 3600000) % 3600000 BETWEEN 3599001 AND 3599999
"""

DAY_MULTI_WINDOW_SQL = f"""
WITH t AS (SELECT id, create_time, {_CREATED} AS c, {_INSTANT} AS inst FROM monitored_files)
SELECT id, create_time, make_timestamp((inst - inst % 3600000) * 1000) AS update_hour
FROM t
WHERE c >= TIMESTAMP '2024-05-10 00:00:00' AND c < TIMESTAMP '2024-05-11 00:00:00'
  AND inst >= 1715299200000 AND inst < 1715385600000
  AND epoch_ms(c) <> inst - inst % 3600000
"""

CROSS_DAY_COUNTS_SQL = f"""
WITH t AS (
  SELECT CAST(strftime({_CREATED}, '%Y%m%d') AS INTEGER) AS create_day,
         CAST(strftime(epoch_ms({_INSTANT}), '%Y%m%d') AS INTEGER) AS dt
  FROM monitored_files)
SELECT create_day, dt, count(*) AS n_rows FROM t
WHERE create_day IS NOT NULL AND dt IS NOT NULL AND create_day <> dt
GROUP BY create_day, dt
"""

TIME_ENCODING_PROFILE_SQL = """
WITH enc AS (
  SELECT
    CASE WHEN create_time IS NULL THEN 'null'
         WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(create_time, '%Y-%m-%d-%H') IS NOT NULL THEN 'valid' ELSE 'invalid' END AS create_time,
    CASE WHEN file_day IS NULL THEN 'null'
         WHEN regexp_full_match(file_day, '[0-9]{8}') AND try_strptime(file_day, '%Y%m%d') IS NOT NULL
         THEN 'valid' ELSE 'invalid' END AS file_day,
    CASE WHEN ack_time IS NULL THEN 'null'
         WHEN regexp_full_match(ack_time, '[0-9]{14}') AND try_strptime(ack_time, '%Y%m%d%H%M%S') IS NOT NULL
         THEN 'valid' ELSE 'invalid' END AS ack_time,
    CASE WHEN update_time IS NULL THEN 'null' WHEN length(CAST(update_time AS VARCHAR)) = 10 THEN 'seconds'
         ELSE 'milliseconds' END AS update_time
  FROM monitored_files),
labels(column_name, encoding) AS (VALUES
  ('create_time', 'null'), ('create_time', 'valid'), ('create_time', 'invalid'),
  ('update_time', 'null'), ('update_time', 'seconds'), ('update_time', 'milliseconds'),
  ('file_day', 'null'), ('file_day', 'valid'), ('file_day', 'invalid'),
  ('ack_time', 'null'), ('ack_time', 'valid'), ('ack_time', 'invalid')),
counts AS (
  SELECT 'create_time' AS column_name, create_time AS encoding, count(*) AS n FROM enc GROUP BY 2
  UNION ALL SELECT 'update_time', update_time, count(*) FROM enc GROUP BY 2
  UNION ALL SELECT 'file_day', file_day, count(*) FROM enc GROUP BY 2
  UNION ALL SELECT 'ack_time', ack_time, count(*) FROM enc GROUP BY 2)
SELECT l.column_name, l.encoding, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM labels l LEFT JOIN counts c USING (column_name, encoding)
"""

UNTIMED_ROWS_SQL = f"""
SELECT *, CASE WHEN create_time IS NULL THEN 'no_time' ELSE 'bad_create_time' END AS reason
FROM monitored_files
WHERE update_time IS NULL AND ({_CREATED}) IS NULL
"""

HOURLY_BATCH_SIZES_SQL = f"""
WITH hours AS (SELECT TIMESTAMP '2024-05-01 00:00:00' + INTERVAL (h) HOUR AS hour_start FROM range(672) t(h)),
t AS (SELECT {_CREATED} AS c, {_INSTANT} AS inst FROM monitored_files)
SELECT hours.hour_start,
       (SELECT count(*) FROM t WHERE t.c = hours.hour_start
           OR (t.inst >= epoch_ms(hours.hour_start) AND t.inst < epoch_ms(hours.hour_start) + 3600000)) AS n_rows
FROM hours
"""


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole source table with its own column names, order and types."""
    return source(data_dir, "monitored_files").scan(spark)


def range_scan_given_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole source table read as 5 key ranges placed by bounds 1 and 700000, which leave no row out."""
    cuts = [1 + i * 140_000 for i in range(1, 5)]
    between = [f"id >= {low} AND id < {high}" for low, high in zip(cuts, cuts[1:])]
    return source(data_dir, "monitored_files").slices(spark, [f"id < {cuts[0]} OR id IS NULL", *between, f"id >= {cuts[-1]}"])


def epoch_hour_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows updated in hour 2024-05-10 14:00 UTC, seconds or milliseconds."""
    return filter_epoch_window(read_table(spark, data_dir, "monitored_files"), "update_time", FILTER_HOUR)


def pattern_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows acknowledged in hour 2024-05-10 14:00, by text comparison."""
    return filter_pattern_window(read_table(spark, data_dir, "monitored_files"), "ack_time",
                                 ACK_TIME.pattern, FILTER_HOUR)


def derive_dt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day partition each source row would land in."""
    return read_table(spark, data_dir, "monitored_files").select("id", day_partition(FILE_TIME_COLUMNS).alias("dt"))


def id_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """True minimum and maximum of the split key, and the row count."""
    return column_bounds(read_table(spark, data_dir, "monitored_files"), "id")


def format_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update time as 14-digit Asia/Shanghai local text."""
    rows = read_table(spark, data_dir, "monitored_files").select("id", F.col("update_time").alias("update_text"))
    return format_epoch_columns(rows, ["update_text"], "yyyyMMddHHmmss", "auto", "Asia/Shanghai")


def parse_create_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every creation hour as epoch milliseconds; invalid text gives NULL."""
    rows = read_table(spark, data_dir, "monitored_files").select("id", F.col("create_time").alias("create_ms"))
    return parse_time_columns(rows, ["create_ms"], CREATE_TIME.pattern, on_error="null")


def validate_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL text time that is not valid in its column's pattern."""
    return invalid_time_values(read_table(spark, data_dir, "monitored_files"), "id",
                               [CREATE_TIME, FILE_DAY, ACK_TIME])


def reformat_ack_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledgement times rewritten from yyyyMMddHHmmss to yyyy-MM-dd HH:mm:ss."""
    rows = read_table(spark, data_dir, "monitored_files").select("id", F.col("ack_time").alias("ack_text"))
    return reformat_time_columns(rows, ["ack_text"], ACK_TIME.pattern, "yyyy-MM-dd HH:mm:ss", on_error="null")


def window_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows updated in an hour's last second, which closed windows would never load."""
    return last_second_rows(read_table(spark, data_dir, "monitored_files"), "id", UPDATE_TIME)


def multi_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the 2024-05-10 backfill that match two different hour windows."""
    hours = [hour_window_ms(h)[0] for h in DAY_HOURS]
    return windows_twice(read_table(spark, data_dir, "monitored_files"), "id", CREATE_TIME, UPDATE_TIME, hours)


def cross_day_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (creation day, update day) pair where the days differ."""
    return cross_day_counts(read_table(spark, data_dir, "monitored_files"), CREATE_TIME, UPDATE_TIME)


def time_encoding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the four time columns are encoded, 12 counts in one pass."""
    return encoding_profile(read_table(spark, data_dir, "monitored_files"),
                            [CREATE_TIME, UPDATE_TIME, FILE_DAY, ACK_TIME])


def untimed_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that no time column can place in a day partition, with the reason."""
    return untimed_rows(read_table(spark, data_dir, "monitored_files"), FILE_TIME_COLUMNS)


def update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day: rows and the 50/90/99th percentile of the update lag."""
    return lag_quantiles(read_table(spark, data_dir, "monitored_files"), CREATE_TIME, UPDATE_TIME)


def hourly_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each of the 672 hours of May 1-28 would load."""
    return batch_sizes(read_table(spark, data_dir, "monitored_files"), CREATE_TIME, UPDATE_TIME,
                       PERIOD_START_MS, PERIOD_HOURS)


def adaptive_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key ranges halved until none holds more than a sixteenth of the rows."""
    return halving_ranges(read_table(spark, data_dir, "monitored_files"), "id", parts=16)


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 read slices of nearly equal size from approximate key quantiles."""
    return quantile_splits(read_table(spark, data_dir, "monitored_files"), "id", slices=16)


# ---------------------------------------------------------------------------
# One job per building block, over the whole source table
# ---------------------------------------------------------------------------

HOUR_ROWS_SQL = f"""
SELECT * FROM monitored_files
WHERE create_time = '2024-05-10-14' OR ({_INSTANT} >= 1715349600000 AND {_INSTANT} < 1715353200000)
"""

DAY_ROWS_SQL = f"""
SELECT * FROM monitored_files
WHERE create_time IN (SELECT printf('2024-05-10-%02d', h) FROM range(24) t(h))
   OR ({_INSTANT} >= 1715299200000 AND {_INSTANT} < 1715385600000)
"""

CONDITION_SLICE_ROWS_SQL = """
SELECT * FROM monitored_files WHERE update_time >= 1715472000000 AND update_time < 1715558400000
UNION ALL
SELECT * FROM monitored_files WHERE starts_with(create_time, '2024-05-12-')
"""

TEXT_ROWS_SQL = """
SELECT CAST(id AS VARCHAR) AS id, CAST(task_id AS VARCHAR) AS task_id, host, file_path,
       CAST(file_size AS VARCHAR) AS file_size, status, checksum, create_time,
       CAST(update_time AS VARCHAR) AS update_time, file_day, ack_time, remark
FROM monitored_files
"""

# Ranges halved until none holds more than ceil(N / 16) keys, as a recursive query.
HALVED_KEY_RANGES_SQL = """
WITH RECURSIVE ids AS (SELECT id FROM monitored_files WHERE id IS NOT NULL),
lim AS (SELECT CAST(ceil(count(*) / 16.0) AS BIGINT) AS m, min(id) AS lo, max(id) + 1 AS hi, count(*) AS n FROM ids),
r(lo, hi, n) AS (
  SELECT lo, hi, n FROM lim
  UNION ALL
  SELECT s.lo, s.hi, (SELECT count(*) FROM ids WHERE ids.id >= s.lo AND ids.id < s.hi)
  FROM r, lim,
       LATERAL (SELECT r.lo AS lo, r.lo + (r.hi - r.lo) // 2 AS hi
                UNION ALL SELECT r.lo + (r.hi - r.lo) // 2, r.hi) s
  WHERE r.n > lim.m AND r.hi - r.lo > 1)
SELECT r.lo AS lower, r.hi AS upper, r.n AS n_rows FROM r, lim WHERE NOT (r.n > lim.m AND r.hi - r.lo > 1)
"""

# The task table with every non-integer, non-text column in its text form.
_TASK_TEXTS = """
  printf('%.2f', quota) AS quota,
  CASE WHEN enabled THEN 'true' WHEN NOT enabled THEN 'false' END AS enabled,
  strftime(start_date, '%Y-%m-%d') AS start_date,
  strftime(created_at, '%Y-%m-%d %H:%M:%S') ||
    CASE WHEN microsecond(created_at) % 1000000 <> 0
         THEN '.' || rtrim(printf('%06d', microsecond(created_at) % 1000000), '0') ELSE '' END AS created_at,
  upper(hex(digest)) AS digest,
  CASE WHEN tags IS NOT NULL THEN CAST(to_json(tags) AS VARCHAR) END AS tags,
  CASE WHEN owner IS NOT NULL THEN '{' || concat_ws(',',
      CASE WHEN owner.team IS NOT NULL THEN '"team":' || CAST(to_json(owner.team) AS VARCHAR) END,
      CASE WHEN owner.oncall IS NOT NULL THEN '"oncall":' || CAST(to_json(owner.oncall) AS VARCHAR) END) || '}'
  END AS owner"""

TASKS_TEXT_TARGET_SQL = f"""
SELECT task_id, task_name, CAST(priority AS INTEGER) AS priority, CAST(retries AS INTEGER) AS retries,
{_TASK_TEXTS}
FROM monitor_tasks
"""

NORMALIZED_TASKS_SQL = f"""
SELECT task_id, task_name, CAST(priority AS INTEGER) AS priority, CAST(retries AS VARCHAR) AS retries,
{_TASK_TEXTS}
FROM monitor_tasks
"""

VALID_FILE_DAYS_SQL = """
SELECT id, CASE WHEN regexp_full_match(file_day, '[0-9]{8}') AND try_strptime(file_day, '%Y%m%d') IS NOT NULL
                THEN file_day END AS file_day
FROM monitored_files
"""


def hour_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows created or updated in hour 2024-05-10 14:00 UTC: any time column in the window."""
    from tidemill.operators.windows import filter_any_time_column

    return filter_any_time_column(read_table(spark, data_dir, "monitored_files"), FILE_TIME_COLUMNS, FILTER_HOUR)


def day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows of the 24 hours of 2024-05-10, each once, through one merged filter."""
    from tidemill.operators.windows import filter_hours

    return filter_hours(read_table(spark, data_dir, "monitored_files"), FILE_TIME_COLUMNS, DAY_HOURS)


def condition_slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows once per satisfied slice condition, in one scan."""
    from tidemill.jobs.loads import DAY_CONDITIONS
    from tidemill.operators.windows import union_slices

    return union_slices(read_table(spark, data_dir, "monitored_files"), DAY_CONDITIONS)


def text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source value in its landing text form."""
    from tidemill.operators.shape import stringify_columns

    return stringify_columns(read_table(spark, data_dir, "monitored_files"))


def valid_file_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file day of every row when it is a valid yyyyMMdd date, else NULL."""
    from tidemill.operators.timecols import validate_time_columns

    rows = read_table(spark, data_dir, "monitored_files").select("id", "file_day")
    return validate_time_columns(rows, ["file_day"], FILE_DAY.pattern, on_error="null")


def normalized_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task table with every column reduced to int, bigint, double or string."""
    from tidemill.operators.shape import normalize_types

    return normalize_types(read_table(spark, data_dir, "monitor_tasks"))


# Every text value that may be a time, taken apart into year, five fields with the separators before them, and fraction.
TIME_PATTERNS_SQL = """
WITH texts AS (
  UNPIVOT (SELECT host, file_path, status, checksum, create_time, file_day, ack_time, remark FROM monitored_files)
  ON host, file_path, status, checksum, create_time, file_day, ack_time, remark INTO NAME column_name VALUE t),
parts AS (
  SELECT column_name, regexp_full_match(t, '20[0-9]{6}([0-9]{2}){0,3}') AS close,
         regexp_extract_all(t, '[0-9]+') AS digits, regexp_extract_all(t, '[^0-9]') AS marks, t
  FROM texts
  WHERE regexp_full_match(t, '20[0-9]{6}([0-9]{2}){0,3}')
     OR regexp_full_match(t, '20[0-9]{2}([-/.: ][0-9]{1,2}){2,4}') OR regexp_full_match(t, '20[0-9]{2}([-/.: ][0-9]{1,2}){5}([.][0-9]{1,6})?')),
fields AS (
  SELECT *, CASE WHEN close THEN [t[1:4], t[5:6], t[7:8], t[9:10], t[11:12], t[13:14]] ELSE digits[1:6] END AS f,
         CASE WHEN close THEN '' ELSE coalesce(digits[7], '') END AS fraction FROM parts),
times AS (
  SELECT *, CASE WHEN coalesce(nullif(f[6], ''), '0')::INT < 60 AND coalesce(nullif(f[4], ''), '0')::INT < 24 THEN TRY_CAST(
      printf('%s-%02d-%02d %02d:%02d:%02d.%s', f[1], f[2]::INT, f[3]::INT, coalesce(nullif(f[4], ''), '0')::INT,
             coalesce(nullif(f[5], ''), '0')::INT, coalesce(nullif(f[6], ''), '0')::INT, CASE WHEN fraction = '' THEN '0' ELSE fraction END) AS TIMESTAMP) END AS inst,
    NOT close AND (length(f[2]) = 1 OR length(f[3]) = 1 OR length(coalesce(f[4], '')) = 1 OR length(coalesce(f[5], '')) = 1 OR length(coalesce(f[6], '')) = 1) AS short
  FROM fields)
SELECT column_name,
       'yyyy' || coalesce(marks[1], '') || CASE WHEN short THEN 'M' ELSE 'MM' END || coalesce(marks[2], '') || CASE WHEN short THEN 'd' ELSE 'dd' END
       || CASE WHEN coalesce(f[4], '') = '' THEN '' ELSE coalesce(marks[3], '') || CASE WHEN short THEN 'H' ELSE 'HH' END END
       || CASE WHEN coalesce(f[5], '') = '' THEN '' ELSE coalesce(marks[4], '') || CASE WHEN short THEN 'm' ELSE 'mm' END END
       || CASE WHEN coalesce(f[6], '') = '' THEN '' ELSE coalesce(marks[5], '') || CASE WHEN short THEN 's' ELSE 'ss' END END
       || CASE WHEN fraction = '' THEN '' ELSE '.' || repeat('S', length(fraction)) END AS pattern,
       count(*) AS n_rows, min(inst) AS first_time, max(inst) AS last_time
FROM times WHERE inst IS NOT NULL GROUP BY ALL
"""


def infer_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text columns of the source table that hold times, with every pattern found in them."""
    return time_patterns(read_table(spark, data_dir, "monitored_files"))


def text_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source table read in 16 ranges of (host, file_path): each range's first and last key and rows read."""
    files, columns = source(data_dir, "monitored_files"), ("host", "file_path")
    ranges = ranges_of_keys(files.scan(spark), columns)
    schema = "range_no int, first_host string, first_path string, last_host string, last_path string, n_rows bigint"
    if not ranges:
        return spark.createDataFrame([], schema)
    key = F.struct(*columns)
    return (files.slices(spark, ranges).groupBy(range_number(columns, [r.first for r in ranges]).alias("range_no"))
            .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("n_rows"))
            .select("range_no", F.col("first.host").alias("first_host"), F.col("first.file_path").alias("first_path"),
                    F.col("last.host").alias("last_host"), F.col("last.file_path").alias("last_path"), "n_rows"))
