"""Every job with a SQL statement of its result must return exactly those rows.

The jobs run on Spark over the Parquet tables; the SQL runs in DuckDB over the
same files.  Both are compared as multisets of canonical values.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from tidemill.jobs import change_checks, landing_checks, loads, request_checks, source_checks

CASES = [
    (loads.incremental_load_hour, loads.HOUR_BATCH_LANDING_SQL),
    (loads.incremental_load_day, loads.DAY_BATCH_LANDING_SQL),
    (loads.incremental_load_repeat, loads.REPEAT_BATCH_LANDING_SQL),
    (loads.incremental_load_conditions, loads.CONDITION_BATCH_LANDING_SQL),
    (loads.incremental_replace_load, loads.DAY_REPLACE_LANDING_SQL),
    (loads.incremental_merge_load, loads.DAY_MERGE_LANDING_SQL),
    (loads.incremental_load_shanghai, loads.SHANGHAI_DAY_LANDING_SQL),
    (loads.empty_hour_load, loads.EMPTY_HOUR_LANDING_SQL),
    (loads.extract_audit, loads.CONDITION_EXTRACT_AUDIT_SQL),
    (loads.batch_dt_counts, loads.DAY_BATCH_DT_COUNTS_SQL),
    (loads.full_load_files, loads.FILES_SNAPSHOT_SQL),
    (loads.full_load_tasks, loads.TASKS_DIMENSION_SQL),
    (loads.custom_source_sink_load, loads.FILES_SOURCE_SQL),
    (source_checks.source_scan, loads.FILES_SOURCE_SQL),
    (source_checks.range_scan_given_bounds, loads.FILES_SOURCE_SQL),
    (source_checks.epoch_hour_filter, source_checks.EPOCH_HOUR_ROWS_SQL),
    (source_checks.pattern_window_filter, source_checks.ACK_HOUR_ROWS_SQL),
    (source_checks.derive_dt, source_checks.ROW_DAY_PARTITION_SQL),
    (source_checks.id_bounds, source_checks.KEY_BOUNDS_SQL),
    (source_checks.format_update_times, source_checks.SHANGHAI_UPDATE_TEXT_SQL),
    (source_checks.parse_create_times, source_checks.CREATE_HOUR_MS_SQL),
    (source_checks.validate_time_text, source_checks.INVALID_TIME_TEXT_SQL),
    (source_checks.reformat_ack_times, source_checks.ACK_TEXT_SQL),
    (source_checks.window_gap_rows, source_checks.LAST_SECOND_ROWS_SQL),
    (source_checks.multi_window_rows, source_checks.DAY_MULTI_WINDOW_SQL),
    (source_checks.cross_day_updates, source_checks.CROSS_DAY_COUNTS_SQL),
    (source_checks.time_encoding_profile, source_checks.TIME_ENCODING_PROFILE_SQL),
    (source_checks.untimed_rows_quarantine, source_checks.UNTIMED_ROWS_SQL),
    (source_checks.hourly_batch_sizes, source_checks.HOURLY_BATCH_SIZES_SQL),
    (landing_checks.landing_latest_versions, landing_checks.LATEST_LANDED_SQL),
    (landing_checks.landing_duplicate_ids, landing_checks.DUPLICATE_LANDED_IDS_SQL),
    (landing_checks.reconcile_source_landing, landing_checks.SOURCE_LANDING_RECONCILE_SQL),
    (landing_checks.landing_to_typed, landing_checks.LANDED_TYPED_SQL),
    (landing_checks.snapshot_diff, landing_checks.SNAPSHOT_DIFF_SQL),
    (landing_checks.stale_landed_ids, landing_checks.STALE_LANDED_IDS_SQL),
    (change_checks.dedupe_redelivered_changes, change_checks.FIRST_ARRIVALS_SQL),
    (change_checks.state_as_of, change_checks.STATE_AS_OF_SQL),
    (change_checks.apply_changes_to_snapshot, change_checks.APPLIED_SNAPSHOT_SQL),
    (change_checks.current_file_state, change_checks.CURRENT_STATE_SQL),
    (source_checks.hour_rows, source_checks.HOUR_ROWS_SQL),
    (source_checks.day_rows, source_checks.DAY_ROWS_SQL),
    (source_checks.condition_slice_rows, source_checks.CONDITION_SLICE_ROWS_SQL),
    (source_checks.text_rows, source_checks.TEXT_ROWS_SQL),
    (source_checks.valid_file_days, source_checks.VALID_FILE_DAYS_SQL),
    (loads.conformed_snapshot_rows, loads.FILES_SNAPSHOT_SQL),
    (loads.hour_load_audit, loads.HOUR_LOAD_AUDIT_SQL),
    (source_checks.adaptive_key_ranges, source_checks.HALVED_KEY_RANGES_SQL),
    (loads.full_load_tasks_ods, source_checks.TASKS_TEXT_TARGET_SQL),
    (source_checks.normalized_tasks, source_checks.NORMALIZED_TASKS_SQL),
    (landing_checks.target_schema_check, landing_checks.SCHEMA_MAPPING_SQL),
    (landing_checks.landed_version_lag, landing_checks.LANDED_VERSION_LAG_SQL),
    (landing_checks.landing_partition_audit, landing_checks.LANDING_PARTITION_AUDIT_SQL),
    (request_checks.expand_batch_hours, request_checks.EXPANDED_HOURS_SQL),
    (request_checks.request_windows, request_checks.REQUEST_WINDOWS_SQL),
    (request_checks.missing_hour_batches, request_checks.MISSING_HOURS_SQL),
    (request_checks.late_request_runs, request_checks.LATE_RUNS_SQL),
    (request_checks.request_rerun_plan, request_checks.RERUN_HOURS_SQL),
    (loads.incremental_load_mixed_patterns, loads.MIXED_PATTERN_WEEK_SQL),
    (change_checks.file_status_history, change_checks.STATUS_HISTORY_SQL),
    (landing_checks.landing_cleanup, landing_checks.CLEAN_LANDING_SQL),
    (landing_checks.apply_changes_to_landing, landing_checks.CHANGED_LANDING_SQL),
    (change_checks.file_backlog_by_hour, change_checks.BACKLOG_SQL),
    (source_checks.infer_time_columns, source_checks.TIME_PATTERNS_SQL),
    (landing_checks.silent_source_changes, landing_checks.SILENT_CHANGES_SQL),
]

SLOW_CASES = [
    (loads.sequential_hour_replace, loads.SEQUENTIAL_REPLACE_LANDING_SQL),
    (loads.sequential_hour_merge, loads.DAY_BATCH_LANDING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), d, sql)


@pytest.mark.parametrize("job,sql", SLOW_CASES, ids=[j.__name__ for j, _ in SLOW_CASES])
def test_replayed_hours_match_sql(spark, job, sql):
    d = data_dir("sf0.001")
    assert_same_rows(job(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_tasks_match_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(loads.incremental_load_tasks(spark, d).select("task_id", "dt"), d, loads.QUARTER_TASK_DAYS_SQL)
