"""Request outcomes and change-event reductions."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidemill.jobs import request_checks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_outcomes_match_sql(spark, folder):
    d = data_dir(folder)
    conditions = [r[0] for r in duck(d).sql(
        "SELECT DISTINCT partition_condition FROM load_requests WHERE partition_condition IS NOT NULL").fetchall()]
    cases = []
    for text in conditions:
        total = " + ".join(f"(SELECT count(*) FROM monitored_files WHERE {p})" for p in text.split("||"))
        cases.append(f"WHEN partition_condition = '{text.replace(chr(39), chr(39) * 2)}' THEN {total}")
    condition_total = f"CASE {' '.join(cases)} END" if cases else "NULL"
    sql = request_checks.REQUEST_OUTCOMES_SQL.replace("{condition_total}", condition_total)
    assert_same_rows(request_checks.scheduled_request_loads(spark, d), d, sql)


def _events(spark, rows):
    schema = ("log_seq bigint, shard string, log_file string, log_pos bigint, op string, event_ms bigint, "
              "id bigint, task_id bigint, status string, file_size bigint, update_time bigint, received_at timestamp")
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2024, 5, 1, 0, 0, 0)


def _ev(seq, op, ms, id_, status, received_minutes):
    """A change event made up for the test."""
    return (seq, "s0", "mysql-bin.000001", seq * 10, op, ms, id_, 7, status, 100 if status else None,
            ms if op != "DELETE" else None, T0 + dt.timedelta(minutes=received_minutes))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_leave_each_day_to_its_last_request(spark, folder):
    from tidemill.jobs.loads import FILES_WITH_TIMES_SQL, LANDING_ROW_SQL

    d = data_dir(folder)
    _, landing = request_checks.run_load_requests(spark, d)
    conds = duck(d).sql("SELECT request_id, requested_at, partition_condition FROM load_requests "
                        "WHERE extract_type = 1 AND partition_condition IS NOT NULL").fetchall()
    cond_parts = [f"SELECT files.*, {rid} AS request_id FROM files WHERE {p}"
                  for rid, _, text in conds for p in text.split("||")]
    sql = f"""
    WITH hours AS ({request_checks.EXPANDED_HOURS_SQL}),
    ok AS (SELECT r.* FROM load_requests r WHERE r.extract_type = 1 AND r.target_table = 'ods_monitored_files'
           AND NOT EXISTS (SELECT 1 FROM hours h WHERE h.request_id = r.request_id AND h.hour_start IS NULL)),
    {FILES_WITH_TIMES_SQL},
    by_hour AS (
      SELECT DISTINCT files.*, ok.request_id FROM files
      JOIN hours h ON files.created = h.hour_start
                   OR (files.inst >= epoch_ms(h.hour_start) AND files.inst < epoch_ms(h.hour_start) + 3600000)
      JOIN ok ON ok.request_id = h.request_id AND ok.partition_condition IS NULL),
    pairs AS (SELECT * FROM by_hour {''.join(' UNION ALL ' + c for c in cond_parts)}),
    landed AS (
      SELECT {LANDING_ROW_SQL}, pairs.request_id, ok.requested_at
      FROM pairs JOIN ok USING (request_id)),
    last AS (SELECT dt, arg_max(request_id, (requested_at, request_id)) AS winner FROM landed GROUP BY dt)
    SELECT landed.* EXCLUDE (request_id, requested_at) FROM landed JOIN last USING (dt)
    WHERE landed.request_id = last.winner
    """
    assert_same_rows(spark.table(landing), d, sql)
