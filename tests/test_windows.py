"""Hour windows: edge rows, raw-range exactness, repeat slices, and pushdown."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from tidemill.functions.times import TimeColumn
from tidemill.jobs import source_checks
from tidemill.jobs.common import FILE_TIME_COLUMNS, read_table
from tidemill.operators.shape import day_partition
from tidemill.operators.windows import (
    filter_epoch_window,
    filter_hours,
    filter_pattern_window,
    hours_predicate,
    raw_epoch_ranges,
    union_slices,
)

TC = [TimeColumn("create_time", "yyyy-MM-dd-HH"), TimeColumn("update_time", None, "auto")]
HOURS = ["2024011007", "2024011008"]

# Rows made up for the test, at the edges of hours 07 and 08 of 2024-01-10:
# id, create_time, update_time, copies read one-per-hour with closed windows,
# copies read once, day partition
EDGE_ROWS = [
    (1, "2024-01-09-00", 1704869999999, 0, 0, None),
    (2, "2024-01-09-00", 1704870000000, 1, 1, 20240110),
    (3, "2024-01-09-00", 1704873599000, 1, 1, 20240110),
    (4, "2024-01-09-00", 1704873599500, 0, 1, 20240110),
    (5, "2024-01-10-07", 1704873600000, 2, 1, 20240110),
    (6, "2024-01-10-07", 1704931200000, 1, 1, 20240111),
    (7, "2024-01-10-07", None, 1, 1, 20240110),
    (8, None, None, 0, 0, None),
    (9, "2024-01-09-00", 1704870000, 0, 1, 20240110),
    (10, "2024-01-10-07", 1704758400000, 1, 1, 20240109),
]


def _edge(spark):
    return spark.createDataFrame([r[:3] for r in EDGE_ROWS], "id bigint, create_time string, update_time bigint")


def test_edge_rows_read_once(spark):
    got = {r["id"]: r["dt"] for r in
           filter_hours(_edge(spark), TC, HOURS).select("id", day_partition(TC).alias("dt")).collect()}
    want = {r[0]: r[5] for r in EDGE_ROWS if r[4] == 1}
    assert got == want


def test_edge_rows_read_per_hour_with_closed_windows(spark):
    rows = filter_hours(_edge(spark), TC, HOURS, end="last_second", overlap="repeat").groupBy("id").count().collect()
    got = {r["id"]: r["count"] for r in rows}
    want = {r[0]: r[3] for r in EDGE_ROWS if r[3] > 0}
    assert got == want


def test_union_slices_counts_each_condition(spark):
    df = _edge(spark)
    out = union_slices(df, ["update_time >= 1704870000000", "create_time = '2024-01-10-07'", "id = 8"], "s")
    got = sorted((r["id"], r["s"]) for r in out.collect())
    assert (5, 0) in got and (5, 1) in got and (8, 2) in got
    assert all(i != 8 or s == 2 for i, s in got)


def _instant(v):
    if v is None:
        return None
    return v * 1000 if len(str(v)) == 10 else v


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=-3_000_000_000_000, max_value=3_000_000_000_000),
       st.integers(min_value=1, max_value=30 * 86_400_000))
def test_raw_ranges_match_instant_rule(lo, width):
    hi = lo + width
    ranges = raw_epoch_ranges([(lo, hi)], "auto")
    rng = random.Random(lo)
    probes = [lo, hi - 1, hi, lo - 1, 999_999_999, 1_000_000_000, 9_999_999_999, 10_000_000_000,
              -100_000_000, -99_999_999, -999_999_999, -1_000_000_000, lo // 1000, hi // 1000, lo // 1000 + 1]
    probes += [rng.randint(-10_000_000_000_000, 10_000_000_000_000) for _ in range(50)]
    probes += [rng.randint(-10_000_000_000, 10_000_000_000) for _ in range(50)]
    for v in probes:
        inside = any(a <= v < b for a, b in ranges)
        assert inside == (lo <= _instant(v) < hi), v


def test_hours_of_a_day_select_the_day(spark):
    d = data_dir("sf0.01")
    files = read_table(spark, d, "monitored_files")
    day = [f"20240510{h:02d}" for h in range(24)]
    union = None
    for h in day:
        part = filter_epoch_window(files, "update_time", h).select("id")
        union = part if union is None else union.unionAll(part)
    whole = files.where(hours_predicate([TimeColumn("update_time")], day).column()).select("id")
    assert sorted(r[0] for r in union.collect()) == sorted(r[0] for r in whole.collect())


def test_day_pattern_selects_whole_day(spark):
    files = read_table(spark, data_dir("sf0.01"), "monitored_files")
    got = filter_pattern_window(files, "file_day", "yyyyMMdd", "2024051014").count()
    assert got == files.where(F.col("file_day") == "20240510").count()


def test_hour_filters_reach_the_parquet_scan(spark):
    files = read_table(spark, data_dir("sf0.01"), "monitored_files")
    plan = filter_hours(files, FILE_TIME_COLUMNS, ["2024051014"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "update_time" in plan.split("PushedFilters")[1]
    assert "create_time" in plan.split("PushedFilters")[1]


def test_no_job_plan_runs_python(spark):
    d = data_dir("sf0.001")
    for job in [source_checks.derive_dt, source_checks.format_update_times, source_checks.validate_time_text,
                source_checks.time_encoding_profile, source_checks.hourly_batch_sizes]:
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
