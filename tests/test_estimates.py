"""Jobs whose results are estimates or plans, checked against brute-force answers."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemill.functions.times import epoch_ms, text_to_ms
from tidemill.jobs import landing_checks, source_checks
from tidemill.jobs.common import read_table
from tidemill.operators.splits import adaptive_key_ranges


def _brute_force_ranges(ids, parts=16):
    n = len(ids)
    limit = math.ceil(n / parts)
    ids = sorted(ids)

    def count(lo, hi):
        import bisect
        return bisect.bisect_left(ids, hi) - bisect.bisect_left(ids, lo)

    out, todo = [], [(ids[0], ids[-1] + 1)]
    while todo:
        lo, hi = todo.pop()
        c = count(lo, hi)
        if c > limit and hi - lo > 1:
            mid = lo + (hi - lo) // 2
            todo += [(lo, mid), (mid, hi)]
        else:
            out.append((lo, hi, c))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adaptive_ranges_equal_brute_force(spark, folder):
    d = data_dir(folder)
    ids = [i for i in pq.read_table(f"{d}/monitored_files.parquet", columns=["id"]).column("id").to_pylist()
           if i is not None]
    got = sorted(tuple(r) for r in source_checks.adaptive_key_ranges(spark, d).collect())
    assert got == _brute_force_ranges(ids)
    assert sum(r[2] for r in got) == len(ids)


def test_adaptive_ranges_on_a_hot_block(spark):
    keys = list(range(0, 50)) + [10**12 + i for i in range(3000)] + [2 * 10**12]
    df = spark.createDataFrame([(k,) for k in keys], "id bigint")
    got = sorted(tuple(r) for r in adaptive_key_ranges(df, "id", parts=16, depth=3).collect())
    assert got == _brute_force_ranges(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_points_are_near_equal(spark, folder):
    d = data_dir(folder)
    n = read_table(spark, d, "monitored_files").count()
    rows = sorted(tuple(r) for r in source_checks.approx_split_points(spark, d).collect())
    assert [r[0] for r in rows] == list(range(1, 17))
    assert rows[0][1] is None and rows[-1][2] is None
    for a, b in zip(rows, rows[1:]):
        assert a[2] == b[1]
    assert all(rows[i][1] < rows[i + 1][1] for i in range(1, 15))
    assert sum(r[3] for r in rows) == n
    for r in rows:
        assert math.floor(n / 16 - 0.01 * n) <= r[3] <= math.ceil(n / 16 + 0.01 * n)


def test_distinct_id_estimates_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in read_table(spark, d, "landed_files").where(F.col("id").isNotNull())
             .groupBy("dt").agg(F.count_distinct("id")).collect()}
    got = {r["dt"]: r["approx_ids"] for r in landing_checks.approx_distinct_ids_per_dt(spark, d).collect()}
    assert set(got) == set(exact)
    for dt, n in exact.items():
        assert abs(got[dt] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_quantiles_rank_error(spark, folder):
    d = data_dir(folder)
    files = read_table(spark, d, "monitored_files")
    lags = (files.select(F.substring("create_time", 1, 10).alias("day"),
                         (epoch_ms("update_time") - text_to_ms("create_time", "yyyy-MM-dd-HH")).alias("lag"))
                 .where(F.col("lag").isNotNull()).collect())
    by_day = {}
    for r in lags:
        by_day.setdefault(int(r["day"].replace("-", "")), []).append(r["lag"])
    got = {r["create_day"]: r for r in source_checks.update_lag_quantiles(spark, d).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["n_rows"] == n
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[day][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
