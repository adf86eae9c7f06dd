"""JDBC source logic that needs no database: quoting, options, slice SQL and balanced ranges.

Reads against a live database are not run here: the tests start no database.
"""

from __future__ import annotations

import bisect
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemill.functions.times import TimeColumn
from tidemill.jobs.common import FILE_TIME_COLUMNS
from tidemill.operators.windows import hour_slice_predicates, hours_predicate
from tidemill.sources import JdbcTable, jdbc_predicate_scan, jdbc_range_scan
from tidemill.sources.jdbc import balanced_ranges


def test_credentials_stay_out_of_repr():
    # a made-up password for the test
    src = JdbcTable(url="jdbc:mysql://db:3306/ops", table="t", options={"user": "u", "password": "not-a-real-secret"})
    assert "not-a-real-secret" not in repr(src) and "not-a-real-secret" not in str(src)
    assert src.reader_options()["password"] == "not-a-real-secret"
    assert src.reader_options()["fetchsize"] == "10000"


def test_identifiers_are_quoted_per_database():
    assert JdbcTable("jdbc:mysql://h/d", "t").quote("id") == "`id`"
    assert JdbcTable("jdbc:postgresql://h/d", "t").quote("id") == '"id"'
    assert JdbcTable("jdbc:mysql://h/d", "t").quote("a`b") == "`a``b`"


def test_window_predicates_render_as_database_sql():
    pred = hours_predicate(FILE_TIME_COLUMNS, ["2024051014"])
    sql = pred.sql(JdbcTable("jdbc:mysql://h/d", "t").quote)
    assert "`create_time` IN ('2024-05-10-14')" in sql
    assert "(`update_time` >= 1715349600000 AND `update_time` <= 1715353199999)" in sql
    assert "(`update_time` >= 1715349600 AND `update_time` <= 1715353199)" in sql
    slices = hour_slice_predicates([TimeColumn("create_time", "yyyy-MM-dd-HH"), TimeColumn("update_time", None, "ms")],
                                   ["2024051013", "2024051014", "2024051013"])
    assert len(slices) == 2
    assert "<= 1715349599000" in slices[0].sql() and "`create_time` IN ('2024-05-10-13')" in slices[0].sql()


def test_argument_checks_happen_before_any_read(spark):
    src = JdbcTable("jdbc:mysql://nowhere/none", "t")
    with pytest.raises(ValueError):
        jdbc_range_scan(spark, src, "id", 10, 1, 4)
    with pytest.raises(ValueError):
        jdbc_range_scan(spark, src, "id", 1, 10, 0)
    with pytest.raises(ValueError):
        jdbc_predicate_scan(spark, src, [])


def test_database_source_requests_the_right_reads(spark, monkeypatch):
    import tidemill.sources.base as base
    from tidemill.plans.loads import incremental_extract
    from tidemill.sources import DatabaseSource

    calls = {}
    empty = spark.createDataFrame([], "id bigint, create_time string, update_time bigint")

    def predicate_scan(_spark, _src, predicates):
        calls["predicates"] = list(predicates)
        return empty

    def bounds(_spark, _src, column, where=None):
        calls["bounds"] = (column, where)
        return spark.createDataFrame([(100, 900, 50)], "lo bigint, hi bigint, n_rows bigint")

    def range_scan(_spark, _src, column, lower, upper, n):
        calls["range"] = (column, lower, upper, n)
        return empty

    monkeypatch.setattr(base, "jdbc_predicate_scan", predicate_scan)
    monkeypatch.setattr(base, "jdbc_bounds", bounds)
    monkeypatch.setattr(base, "jdbc_range_scan", range_scan)
    src = DatabaseSource(JdbcTable("jdbc:mysql://h/d", "files"))
    tcs = [TimeColumn("create_time", "yyyy-MM-dd-HH"), TimeColumn("update_time", None, "ms")]

    _, n = incremental_extract(spark, src, tcs, hours=["2024051013", "2024051014"], overlap="repeat", end="last_second")
    assert n == 2 and len(calls["predicates"]) == 2
    assert "`create_time` IN ('2024-05-10-13')" in calls["predicates"][0]

    _, n = incremental_extract(spark, src, tcs, hours=["2024051014"], split=("id", 6))
    assert n == 6 and calls["range"] == ("id", 100, 900, 6)
    assert calls["bounds"][0] == "id" and "`update_time` >= 1715349600000" in calls["bounds"][1]


def _histogram_of(keys):
    keys = sorted(keys)

    def histogram(lo, hi, width):
        out = {}
        for k in keys[bisect.bisect_left(keys, lo):bisect.bisect_left(keys, hi)]:
            b = (k - lo) // width
            out[b] = out.get(b, 0) + 1
        return [(lo + b * width, min(lo + (b + 1) * width, hi), c) for b, c in out.items()]

    return histogram


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300),
       st.integers(min_value=1, max_value=20), st.integers(min_value=2, max_value=64))
def test_balanced_ranges_cover_every_key_once(keys, n, fanout):
    from collections import Counter

    lo, hi = min(keys), max(keys)
    ranges = balanced_ranges(lo, hi, len(keys), n, _histogram_of(keys), fanout)
    assert ranges[0][0] == lo and ranges[-1][1] == hi + 1
    assert all(a[0] < a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    sizes = [sum(1 for k in keys if a <= k < b) for a, b in ranges]
    assert sum(sizes) == len(keys)
    target = -(-len(keys) // n)
    assert max(sizes) <= 2 * target + max(Counter(keys).values())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_balanced_ranges_on_skewed_keys(seed):
    rng = random.Random(seed)
    # made-up skewed keys: a dense block, a far block and a hot single key
    keys = [rng.randint(0, 5000) for _ in range(3000)] + [8_600_000_000 + rng.randint(0, 900) for _ in range(300)]
    keys += [77] * 400
    lo, hi, n = min(keys), max(keys), 8
    ranges = balanced_ranges(lo, hi, len(keys), n, _histogram_of(keys), fanout=64)
    assert ranges[0][0] == lo and ranges[-1][1] == hi + 1
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    sizes = [sum(1 for k in keys if a <= k < b) for a, b in ranges]
    assert sum(sizes) == len(keys)
    target = -(-len(keys) // n)
    assert max(sizes) <= target + 400
    assert len(ranges) <= n + 1
