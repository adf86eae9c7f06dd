"""Laws the loads must obey, checked on random inputs against brute force."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from tidemill.jobs.common import FILE_TIME_COLUMNS, read_table
from tidemill.operators.windows import filter_hours, union_slices

HOURS = st.lists(st.tuples(st.integers(min_value=1, max_value=28), st.integers(min_value=0, max_value=23)),
                 min_size=1, max_size=6)


def _hour_text(day, hour):
    return f"202405{day:02d}{hour:02d}"


@settings(max_examples=6, deadline=None)
@given(HOURS)
def test_merged_filter_equals_distinct_union_of_single_hours(spark, hours):
    files = read_table(spark, data_dir("sf0.001"), "monitored_files")
    texts = sorted({_hour_text(d, h) for d, h in hours})
    merged = sorted(r[0] for r in filter_hours(files, FILE_TIME_COLUMNS, texts).select("id").collect())
    singles = set()
    for t in texts:
        singles |= {r[0] for r in filter_hours(files, FILE_TIME_COLUMNS, [t]).select("id").collect()}
    assert merged == sorted(singles)


@settings(max_examples=6, deadline=None)
@given(HOURS)
def test_repeat_mode_equals_union_all_of_single_hour_slices(spark, hours):
    files = read_table(spark, data_dir("sf0.001"), "monitored_files")
    texts = [_hour_text(d, h) for d, h in hours]
    sliced = filter_hours(files, FILE_TIME_COLUMNS, texts, end="last_second", overlap="repeat")
    got = sorted(r[0] for r in sliced.select("id").collect())
    want = []
    for t in sorted(set(texts)):
        want += [r[0] for r in filter_hours(files, FILE_TIME_COLUMNS, [t], end="last_second").select("id").collect()]
    assert got == sorted(want)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=4))
def test_union_slices_equals_union_all(spark, cuts):
    df = spark.createDataFrame([(i, None if i % 7 == 0 else i % 5) for i in range(-20, 20)], "k int, v int")
    conds = [F.col("v") > c for c in cuts]
    got = sorted(tuple(r) for r in union_slices(df, conds).collect())
    want = []
    for c in conds:
        want += [tuple(r) for r in df.where(c).collect()]
    assert got == sorted(want)
