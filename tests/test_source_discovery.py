"""Finding out how an undocumented table can be read: time patterns and ranges of text keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from tidemill.functions.times import TimeColumn
from tidemill.jobs import loads, source_checks
from tidemill.jobs.common import FILE_TIME_COLUMNS, LANDING_TABLE, UPDATE_TIME, landing_with_history, make_target, new_database, read_table, source
from tidemill.operators.column_profiles import _look, column_profiles, shifted_columns
from tidemill.operators.shape import SchemaMismatch
from tidemill.operators.text_ranges import text_key_ranges
from tidemill.operators.time_patterns import as_time_columns, time_patterns
from tidemill.plans.loads import incremental_load
from tidemill.sources import TableSource

# Made-up values, with the pattern and time that each stands for.
TIMES = [
    ("20240229", "yyyyMMdd", (2024, 2, 29)), ("2024022923", "yyyyMMddHH", (2024, 2, 29, 23)), ("20240229235958", "yyyyMMddHHmmss", (2024, 2, 29, 23, 59, 58)),
    ("2024-2-29", "yyyy-M-d", (2024, 2, 29)), ("2024/12/31 7:05", "yyyy/M/d H:m", (2024, 12, 31, 7, 5)), ("2024.12.31.07", "yyyy.MM.dd.HH", (2024, 12, 31, 7)),
    ("2099-12-31 23:59:59.5", "yyyy-MM-dd HH:mm:ss.S", (2099, 12, 31, 23, 59, 59, 500000)), ("2000:01:01:00:00:00.000001", "yyyy:MM:dd:HH:mm:ss.SSSSSS", (2000, 1, 1, 0, 0, 0, 1)),
]
NO_TIMES = ["2023-02-29", "20230229", "2024-01-01-24", "2024-01-01 00:60", "2024-01-01 00:00:60", "1999-01-01", "2100-01-01", "2024-1", "2024", "202401", "2024-01-01 ",
            "2024-01-01T00", "20240101 10", "2024-0101", "2024-01-01 10:00:00.1234567", "\u0662024-01-01", "202401011", "2024-00-01", "", None, "2024-01-01\n"]


def test_every_form_of_time_is_recognised(spark):
    rows = [(text, 5) for text, _, _ in TIMES] + [(text, 5) for text in NO_TIMES]
    got = {r["pattern"]: r for r in time_patterns(spark.createDataFrame(rows, "t string, n int")).collect()}
    assert {p: r["first_time"] for p, r in got.items()} == {p: dt.datetime(*at) for _, p, at in TIMES}
    assert {r["n_rows"] for r in got.values()} == {1} and {r["column_name"] for r in got.values()} == {"t"}
    assert time_patterns(spark.range(3)).collect() == []


def test_each_value_is_matched_once(spark):
    found = time_patterns(spark.createDataFrame([("20240229",)], "t string").repartition(2))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("(20[0-9]{2})") == 2        # either form of time


def test_looks_tell_all_kinds_of_characters_apart(spark):
    texts = ["", "7", "a", "A", "é", "/", "-", ".", ":", "_", " ", "aé", "\n"]
    looks = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(_look(F.col("t"))).collect()]
    assert looks == ["0", *[f"1|{i}" for i in range(10)], "2|1|3", "1"]
    assert str(_look(F.col("t"))).upper().count("RLIKE") <= 3


def test_found_patterns_load_the_same_rows(spark):
    d = data_dir("sf0.01")
    found = as_time_columns(time_patterns(read_table(spark, d, "monitored_files")), "create_time")
    assert len(found) == 3 and all(isinstance(c, TimeColumn) for c in found)
    target = make_target(spark, d, new_database(spark), LANDING_TABLE)
    incremental_load(spark, source(d, "monitored_files"), target, (*found, UPDATE_TIME), write="replace", hours=loads.ONE_WEEK)
    assert spark_rows(spark.table(target)) == spark_rows(loads.incremental_load_mixed_patterns(spark, d))


def lowest_first(key: tuple) -> list:
    return [(v is not None, v or "") for v in key]


def check_ranges(keys: list, ranges: list, parts: int = 16) -> None:
    """Ranges hold every key once, in order, and none with several keys has over twice the average."""
    assert len(ranges) == min(parts, len(set(keys)))
    for r, after in zip(ranges, [*ranges[1:], None]):
        inside = [k for k in keys if lowest_first(r[0]) <= lowest_first(k) <= lowest_first(r[1])]
        assert len(inside) == r[2] and r[0] in inside and r[1] in inside
        assert r[0] == r[1] or len(inside) <= -(-2 * len(keys) // parts)
        assert after is None or lowest_first(r[1]) < lowest_first(after[0])
    assert sum(r[2] for r in ranges) == len(keys)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ranges_of_the_source_table(spark, folder):
    keys = [tuple(r) for r in read_table(spark, data_dir(folder), "monitored_files").select("host", "file_path").collect()]
    got = sorted(source_checks.text_key_ranges(spark, data_dir(folder)).collect())
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    check_ranges(keys, [((r[1], r[2]), (r[3], r[4]), r[5]) for r in got])


# Keys made up for the test: quotes, backslashes, nulls beside empty texts, frequent keys and few keys.
KEY_SETS = {
    "odd texts": [(h, p) for h in (None, "", "it's", "a\\b", "a\\'b", "é", "\U0001F600", "\uffff") for p in (None, "", "x'", "\\", "z")],
    "frequent keys": [("h", str(i % 300)) for i in range(3000)] + [("h", "150")] * 3000 + [(None, None)] * 2000 + [("h", "151")] * 900,
    "few keys": [("a", None)] * 50 + [("a", "")] * 3 + [("b", "x")], "one key": [(None, None)] * 5, "none": [],
}


@pytest.mark.parametrize("name", KEY_SETS)
def test_ranges_read_every_row_once(spark, name):
    keys = KEY_SETS[name]
    df = spark.createDataFrame(keys, "h string, p string")
    ranges = text_key_ranges(df, ["h", "p"])
    check_ranges(keys, [(r.first, r.last, r.n_rows) for r in ranges])
    df.createOrReplaceTempView("keyed_by_text")
    if ranges:
        read = TableSource(table="keyed_by_text").slices(spark, ranges)
        assert sorted((tuple(r) for r in read.collect()), key=lowest_first) == sorted(keys, key=lowest_first)


def test_a_load_with_exchanged_columns_stops(spark):
    d = data_dir("sf0.001")
    files = read_table(spark, d, "monitored_files")
    target = landing_with_history(spark, d, new_database(spark))
    before = spark_rows(spark.table(target))
    swapped = files.select([F.col({"host": "status", "status": "host"}.get(c, c)).alias(c) for c in files.columns])
    swapped.createOrReplaceTempView("swapped_files")
    load = lambda src: incremental_load(spark, src, target, FILE_TIME_COLUMNS, write="merge", keys=["id"], hours=loads.ONE_DAY, check_columns=True)
    with pytest.raises(SchemaMismatch, match="'host', 'status'"):
        load(TableSource(table="swapped_files"))
    assert spark_rows(spark.table(target)) == before
    assert load(source(d, "monitored_files")).n_rows > 0


def test_columns_without_values_are_never_suspect(spark):
    rows = [(f"host-{i}", "DONE", None) for i in range(50)]
    target = column_profiles(spark.createDataFrame(rows, "a string, b string, c string"))
    assert shifted_columns(column_profiles(spark.createDataFrame([(b, a, "host-1") for a, b, _ in rows], "a string, b string, c string")), target) == [0, 1]
    assert shifted_columns(column_profiles(spark.createDataFrame([(None, a, "DONE") for a, _, _ in rows], "a string, b string, c string")), target) == [1]
    assert shifted_columns(column_profiles(spark.range(0).selectExpr("'x' a", "'y' b", "'z' c")), target) == []
