"""Landing-table audits on small rows built by the test, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemill.functions.times import TimeColumn
from tidemill.operators.landing import (
    duplicate_ids,
    latest_versions,
    reconcile,
    snapshot_diff,
    stale_ids,
    to_typed,
    version_lag,
)

LANDED = "id string, v string, update_time string, dt int"
SOURCE = "id bigint, v string, update_time bigint"


def _landed(spark, rows):
    # made-up landed rows for the test
    return spark.createDataFrame(rows, LANDED)


def test_latest_version_prefers_day_then_integer_time(spark):
    rows = [("1", "a", "200", 20240101), ("1", "b", "100", 20240102), ("1", "c", "x9", 20240102),
            ("2", "a", None, 20240101), ("2", "b", "5", 20240101), ("2", "b", "5", 20240101),
            ("3", "a", "1700000000", 20240101), ("3", "b", "+5", 20240101)]
    got = {r["id"]: r["v"] for r in latest_versions(_landed(spark, rows)).collect()}
    assert got == {"1": "b", "2": "b", "3": "a"}


def test_duplicate_ids_ignore_repeats_within_a_day(spark):
    rows = [("1", "a", "1", 20240101), ("1", "a", "1", 20240101), ("2", "a", "1", 20240101),
            ("2", "a", "1", 20240103), ("2", "b", "1", 20240102)]
    got = [tuple(r) for r in duplicate_ids(_landed(spark, rows)).collect()]
    assert got == [("2", 3, 20240101, 20240103)]


def test_to_typed_flags_text_that_does_not_convert(spark):
    rows = [("1", "a", " 5", 1), ("x", "b", "7", 2), (None, "c", None, 3), ("-4", "d", "99999999999999999999", 4)]
    out = {r["v"]: (r["id"], r["update_time"], r["bad_cast"]) for r in
           to_typed(_landed(spark, rows), {"id": "bigint", "update_time": "bigint"}).collect()}
    assert out == {"a": (1, None, True), "b": (None, 7, True), "c": (None, None, False), "d": (-4, None, True)}


def test_reconcile_counts_both_sides_per_day(spark):
    source = spark.createDataFrame([(1, "a", 1704844800000), (2, "a", 1704844800000), (3, "a", None)], SOURCE)
    landed = _landed(spark, [("1", "a", "1", 20240110), ("1", "a", "1", 20240110), ("9", "a", "1", 20240110),
                             ("2", "a", "1", 20240111)])
    got = {r["dt"]: tuple(r)[1:] for r in reconcile(source, landed, [TimeColumn("update_time")]).collect()}
    assert got == {20240110: (2, 2, 1, 1), 20240111: (0, 1, 0, 1)}


def test_snapshot_diff_kinds(spark):
    source = spark.createDataFrame([(1, "a", 5), (2, "B", 5), (3, "a", None)], SOURCE)
    landed = _landed(spark, [("1", "a", "5", 1), ("2", "b", "5", 1), ("3", "a", None, 1), ("4", "a", "5", 1)])
    # project the landed rows to the source's columns (dt dropped by the diff)
    got = {r["id"]: r["change_type"] for r in snapshot_diff(source, landed).collect()}
    assert got == {"2": "updated", "4": "deleted"}
    fresh = spark.createDataFrame([(5, "a", 1)], SOURCE)
    assert {r["id"]: r["change_type"] for r in snapshot_diff(fresh.unionByName(source), landed).collect()}["5"] \
        == "inserted"


def test_stale_ids_count_events_once_after_the_landed_instant(spark):
    landed = _landed(spark, [("1", "a", "1704844800", 20240110), ("2", "a", "abc", 20240110)])
    schema = ("log_seq bigint, shard string, log_file string, log_pos bigint, op string, event_ms bigint, "
              "id bigint, task_id bigint, status string, file_size bigint, update_time bigint")
    # made-up events: seq 1 twice (a copy), seq 2 at the landed instant, seq 3 for a row without a time
    rows = [(1, "s", "f", 1, "UPDATE", 1704844800001, 1, 1, "x", 1, 1),
            (1, "s", "f", 1, "UPDATE", 1704844800001, 1, 1, "x", 1, 1),
            (2, "s", "f", 2, "UPDATE", 1704844800000, 1, 1, "x", 1, 1),
            (3, "s", "f", 3, "UPDATE", 9, 2, 1, "x", 1, 1)]
    events = (spark.createDataFrame(rows, schema)
                   .withColumn("received_at", F.lit("2024-01-10 00:00:00").cast("timestamp")))
    got = [tuple(r) for r in stale_ids(landed, events).collect()]
    assert got == [("1", 20240110, 1, 1704844800001)]


def test_version_lag_per_day(spark):
    source = spark.createDataFrame([(1, "a", 1704844805000), (2, "a", 1704844800), (3, "a", None)], SOURCE)
    landed = _landed(spark, [("1", "a", "1704844800", 20240110), ("2", "a", "1704844800000", 20240110),
                             ("3", "a", "1", 20240110)])
    got = [tuple(r) for r in version_lag(landed, source, F.when(F.length(F.col("update_time").cast("string")) == 10,
                                                                 F.col("update_time") * 1000)
                                         .otherwise(F.col("update_time"))).collect()]
    assert got == [(20240110, 2, 1, 5000)]
