"""Status periods, landing cleanup, frequent ids, and time columns of every kind, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from tidemill.functions.times import TimeColumn, compile_pattern, parse_local
from tidemill.jobs import loads
from tidemill.jobs.common import landing_with_history, new_database
from tidemill.operators.landing import stale_ids
from tidemill.operators.shape import day_partition
from tidemill.operators.windows import filter_hours, hours_predicate
from tidemill.plans.cleanup import clean_landing
from tidemill.session import session_conf


def _events(spark, rows):
    received = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(seq, op, seq * 10, id_, status, received) for seq, op, id_, status in rows],
                                 "log_seq bigint, op string, event_ms bigint, id bigint, status string, received_at timestamp")


def test_frequent_ids_are_dealt_to_groups_without_changing_counts(spark):
    landed = spark.createDataFrame([("1", "100000", 20240501), ("2", "3005", 20240501), ("3", None, 20240502)],
                                   "id string, update_time string, dt int")
    events = _events(spark, [(seq, "UPDATE", 1 if seq % 3 else 2, "A") for seq in range(1, 20_000)])
    plain = spark_rows(stale_ids(landed, events))
    assert [r[0] for r in plain] == ["1", "2"]
    assert spark_rows(stale_ids(landed, events, events_per_task=500)) == plain


def test_cleanup_rewrites_only_days_that_lose_rows_and_keeps_what_it_removes(spark):
    database = new_database(spark)
    table = landing_with_history(spark, data_dir("sf0.001"), database)
    columns = spark.table(table).columns
    row = lambda id_, update, day: tuple(id_ if c == "id" else update if c == "update_time" else day if c == "dt" else "x"
                                         for c in columns)
    rows = [row("1", "5", 20240501), row("1", "7", 20240502), row("1", "7", 20240502), row("2", "5", 20240502),
            row("3", "5", 20240503), row("4", "5", 20240504), row("01", "5", 20240505)]
    schema = spark.table(table).schema
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        spark.createDataFrame(rows, schema).write.insertInto(table, overwrite=True)
    files = lambda: {r[1] for r in spark.table(table).where("dt = 20240504").select("id", F.input_file_name()).collect()}
    before = files()
    ids = spark.createDataFrame([("1",), ("2",), ("4",)], "id string")
    assert clean_landing(spark, table, ids, f"{database}.removed") == 4
    spark.catalog.refreshTable(table)
    assert sorted((r["id"], r["update_time"], r["dt"]) for r in spark.table(table).collect()) == [
        ("1", "7", 20240502), ("2", "5", 20240502), ("4", "5", 20240504)]
    assert files() == before
    removed = spark.table(f"{database}.removed").select("id", "dt", "n_removed").collect()
    assert sorted(map(tuple, removed)) == [("01", 20240505, 1), ("1", 20240501, 1), ("1", 20240502, 1), ("3", 20240503, 1)]
    assert clean_landing(spark, table, ids, f"{database}.removed_again") == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dates_and_timestamps_select_hours_in_any_session_zone(spark, zone):
    rows = [(1, "2024-03-10", None), (2, None, "2024-03-10 02:30:00.5Z"), (3, None, "2024-03-10 02:59:59.999999Z"),
            (4, "2024-03-09", "2024-03-10 03:00:00Z"), (5, None, None)]
    columns = [TimeColumn("day", unit="date"), TimeColumn("at", unit="timestamp")]
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        df = (spark.createDataFrame(rows, "id int, day string, at string")
              .select("id", F.col("day").cast("date").alias("day"), F.col("at").cast("timestamp").alias("at")))
        got = filter_hours(df, columns, ["2024031002"]).select("id", day_partition(columns)).collect()
        closed = filter_hours(df, columns, ["2024031002"], end="last_second").select("id").collect()
    assert sorted(map(tuple, got)) == [(1, 20240310), (2, 20240310), (3, 20240310)]
    assert sorted(r[0] for r in closed) == [1, 2]


def test_task_load_is_the_same_in_any_session_zone(spark):
    here = spark_rows(loads.incremental_load_tasks(spark, data_dir("sf0.001")))
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert spark_rows(loads.incremental_load_tasks(spark, data_dir("sf0.001"))) == here
    assert len(here) > 0


def test_typed_columns_in_database_conditions():
    columns = [TimeColumn("day", unit="date"), TimeColumn("at", unit="timestamp")]
    assert hours_predicate(columns, ["2024051014", "2024051015"]).sql() == (
        "`day` IN (DATE '2024-05-10') OR (`at` >= TIMESTAMP '2024-05-10 14:00:00' AND `at` < TIMESTAMP '2024-05-10 16:00:00')")
    with pytest.raises(ValueError, match="conditions"):
        hours_predicate([TimeColumn("t", "yyyy-M-d-H")], ["2024051014"]).sql()


@pytest.mark.parametrize("pattern,inside,outside", [
    ("yyyy-MM-dd'T'HH:mm:ss", ["2024-05-10T14:59:59"], ["2024-05-10T15:00:00"]),
    ("yyyy-MM-dd HH:mm:ss.SSS", ["2024-05-10 14:59:59.500"], ["2024-05-10 15:00:00.000"]),
    ("yyyy-M-d-H", ["2024-5-10-14", "2024-05-10-14"], ["2024-5-10-4", "2024-5-10-14 ", "24-5-10-14"]),
    ("mm:HH dd.MM.yyyy", ["30:14 10.05.2024"], ["14:30 10.05.2024", "30:14 11.05.2024"]),
    ("d.M.yyyy", ["10.5.2024"], ["11.5.2024"]),
])
def test_text_patterns_select_their_hour(spark, pattern, inside, outside):
    df = spark.createDataFrame([(t,) for t in inside + outside + [None]], "t string")
    got = filter_hours(df, [TimeColumn("t", pattern)], ["2024051014"]).collect()
    assert sorted(r[0] for r in got) == sorted(inside)


def test_pattern_tokens(spark):
    assert compile_pattern("yyyy''MM") == [("field", "year", 4), ("literal", "'", 1), ("field", "month", 2)]
    assert compile_pattern("yyyyMd") is None and compile_pattern("yyyy'T") is None and compile_pattern("MMM") is None
    text = spark.range(1).select(parse_local(F.lit("2024-5-9 o'clock 7"), "yyyy-M-d 'o''clock' H").cast("string"))
    assert text.first()[0] == "2024-05-09 07:00:00"
