"""Streaming ingest: exactly-once landing, replayed micro-batches, lateness boundaries."""

from __future__ import annotations

import datetime as dt
import os
import re

from tidemill.jobs.common import FILE_TIME_COLUMNS
from tidemill.jobs.loads import MONITORED_FILES_SCHEMA
from tidemill.operators.shape import day_partition, has_day_partition
from tidemill.streaming.files import FileIngestPaths, landing_projection, read_landing, read_quarantine, run_ingest_once

HOUR = 1715349600000  # 2024-05-10 14:00 UTC
T0 = dt.datetime(2024, 5, 10, 14, 0, 0)


def _event(seq, op, ms, id_, received, status="DONE"):
    """A change event made up for the test."""
    return (seq, "s0", "mysql-bin.000001", seq * 100, op, ms, id_, 7, status if op != "DELETE" else None,
            10 if op != "DELETE" else None, ms if op != "DELETE" else None, received)


def test_file_ingest_lands_and_quarantines_once(spark, tmp_path):
    root = str(tmp_path)
    paths = FileIngestPaths(f"{root}/watch", f"{root}/landing", f"{root}/quarantine", f"{root}/ck")
    # invented rows: two placeable, one without a usable time
    base = ("h", "/p", 1, "DONE", "c", None, None, "20240510", None, None)
    rows = [(1, 7, *base[:5], "2024-05-10-14", None, *base[7:]),
            (2, 7, *base[:5], None, HOUR, *base[7:]),
            (3, 7, *base[:5], "2024-5-10-14", None, *base[7:])]
    spark.createDataFrame(rows[:2], MONITORED_FILES_SCHEMA).coalesce(1).write.parquet(f"{paths.watch}/a")
    run_ingest_once(spark, paths, MONITORED_FILES_SCHEMA, FILE_TIME_COLUMNS)
    spark.createDataFrame(rows[2:], MONITORED_FILES_SCHEMA).coalesce(1).write.parquet(f"{paths.watch}/b")
    run_ingest_once(spark, paths, MONITORED_FILES_SCHEMA, FILE_TIME_COLUMNS)
    run_ingest_once(spark, paths, MONITORED_FILES_SCHEMA, FILE_TIME_COLUMNS)
    landed = sorted((r["id"], r["dt"]) for r in read_landing(spark, paths.landing, MONITORED_FILES_SCHEMA).collect())
    assert landed == [("1", 20240510), ("2", 20240510)]
    quarantined = [(r["id"], r["reason"]) for r in read_quarantine(spark, paths.quarantine, MONITORED_FILES_SCHEMA).collect()]
    assert quarantined == [(3, "bad_create_time")]


def test_code_of_the_file_landing_is_short_enough_to_be_compiled(spark, tmp_path):
    spark.createDataFrame([], MONITORED_FILES_SCHEMA).write.parquet(str(tmp_path / "files"))
    landing = landing_projection(spark.read.parquet(str(tmp_path / "files")), FILE_TIME_COLUMNS)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", landing._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) < 8000        # the JVM only interprets longer methods


def test_day_filter_agrees_with_the_day(spark):
    # times made up for the test: usable, unusable and missing ones in both columns
    texts, numbers = ["2024-05-10-14", "2024-02-30-01", "2024-5-1-3", None], [HOUR, HOUR // 1000, 10 ** 17, -5, None]
    rows = spark.createDataFrame([(c, u) for c in texts for u in numbers], "create_time string, update_time long")
    got = rows.select("*", day_partition(FILE_TIME_COLUMNS).alias("dt"), has_day_partition(FILE_TIME_COLUMNS).alias("has")).collect()
    days = {HOUR: 20240510, HOUR // 1000: 20240510, 10 ** 17: None, -5: 19691231}
    for r in got:
        own = days[r["update_time"]] if r["update_time"] is not None else (20240510 if r["create_time"] == texts[0] else None)
        assert (r["dt"], r["has"]) == (own, own is not None)
