"""Time encodings: epoch units, strict patterns, zones, and round trips."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemill.functions import times as T
from tidemill.session import session_conf

EPOCH_DAYS = [
    (1499702400, "20170710"),
    (1499702400000, "20170710"),
    (999999999, "19700112"),
    (1000000000, "20010909"),
    (9999999999, "22861120"),
    (10000000000, "19700426"),
    (-100000000, "19661031"),
    (None, None),
]

TEXTS = [
    ("2024-01-10-07", "yyyy-MM-dd-HH", "2024-01-10 07:00:00"),
    ("20240110075959", "yyyyMMddHHmmss", "2024-01-10 07:59:59"),
    ("2024011024", "yyyyMMddHH", None),
    ("2024023007", "yyyyMMddHH", None),
    ("2024-1-5-7", "yyyy-MM-dd-HH", None),
    ("2024-01-10 07:00:00.0", "yyyy-MM-dd HH:mm:ss", None),
    (" 2024-01-10-07", "yyyy-MM-dd-HH", None),
    ("0000-00-00-00", "yyyy-MM-dd-HH", None),
    ("20240510145960", "yyyyMMddHHmmss", None),
    ("20240510146000", "yyyyMMddHHmmss", None),
    ("20240229235959", "yyyyMMddHHmmss", "2024-02-29 23:59:59"),
    ("20230229000000", "yyyyMMddHHmmss", None),
]


def test_epoch_auto_unit_days(spark):
    df = spark.createDataFrame([(v,) for v, _ in EPOCH_DAYS], "v bigint")
    got = [r[0] for r in df.select(T.format_epoch("v", "yyyyMMdd")).collect()]
    assert got == [d for _, d in EPOCH_DAYS]


def test_seconds_value_in_shanghai(spark):
    df = spark.createDataFrame([(1499702400,)], "v bigint")
    assert df.select(T.format_epoch("v", "yyyyMMdd", tz="Asia/Shanghai")).first()[0] == "20170711"


@pytest.mark.parametrize("text,pattern,expected", TEXTS)
def test_strict_parse(spark, text, pattern, expected):
    got = spark.createDataFrame([(text,)], "s string").select(T.parse_local("s", pattern).cast("string")).first()[0]
    assert got == expected


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(v,) for v, _ in EPOCH_DAYS] + [(1710054000000,), (1710039600000,)], "v bigint")
    text = spark.createDataFrame([("2024-03-10-02",), ("2024-11-03-01",)], "s string")

    def run():
        a = [tuple(r) for r in df.select(T.ms_to_day(T.epoch_ms("v"), "Asia/Shanghai"),
                                        T.format_epoch("v", "yyyyMMddHHmmss"),
                                        T.format_epoch("v", "yyyy-MM-dd HH", tz="America/New_York")).collect()]
        b = [tuple(r) for r in text.select(T.text_to_ms("s", "yyyy-MM-dd-HH"),
                                          T.text_day("s", "yyyy-MM-dd-HH")).collect()]
        return a, b

    utc = run()
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        ny = run()
    with session_conf(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        kolkata = run()
    assert utc == ny == kolkata


def test_hour_window_and_bad_hours():
    assert T.hour_window_ms("2024051014") == (1715349600000, 1715353200000)
    assert T.hour_window_ms("2024051000", "Asia/Shanghai") == (1715270400000, 1715274000000)
    for bad in ["2024051024", "2024023007", " 2024051000", "", "202405100", "2024-05-10"]:
        with pytest.raises(ValueError):
            T.parse_hour(bad)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-2_000_000_000_000, max_value=4_000_000_000_000), min_size=1, max_size=40))
def test_format_then_parse_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    text = T.format_epoch(F.col("v"), "yyyy-MM-dd HH:mm:ss.SSS", unit="ms")
    back = T.text_to_ms(text, "yyyy-MM-dd HH:mm:ss.SSS")
    rows = df.select("v", text.alias("t"), back.alias("b")).collect()
    for r in rows:
        want = datetime.fromtimestamp(r["v"] / 1000, tz=timezone.utc)
        assert r["t"].startswith(want.strftime("%Y-%m-%d %H:%M:%S"))
        assert r["b"] == r["v"]
