"""Fingerprints of row sets, verified writes, and differences found range by range."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, read_counter, spark_rows
from tidemill.jobs.common import read_table
from tidemill.operators import ranges
from tidemill.operators.contents import ContentMismatch, contents, partition_fingerprints, verified_write
from tidemill.operators.landing import snapshot_diff
from tidemill.operators.ranges import diff_by_ranges, differing_ranges, joined_up

ROWS = [("a", "b", 1), ("a", None, 1), ("", "b", 1), ("Été", "x", 1), ("a", "b", 1)]
# Each one alters the rows in one way that must show; made up for the test.
ALTERED = {
    "value": [("a", "c", 1), *ROWS[1:]], "columns exchanged": [("b", "a", 1), *ROWS[1:]], "null moved": [ROWS[0], (None, "a", 1), *ROWS[2:]],
    "rows exchanged": [("a", None, 1), ("a", "b", 1), ("", "x", 1), ("Été", "b", 1), ("a", "b", 1)], "null for empty": [*ROWS[:2], (None, "b", 1), *ROWS[3:]],
    "case": [("A", "b", 1), *ROWS[1:]], "space": [("a ", "b", 1), *ROWS[1:]], "form": [*ROWS[:3], ("E\u0301té", "x", 1), ROWS[4]], "repeat": [*ROWS, ROWS[0]],
    "fewer": ROWS[:4],
}


def fingerprints(spark, rows):
    df = spark.createDataFrame(rows, "x string, y string, dt int")
    return {r["fingerprint"] for r in partition_fingerprints(df).collect()}


def test_fingerprints_tell_contents_apart(spark):
    seen = fingerprints(spark, ROWS)
    assert len(seen) == 1 and seen == fingerprints(spark, ROWS[::-1]) == fingerprints(spark, [(x, y, 7) for x, y, _ in ROWS])
    for what, rows in ALTERED.items():
        assert fingerprints(spark, rows) != seen, what


def test_fingerprints_of_every_day(spark):
    landed = read_table(spark, data_dir("odd"), "landed_files")
    got = {r["dt"]: r["n_rows"] for r in partition_fingerprints(landed.repartition(5)).collect()}
    assert got == {r["dt"]: r["count"] for r in landed.groupBy("dt").count().collect()}


def test_one_changed_value_fails_a_verified_write(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "cast(id * 3 as string) v")
    path = lambda name: str(tmp_path / name)
    assert verified_write(rows, lambda df: df.write.parquet(path("same")), lambda: spark.read.parquet(path("same"))) == 1000
    changed = F.when(F.col("id") == 500, F.lit("1501")).otherwise(F.col("v"))
    with pytest.raises(ContentMismatch, match="some values differ"):
        verified_write(rows, lambda df: df.withColumn("v", changed).write.parquet(path("other")), lambda: spark.read.parquet(path("other")))
    with pytest.raises(ContentMismatch, match="1000 rows were written but the table holds 999"):
        verified_write(rows, lambda df: df.write.parquet(path("fewer")), lambda: spark.read.parquet(path("fewer")).where("id > 0"))
    assert contents(rows.where("false"))[0] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("rows_per_range", [10, 10_000])
def test_range_differences_equal_the_full_comparison(spark, folder, rows_per_range):
    source, landed = (read_table(spark, data_dir(folder), t) for t in ("monitored_files", "landed_files"))
    assert spark_rows(diff_by_ranges(source, landed, rows_per_range=rows_per_range)) == spark_rows(snapshot_diff(source, landed))


def test_only_differing_ranges_are_compared(spark, tmp_path, monkeypatch):
    source = spark.range(200_000).selectExpr("id * 5 as id", "cast(id % 97 as string) as update_time")
    source.repartitionByRange(20, "id").write.parquet(str(tmp_path / "source"))
    source = spark.read.parquet(str(tmp_path / "source"))
    landed = source.selectExpr("cast(id as string) id", "CASE id WHEN 500 THEN 'x' WHEN 700000 THEN NULL ELSE update_time END update_time", "1 dt").where("id <> '705'")
    found = differing_ranges(source, landed, rows_per_range=100)
    assert sum(high - low + 1 for low, high in found) < 10_000 and all(any(a <= i <= b for a, b in found) for i in (500, 700_000, 705))
    read = source.where(ranges.within(F.col("id"), found))
    assert len({r[0] for r in read.select("_metadata.file_path").collect()}) == 2          # of 20 files
    extra = spark.createDataFrame([("007", "x", 1), (None, "y", 1)], "id string, update_time string, dt int")
    got = {tuple(r) for r in diff_by_ranges(source, landed.union(extra), rows_per_range=100).collect()}
    assert got == {("500", "updated"), ("700000", "updated"), ("705", "inserted"), ("007", "deleted"), (None, "deleted")}
    assert differing_ranges(source, source.selectExpr("cast(id as string) id", "update_time", "1 dt")) == []
    monkeypatch.setattr(ranges, "MOST_RANGES", 1)
    assert {tuple(r) for r in diff_by_ranges(source, landed, rows_per_range=100).collect()} == {("500", "updated"), ("700000", "updated"), ("705", "inserted")}


def test_a_gap_in_the_keys_takes_no_further_reads(spark):
    jump = 10 ** 12
    rows = spark.range(2000).selectExpr(f"id % 1000 + id div 1000 * {jump} as id", "'x' as update_time")
    landed = rows.selectExpr("cast(id as string) id", "IF(id % 50 = 7, NULL, update_time) update_time", "1 dt")
    source, read = read_counter(rows)
    found = differing_ranges(source, landed, rows_per_range=100)
    assert read.value == 3 * 2000               # the bounds, and two rounds of sums
    assert all(any(a <= i + start <= b for a, b in found) for i in range(7, 1000, 50) for start in (0, jump))
    assert sum(b - a + 1 for a, b in found) < 1000
    hot = spark.range(500).selectExpr("'7' id", "cast(id as string) update_time", "1 dt")       # one key that no split makes smaller
    assert any(a <= 7 <= b for a, b in differing_ranges(rows, landed.union(hot), rows_per_range=100))


def test_joined_ranges_close_the_smallest_gaps():
    assert joined_up([(0, 9), (2, 3), (20, 21)], 9) == [(0, 9), (20, 21)]
    assert joined_up([(0, 1), (2, 3), (10, 11), (14, 15), (99, 99)], 9) == [(0, 3), (10, 11), (14, 15), (99, 99)]
    assert joined_up([(0, 1), (10, 11), (14, 15), (99, 99)], 2) == [(0, 15), (99, 99)]
