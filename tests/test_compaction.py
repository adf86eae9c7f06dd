"""Compacted landing tables: the same rows in fewer files, and lookups that read little."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemill.plans import compaction
from tidemill.plans.compaction import compact_landing
from tidemill.sinks.tables import TableSpec, create_table, merge_partitions, overwrite_partitions

COLUMNS = "id string, note string, update_time string, dt int"
HOUR = 3_600_000


def landing(spark, tmp_path):
    name = f"default.c_{uuid.uuid4().hex[:8]}"
    return create_table(spark, name, TableSpec(tuple(tuple(c.split()) for c in COLUMNS.split(", ")), ("dt",)), str(tmp_path / name))


def test_compaction_keeps_rows_and_later_loads_go_on(spark, tmp_path):
    t = landing(spark, tmp_path)
    rows = [(str(i % 70), " edge ", str(1715299200000 + i * 997), 1 + i % 2) for i in range(200)] + [(None, None, "no time", 1), ("x", "", None, 2), ("x", "", None, 2)]
    for part in range(4):
        spark.createDataFrame(rows[part * 51:part * 51 + 51], COLUMNS).coalesce(1).write.insertInto(t)
    stored = lambda: sorted((tuple(r) for r in spark.table(t).collect()), key=repr)
    before = stored()
    report = {r["dt"]: (r["n_rows"], r["files_before"], r["files_after"], r["replaced"]) for r in compact_landing(spark, t).collect()}
    assert report == {1: (101, 4, 1, True), 2: (102, 4, 1, True)} and stored() == before == sorted(rows, key=repr)
    merge_partitions(spark.createDataFrame([("5", "merged", "1", 1)], COLUMNS), t, ["id"])
    overwrite_partitions(spark.createDataFrame([("6", "replaced", "1", 2)], COLUMNS), t)
    assert {r[1] for r in stored() if r[3] == 2} == {"replaced"} and [r for r in stored() if r[0] == "5"] == [("5", "merged", "1", 1)]
    assert [r["dt"] for r in compact_landing(spark, t, days=[2]).collect()] == [2] and compact_landing(spark, t, days=[9]).collect() == []


def test_days_whose_contents_would_change_keep_their_files(spark, tmp_path, monkeypatch):
    t = landing(spark, tmp_path)
    overwrite_partitions(spark.createDataFrame([("1", "a", "5", 1), ("2", "b", "6", 2)], COLUMNS), t)
    files = lambda: {r[0] for r in spark.table(t).select("_metadata.file_path").collect()}
    before, prints = files(), compaction.partition_fingerprints
    # a file that reads back differently, as a fault in the store would make it
    monkeypatch.setattr(compaction, "partition_fingerprints", lambda df, p: prints(
        df.withColumn("note", F.when(F.input_file_name().contains("_compacted") & (F.col("dt") == 2), "spoilt").otherwise(F.col("note"))), p))
    assert {r["dt"]: r["replaced"] for r in compact_landing(spark, t).collect()} == {1: True, 2: False}
    assert len(files() & before) == 1


def test_a_large_day_is_read_in_part(spark, tmp_path):
    """Ids grow with the time of day, but for late rows; a third of the times are in seconds."""
    t, start, n = landing(spark, tmp_path), 1715299200000, 1_000_000
    at = f"{start} + cast(if(id % 10 = 0, pmod(xxhash64(id), 86400000), id * 86.4) as bigint)"
    rows = spark.range(n).selectExpr("cast(8000000 + id as string) id", "sha2(cast(id as string), 256) note", f"cast(if(id % 3 = 0, ({at}) div 1000, {at}) as string) update_time", "1 dt")
    rows.repartition(6).write.insertInto(t)
    compact_landing(spark, t, file_bytes=30 << 20)
    files = [r[0][5:] for r in spark.table(t).select("_metadata.file_path").distinct().collect()]
    groups = [pq.ParquetFile(f).metadata.row_group(i) for f in files for i in range(pq.ParquetFile(f).metadata.num_row_groups)]
    total = sum(g.total_byte_size for g in groups)
    assert 1 < len(files) <= 6 and sum(g.num_rows for g in groups) == n

    def read(column, low, high):
        """The share of bytes in groups whose bounds do not rule the range out."""
        bounds = [(g.column(column).statistics, g.total_byte_size) for g in groups]
        return sum(size for s, size in bounds if s.min <= high and s.max >= low) / total

    for share in (0.01, 0.3, 0.77):
        some, hour = str(8_000_000 + int(n * share)), start + int(24 * share) * HOUR
        assert read(0, some, some) < 0.25
        assert read(2, str(hour // 1000), str(hour + HOUR)) < 0.25
