"""User-supplied sources and sinks, including a Python data source connector."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidemill.functions.times import TimeColumn
from tidemill.plans.loads import incremental_load, run_pipeline
from tidemill.sinks.tables import TableSpec, counted_write, create_table
from tidemill.sources import TableSource


def test_pipeline_with_a_python_data_source(spark, tmp_path):
    # defined here so that they travel to the Python workers by value
    class _KeyRangeReader(DataSourceReader):
        """Serves ids 0..n-1 in a few partitions, with made-up times for the test."""

        def __init__(self, n: int, parts: int):
            self.n, self.parts = n, parts

        def partitions(self):
            step = -(-self.n // self.parts)
            return [InputPartition((lo, min(lo + step, self.n))) for lo in range(0, self.n, step)]

        def read(self, partition):
            lo, hi = partition.value
            for i in range(lo, hi):
                yield (i, f"2024-05-10-{i % 24:02d}", 1715299200000 + i * 60_000 if i % 3 else None)

    class _MadeUpFiles(DataSource):
        @classmethod
        def name(cls):
            return "made_up_files"

        def schema(self):
            return "id bigint, create_time string, update_time bigint"

        def reader(self, schema):
            return _KeyRangeReader(int(self.options.get("n", "100")), int(self.options.get("parts", "4")))

    spark.dataSource.register(_MadeUpFiles)
    out = str(tmp_path / "out")
    calls = []

    def source(s):
        calls.append("source")
        return s.read.format("made_up_files").option("n", "250").option("parts", "5").load()

    def sink(batch):
        calls.append("sink")
        return counted_write(batch, lambda rows: rows.write.parquet(out))

    report = run_pipeline(spark, source, sink)
    assert calls == ["source", "sink"]
    assert report.n_rows == 250
    assert spark.read.parquet(out).count() == 250


def test_condition_load_quarantines_rows_without_a_day(spark, tmp_path):
    # made-up rows: the second matches the condition but has no usable time
    src = spark.createDataFrame([(1, "2024-05-12-01", None), (2, "2024-05-12-24", None), (3, "2024-05-11-01", 5)],
                                "id bigint, create_time string, update_time bigint")
    target = f"default.land_{uuid.uuid4().hex[:8]}"
    spec = TableSpec((("id", "string"), ("create_time", "string"), ("update_time", "string"), ("dt", "int")), ("dt",))
    create_table(spark, target, spec, str(tmp_path / "land"))
    path = str(tmp_path / "src")
    src.write.parquet(path)
    tcs = [TimeColumn("create_time", "yyyy-MM-dd-HH"), TimeColumn("update_time")]
    report = incremental_load(spark, TableSource(path=path), target, tcs, write="replace",
                              predicates=["create_time LIKE '2024-05-12-%'"], quarantine=str(tmp_path / "q"))
    assert (report.n_rows, report.n_read) == (1, 2)
    assert [(r["id"], r["dt"]) for r in spark.table(target).collect()] == [("1", 20240512)]
    assert [(r["id"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "q")).collect()] == \
        [(2, "bad_create_time")]


def test_incremental_load_from_a_catalog_table(spark, tmp_path):
    name = f"default.src_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "2024-05-10-14", None), (2, None, 1715349600000), (3, "2024-05-10-13", 1)],
                          "id bigint, create_time string, update_time bigint").write.saveAsTable(name)
    target = f"default.land_{uuid.uuid4().hex[:8]}"
    spec = TableSpec((("id", "string"), ("create_time", "string"), ("update_time", "string"), ("dt", "int")), ("dt",))
    create_table(spark, target, spec, str(tmp_path / "land"))
    report = incremental_load(spark, TableSource(table=name), target,
                              [TimeColumn("create_time", "yyyy-MM-dd-HH"), TimeColumn("update_time", None, "ms")],
                              write="replace", hours=["2024051014"])
    assert report.n_rows == 2
    assert sorted(r["id"] for r in spark.table(target).collect()) == ["1", "2"]


def test_pipeline_counts_come_from_the_sink(spark, tmp_path):
    def peek_then_write(batch):
        batch.take(1)
        return counted_write(batch, lambda rows: rows.write.parquet(str(tmp_path / "out")))

    assert run_pipeline(spark, lambda s: s.range(1000), peek_then_write).n_rows == 1000
    with pytest.raises(TypeError, match="number of rows"):
        run_pipeline(spark, lambda s: s.range(10), lambda batch: None)
