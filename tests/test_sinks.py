"""Sink state: untouched partitions survive, empty batches, reruns and restarts."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from conftest import data_dir
from tidemill.jobs import loads
from tidemill.jobs.common import FILE_TIME_COLUMNS, landing_with_history, make_target, new_database, source
from tidemill.operators.contents import ContentMismatch
from tidemill.plans.loads import full_load, incremental_extract, incremental_load, landing_rows
from tidemill.session import move_file, session_conf
from tidemill.sinks import upserts
from tidemill.sinks.tables import (
    TableSpec,
    create_table,
    merge_partitions,
    overwrite_partitions,
    overwrite_table,
    replace_keys,
    table_location,
    table_schema,
)
from tidemill.sinks.upserts import begin_commit, bloom_options, file_history, stage_upsert

from tidemill.sources import TableSource


def _table(spark, tmp_path, partitioned=True):
    name = f"default.t_{uuid.uuid4().hex[:8]}"
    spec = TableSpec((("v", "string"), ("dt", "int")), ("dt",) if partitioned else ())
    return create_table(spark, name, spec, str(tmp_path / name))


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def test_partition_overwrite_keeps_other_days(spark, tmp_path):
    t = _table(spark, tmp_path)
    overwrite_partitions(spark.createDataFrame([("old", 1), ("old", 2)], "v string, dt int"), t)
    n = overwrite_partitions(spark.createDataFrame([("new", 2)], "v string, dt int"), t)
    assert n == 1
    assert _rows(spark, t) == [("new", 2), ("old", 1)]


def test_empty_batch_changes_no_partition(spark, tmp_path):
    t = _table(spark, tmp_path)
    overwrite_partitions(spark.createDataFrame([("old", 1), ("old", 2)], "v string, dt int"), t)
    assert overwrite_partitions(spark.createDataFrame([], "v string, dt int"), t) == 0
    assert _rows(spark, t) == [("old", 1), ("old", 2)]


def test_whole_table_overwrite_with_empty_batch_empties(spark, tmp_path):
    t = _table(spark, tmp_path, partitioned=False)
    overwrite_table(spark.createDataFrame([("old", 1)], "v string, dt int"), t)
    assert overwrite_table(spark.createDataFrame([], "v string, dt int"), t) == 0
    assert _rows(spark, t) == []


def test_stopped_overwrite_keeps_the_old_rows(spark, tmp_path):
    t = _table(spark, tmp_path, partitioned=False)
    old = [(f"old{i}", i) for i in range(900)]
    overwrite_table(spark.createDataFrame(old, "v string, dt int"), t)
    new = spark.createDataFrame([(f"new{i}", i) for i in range(900)], "v string, dt int").repartition(8, "dt")
    stops = new.withColumn("v", F.when(F.col("dt") == 700, F.raise_error(F.lit("stop")).cast("string")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stop"):
        overwrite_table(stops, t)
    assert _rows(spark, t) == sorted(old)
    before = spark.table(t)                         # a reader that has planned its query
    assert overwrite_table(new, t) == 900
    assert sorted(tuple(r) for r in before.collect()) == sorted(old)
    assert {v[:3] for v, _ in _rows(spark, t)} == {"new"}
    assert t.split(".")[1] in [x.name for x in spark.catalog.listTables("default")]
    assert not [x.name for x in spark.catalog.listTables("default") if "load_" in x.name]


def test_verified_overwrite_keeps_the_old_rows_if_values_differ(spark, tmp_path, monkeypatch):
    t = _table(spark, tmp_path, partitioned=False)
    rows = spark.range(50).selectExpr("cast(id as string) v", "cast(id as int) dt")
    assert overwrite_table(rows, t, verify=True) == 50
    insert = DataFrameWriter.insertInto
    # a writer that spoils one value, as a faulty disk or codec would
    monkeypatch.setattr(DataFrameWriter, "insertInto", lambda self, name, overwrite=None: insert(
        self._df.withColumn("v", F.when(F.col("dt") == 7, F.lit("8")).otherwise(F.col("v"))).write, name, overwrite))
    with pytest.raises(ContentMismatch, match="some values differ"):
        overwrite_table(rows.withColumn("dt", F.col("dt") + 1), t, verify=True)
    assert _rows(spark, t) == sorted((str(i), i) for i in range(50))


def test_overwrite_keeps_the_definition(spark, tmp_path):
    t = f"default.b_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {t} (id int COMMENT 'key', v string) USING parquet CLUSTERED BY (id) INTO 4 BUCKETS "
              f"COMMENT 'kept' LOCATION '{tmp_path}/b'")
    facts = lambda: [tuple(r) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {t}").collect() if r[0] not in ("Location", "Created Time", "Last Access")]
    before = facts()
    for n in (5, 7):
        overwrite_table(spark.range(n).selectExpr("cast(id as int) id", "'x' v"), t)
        assert spark.table(t).where("id >= 0").count() == n
    assert facts() == before


def test_session_setting_is_restored_after_a_failed_write(spark, tmp_path):
    t = _table(spark, tmp_path)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    bad = spark.createDataFrame([("x", 1)], "v string, dt int").withColumn(
        "v", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        overwrite_partitions(bad, t)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_merge_keeps_other_keys_and_is_idempotent(spark, tmp_path):
    name = f"default.m_{uuid.uuid4().hex[:8]}"
    spec = TableSpec((("id", "string"), ("v", "string"), ("dt", "int")), ("dt",))
    t = create_table(spark, name, spec, str(tmp_path / name))
    overwrite_partitions(spark.createDataFrame(
        [("1", "old", 1), ("2", "old", 1), ("2", "old", 1), ("3", "old", 2)], "id string, v string, dt int"), t)
    batch = spark.createDataFrame([("2", "new", 1), ("4", "new", 3)], "id string, v string, dt int")
    merge_partitions(batch, t, ["id"])
    want = [("1", "old", 1), ("2", "new", 1), ("3", "old", 2), ("4", "new", 3)]
    assert _rows(spark, t) == want
    merge_partitions(batch, t, ["id"])
    assert _rows(spark, t) == want


def test_an_hour_loaded_again_takes_late_rows(spark, tmp_path):
    name = f"default.m_{uuid.uuid4().hex[:8]}"
    spec = TableSpec((("id", "string"), ("v", "string"), ("dt", "int")), ("dt",))
    t = create_table(spark, name, spec, str(tmp_path / name))
    first = spark.createDataFrame([("1", "old", 1)], "id string, v string, dt int")
    merge_partitions(first, t, ["id"])
    # the same hour loaded again later, after a late change arrived in the source
    again = spark.createDataFrame([("1", "new", 1), ("2", "late", 1)], "id string, v string, dt int")
    assert merge_partitions(again, t, ["id"]) == 2
    assert _rows(spark, t) == [("1", "new", 1), ("2", "late", 1)]


def _day_rows(spark, d, target):
    batch, _ = incremental_extract(spark, source(d, "monitored_files"), FILE_TIME_COLUMNS, hours=loads.ONE_DAY)
    return landing_rows(batch, FILE_TIME_COLUMNS, target=table_schema(spark, target))


def _stopped_upsert(spark, rows, target, stop_at):
    """Take an upsert's own steps up to ``stop_at``, the share of its files that are moved; None stages only."""
    upsert = stage_upsert(rows, target, table_location(spark, target), ["dt"], ["id"])
    if stop_at is not None:
        moves = begin_commit(spark, upsert)
        for file, place in moves[:int(len(moves) * stop_at)]:
            move_file(spark, file, place)


@pytest.mark.parametrize("stop_at", [None, 0, 0.5, 1])
def test_restarted_upsert_equals_one_clean_run(spark, stop_at):
    d = data_dir("sf0.001")
    clean = landing_with_history(spark, d, new_database(spark))
    incremental_load(spark, source(d, "monitored_files"), clean, FILE_TIME_COLUMNS, write="merge", keys=["id"], hours=loads.ONE_DAY)
    target = landing_with_history(spark, d, new_database(spark))
    _stopped_upsert(spark, _day_rows(spark, d, target), target, stop_at)
    incremental_load(spark, source(d, "monitored_files"), target, FILE_TIME_COLUMNS, write="merge", keys=["id"], hours=loads.ONE_DAY)
    assert _rows(spark, target) == _rows(spark, clean)


def test_replace_then_merge_hour_sequences(spark):
    d = data_dir("sf0.01")
    src = source(d, "monitored_files")
    replace = make_target(spark, d, new_database(spark), "ods_monitored_files")
    merge = make_target(spark, d, new_database(spark), "ods_monitored_files")
    for i, hour in enumerate(["2024051007", "2024051008"]):
        incremental_load(spark, src, replace, FILE_TIME_COLUMNS, write="replace", hours=[hour])
        incremental_load(spark, src, merge, FILE_TIME_COLUMNS, write="merge", keys=["id"], hours=[hour],
                         run_id=f"seq-{i}")
    both = incremental_load(spark, src, make_target(spark, d, new_database(spark), "ods_monitored_files"),
                            FILE_TIME_COLUMNS, write="replace", hours=["2024051007", "2024051008"])
    assert spark.table(merge).count() == both.n_rows
    assert spark.table(replace).count() <= both.n_rows


def _keyed_table(spark, tmp_path, rows):
    name = f"default.m_{uuid.uuid4().hex[:8]}"
    spec = TableSpec((("id", "string"), ("v", "string"), ("dt", "int")), ("dt",))
    t = create_table(spark, name, spec, str(tmp_path / name))
    overwrite_partitions(spark.createDataFrame(rows, "id string, v string, dt int"), t)
    return t


@pytest.mark.parametrize("stop_at", [None, 0, 0.5])
def test_restarted_upsert_keeps_rows_of_runs_in_between(spark, tmp_path, stop_at):
    t = _keyed_table(spark, tmp_path, [("1", "old", 1), ("9", "old", 2)])
    hour_07 = spark.createDataFrame([("7", "new", 1), ("7b", "new", 2)], "id string, v string, dt int")
    _stopped_upsert(spark, hour_07, t, stop_at)
    merge_partitions(spark.createDataFrame([("8", "new", 1)], "id string, v string, dt int"), t, ["id"])
    merge_partitions(hour_07, t, ["id"])
    assert _rows(spark, t) == [("1", "old", 1), ("7", "new", 1), ("7b", "new", 2), ("8", "new", 1), ("9", "old", 2)]


def test_staged_rows_of_a_stopped_run_never_load(spark, tmp_path):
    t = _keyed_table(spark, tmp_path, [("1", "old", 1)])
    _stopped_upsert(spark, spark.createDataFrame([("2", "first source", 1)], "id string, v string, dt int"), t, None)
    merge_partitions(spark.createDataFrame([("3", "second source", 1)], "id string, v string, dt int"), t, ["id"])
    assert _rows(spark, t) == [("1", "old", 1), ("3", "second source", 1)]


def _files(spark, table):
    """Every stored file that readers see, with its bytes."""
    return {r[0]: Path(r[0][5:]).read_bytes() for r in spark.table(table).select("_metadata.file_path").distinct().collect()}


def test_upsert_of_ten_ids_leaves_other_files_alone(spark, tmp_path):
    """Files of a large day hold scattered ids, so that only their Bloom filters tell which ones a key is in."""
    t = _keyed_table(spark, tmp_path, [("x", "other day", 2)])
    rows = spark.range(40_000).selectExpr("cast(id * 7919 % 40000 as string) AS id", "'old' AS v", "1 AS dt").repartition(20)
    rows.write.options(**bloom_options(["id"])).mode("append").insertInto(t)
    before = _files(spark, t)
    ids = [str(i) for i in range(0, 40_000, 4_001)]
    holding = {r[0] for r in spark.table(t).where(F.col("id").isin(ids)).select("_metadata.file_path").collect()}
    assert merge_partitions(spark.createDataFrame([(i, "new", 1) for i in ids], "id string, v string, dt int"), t, ["id"]) == 10
    after = _files(spark, t)
    assert before.keys() - after.keys() == holding and len(holding) < 12
    assert all(after[f] == before[f] for f in before.keys() - holding)
    assert spark.table(t).count() == 40_001 and spark.table(t).where("v = 'new'").count() == 10
    history = file_history(spark, table_location(spark, t)).collect()
    assert [len(h["removed"]) for h in history] == [len(holding)] and {*history[0]["added"]} == {f for f in after.keys() - before.keys()}


def _rows_read(df):
    """Rows that the scan of a plan returned, from its own counter."""
    df.collect()
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return leaf.metrics().apply("numOutputRows").value()


def test_written_files_answer_key_lookups_by_bloom_filter(spark, tmp_path):
    even = spark.range(0, 20_000, 2).select(F.format_string("%06d", "id").alias("id")).coalesce(1)
    even.write.options(**bloom_options(["id"])).parquet(str(tmp_path / "with"))
    even.write.parquet(str(tmp_path / "without"))
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        absent = [_rows_read(spark.read.parquet(str(tmp_path / kind)).where("id IN ('000777', '012345')")) for kind in ("with", "without")]
    assert absent[0] == 0 < absent[1]


@pytest.mark.parametrize("few", [0, 1000])
def test_replaced_keys_leave_every_partition(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(upserts, "FEW_KEYS", few)
    t = _keyed_table(spark, tmp_path, [("1", "a", 1), ("1", "b", 2), ("1", "b", 2), ("2", "c", 2), (None, "d", 1), ("3", "e", 3)])
    gone = spark.createDataFrame([("1",), ("3",), ("9",)], "id string")
    replace_keys(spark.createDataFrame([("1", "new", 4)], "id string, v string, dt int"), t, ["id"], gone)
    assert {tuple(r) for r in spark.table(t).collect()} == {("1", "new", 4), ("2", "c", 2), (None, "d", 1)}
    upsert = replace_keys(spark.createDataFrame([], "id string, v string, dt int"), t, ["id"], gone.where("id = '9'"))
    assert not upsert.removed and not upsert.added and spark.table(t).count() == 3


def test_numbers_that_do_not_fit_stop_the_load(spark):
    from tidemill.operators.shape import conform_to_table
    from pyspark.sql import types as T

    target = T.StructType([T.StructField("size", T.IntegerType())])
    fits = spark.createDataFrame([(5,), (None,)], "bytes bigint")
    assert [r[0] for r in conform_to_table(fits, target).collect()] == [5, None]
    with pytest.raises(Exception, match="column bytes: a bigint value does not fit int"):
        conform_to_table(spark.createDataFrame([(5_000_000_000,)], "bytes bigint"), target).collect()


@pytest.mark.parametrize("value,kind,target", [
    ("1.5D", "double", "int"), ("1.2345BD", "decimal(5,4)", "decimal(10,2)"), ("1e300D", "double", "float"), ("1e300D", "double", "decimal(10,2)"),
    ("1.2345D", "double", "decimal(10,2)"), ("9007199254740993L", "bigint", "double"), ("double('NaN')", "double", "bigint")])
def test_numbers_never_change_silently(spark, value, kind, target):
    from tidemill.operators.shape import conform_to_table
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL(f"x {target}")
    with pytest.raises(Exception, match=f"column v: a {kind.split('(')[0]}.* value does not fit"):
        conform_to_table(spark.sql(f"SELECT {value} AS v"), schema).collect()
    fits = {"int": "3.0D", "float": "0.1D", "double": "7L", "bigint": "-4D"}.get(target, "1.25D")
    assert conform_to_table(spark.sql(f"SELECT {fits} AS v"), schema).first()[0] is not None


def test_full_load_counts_unreadable_text(spark, tmp_path):
    t = create_table(spark, f"default.u_{uuid.uuid4().hex[:8]}", TableSpec((("a", "double"), ("b", "int"), ("c", "string"))), str(tmp_path / "u"))
    rows = [("abc", "5", "x"), ("1.5", "5.0", "y"), (None, None, None), ("2", "6", "z")]
    spark.createDataFrame(rows, "a string, b string, c string").createOrReplaceTempView("texts_to_load")
    report = full_load(spark, TableSource(table="texts_to_load"), t)
    assert (report.n_rows, report.n_unreadable) == (4, 2)


def test_update_time_out_of_range_gives_no_day(spark):
    from tidemill.functions.times import TimeColumn
    from tidemill.operators.shape import derive_day_partition, untimed_rows

    rows = spark.createDataFrame([(1, "2024-05-10-14", 1715349600000000), (2, "2024-05-10-14", None)],
                                 "id bigint, create_time string, update_time bigint")
    columns = [TimeColumn("create_time", "yyyy-MM-dd-HH"), TimeColumn("update_time")]
    assert {r["id"]: r["dt"] for r in derive_day_partition(rows, columns).collect()} == {1: None, 2: 20240510}
    assert [(r["id"], r["reason"]) for r in untimed_rows(rows, columns).collect()] == [(1, "bad_update_time")]
