"""Fitting batches to target tables: types, text forms, positions and column counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from conftest import data_dir
from tidemill.jobs import landing_checks, loads
from tidemill.operators.shape import SchemaMismatch, conform_to_table, normalize_types, stringify_columns

TYPES = ("a tinyint, b smallint, c int, d bigint, e float, f double, g decimal(10,2), h string, "
         "i boolean, j date, k timestamp, l binary, m array<int>, n map<string,int>, o struct<x:int>")

# An ordinary row, a row of extremes with non-ASCII text, and an all-NULL row, made up for the test.
ROWS = [
    (1, 2, 3, 4, 1.5, 2.25, Decimal("0.50"), "plain", True, dt.date(2024, 1, 10),
     dt.datetime(2024, 1, 10, 7, 0, 0), bytes([0, 171, 255]), [1, 2], {"k": 1}, (5,)),
    (127, 32767, 2147483647, 9223372036854775807, -1.0, 1e-300, Decimal("99999999.99"), "长名称 café",
     False, dt.date(1, 1, 1), dt.datetime(2024, 1, 10, 7, 0, 0, 123000), b"", [], {}, (None,)),
    (None,) * 15,
]


def _df(spark):
    return spark.createDataFrame(ROWS, TYPES)


def test_normalize_types_reduces_to_four_types(spark):
    out = normalize_types(_df(spark))
    kinds = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert kinds == {"a": "int", "b": "string", "c": "int", "d": "bigint", "e": "double", "f": "double",
                     "g": "string", "h": "string", "i": "string", "j": "string", "k": "string", "l": "string",
                     "m": "string", "n": "string", "o": "string"}
    rows = out.collect()
    assert rows[0]["g"] == "0.50" and rows[1]["h"] == "长名称 café" and rows[2]["o"] is None


def test_stringify_text_forms(spark):
    r = stringify_columns(_df(spark)).collect()
    assert r[0]["k"] == "2024-01-10 07:00:00"
    assert r[1]["k"] == "2024-01-10 07:00:00.123"
    assert r[0]["l"] == "00ABFF" and r[1]["l"] == ""
    assert r[0]["m"] == "[1,2]" and r[1]["m"] == "[]"
    assert r[0]["o"] == '{"x":5}' and r[1]["o"] == "{}"
    assert r[0]["i"] == "true" and r[1]["i"] == "false"
    assert all(v is None for v in r[2])


def test_conform_matches_by_position_and_renames(spark):
    target = T.StructType([T.StructField(f"col{i}", T.StringType()) for i in range(15)])
    out = conform_to_table(_df(spark), target)
    assert out.columns == [f"col{i}" for i in range(15)]
    assert out.first()["col7"] == "plain"


def test_conform_refuses_a_short_target(spark):
    target = T.StructType([T.StructField("x", T.StringType())])
    with pytest.raises(SchemaMismatch):
        conform_to_table(_df(spark), target)


def test_conform_reads_integer_text_strictly(spark):
    df = spark.createDataFrame([(" 12",), ("12",), ("+3",), ("-7",), ("1.0",), ("99999999999",), (None,)], "s string")
    out = conform_to_table(df, T.StructType([T.StructField("v", T.IntegerType())]))
    assert [r[0] for r in out.collect()] == [None, 12, None, -7, None, None, None]


def _expected_ods_tasks(folder):
    import json

    table = pq.read_table(f"{folder}/monitor_tasks.parquet").to_pylist()
    out = []
    for r in table:
        ts = r["created_at"]
        if ts is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
            text = ts.strftime("%Y-%m-%d %H:%M:%S")
            if ts.microsecond:
                text += "." + f"{ts.microsecond:06d}".rstrip("0")
        owner = r["owner"]
        out.append((
            r["task_id"], r["task_name"], r["priority"], r["retries"],
            None if r["quota"] is None else f"{r['quota']:.2f}",
            None if r["enabled"] is None else ("true" if r["enabled"] else "false"),
            None if r["start_date"] is None else r["start_date"].isoformat(),
            None if ts is None else text,
            None if r["digest"] is None else r["digest"].hex().upper(),
            None if r["tags"] is None else json.dumps(r["tags"], ensure_ascii=False, separators=(",", ":")),
            None if owner is None else json.dumps({k: v for k, v in owner.items() if v is not None},
                                                  ensure_ascii=False, separators=(",", ":")),
        ))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_task_table_text_target_matches_python(spark, folder):
    d = data_dir(folder)
    got = sorted((tuple(r) for r in loads.full_load_tasks_ods(spark, d).collect()), key=repr)
    assert got == _expected_ods_tasks(d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalized_task_table_matches_python(spark, folder):
    from tidemill.jobs import source_checks

    d = data_dir(folder)
    got = sorted((tuple(r) for r in source_checks.normalized_tasks(spark, d).collect()), key=repr)
    want = [(r[0], r[1], r[2], None if r[3] is None else str(r[3]), *r[4:]) for r in _expected_ods_tasks(d)]
    assert got == sorted(want, key=repr)


def test_short_target_is_refused_before_writing(spark):
    r = loads.full_load_short_target(spark, data_dir("sf0.001")).first()
    assert r["refused"] and r["rows_after"] == 0


def test_target_schema_check(spark):
    rows = {(r["target_table"], r["position"]): r for r in
            landing_checks.target_schema_check(spark, data_dir("sf0.001")).collect()}
    assert rows[("ods_file_brief", 6)]["action"] == "no_target"
    assert rows[("ods_file_brief", 5)]["action"] == "cast"
    assert rows[("dim_monitor_tasks", 11)]["action"] == "same"
    assert rows[("ods_monitored_files", 1)]["action"] == "cast"
    assert rows[("snap_monitored_files", 10)]["target_type"] == "int"
    assert not any(k[0] == "ods_monitored_files" and k[1] == 13 for k in rows)
