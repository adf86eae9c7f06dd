"""Shared fixtures: a local Spark session, the test tables, and result comparison.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemill-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tidemill-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


_DUCKS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    if folder not in _DUCKS:
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
        _DUCKS[folder] = con
    return _DUCKS[folder]


def canon(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, Row):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def spark_rows(df) -> list:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str) -> list:
    return sorted((tuple(canon(x) for x in r) for r in duck(folder).sql(sql).fetchall()), key=repr)


def assert_same_rows(df, folder: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(folder, sql)
    if got != want:
        from collections import Counter
        g, w = Counter(got), Counter(want)
        extra = list((g - w).elements())[:3]
        missing = list((w - g).elements())[:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")


def read_counter(df):
    """The table, and an accumulator that counts its rows each time they are read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(counted, df.schema), read
