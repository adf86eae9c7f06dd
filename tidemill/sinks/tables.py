"""Warehouse tables that loads write to.

Targets are existing catalog tables stored as Parquet.  A load never changes a
target's definition; it only replaces contents:

* :func:`overwrite_table` replaces the whole table in one step (full loads);
* :func:`overwrite_partitions` replaces only the day partitions present in the
  batch and leaves every other partition's files untouched (hourly loads);
* :func:`merge_partitions` upserts by key into the touched partitions and
  rewrites only the stored files that hold a changed key.  It stages the new
  files before replacing anything, so a run stopped at any point can be run
  again and ends exactly as one clean run would, without undoing what other
  runs wrote.

Row counts come from an ``Observation`` on the write itself, so counting never
reads the source a second time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.operators.contents import verified_write
from tidemill.operators.shape import SchemaMismatch
from tidemill.session import list_names, new_run_id, session_conf, work_path, write_marker
from tidemill.sinks.upserts import Upsert, commit_upsert, finish_upserts, stage_upsert

_DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
_STATIC = {"spark.sql.sources.partitionOverwriteMode": "static"}


@dataclass(frozen=True)
class TableSpec:
    """Columns of a target table in order, as ``(name, type text)``, and its partition columns."""

    columns: tuple
    partitions: tuple = ()

    def ddl_columns(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.columns)

    def data_columns(self) -> tuple:
        return tuple((n, t) for n, t in self.columns if n not in self.partitions)


def table_spec(catalog: DataFrame, table_name: str) -> TableSpec:
    """Read one table's description from a column catalog.

    The catalog has one row per column: ``table_name, position, column_name,
    data_type, is_partition``.  Only the rows of one table are brought to the
    driver, and repeated rows count once.
    """
    collected = (catalog.where(F.col("table_name") == table_name)
                        .select("position", "column_name", "data_type", "is_partition").collect())
    rows = sorted({r["position"]: r for r in collected}.values(), key=lambda r: r["position"])
    if not rows:
        raise SchemaMismatch(f"no columns are described for table {table_name!r}")
    data = [(r["column_name"], r["data_type"]) for r in rows if not r["is_partition"]]
    parts = [(r["column_name"], r["data_type"]) for r in rows if r["is_partition"]]
    return TableSpec(tuple(data + parts), tuple(n for n, _ in parts))


def create_table(spark: SparkSession, name: str, spec: TableSpec, location: str) -> str:
    """Create a Parquet table (partitioned as described) at ``location`` if it is missing."""
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in spec.partitions)})" if spec.partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl_columns()}) USING parquet{parts} "
              f"LOCATION '{location}'")
    return name


def table_schema(spark: SparkSession, table: str) -> T.StructType:
    """The table's columns in insert order (partition columns last)."""
    return spark.table(table).schema


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _check_shape(df: DataFrame, spark: SparkSession, table: str) -> None:
    target = table_schema(spark, table)
    if len(df.columns) != len(target.fields):
        raise SchemaMismatch(f"batch has {len(df.columns)} columns, table {table} has {len(target.fields)}")


def _observed(df: DataFrame):
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows")), obs


def counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write ``df`` with the callable and return the rows written, counted on that write."""
    observed, obs = _observed(df)
    write(observed)
    return int(obs.get.get("n_rows", 0))


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that the table's definition names."""
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return facts[-1]["data_type"]           # the table's facts follow its columns


def overwrite_table(df: DataFrame, table: str, verify: bool = False) -> int:
    """Replace the whole table's contents with the batch; returns rows written.

    The batch is written to a new folder beside the table's current one, and the
    table is then pointed to it.  So readers find the complete old contents until
    the complete new ones take their place, wherever a load stops, and queries
    that have begun go on reading the old files.  These are kept; remove them
    when no query needs them any more.  With ``verify`` the written files are
    read back first, and the table changes only if they hold exactly the rows that
    were sent.  A partitioned table is overwritten in place and not verified, as
    its partitions have locations of their own.
    """
    spark = df.sparkSession
    _check_shape(df, spark, table)
    if partition_columns(spark, table):
        with session_conf(spark, _STATIC):
            return counted_write(df, lambda rows: rows.write.insertInto(table, overwrite=True))
    run = f"load_{new_run_id()}"
    folder = f"{re.sub('[.]load_[0-9a-f]{12}$', '', table_location(spark, table))}.{run}"
    loading = f"{table}_{run}" if not table.endswith("`") else f"{table[:-1]}_{run}`"
    spark.sql(f"CREATE TABLE {loading} LIKE {table} LOCATION '{folder}'")       # with the same columns, format and buckets
    try:
        write = lambda rows: rows.write.insertInto(loading)
        n_rows = verified_write(df, write, lambda: spark.table(loading)) if verify else counted_write(df, write)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    finally:
        spark.sql(f"DROP TABLE {loading}")                                      # its files stay
    return n_rows


def overwrite_partitions(df: DataFrame, table: str, rebalance: bool = True) -> int:
    """Replace only the partitions present in the batch; returns rows written.

    An empty batch changes nothing.  With ``rebalance`` the batch is
    redistributed by partition value first (AQE splits hot days), so each day
    is written as a few large files rather than one small file per task.
    """
    spark = df.sparkSession
    _check_shape(df, spark, table)
    parts = partition_columns(spark, table)
    # Without adaptive execution a rebalance is a plain hash repartition that
    # would put a hot day into one task, so the batch is then written as read.
    adaptive = str(spark.conf.get("spark.sql.adaptive.enabled", "true")).lower() == "true"
    if rebalance and parts and adaptive:
        df = df.hint("rebalance", *parts)
    with session_conf(spark, _DYNAMIC):
        return counted_write(df, lambda rows: rows.write.insertInto(table, overwrite=True))


def clear_partition(spark: SparkSession, table: str, partition: str, value: int) -> None:
    """Delete the rows of one partition, given by an integer value; the others stay as they are."""
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in table_schema(spark, table) if f.name != partition)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition}` = {int(value)}) SELECT {nulls} WHERE false")


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]+", "_", name)


@dataclass(frozen=True)
class MergeRun:
    """Where one attempt to replace whole partitions stages their new contents."""

    root: str

    @property
    def merged(self) -> str:
        return self.root + "/merged"


def merge_run(spark: SparkSession, table: str, run_id: str) -> MergeRun:
    """A new staging folder for replaced partitions; every attempt has its own."""
    return MergeRun(work_path(spark, "merge", _safe(table), f"{_safe(run_id)}-{new_run_id()}"))


def _commits(spark: SparkSession, table: str) -> str:
    return work_path(spark, "merge", _safe(table), "commits")


def _attempt(run: MergeRun) -> str:
    return run.root.rsplit("/", 1)[1]


def finish_commits(spark: SparkSession, table: str) -> int:
    """Complete the upserts and cleanups that stopped while changing ``table``, whichever run they belong to.

    Every write to a day-partitioned table starts with this, so no run can
    build on half-replaced days or be undone by an older run's late commit.
    What other runs staged without starting to commit is never used.  Returns
    the number of commits completed.
    """
    names = set(list_names(spark, _commits(spark, table)))
    stopped = sorted(n for n in names if n.endswith(".begun") and n[:-6] + ".done" not in names)
    for name in stopped:
        commit_merge(spark, table, MergeRun(work_path(spark, "merge", _safe(table), name[:-6])))
    return len(stopped) + finish_upserts(spark, table, table_location(spark, table))


def commit_merge(spark: SparkSession, table: str, run: MergeRun, only=None) -> None:
    """Replace the touched partitions with the staged merged contents.

    ``only`` restricts the replacement to some partition values (a partial
    commit, as an interrupted run leaves it).  Replacing a partition with the
    same staged rows twice is harmless, which makes the commit restartable;
    a marker written before the first replacement tells later runs to finish it.
    """
    marker = f"{_commits(spark, table)}/{_attempt(run)}"
    write_marker(spark, marker + ".begun")
    schema = table_schema(spark, table)
    merged = spark.read.schema(schema).option("basePath", run.merged).parquet(run.merged).select(*schema.names)
    if only is not None:
        part = partition_columns(spark, table)[0]
        merged = merged.where(F.col(part).isin(list(only)))
    overwrite_partitions(merged, table, rebalance=False)
    if only is None:
        write_marker(spark, marker + ".done")


def merge_partitions(batch: DataFrame, table: str, keys) -> int:
    """Upsert the batch by ``keys`` into the partitions it touches; returns batch rows.

    Rows of touched partitions whose key is not in the batch stay; rows whose
    key is in the batch are replaced by the batch's rows; other partitions do
    not change.  Only stored files with a changed key are rewritten (see
    :mod:`tidemill.sinks.upserts`).  A run that stopped can be run again and
    leaves the table as one clean run would: commits that had begun are
    completed first, and the batch is then read and merged afresh.
    """
    return replace_keys(batch, table, keys).n_rows


def replace_keys(batch: DataFrame, table: str, keys, gone: DataFrame | None = None) -> Upsert:
    """As :func:`merge_partitions`, or with ``gone`` take all rows of its keys out of every partition before the batch comes in."""
    spark = batch.sparkSession
    parts = partition_columns(spark, table)
    if not parts:
        raise SchemaMismatch(f"table {table} is not partitioned; use a full overwrite")
    _check_shape(batch, spark, table)
    finish_commits(spark, table)
    upsert = stage_upsert(batch, table, table_location(spark, table), parts, list(keys), gone)
    commit_upsert(spark, table, upsert)
    return upsert
