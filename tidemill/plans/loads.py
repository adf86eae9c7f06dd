"""Load jobs: one source read, one shaping projection, one write.

* :func:`full_load` copies a whole source table into a typed snapshot table.
* :func:`incremental_load` lands the rows of some batch hours (or of
  user-written conditions) as text rows in the day partitions of a landing
  table, replacing the touched days or upserting into them by key.
* :func:`run_pipeline` runs a load whose reader and writer are callables.

Each is planned as a single DataFrame (scan → filter → project → observe →
write); Catalyst pushes the hour filter into the scan.  Arguments are checked
before any data is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import TimeColumn, parse_hour
from tidemill.operators.column_profiles import require_own_columns
from tidemill.operators.shape import (
    SchemaMismatch,
    conform_to_table,
    derive_day_partition,
    has_day_partition,
    stringify_columns,
    unreadable_texts,
    untimed_rows,
)
from tidemill.operators.windows import hour_slice_predicates, hours_predicate
from tidemill.sinks.tables import finish_commits, merge_partitions, overwrite_partitions, overwrite_table, table_schema
from tidemill.sources.base import DatabaseSource, as_source

@dataclass(frozen=True)
class LoadReport:
    """What a load did: rows written and, for incremental loads, slices and rows read.

    ``n_unreadable`` counts the text values of a full load that became NULL
    because they cannot be read as the target column's type.
    """

    n_rows: int
    n_slices: int | None = None
    table: str | None = None
    n_read: int | None = None
    n_unreadable: int | None = None


def _time_columns(time_columns) -> list[TimeColumn]:
    out = []
    for tc in time_columns:
        if isinstance(tc, TimeColumn):
            out.append(tc)
        elif isinstance(tc, (tuple, list)):
            out.append(TimeColumn(*tc))
        else:
            raise TypeError(f"time column {tc!r} must be a TimeColumn or (name, pattern[, unit])")
    if not out:
        raise ValueError("at least one time column is needed")
    return out


def full_load(spark: SparkSession, source, table: str, column: str | None = None, n: int = 1,
              lower: int | None = None, upper: int | None = None, balanced: bool = False, verify: bool = False) -> LoadReport:
    """Replace ``table`` with a copy of the source table, matched by column position.

    With ``column`` the source is read as ``n`` parallel key ranges; missing
    bounds are discovered from the data and a given bound is kept.  With
    ``balanced`` the ranges are chosen from key histograms computed in the
    database so that each holds about the same number of rows (for skewed
    keys).  A target with fewer columns than the source is refused before
    anything is read.  Readers find the previous contents until the new ones
    are complete; with ``verify`` these are first read back and compared with
    what was sent (see :func:`~tidemill.sinks.tables.overwrite_table`).
    """
    src = as_source(source)
    if column is not None and (n is None or int(n) < 1):
        raise ValueError("a range-split full load needs a positive slice count")
    target = table_schema(spark, table)
    if column is None:
        batch = src.scan(spark)
    elif balanced:
        batch = src.balanced_scan(spark, column, n)
    else:
        batch = src.auto_range_scan(spark, column, n, lower, upper)
    if len(batch.columns) > len(target.fields):
        raise SchemaMismatch(f"source has {len(batch.columns)} columns, target {table} only {len(target.fields)}")
    texts = Observation()
    read = batch.observe(texts, F.sum(unreadable_texts(batch, target)).alias("unreadable"))
    n_rows = overwrite_table(conform_to_table(read, target), table, verify)
    return LoadReport(n_rows=n_rows, table=table, n_unreadable=int(texts.get.get("unreadable") or 0))


def incremental_extract(spark: SparkSession, source, time_columns, hours=None, predicates=None,
                        tz: str = "UTC", overlap: str = "once", end: str = "open",
                        split: tuple[str, int] | None = None) -> tuple[DataFrame, int]:
    """Read the rows of a batch: by hours, or by user-written conditions.

    Returns the rows and the number of read slices.  Conditions take
    precedence over hours and are read one slice each (a row satisfying
    several conditions is read several times).  Hours are read through one
    merged filter (``overlap="once"``) or one slice per distinct hour window
    (``overlap="repeat"``).  ``split=(column, n)`` reads a merged filter from
    a database as ``n`` key ranges and is required there, so that a batch is read
    through one connection only where ``n=1`` asks for it.
    Conditions are trusted SQL: they run as written, in Spark or in the database.
    """
    src = as_source(source)
    tcs = _time_columns(time_columns)
    if predicates:
        preds = [p for p in predicates]
        return src.slices(spark, preds), len(preds)
    if not hours:
        raise ValueError("an incremental load needs batch hours or conditions")
    hours = list(hours)
    for h in hours:
        parse_hour(h, tz)
    if overlap == "once":
        predicate = hours_predicate(tcs, hours, tz, end)
        if split is None and isinstance(src, DatabaseSource):
            raise ValueError("hours of a database table need split=(column, n); n=1 reads them through one connection")
        if split is not None:
            column, n = split
            return src.where_split(spark, predicate, column, int(n)), int(n)
        return src.scan(spark).where(predicate.column()), 1
    if overlap == "repeat":
        preds = hour_slice_predicates(tcs, hours, tz, end)
        return src.slices(spark, preds), len(preds)
    raise ValueError(f"overlap must be 'once' or 'repeat', not {overlap!r}")


def landing_rows(batch: DataFrame, time_columns, tz: str = "UTC", target=None,
                 on_missing: str = "fail") -> DataFrame:
    """Source rows as landing rows: every value as text, then the day partition ``dt``."""
    tcs = _time_columns(time_columns)
    with_dt = derive_day_partition(batch, tcs, "dt", tz, on_missing)
    texts = stringify_columns(with_dt, exclude=("dt",))
    return conform_to_table(texts, target) if target is not None else texts


def default_run_id(table: str, hours, predicates, tz: str) -> str:
    text = "|".join([table, ",".join(hours or []), "||".join(str(p) for p in predicates or []), tz])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def incremental_load(spark: SparkSession, source, table: str, time_columns, *, write: str,
                     hours=None, predicates=None, keys=None, tz: str = "UTC", overlap: str = "once",
                     end: str = "open", run_id: str | None = None,
                     split: tuple[str, int] | None = None, quarantine: str | None = None,
                     check_columns: bool = False) -> LoadReport:
    """Land the changed rows of a batch in the day partitions of ``table``.

    ``write="replace"`` overwrites every day partition the batch touches and
    keeps the others; ``write="merge"`` upserts by ``keys`` into the touched
    days, so rows of other keys in those days survive.  The day partition of
    a row is the day of its last listed usable time column, in zone ``tz``.
    A batch row without any usable time (possible when conditions select the
    rows) stops the load, unless ``quarantine`` names a folder: such rows are
    then written there with the reason, and the others load; loading the same
    batch again replaces them.  With ``check_columns`` a batch whose values
    belong to other columns of the table than their own is refused before
    anything is written.
    """
    if write not in ("replace", "merge"):
        raise ValueError("write must be 'replace' or 'merge'")
    if write == "merge" and not keys:
        raise ValueError("an upsert needs key columns")
    if hours is not None:
        for h in hours:
            parse_hour(h, tz)
    target = table_schema(spark, table)
    batch, n_slices = incremental_extract(spark, source, time_columns, hours, predicates, tz, overlap, end, split)
    rid = run_id or default_run_id(table, hours, predicates, tz)
    held, read = None, Observation()
    if quarantine is not None:
        # both outputs come from one read of the batch
        held = batch = batch.persist()
        tcs = _time_columns(time_columns)
        untimed_rows(batch, tcs, tz).write.mode("overwrite").parquet(f"{quarantine}/batch={rid}")
    batch = batch.observe(read, F.count(F.lit(1)).alias("n_rows"))
    if quarantine is not None:
        batch = batch.where(has_day_partition(tcs, tz))
    try:
        rows = landing_rows(batch, time_columns, tz, target)
        if check_columns:
            require_own_columns(rows, spark.table(table))
        if write == "replace":
            finish_commits(spark, table)
            n_rows = overwrite_partitions(rows, table)
        else:
            n_rows = merge_partitions(rows, table, keys)
    finally:
        if held is not None:
            held.unpersist()
    return LoadReport(n_rows=n_rows, n_slices=n_slices, table=table, n_read=int(read.get.get("n_rows", 0)))


def run_pipeline(spark: SparkSession, source: Callable[[SparkSession], DataFrame],
                 sink: Callable[[DataFrame], int]) -> LoadReport:
    """Run a load with a user-supplied reader and writer.

    The reader is called once; the writer is called once with the whole batch and
    returns the number of rows it wrote (:func:`~tidemill.sinks.counted_write` counts
    them on the write).  A writer that returns anything else is an error.
    """
    batch = source(spark)
    if not isinstance(batch, DataFrame):
        raise TypeError("the source callable must return a DataFrame")
    written = sink(batch)
    if not isinstance(written, int) or isinstance(written, bool):
        raise TypeError(f"the sink callable must return the number of rows it wrote, not {written!r}")
    return LoadReport(n_rows=written)
