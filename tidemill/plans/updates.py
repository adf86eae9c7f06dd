"""Keeping a landing table up to date by other ways than hourly loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.changes import landing_updates
from tidemill.operators.landing import silent_changes
from tidemill.operators.ranges import differing_ranges, text_within, within
from tidemill.operators.shape import derive_day_partition, stringify_columns, untimed_rows
from tidemill.session import new_run_id, work_path
from tidemill.sinks.tables import finish_commits, replace_keys
from tidemill.sinks.upserts import Upsert


def apply_changes(spark: SparkSession, table: str, changes: DataFrame, time_columns, key: str = "id") -> Upsert:
    """Bring a text landing table up to date from captured change events, by key.

    Rows move between day partitions where their times say so, and deleted keys
    leave every partition (see :func:`~tidemill.operators.changes.landing_updates`).
    Only stored files with a changed key are rewritten; the returned upsert names
    them.  Applying the same events again changes nothing.
    """
    finish_commits(spark, table)
    staged = work_path(spark, "updates", new_run_id())
    landing_updates(spark.table(table), changes, time_columns, key).write.parquet(staged)
    updates = spark.read.parquet(staged)
    return replace_keys(updates.where(F.col("row").isNotNull()).select("row.*"), table, [key], gone=updates.select(key))


def reload_silent_changes(spark: SparkSession, table: str, source: DataFrame, source_instant, time_columns,
                          quarantine: str, key: str = "id") -> DataFrame:
    """Find and reload source rows whose contents changed although their update time did not move on.

    Hourly loads never read such rows again.  Key ranges in which source and landing
    table agree are summed up but not joined.  Each row found replaces all landed rows
    of its key; one without any usable time goes to the folder ``quarantine`` instead,
    with the reason.  Returns what was found (see
    :func:`~tidemill.operators.landing.silent_changes`).
    """
    finish_commits(spark, table)
    landed, listing = spark.table(table), work_path(spark, "silent_changes", new_run_id())
    ranges = differing_ranges(source, landed, key)
    source = source.where(within(F.col(key), ranges))
    silent_changes(source, landed.where(text_within(F.col(key), ranges)), source_instant, key).write.parquet(listing)
    found = spark.read.parquet(listing)
    staged = work_path(spark, "updates", new_run_id())
    source.join(found.select(F.col(key).cast("long").alias(key)), key, "left_semi").select(source.columns).write.parquet(staged)
    rows = spark.read.parquet(staged)           # read several times below
    untimed_rows(rows, time_columns).write.parquet(quarantine)
    timed = stringify_columns(derive_day_partition(rows, time_columns), exclude=("dt",)).where("dt IS NOT NULL")
    batch = timed.toDF(*landed.columns)
    replace_keys(batch, table, [key], gone=batch.select(key))
    return found
