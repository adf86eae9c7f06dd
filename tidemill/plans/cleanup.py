"""Cleaning a landing table of what incremental loads leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.landing import outdated_rows
from tidemill.session import new_run_id
from tidemill.sinks.tables import clear_partition, commit_merge, finish_commits, merge_run, table_schema


def clean_landing(spark: SparkSession, table: str, source_ids: DataFrame, removed: str, key: str = "id",
                  partition: str = "dt", version: str = "update_time") -> int:
    """Leave one row, the latest, for each key of ``source_ids``; returns the day partitions changed.

    Deleted keys, older versions and repeats go to the new table ``removed``,
    with the number of copies taken out.  Only day partitions that lose rows
    are rewritten, from staged copies: a stopped run is finished by the next
    load or cleanup, and cleaning a clean table changes nothing.
    """
    finish_commits(spark, table)
    outdated_rows(spark.table(table), source_ids, key, partition, version).write.saveAsTable(removed)
    gone = spark.table(removed)
    days = [r[0] for r in gone.select(partition).distinct().collect()]      # one value per day partition
    if not days:
        return 0
    touched = spark.table(table).where(F.col(partition).isin(days))
    kept = touched.subtract(gone.where(~F.col("stays")).select(touched.columns))
    run = merge_run(spark, table, f"cleanup-{new_run_id()}")
    kept.write.partitionBy(partition).parquet(run.merged)
    staged = spark.read.schema(table_schema(spark, table)).parquet(run.merged)
    for day in set(days) - {r[0] for r in staged.select(partition).distinct().collect()}:
        clear_partition(spark, table, partition, day)
    commit_merge(spark, table, run)
    return len(days)
