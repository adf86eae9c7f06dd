"""Counts that a load reports: what it read, and where its rows go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def extract_audit(df: DataFrame, n_slices: int) -> DataFrame:
    """One row: rows extracted (repeats counted) and the number of read slices.

    ``n_slices`` is the number of slices the extract was planned with, empty
    slices included; it is a property of the read, not of the rows.
    """
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(int(n_slices)).cast("int").alias("n_slices"))


def load_audit(df: DataFrame, sink) -> DataFrame:
    """Send the batch to ``sink`` and return one row ``n_rows``: the rows the write consumed.

    The count is an ``Observation`` on the write itself, so the source is not
    read a second time and a recomputed task is not counted twice.
    """
    obs = Observation()
    sink(df.observe(obs, F.count(F.lit(1)).alias("n_rows")))
    return df.sparkSession.createDataFrame([(int(obs.get.get("n_rows", 0)),)], "n_rows bigint")


def partition_counts(df: DataFrame, column: str = "dt") -> DataFrame:
    """Rows per day partition of a batch; the counts sum to the batch size."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
