"""Ingest source extracts dropped into a folder, as a stream.

Extract files (Parquet, read with a declared schema) are picked up as they
arrive.  Two streaming queries share the folder: one lands every row that has
a day partition as a text landing row under ``dt=...``, the other writes the
rows no time column can place to a quarantine folder.  Both use Spark's file
sink, whose commit log makes each row land exactly once; progress lives in the
checkpoint folders, so a restarted run resumes where the last one stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.functions.text import value_text
from tidemill.operators.shape import day_partition, has_day_partition, untimed_rows


@dataclass(frozen=True)
class FileIngestPaths:
    """Folders of one ingest: watched input, landing, quarantine and checkpoints."""

    watch: str
    landing: str
    quarantine: str
    checkpoints: str


def read_extract_stream(spark: SparkSession, watch: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None, files: str = "*/*.parquet") -> DataFrame:
    """Stream the Parquet extract files arriving under ``watch``.

    ``files`` is the glob below ``watch`` (by default one level of
    sub-folders, as each delivery lands in its own folder).  Files are taken
    in arrival order, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(watch.rstrip("/") + "/" + files)


def landing_projection(rows: DataFrame, time_columns, tz: str = "UTC") -> DataFrame:
    """Rows that have a day partition, as text landing rows plus ``dt``."""
    texts = [value_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in rows.schema.fields]
    return rows.where(has_day_partition(time_columns, tz)).select(*texts, day_partition(time_columns, tz).alias("dt"))


def quarantine_projection(rows: DataFrame, time_columns, tz: str = "UTC") -> DataFrame:
    """Rows that no time column can place, unchanged, with the reason."""
    return untimed_rows(rows, time_columns, tz)


def ingest_files(spark: SparkSession, paths: FileIngestPaths, schema: T.StructType, time_columns,
                 tz: str = "UTC", available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume) the landing and quarantine queries; returns both queries.

    With ``available_now`` each query processes every file present and stops,
    which suits scheduled runs; otherwise they run until stopped.
    """
    rows = read_extract_stream(spark, paths.watch, schema, max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    landing = (landing_projection(rows, time_columns, tz).writeStream
               .format("parquet").partitionBy("dt").outputMode("append")
               .option("checkpointLocation", paths.checkpoints.rstrip("/") + "/landing")
               .trigger(**trigger).start(paths.landing))
    quarantine = (quarantine_projection(rows, time_columns, tz).writeStream
                  .format("parquet").outputMode("append")
                  .option("checkpointLocation", paths.checkpoints.rstrip("/") + "/quarantine")
                  .trigger(**trigger).start(paths.quarantine))
    return landing, quarantine


def run_ingest_once(spark: SparkSession, paths: FileIngestPaths, schema: T.StructType, time_columns,
                    tz: str = "UTC", max_files_per_trigger: int | None = None) -> None:
    """Process every extract file present now, then stop (a scheduled run)."""
    for query in ingest_files(spark, paths, schema, time_columns, tz, available_now=True,
                              max_files_per_trigger=max_files_per_trigger):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def read_landing(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    """The landing rows committed so far (text columns then ``dt``)."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                               + [T.StructField("dt", T.IntegerType())])
    return spark.read.schema(text_schema).parquet(landing)


def read_quarantine(spark: SparkSession, quarantine: str, schema: T.StructType) -> DataFrame:
    """The quarantined rows committed so far."""
    return spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType())])) \
        .parquet(quarantine)
