"""Compaction of a landing table: few files a day, laid out so that looking up a key or an hour reads little.

Hourly loads leave many small files.  A day's rows are put in the order of a
Z-curve over their keys and update times, which keeps rows together that are
near in both.  So the minimum and maximum that Parquet keeps for each group of
rows rule out most groups, for either filter.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import landed_instant_ms, strict_integer
from tidemill.operators.contents import partition_fingerprints
from tidemill.session import new_run_id
from tidemill.sinks.tables import finish_commits, table_location
from tidemill.sinks.upserts import bloom_options

CURVE_BITS = 6                  # each of key and time is cut into 2^6 parts of equal rows
GROUPS_PER_DAY = 128            # groups of rows to aim for in a day
LEAST_GROUP, LARGEST_GROUP = 1 << 20, 128 << 20


def _splits(value: Column, parts: int) -> Column:
    return F.percentile_approx(value, [i / parts for i in range(1, parts)] or [0.5], 20 * parts)


def _place(value: Column, splits: Column) -> Column:
    """How many of the splits lie below a value; NULL comes first."""
    return F.coalesce(F.size(F.filter(splits, lambda s: s < value)), F.lit(0))


def curve_place(a: Column, b: Column) -> Column:
    """The place on the Z-curve of a cell given by two small numbers: their bits in turn."""
    bit = lambda c, i, to: F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1)), to)
    return reduce(add, [bit(a, i, 2 * i + 1) + bit(b, i, 2 * i) for i in range(CURVE_BITS)])


def day_files(stored: DataFrame, partition: str = "dt") -> DataFrame:
    """Stored files and their bytes for every day partition."""
    return (stored.select(partition, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).distinct()
            .groupBy(partition).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")))


def compact_landing(spark: SparkSession, table: str, days=None, key: str = "id", partition: str = "dt",
                    version: str = "update_time", file_bytes: int = 512 << 20) -> DataFrame:
    """Rewrite day partitions, all or those in ``days``, into files of about ``file_bytes``.

    The new files of a day take over in one step, and only if they hold exactly the
    rows of the old ones; so a run that stops anywhere loses and repeats nothing.
    They lie in a new folder that the partition is pointed to, so read the table by
    its name.  The old files are kept; remove them when no query needs them.

    Returns per day ``n_rows``, ``files_before``, ``files_after`` and ``replaced``.
    No other run may write to these days meanwhile.
    """
    finish_commits(spark, table)
    stored = spark.table(table) if days is None else spark.table(table).where(F.col(partition).isin(list(days)))
    folder = f"{table_location(spark, table)}/_compacted/{new_run_id()}"
    number, at = strict_integer(F.col(key)), landed_instant_ms(F.col(version))
    before = day_files(stored, partition)
    # one row a day, from here on joined to the rows
    layout = stored.groupBy(partition).agg(_splits(number, 1 << CURVE_BITS).alias("__keys"), _splits(at, 1 << CURVE_BITS).alias("__times"))
    sizes = before.select(partition, F.greatest(F.lit(1), F.least("files", F.ceil(F.col("bytes") / file_bytes))).cast("int").alias("__files"))
    largest = before.agg(F.max("bytes")).first()[0]
    if largest is None:
        return spark.createDataFrame([], f"{partition} int, n_rows bigint, files_before bigint, files_after bigint, replaced boolean")
    placed = (stored.join(F.broadcast(layout.join(sizes, partition)), partition)
              .withColumn("__z", curve_place(_place(number, F.col("__keys")), _place(at, F.col("__times")))))
    cuts = placed.where("__files > 1").groupBy(partition).agg(_splits(F.col("__z"), 1 << CURVE_BITS).alias("__cuts"))
    file_no = F.floor(_place(F.col("__z"), F.col("__cuts")) * F.col("__files") / (1 << CURVE_BITS))
    options = bloom_options([key]) | {"parquet.block.size": str(min(LARGEST_GROUP, max(LEAST_GROUP, largest // GROUPS_PER_DAY)))}
    (placed.join(F.broadcast(cuts), partition, "left").withColumn("__file", F.coalesce(file_no, F.lit(0)))
     .repartition(partition, "__file").sortWithinPartitions(partition, "__file", "__z").select(stored.columns)
     .write.options(**options).partitionBy(partition).parquet(folder))
    written = spark.read.schema(stored.schema).option("basePath", folder).parquet(folder)
    same = ["n_rows", "fingerprint"]
    old, new = (partition_fingerprints(df, partition).select(partition, F.struct(*same).alias(side)) for df, side in ((stored, "old"), (written, "new")))
    facts = (old.join(new, partition, "left").join(before, partition).join(day_files(written, partition).withColumnRenamed("files", "after"), partition, "left")
             .select(partition, "old.n_rows", "files", "after", F.col("old").eqNullSafe(F.col("new")).alias("replaced")).collect())       # one row a day
    for day in facts:
        if day["replaced"]:
            spark.sql(f"ALTER TABLE {table} PARTITION (`{partition}` = {day[partition]}) SET LOCATION '{folder}/{partition}={day[partition]}'")
    spark.catalog.refreshTable(table)
    rows = [(d[partition], d["n_rows"], d["files"], d["after"] if d["replaced"] else d["files"], d["replaced"]) for d in facts]
    return spark.createDataFrame(rows, f"{partition} int, n_rows bigint, files_before bigint, files_after bigint, replaced boolean")
