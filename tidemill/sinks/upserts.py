"""Upserts by key that rewrite only the stored files holding a changed key.

A day partition may hold thousands of files, and an hourly upsert changes few of
its rows.  The files that hold a changed key are found by reading the key column
alone; few keys are looked up through the files' Bloom filters.  Those files'
other rows and the new rows are written to new files.  A record then lists which
stored files leave the table and which join it, and the files are moved
accordingly.  All other files stay as they are, byte for byte.

Everything an upsert stages lies in a folder of its own inside the table's, under
``_upserts``, which readers of the table ignore.  Replaced files are moved there
too, not deleted: remove old runs' folders when nobody needs them any more.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemill.session import list_names, move_file, new_run_id, path_exists, read_marker, write_marker

FEW_KEYS = 1000                 # looked up one by one instead of joined
STAGED = "_upserts"


@dataclass(frozen=True)
class Upsert:
    """A staged upsert: its folder, the batch's rows, and the files it removes from and adds to the table.

    ``removed`` are stored files; ``added`` maps staged files to their places in the table.
    """

    folder: str
    n_rows: int
    removed: tuple
    added: dict


def bloom_options(keys) -> dict:
    """Parquet options that give each file Bloom filters on the key columns, sized to what the file holds."""
    return {"parquet.bloom.filter.adaptive.enabled": "true"} | {f"parquet.bloom.filter.enabled#{k}": "true" for k in keys}


def files_holding(stored: DataFrame, changed: DataFrame, keys: list[str]) -> list[str]:
    """Paths, as ``_metadata.file_path`` gives them, of the stored files with at least one row of a changed key."""
    rows = stored.select(*keys, F.col("_metadata.file_path").alias("__file"))
    few = [r[0] for r in changed.limit(FEW_KEYS + 1).collect()] if len(keys) == 1 else []
    if len(keys) == 1 and len(few) <= FEW_KEYS:
        found = rows.where(F.col(keys[0]).isin([k for k in few if k is not None]))
    else:
        found = rows.join(changed, keys, "left_semi")
    return sorted(r[0] for r in found.select("__file").distinct().collect())


def partition_folder(spark: SparkSession, table: str, suffix: str) -> str:
    """Where the files of the partition ``suffix`` (``dt=20240510``) lie; the partition is added if it is new."""
    spec = ", ".join("`{}` = '{}'".format(*map(unquote, part.split("=", 1))) for part in suffix.split("/"))
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec})")
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({spec})").where("col_name = 'Location'").collect()
    return facts[0]["data_type"]        # the partition's own facts come before the table's


def stage_upsert(batch: DataFrame, table: str, location: str, parts: list[str], keys: list[str],
                 gone: DataFrame | None = None) -> Upsert:
    """Write the new files of an upsert without changing the table.

    Without ``gone`` the batch replaces rows of its keys in the partitions it
    touches.  Otherwise all rows leave whose key is in ``gone``, in whichever
    partition.  The batch is read once.
    """
    spark = batch.sparkSession
    folder, seen = f"{location}/{STAGED}/{new_run_id()}", Observation()
    batch.observe(seen, F.count(F.lit(1)).alias("n_rows"), F.collect_set(F.struct(*parts)).alias("parts")).write.parquet(f"{folder}/batch")
    rows = spark.read.parquet(f"{folder}/batch")
    stored, touched = spark.table(table), seen.get.get("parts") or []
    if gone is None:
        gone = rows.select(*keys).distinct()
        of_batch = F.lit(False)
        for part in touched:                            # one a day of the batch
            same = F.lit(True)
            for name in parts:
                same = same & (F.col(name) == F.lit(part[name]))
            of_batch = of_batch | same
        stored = stored.where(of_batch)
    files = files_holding(stored, gone, keys)
    old = stored.where(F.col("_metadata.file_path").isin(files))        # other files are not opened
    merged = rows.unionByName(old.join(gone, keys, "left_anti").select(rows.columns))
    (merged.hint("rebalance", *parts).sortWithinPartitions(*parts, *keys)
     .write.options(**bloom_options(keys)).partitionBy(*parts).parquet(f"{folder}/new"))
    written = map(unquote, spark.read.schema(stored.schema).parquet(f"{folder}/new").inputFiles())
    places, added = {}, {}
    for file in written:
        suffix, name = file.split("/new/", 1)[1].rsplit("/", 1)
        if suffix not in places:
            places[suffix] = partition_folder(spark, table, suffix)
        added[file] = f"{places[suffix]}/{name}"
    return Upsert(folder, int(seen.get.get("n_rows", 0)), tuple(map(unquote, files)), added)


def begin_commit(spark: SparkSession, upsert: Upsert) -> list[tuple[str, str]]:
    """Record what the upsert replaces, and return the moves, from and to, that do it.

    New files come in before old ones leave, so a reader never misses a row; while
    the files are moved it may see both versions of one.
    """
    moves = [*upsert.added.items(), *((f, f"{upsert.folder}/removed/{i}-{f.rsplit('/', 1)[1]}") for i, f in enumerate(upsert.removed))]
    write_marker(spark, f"{upsert.folder}/record.part", json.dumps({"removed": upsert.removed, "added": list(upsert.added.values()), "moves": moves}))
    move_file(spark, f"{upsert.folder}/record.part", f"{upsert.folder}/record.json")
    return moves


def finish_commit(spark: SparkSession, table: str, folder: str) -> None:
    """Make the recorded moves that are still open; making them again changes nothing."""
    for source, target in json.loads(read_marker(spark, f"{folder}/record.json"))["moves"]:
        move_file(spark, source, target)
    write_marker(spark, f"{folder}/done")
    spark.catalog.refreshTable(table)


def finish_upserts(spark: SparkSession, table: str, location: str) -> int:
    """Complete the upserts of ``table`` that stopped while moving files; returns how many."""
    stopped = 0
    for run in list_names(spark, f"{location}/{STAGED}"):
        folder = f"{location}/{STAGED}/{run}"
        if path_exists(spark, f"{folder}/record.json") and not path_exists(spark, f"{folder}/done"):
            finish_commit(spark, table, folder)
            stopped += 1
    return stopped


def commit_upsert(spark: SparkSession, table: str, upsert: Upsert) -> None:
    """Put a staged upsert in place."""
    if upsert.added or upsert.removed:
        begin_commit(spark, upsert)
        finish_commit(spark, table, upsert.folder)


def file_history(spark: SparkSession, location: str) -> DataFrame:
    """Which stored files each finished or begun upsert of a table removed and added: ``run``, ``removed``, ``added``."""
    runs = [r for r in list_names(spark, f"{location}/{STAGED}") if path_exists(spark, f"{location}/{STAGED}/{r}/record.json")]
    records = [(r, *(json.loads(read_marker(spark, f"{location}/{STAGED}/{r}/record.json"))[k] for k in ("removed", "added"))) for r in runs]
    return spark.createDataFrame(records, "run string, removed array<string>, added array<string>")
