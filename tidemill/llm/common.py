"""Helpers shared by the corpus operations: tables, checkpoints, size-checked joins, Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import work_path

WHITE = r"[\x20\x09-\x0D]"
NOT_WHITE = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no recomputation.

    The folder is the cluster's ``spark.checkpoint.dir``; only where that is
    unset does the library choose one below its own working folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir", None)
                                 or work_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def saved_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` as ``saved`` gives it, and its number of rows; for tables that are joined again in every round of a loop.

    A saved table keeps the size that Spark estimated for it, for a join the product
    of both sides.  Over many rounds such estimates grow to numbers of millions of
    digits, which fill the memory.  A cached table has its real size instead.
    """
    df = df.persist()
    try:
        rows = df.count()
        return saved(df), rows
    finally:
        df.unpersist()


def beside(large: DataFrame, small: DataFrame, on: str, how: str, max_rows: int) -> DataFrame:
    """Join a saved table that is usually small: broadcast up to ``max_rows`` rows, shuffle both sides beyond."""
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return large.join(small, on, how)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``max_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64())).to_numpy()
        start, rows = 0, batch.num_rows
        while start < rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(ends.searchsorted(before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text columns alone, a null text as empty, with ``row_key``, a 64-bit key of both.

    Rows repeated in full share a key; rows that share only an id do not.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("row_key", F.xxhash64("doc_id", "text")))


def packed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, with its ``row_key`` (see ``keyed``).

    So an operation can add columns of any name without a clash with the caller's.
    """
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).alias("row_key"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key`` so that no key is spread over two tables."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(keys.searchsorted(keys[-1]))
        if last or held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)], batch.schema).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
