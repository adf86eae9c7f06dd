"""Fingerprints of whole row sets, to tell whether two tables hold the same rows equally often.

Every row has two 64-bit hashes of its columns' text forms.  Their pieces are
summed, so neither the order of rows nor their files matter, repeats do, and
partial sums combine on the map side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.functions.text import value_text

PIECE_BITS = 28                 # sums of pieces fit a long for 2^35 rows


class ContentMismatch(ValueError):
    """A table does not hold the rows that were written to it."""


def content_sums(schema: T.StructType) -> list[Column]:
    """Aggregates that stand for the contents of the given columns: ``rows`` and ``sum_0`` to ``sum_3``."""
    values = []
    for f in schema.fields:
        text = value_text(F.col(f"`{f.name}`"), f.dataType)
        values += [text, text.isNull()]             # a hash skips nulls, so their places are hashed too
    sums = []
    for seed in (1, 2):
        row = F.xxhash64(F.lit(seed), *values)
        sums += [F.shiftrightunsigned(row, shift).bitwiseAND(F.lit((1 << PIECE_BITS) - 1)) for shift in (0, PIECE_BITS)]
    return [F.count(F.lit(1)).alias("rows"), *[F.coalesce(F.sum(s), F.lit(0)).alias(f"sum_{i}") for i, s in enumerate(sums)]]


def fingerprint() -> Column:
    """The sums of :func:`content_sums` as one text."""
    return F.concat_ws("-", *[F.lower(F.hex(f"sum_{i}")) for i in range(4)])


def contents(df: DataFrame) -> tuple:
    """The content sums of a whole table."""
    return tuple(df.agg(*content_sums(df.schema)).first())


def partition_fingerprints(df: DataFrame, partition: str = "dt") -> DataFrame:
    """``n_rows`` and ``fingerprint`` of every partition; the partition column itself is not part of the contents."""
    schema = T.StructType([f for f in df.schema.fields if f.name != partition])
    return (df.groupBy(partition).agg(*content_sums(schema))
            .select(partition, F.col("rows").alias("n_rows"), fingerprint().alias("fingerprint")))


def verified_write(df: DataFrame, write: Callable[[DataFrame], None], read: Callable[[], DataFrame]) -> int:
    """Write ``df``, read the result back, and fail unless it holds the same rows; returns the rows written.

    What was sent is summed on the write itself.  Columns are compared by position.
    """
    seen = Observation()
    write(df.observe(seen, *content_sums(df.schema)))
    sent, found = seen.get, read()
    stored = contents(found.toDF(*df.columns))
    if tuple(sent.values()) != stored:
        raise ContentMismatch(f"{sent['rows']} rows were written but the table holds {stored[0]}" if sent["rows"] != stored[0]
                              else f"the table holds {stored[0]} rows as written, but some values differ")
    return int(sent["rows"])
