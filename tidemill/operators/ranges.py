"""Differences between two tables found range by range, for sources without usable time columns.

Both tables are summed up by ranges of their integer key.  Only ranges whose
sums differ are split further, and only what is left of them is compared row by
row.  So two tables that differ in few places are not joined as a whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import strict_integer, value_text
from tidemill.operators.contents import content_sums
from tidemill.operators.landing import snapshot_diff

SPLITS = 256                    # ranges that a differing range is split into
MOST_RANGES = 4096              # with more of them, changes are everywhere and a closer look saves nothing
MOST_FILTERS = 64


def within(key: Column, ranges: list[tuple[int, int]]) -> Column:
    """Whether an integer key lies in one of the ranges, both ends included."""
    return reduce(or_, [key.between(low, high) for low, high in ranges], F.lit(False))


def text_within(key: Column, ranges: list[tuple[int, int]]) -> Column:
    """:func:`within` for a landed text key, which is read as an integer once; NULL if it is not a plain one."""
    number = plain_key(key)
    return F.when(number.isNotNull(), F.exists(F.array(number), lambda n: within(n, ranges)))


def joined_up(ranges: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """At most ``most`` ranges that cover the given ones, closing the smallest gaps."""
    ranges = sorted(ranges)
    gaps = sorted((b[0] - a[1] for a, b in zip(ranges, ranges[1:])), reverse=True)
    closed = max(1, gaps[most - 1]) if len(gaps) >= most else 1
    out = ranges[:1]
    for low, high in ranges[1:]:
        if low - out[-1][1] <= closed:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def differing_ranges(source: DataFrame, landed: DataFrame, key: str = "id", partition: str = "dt",
                     rows_per_range: int = 10_000) -> list[tuple[int, int]]:
    """Key ranges in which a source and its text landing table do not hold the same rows.

    Ranges are split until one holds at most ``rows_per_range`` rows, or too many
    differ.  They are split by where their keys lie, so that gaps in the keys take no
    further reads.  Landed rows whose key is not written as a plain integer belong to
    no range.
    """
    columns = [c for c in landed.columns if c != partition]
    new = source.select(F.col(key).alias("__key"), *[value_text(F.col(f"`{f.name}`"), f.dataType).alias(c) for f, c in zip(source.schema.fields, columns)])
    old = landed.select(plain_key(F.col(key)).alias("__key"), *columns).where(F.col("__key").isNotNull())
    text = new.select(*columns).schema
    ends = [df.agg(F.min("__key"), F.max("__key")).first() for df in (new, old)]
    ends = [e for e in ends if e[0] is not None]
    if not ends:
        return []
    low, high = min(e[0] for e in ends), max(e[1] for e in ends)
    open_, done, width = [(low, high)], [], high - low + 1
    while open_ and width > 1:
        width = -(-width // SPLITS)
        number = F.call_function("div", F.col("__key") - low, F.lit(width))
        filters = joined_up(open_, MOST_FILTERS)
        held = F.min("__key").alias("first"), F.max("__key").alias("last")
        sums = [df.where(within(F.col("__key"), filters)).groupBy(number.alias("__range")).agg(*held, *content_sums(text)) for df in (new, old)]
        mine, theirs = (s.select("__range", F.struct(*s.columns[1:]).alias(side)) for s, side in zip(sums, ("mine", "theirs")))
        found = (mine.join(theirs, "__range", "full").where(~F.col("mine").eqNullSafe(F.col("theirs")))
                 .select("__range", F.greatest("mine.rows", "theirs.rows").alias("rows"),
                         F.least("mine.first", "theirs.first").alias("first"), F.greatest("mine.last", "theirs.last").alias("last"))
                 .limit(MOST_RANGES + 1).collect())
        if len(found) > MOST_RANGES:
            break
        parts = [((low + r["__range"] * width, low + (r["__range"] + 1) * width - 1), r["rows"]) for r in found]
        done += [p for p, rows in parts if rows <= rows_per_range]
        open_ = [p for p, rows in parts if rows > rows_per_range]
        width = max((r["last"] - r["first"] + 1 for r in found if r["rows"] > rows_per_range), default=1)
    return joined_up(done + open_, MOST_FILTERS) if done or open_ else []


def plain_key(text: Column) -> Column:
    """The integer a text key stands for, if it is written as plain decimal digits; else NULL."""
    number = strict_integer(text)
    return F.when(number.cast("string") == text, number)


def diff_by_ranges(source: DataFrame, landed: DataFrame, key: str = "id", partition: str = "dt", rows_per_range: int = 10_000) -> DataFrame:
    """:func:`~tidemill.operators.landing.snapshot_diff`, reading closely only the key ranges that differ.

    The source's key is a unique integer.
    """
    ranges = differing_ranges(source, landed, key, partition, rows_per_range)
    inside = F.coalesce(text_within(F.col(key), ranges), F.lit(True))
    return snapshot_diff(source.where(within(F.col(key), ranges)), landed.where(inside), key, partition)
