"""Ranges over text and composite keys, for parallel reads of tables without an integer key.

Keys are compared column by column, text by code point, with NULL lowest.  The
places to cut come from a sample of keys; the rows between them are then counted
exactly and joined up to ranges of like size.  Frequent keys get a range of
their own.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_KEYS = 4096
CELLS_PER_RANGE = 8


@dataclass(frozen=True)
class KeyRange:
    """The rows whose key lies between ``first`` and ``last``, both included."""

    columns: tuple
    first: tuple
    last: tuple
    n_rows: int

    def sql(self, quote: str = "`") -> str:
        """The range as a condition; the database must compare text by code point (a binary collation)."""
        names = [f"{quote}{c}{quote}" for c in self.columns]
        return f"({_from(names, self.first)}) AND ({_up_to(names, self.last)})"

    def column(self) -> Column:
        return F.expr(self.sql())


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "''") + "'"


def _from(names: list[str], values: tuple) -> str:
    name, value, last = names[0], values[0], len(names) == 1
    if last:
        return "1 = 1" if value is None else f"{name} >= {_text(value)}"
    rest = _from(names[1:], values[1:])
    if value is None:
        return f"{name} IS NOT NULL OR ({rest})"
    return f"{name} > {_text(value)} OR ({name} = {_text(value)} AND ({rest}))"


def _up_to(names: list[str], values: tuple) -> str:
    name, value, last = names[0], values[0], len(names) == 1
    if last:
        return f"{name} IS NULL" if value is None else f"{name} IS NULL OR {name} <= {_text(value)}"
    rest = _up_to(names[1:], values[1:])
    if value is None:
        return f"{name} IS NULL AND ({rest})"
    return f"{name} IS NULL OR {name} < {_text(value)} OR ({name} = {_text(value)} AND ({rest}))"


def _order(key: tuple) -> list:
    return [(v is not None, v or "") for v in key]


def _key(columns, values=None) -> Column:
    return F.struct(*[(F.col(c) if values is None else F.lit(values[i])).cast("string").alias(f"k{i}") for i, c in enumerate(columns)])


def range_number(columns, starts: list[tuple], before: int = 0) -> Column:
    """How many of the sorted keys ``starts`` are not above a row's key, by halving the list."""
    if not starts:
        return F.lit(before)
    middle = len(starts) // 2
    return (F.when(_key(columns) < _key(columns, starts[middle]), range_number(columns, starts[:middle], before))
            .otherwise(range_number(columns, starts[middle + 1:], before + middle + 1)))


def _next_key(key: tuple) -> tuple:
    """The smallest key above ``key``."""
    return (*key[:-1], "" if key[-1] is None else key[-1] + "\0")


def _cells(df: DataFrame, columns, starts: list[tuple]) -> list[tuple]:
    """First key, last key and rows of every part between neighbouring ``starts`` that has rows."""
    found = (df.groupBy(range_number(columns, starts).alias("cell"))
             .agg(F.min(_key(columns)).alias("first"), F.max(_key(columns)).alias("last"), F.count(F.lit(1)).alias("n")).collect())
    return [(tuple(r["first"]), tuple(r["last"]), r["n"]) for r in sorted(found, key=lambda r: r["cell"])]


def _joined(cells: list[tuple], parts: int) -> list[tuple]:
    """Neighbouring cells joined to ``parts`` ranges, the largest of those with several keys as small as possible."""
    before = [0, *accumulate(n for _, _, n in cells)]
    size = lambda a, b: 0 if b - a == 1 and cells[a][0] == cells[a][1] else before[b] - before[a]
    best = [[(0, 0)] + [(float("inf"), 0)] * len(cells)]
    for _ in range(parts):
        best.append([(float("inf"), 0)] + [min((max(best[-1][a][0], size(a, b)), a) for a in range(b)) for b in range(1, len(cells) + 1)])
    cuts = [len(cells)]
    for row in reversed(best[1:]):
        cuts.append(row[cuts[-1]][1])
    cuts.reverse()
    return [(cells[a][0], cells[b - 1][1], before[b] - before[a]) for a, b in zip(cuts, cuts[1:])]


def text_key_ranges(df: DataFrame, columns, parts: int = 16) -> list[KeyRange]:
    """``parts`` key ranges of like size that hold every row once, in key order; one per key if there are fewer keys.

    Rows with equal keys stay together, so only a range of a single key can be
    far larger than the others.
    """
    columns, total = tuple(columns), df.count()
    sample = df.select(*columns) if total <= SAMPLED_KEYS else df.select(*columns).sample(SAMPLED_KEYS / total, seed=1)
    keys = sorted((tuple(r) for r in sample.collect()), key=_order)
    frequent = [k for k, n in Counter(keys).items() if n * parts * CELLS_PER_RANGE >= 2 * len(keys)]
    distinct = list(dict.fromkeys(keys))
    if len(distinct) > parts * CELLS_PER_RANGE:
        distinct = keys[::-(-len(keys) // (parts * CELLS_PER_RANGE))]
    starts = {*distinct, *frequent, *map(_next_key, frequent)}
    while True:
        cells = _cells(df, columns, sorted(starts, key=_order))
        mixed = [last for first, last, _ in cells if first != last]
        if len(cells) >= parts or not mixed:
            break
        starts |= set(mixed)            # a small table of keys of which the sample missed some
    return [KeyRange(columns, *r) for r in _joined(cells, min(parts, len(cells)))] if cells else []
