"""Plan parallel key-range reads.

* :func:`column_bounds` gives a key's true minimum and maximum.
* :func:`adaptive_key_ranges` halves the key space until no range holds more
  than ``1/parts`` of the rows, which copes with skewed keys (a block of keys
  far above the rest, say) where equal-width ranges would leave most slices
  empty.  It is exact and needs only a few passes over the key column: each
  pass counts, for every range still too large, how its rows fall into the
  cells ``depth`` halvings further down, and the driver resolves those levels
  from the counts.  The counts are bounded by ``parts * 2**depth`` cells.
* :func:`approx_split_points` picks split keys from approximate quantiles
  and then counts each slice exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row ``lo, hi, n_rows``: NULL keys are ignored by the bounds but counted."""
    c = F.col(column)
    return df.agg(F.min(c).cast("bigint").alias("lo"), F.max(c).cast("bigint").alias("hi"),
                  F.count(F.lit(1)).alias("n_rows"))


def _descend(key: Column, lo: Column, hi: Column, depth: int) -> Column:
    """Struct (lo, hi) of the cell ``depth`` halvings below [lo, hi) that holds ``key``."""
    start = F.struct(lo.cast("long").alias("lo"), hi.cast("long").alias("hi"))

    def step(acc, _):
        width = acc["hi"] - acc["lo"]
        mid = acc["lo"] + F.floor(width / 2).cast("long")
        return F.when(width <= 1, acc).otherwise(
            F.when(key < mid, F.struct(acc["lo"].alias("lo"), mid.alias("hi")))
             .otherwise(F.struct(mid.alias("lo"), acc["hi"].alias("hi"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), start, step)


def adaptive_key_ranges(df: DataFrame, column: str, parts: int = 16, depth: int = 12) -> DataFrame:
    """Ranges ``lower`` (inclusive), ``upper`` (exclusive), ``n_rows`` over the key space.

    Starting from ``[min, max + 1)``, every range holding more than
    ``ceil(N / parts)`` keys and wider than one value is split at
    ``lo + floor((hi - lo) / 2)``, until none is left.  Empty ranges are kept,
    so the result covers the key space and its counts sum to N.
    """
    spark = df.sparkSession
    keys = df.select(F.col(column).cast("long").alias("k")).where(F.col("k").isNotNull())
    row = keys.agg(F.min("k").alias("lo"), F.max("k").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    schema = "lower bigint, upper bigint, n_rows bigint"
    if row is None or row["n"] == 0:
        return spark.createDataFrame([], schema)
    limit = math.ceil(row["n"] / parts)
    final: list[tuple[int, int, int]] = []
    open_nodes = [(row["lo"], row["hi"] + 1, row["n"])]
    while open_nodes:
        splitting = [(lo, hi) for lo, hi, n in open_nodes if n > limit and hi - lo > 1]
        final.extend((lo, hi, n) for lo, hi, n in open_nodes if not (n > limit and hi - lo > 1))
        if not splitting:
            break
        node_lo = F.lit(None).cast("long")
        node_hi = F.lit(None).cast("long")
        for lo, hi in splitting:
            inside = (F.col("k") >= lo) & (F.col("k") < hi)
            node_lo = F.when(inside, F.lit(lo)).otherwise(node_lo)
            node_hi = F.when(inside, F.lit(hi)).otherwise(node_hi)
        in_any = None
        for lo, hi in splitting:
            cond = (F.col("k") >= lo) & (F.col("k") < hi)
            in_any = cond if in_any is None else (in_any | cond)
        cells = (keys.where(in_any)
                     .select(node_lo.alias("nlo"), _descend(F.col("k"), node_lo, node_hi, depth).alias("cell"))
                     .groupBy("nlo", F.col("cell.lo").alias("clo"), F.col("cell.hi").alias("chi"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .collect())
        by_node: dict[int, list[tuple[int, int, int]]] = {}
        for r in cells:
            by_node.setdefault(r["nlo"], []).append((r["clo"], r["chi"], r["n"]))
        open_nodes = []
        for lo, hi in splitting:
            cell_list = by_node.get(lo, [])

            def count(a, b, cl=cell_list):
                return sum(n for clo, chi, n in cl if clo >= a and chi <= b)

            frontier = [(lo, hi, 0)]
            while frontier:
                a, b, level = frontier.pop()
                n = count(a, b)
                if n > limit and b - a > 1:
                    if level == depth:
                        open_nodes.append((a, b, n))
                        continue
                    mid = a + (b - a) // 2
                    frontier.append((a, mid, level + 1))
                    frontier.append((mid, b, level + 1))
                else:
                    final.append((a, b, n))
    final.sort()
    return spark.createDataFrame(final, schema)


def approx_split_points(df: DataFrame, column: str, slices: int = 16,
                        relative_error: float = 0.001) -> DataFrame:
    """``slices`` key ranges of nearly equal size from approximate quantiles.

    Columns ``slice, lower, upper, n_rows``: the first slice is unbounded below
    and the last above (NULL bounds); the others are ``[lower, upper)``.  Split
    keys are strictly increasing; ``n_rows`` is an exact count.
    """
    spark = df.sparkSession
    probs = [i / slices for i in range(1, slices)]
    qs = df.approxQuantile(column, probs, relative_error)
    points: list[int] = []
    for q in qs:
        v = int(math.ceil(q))
        if points and v <= points[-1]:
            v = points[-1] + 1
        points.append(v)
    if not points and slices > 1:    # no key to split at
        return spark.createDataFrame([(1, None, None, 0)], "slice int, lower bigint, upper bigint, n_rows bigint")
    bounds = [None, *points, None]
    k = F.col(column)
    slice_no = F.lit(slices)
    for i in range(len(points) - 1, -1, -1):
        slice_no = F.when(k < points[i], F.lit(i + 1)).otherwise(slice_no)
    counts = {r["slice"]: r["n"] for r in df.where(k.isNotNull())
              .groupBy(slice_no.alias("slice")).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(i + 1, bounds[i], bounds[i + 1], counts.get(i + 1, 0)) for i in range(slices)]
    return spark.createDataFrame(rows, "slice int, lower bigint, upper bigint, n_rows bigint")
