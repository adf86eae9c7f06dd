"""Mix sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words of its source up to and
including it, in shuffled order, divided by the source's target.  The mix is
the queue sorted by finish time and cut at the total budget; a source that must
give more than it holds passes through the queue again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.common import NOT_WHITE, packed, saved

ROWS_PER_RANGE = 10_000
FACTS = ("size", "source_size", "target", "copies")


def source_targets(sizes: list[int], weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> list[float]:
    """Words to take from each source: shares of the total by repeating weights, none above ``most`` times its size."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, budget, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    while open_:
        share = budget / sum(weight[i] for i in open_)
        full = [i for i in open_ if share * weight[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i] if full else share * weight[i])
        budget -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes the document.

    ``size`` counts words.  Sources in code-point order, null last, take the
    weights in turn.  The order depends on ``seed``, doc_id and text alone, so
    reruns agree, and rows repeated in full are taken equally often.  Null and
    empty texts have size 0 and are taken no more often than their neighbours.
    Expects columns doc_id, text and source; existing columns with the names of
    new ones are replaced.  One row per source, never per document, comes to
    the driver.
    """
    kept = [c for c in docs.columns if c not in FACTS]
    return _planned(docs, weights, most, seed).select(*(F.col("row").getField(c).alias(c) for c in kept), *FACTS)


def _words(prefix: str = "") -> Column:
    return F.coalesce(F.regexp_count(f"{prefix}text", F.lit(NOT_WHITE)), F.lit(0)).cast("long")


def _place(seed: int, prefix: str = "") -> Column:
    """A document's place in the shuffled order."""
    return F.xxhash64(F.lit(seed), F.col(f"{prefix}doc_id"), F.col(f"{prefix}text"))


def _planned(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """``row``, a document with all its columns, and the facts that ``mixture`` adds."""
    queue = saved(docs.select("source", _words().alias("size"), _place(seed).alias("place")))
    sources = queue.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    targets = source_targets([s["size"] for s in sources], weights, most)
    last = _last_taken(queue, [(s["source"], s["size"], t) for s, t in zip(sources, targets)], most)
    plan = docs.sparkSession.createDataFrame(
        [(s["source"], s["size"], t, *last.get(s["source"], (0, None))) for s, t in zip(sources, targets)],
        "of string, source_size long, target double, rounds int, until long")
    taken = F.col("rounds") + F.coalesce((F.col("place") <= F.col("until")).cast("int"), F.lit(0))
    rows = packed(docs).withColumns({"size": _words("row."), "place": _place(seed, "row.")})
    return rows.join(F.broadcast(plan), F.col("row.source").eqNullSafe(F.col("of"))).select("row", "size", "source_size", "target", taken.alias("copies"))


def _last_taken(queue: DataFrame, plan: list[tuple], most: int) -> dict:
    """For each source the full rounds that the mix takes and the last place it takes in the next one."""
    budget = sum(size for _, size, _ in plan)
    if not budget:
        return {}
    spark = queue.sparkSession
    plan = F.broadcast(spark.createDataFrame(plan, "of string, source_size long, target double"))
    queue = queue.where("size > 0")
    ranges = max(1, queue.count() // ROWS_PER_RANGE)

    # Running totals in two steps, so that no source is ever one task: over ranges of places, then within each range.
    queue = queue.withColumn("range", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * ranges))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (queue.groupBy("source", "range").agg(F.sum("size").alias("sum"))
              .select(F.col("source").alias("of"), F.col("range").alias("at"),
                      F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before")))
    in_range = Window.partitionBy("source", "range").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    queue = (queue.withColumn("within", F.sum("size").over(in_range))
             .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))).drop("of", "at"))
    upto = F.col("before") + F.col("within")
    entries = saved(queue.join(plan, F.col("source").eqNullSafe(F.col("of")))
                    .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
                    .select("source", "size", "place", "round",
                            ((F.col("round") * F.col("source_size") + upto) / F.col("target")).alias("finish")))

    # The queue sorted by finish time, cut where its running total passes the budget: first between ranges, then in one.
    in_time = F.floor(F.col("finish") * ranges)
    upto_range = F.sum("sum").over(Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0))
    cut = (entries.groupBy(in_time.alias("time")).agg(F.sum("size").alias("sum")).withColumn("upto", upto_range)
           .where(F.col("upto") > budget).orderBy("time").select("time", (F.col("upto") - F.col("sum")).alias("before")).first())
    if cut is not None:
        total = F.sum("size").over(Window.orderBy("finish", "place", "round"))
        edge = (entries.where(in_time == cut["time"]).withColumn("total", total + cut["before"])
                .where(F.col("total") <= budget).drop("total"))
        entries = entries.where(in_time < cut["time"]).unionByName(edge)
    ends = entries.groupBy("source").agg(F.max(F.struct("round", "place")).alias("end")).collect()
    return {e["source"]: (e["end"]["round"], e["end"]["place"]) for e in ends}


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix holds them: taken documents only, repeated ones as often as taken."""
    taken = _planned(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
