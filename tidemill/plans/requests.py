"""Run a table of submitted load requests as one distributed plan.

A request names a target table, a load type (0 full, 1 incremental) and its
batch hours or SQL conditions.  Requests are validated before any source is
read: an unknown load type is rejected as ``bad_type``, then any batch-hour
item that is not a real ``yyyyMMddHH`` hour as ``bad_hour``.

Nothing here runs one Spark job per request, and no (row, request) pair is
ever materialised:

1. One aggregation over the source builds a *cube* keyed by (creation hour,
   update hour, day partition) with the row count and, per distinct condition
   text, the rows satisfying it.  The cube is bounded by hour pairs, not rows.
2. From the cube alone come every request's row count and the day
   partitions its batch touches.  Requests replacing day partitions in
   ``requested_at`` order leave each day to the last request that touched it.
3. One pass over the source keeps, per row, the copies its day's last request
   loads (one for an hour request that lists the row's creation or update hour,
   one per satisfied condition for a condition request), joining only the
   small tables of day winners and request hours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.profile import hour_keys
from tidemill.operators.requests import expand_hours
from tidemill.operators.shape import day_partition


def request_status(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """``key, status, reason`` for every request, checked before anything is read."""
    hours_ok = (expand_hours(requests, key)
                .groupBy(key).agg(F.bool_and(F.col("hour_start").isNotNull()).alias("hours_ok")))
    typed = F.col("extract_type").isin(0, 1)
    reason = (F.when(~F.coalesce(typed, F.lit(False)), F.lit("bad_type"))
               .when(~F.coalesce(F.col("hours_ok"), F.lit(False)), F.lit("bad_hour")))
    return (requests.join(hours_ok, key, "left")
                    .select(F.col(key), F.when(reason.isNull(), "loaded").otherwise("rejected").alias("status"),
                            reason.alias("reason")))


@dataclass
class RequestPlan:
    """What the incremental requests read, summarised from one pass over the source."""

    key: str
    cube: DataFrame
    pieces: list
    request_pieces: dict
    hours: DataFrame
    time_columns: tuple
    tz: str

    _hits: DataFrame | None = None

    def release(self) -> None:
        if self._hits is not None:
            self._hits.unpersist()
        self.cube.unpersist()

    def hits(self) -> DataFrame:
        """``key, dt, n`` for hour and condition requests together (small; kept until released)."""
        if self._hits is None:
            self._hits = self.hour_hits().unionByName(self.condition_hits()).persist()
        return self._hits

    def hour_hits(self) -> DataFrame:
        """``key, dt, n`` per hour request and cube cell it reads (a cell once per request)."""
        cells = self.cube.select("c_hour", "u_hour", "dt", "n",
                                 F.explode(F.array_distinct(F.array_compact(F.array("c_hour", "u_hour"))))
                                 .alias("hour"))
        return (cells.join(self.hours, "hour")
                     .select(self.key, "c_hour", "u_hour", "dt", "n").distinct()
                     .select(self.key, "dt", "n"))

    def condition_hits(self) -> DataFrame:
        """``key, dt, n`` per condition request, condition and day, for conditions it lists."""
        if not self.pieces:
            return self.cube.sparkSession.createDataFrame([], f"{self.key} bigint, dt int, n bigint")
        spark = self.cube.sparkSession
        per_piece = self.cube.select("dt", F.explode(F.array(*[
            F.struct(F.lit(i).alias("piece"), F.col(f"p{i}").alias("n")) for i in range(len(self.pieces))]))
            .alias("x")).select("dt", "x.piece", "x.n").where(F.col("n") > 0)
        listing = spark.createDataFrame(
            [(rid, i) for rid, idx in self.request_pieces.items() for i in idx], f"{self.key} bigint, piece int")
        return per_piece.join(listing, "piece").select(self.key, "dt", "n")

    def untimed_selected_count(self) -> int:
        """Rows without a day partition that some listed condition selects (copies included)."""
        if not self.pieces:
            return 0
        hits = self.condition_hits().where(F.col("dt").isNull()).agg(F.sum("n")).first()[0]
        return int(hits or 0)

    def row_counts(self) -> DataFrame:
        """``key, n_rows``: rows each incremental request loads, copies included."""
        return self.hits().groupBy(self.key).agg(F.sum("n").cast("bigint").alias("n_rows"))

    def day_winners(self, requests: DataFrame) -> DataFrame:
        """``dt, __winner``: the last request (by ``requested_at``) whose batch touches each day."""
        touched = self.hits().where(F.col("dt").isNotNull())
        return (touched.select(self.key, "dt").distinct()
                       .join(requests.select(self.key, "requested_at"), self.key)
                       .groupBy("dt").agg(F.max(F.struct("requested_at", self.key)).alias("w"))
                       .select("dt", F.col(f"w.{self.key}").alias("__winner")))


def plan_requests(requests: DataFrame, rows: DataFrame, created, updated, tz: str = "UTC",
                  key: str = "request_id") -> RequestPlan:
    """Summarise what the (loaded, incremental) ``requests`` read from ``rows`` in one aggregation.

    Condition texts are split on ``||`` and evaluated as trusted SQL expressions.
    """
    conditions = (requests.where(F.col("partition_condition").isNotNull())
                          .select(key, "partition_condition").collect())
    pieces = sorted({p for r in conditions for p in r["partition_condition"].split("||")})
    index = {p: i for i, p in enumerate(pieces)}
    request_pieces = {r[key]: [index[p] for p in r["partition_condition"].split("||")] for r in conditions}
    c_ms, u_ms = hour_keys(created, updated, tz)
    dt = day_partition([created, updated], tz)
    flags = [F.count_if(F.coalesce(F.expr(p), F.lit(False))).alias(f"p{i}") for i, p in enumerate(pieces)]
    cube = (rows.groupBy(c_ms.alias("c_hour"), u_ms.alias("u_hour"), dt.alias("dt"))
                .agg(F.count(F.lit(1)).alias("n"), *flags).persist())
    hours = (expand_hours(requests.where(F.col("partition_condition").isNull()), key)
             .select(key, F.unix_millis("hour_start").alias("hour"))
             .where(F.col("hour").isNotNull()).distinct())
    return RequestPlan(key, cube, pieces, request_pieces, hours, (created, updated), tz)


def request_outcomes(requests: DataFrame, plan: RequestPlan | None, source_counts: dict,
                     key: str = "request_id", status: DataFrame | None = None) -> DataFrame:
    """``key, status, reason, n_rows`` for every request.

    ``plan`` summarises the loaded incremental requests (``None`` when there
    are none); ``source_counts`` maps each full-load target to the row count
    of its source; ``status`` is :func:`request_status` when already computed.
    """
    status = request_status(requests, key) if status is None else status
    full_n = F.lit(None).cast("bigint")
    for target, n in source_counts.items():
        full_n = F.when(F.col("target_table") == target, F.lit(int(n))).otherwise(full_n)
    base = requests.select(key, "extract_type", "target_table").join(status, key)
    if plan is not None:
        base = base.join(plan.row_counts().alias("c"), key, "left")
        incremental_n = F.coalesce(F.col("c.n_rows"), F.lit(0)).cast("bigint")
    else:
        incremental_n = F.lit(0).cast("bigint")
    n_rows = (F.when(F.col("status") != "loaded", F.lit(None).cast("bigint"))
               .when(F.col("extract_type") == 0, full_n)
               .otherwise(incremental_n))
    return base.select(F.col(key), "status", "reason", n_rows.alias("n_rows"))


def final_rows(plan: RequestPlan, requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Source rows the landing holds after all requests, each with its ``dt`` and copies repeated.

    ``requests`` are the loaded incremental requests with ``requested_at``.
    """
    key = plan.key
    created, updated = plan.time_columns
    c_ms, u_ms = hour_keys(created, updated, plan.tz)
    winners = F.broadcast(plan.day_winners(requests))    # one row per calendar day, so the source is not shuffled
    marked = rows.select("*", c_ms.alias("__c"), u_ms.alias("__u"),
                         day_partition([created, updated], plan.tz).alias("dt"))
    hc = plan.hours.select(F.col(key).alias("__hc_key"), F.col("hour").alias("__hc"))
    hu = plan.hours.select(F.col(key).alias("__hu_key"), F.col("hour").alias("__hu"))
    joined = (marked.join(winners, "dt")
                    .join(hc, (F.col("__winner") == F.col("__hc_key")) & (F.col("__c") == F.col("__hc")), "left")
                    .join(hu, (F.col("__winner") == F.col("__hu_key")) & (F.col("__u") == F.col("__hu")), "left"))
    by_hour = F.when(F.col("__hc").isNotNull() | F.col("__hu").isNotNull(), 1).otherwise(0)
    copies = by_hour
    if plan.pieces:
        flags = F.array(*[F.coalesce(F.expr(p), F.lit(False)) for p in plan.pieces])
        listed = F.create_map(*[x for rid, idx in plan.request_pieces.items()
                                for x in (F.lit(rid), F.array(*[F.lit(i) for i in idx]))])
        mine = F.element_at(listed, F.col("__winner"))
        by_condition = F.size(F.filter(mine, lambda i: F.element_at(flags, i + 1)))
        copies = F.when(mine.isNotNull(), by_condition).otherwise(by_hour)
    kept = joined.select(*rows.columns, "dt", copies.alias("__copies")).where(F.col("__copies") > 0)
    return kept.select(*rows.columns, "dt", F.explode(F.array_repeat(F.lit(1), F.col("__copies"))).alias("__x")) \
               .drop("__x")


def untimed_selected(plan: RequestPlan, rows: DataFrame) -> DataFrame:
    """Source rows a listed condition selects although no time column gives them a day partition."""
    created, updated = plan.time_columns
    if not plan.pieces:
        return rows.where(F.lit(False))
    any_piece = F.lit(False)
    for p in plan.pieces:
        any_piece = any_piece | F.coalesce(F.expr(p), F.lit(False))
    return rows.where(day_partition([created, updated], plan.tz).isNull() & any_piece)
