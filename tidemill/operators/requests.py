"""Load requests: the batch hours each submitted run asks for.

A request lists its batch hours as ``yyyyMMddHH`` items joined by commas.
These operators check every item (empty, padded and impossible items are
invalid), merge a request's hours into windows, and compare the requests with
the hours of a load period.  Per-request work is bounded by the length of the
request's own hour list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import MS_PER_HOUR, parse_local, local_to_ms


def expand_hours(requests: DataFrame, key: str = "request_id", hours: str = "count_time") -> DataFrame:
    """One row per listed item: ``key, item_no`` (1-based), ``item`` unchanged, ``hour_start``.

    ``hour_start`` is the UTC hour the item names, or NULL when the item is not
    exactly ten digits forming a real hour 00-23.
    """
    items = F.split(F.col(hours), ",", -1)
    exploded = requests.select(F.col(key), F.posexplode(items).alias("pos", "item"))
    start_ms = local_to_ms(parse_local(F.col("item"), "yyyyMMddHH"))
    return exploded.select(F.col(key), (F.col("pos") + 1).cast("int").alias("item_no"), F.col("item"),
                           F.timestamp_millis(start_ms).alias("hour_start"))


def request_validity(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Per request: whether every listed hour item is valid."""
    return (expand_hours(requests, key)
            .groupBy(key).agg(F.bool_and(F.col("hour_start").isNotNull()).alias("hours_valid")))


def valid_hour_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Incremental requests (type 1) whose every hour item is valid, with their hours."""
    expanded = expand_hours(requests.where(F.col("extract_type") == 1), key)
    valid = expanded.groupBy(key).agg(F.bool_and(F.col("hour_start").isNotNull()).alias("ok")).where("ok")
    return expanded.join(valid.select(key), key, "left_semi").select(key, "hour_start")


def request_windows(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Each valid hour request's distinct hours merged into half-open windows."""
    hours = (valid_hour_requests(requests.where(F.col("partition_condition").isNull()), key)
             .select(key, (F.unix_millis("hour_start") / MS_PER_HOUR).cast("long").alias("h"))
             .distinct())
    w = Window.partitionBy(key).orderBy("h")
    islands = hours.withColumn("grp", F.col("h") - F.row_number().over(w))
    return (islands.groupBy(key, "grp")
                   .agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
                   .select(key, F.timestamp_millis(F.col("lo") * MS_PER_HOUR).alias("window_start"),
                           F.timestamp_millis((F.col("hi") + 1) * MS_PER_HOUR).alias("window_end")))


def uncovered_hours(requests: DataFrame, start_ms: int, n_hours: int, key: str = "request_id") -> DataFrame:
    """Hours of the period that no valid incremental request lists."""
    spark = requests.sparkSession
    period = spark.range(n_hours).select(F.timestamp_millis(F.lit(start_ms) + F.col("id") * MS_PER_HOUR)
                                         .alias("hour_start"))
    covered = valid_hour_requests(requests, key).select("hour_start").distinct()
    return period.join(covered, "hour_start", "left_anti")


def late_runs(requests: DataFrame, min_delay_minutes: int = 120, key: str = "request_id") -> DataFrame:
    """Single-hour incremental runs submitted at least ``min_delay_minutes`` after their hour ended."""
    single = requests.where((F.col("extract_type") == 1) & F.col("partition_condition").isNull())
    start_ms = local_to_ms(parse_local(F.col("count_time"), "yyyyMMddHH"))
    delay_ms = F.unix_millis(F.col("requested_at")) - (start_ms + MS_PER_HOUR)
    delay = F.floor(delay_ms / 60000).cast("bigint")
    return (single.select(F.col(key), F.timestamp_millis(start_ms).alias("batch_hour"), delay.alias("delay_minutes"))
                  .where(F.col("batch_hour").isNotNull() & (F.col("delay_minutes") >= min_delay_minutes)))
