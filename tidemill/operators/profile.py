"""Profiles of a source table's time columns, used to plan and size loads.

Where a question is about hours of a period (how many rows each hourly batch
would read), the rows are first reduced to a histogram of
``(create hour, update hour)`` pairs.  That histogram is bounded by the
number of hour pairs, not by the table, so everything after the first
aggregation works on a small table whatever the source size.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import (
    MS_PER_HOUR,
    TimeColumn,
    epoch_ms,
    is_ten_chars,
    is_valid_text,
    ms_hour_start,
    ms_to_day,
    text_day,
    text_to_ms,
)
from tidemill.operators.windows import hours_predicate


def encoding_profile(df: DataFrame, time_columns) -> DataFrame:
    """Rows per (column, encoding), zero counts included, in one pass over the table.

    Text columns are ``null``, ``valid`` or ``invalid`` for their pattern;
    epoch columns ``null``, ``seconds`` (10-character text) or ``milliseconds``;
    others ``null`` or their type.
    """
    aggs, labels = [], []
    for tc in time_columns:
        c = F.col(tc.name)
        if tc.is_epoch:
            cases = [("null", c.isNull()), ("seconds", is_ten_chars(c)),
                     ("milliseconds", c.isNotNull() & ~is_ten_chars(c))]
        elif tc.is_typed:
            cases = [("null", c.isNull()), (tc.unit, c.isNotNull())]
        else:
            valid = is_valid_text(c, tc.pattern)
            cases = [("null", c.isNull()), ("valid", valid), ("invalid", ~valid)]
        for enc, cond in cases:
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"n{len(labels)}"))
            labels.append((tc.name, enc))
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(enc).alias("encoding"),
                 F.col(f"n{i}").cast("bigint").alias("n_rows"))
        for i, (name, enc) in enumerate(labels)]))
    return counts.select(stacked.alias("p")).select("p.*")


def invalid_time_values(df: DataFrame, key: str, time_columns) -> DataFrame:
    """One row per (key, column) whose non-NULL text is not a valid time in its pattern."""
    text_cols = [tc for tc in time_columns if tc.pattern is not None]
    items = F.array(*[
        F.struct(F.lit(tc.name).alias("column_name"), F.col(tc.name).alias("value"),
                 (F.col(tc.name).isNotNull() & ~is_valid_text(F.col(tc.name), tc.pattern)).alias("bad"))
        for tc in text_cols])
    return (df.select(F.col(key), F.explode(F.filter(items, lambda x: x["bad"])).alias("v"))
              .select(F.col(key), "v.column_name", "v.value"))


def update_lag_quantiles(df: DataFrame, created: TimeColumn, updated: TimeColumn,
                         accuracy: int = 10000) -> DataFrame:
    """Per creation day: rows, and the 50th, 90th and 99th percentile of update lag.

    The lag is the update instant minus the start of the creation hour, in
    milliseconds.  Percentiles are approximate (rank error about
    ``1/accuracy``) and computed with mergeable sketches, so a busy day is
    summarised on the map side rather than gathered into one task.
    """
    created_ms = text_to_ms(F.col(created.name), created.pattern)
    lag = epoch_ms(F.col(updated.name), updated.unit) - created_ms
    base = (df.select(text_day(F.col(created.name), created.pattern).alias("create_day"), lag.alias("lag"))
              .where(F.col("create_day").isNotNull() & F.col("lag").isNotNull()))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (base.groupBy("create_day")
                .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
                .select("create_day", "n_rows", F.col("q")[0].cast("double").alias("p50_ms"),
                        F.col("q")[1].cast("double").alias("p90_ms"),
                        F.col("q")[2].cast("double").alias("p99_ms")))


def last_second_rows(df: DataFrame, key: str, updated: TimeColumn) -> DataFrame:
    """Rows updated strictly after HH:59:59.000, which closed hour windows never read."""
    inst = epoch_ms(F.col(updated.name), updated.unit)
    in_hour = F.pmod(inst, F.lit(MS_PER_HOUR))
    return (df.where(in_hour.between(3_599_001, 3_599_999))
              .select(F.col(key), F.col(updated.name), ms_hour_start(inst).alias("window_hour")))


def hour_keys(created: TimeColumn, updated: TimeColumn, tz: str = "UTC"):
    """Epoch-ms hour starts of a row's creation text and update instant (NULL if unusable)."""
    c_ms = text_to_ms(F.col(created.name), created.pattern, tz)
    inst = epoch_ms(F.col(updated.name), updated.unit)
    u_ms = inst - F.pmod(inst, F.lit(MS_PER_HOUR))
    return c_ms, u_ms


def multi_window_rows(df: DataFrame, key: str, created: TimeColumn, updated: TimeColumn,
                      hours_ms) -> DataFrame:
    """Rows whose creation hour and update hour are both batch hours, and differ."""
    c_ms, u_ms = hour_keys(created, updated)
    hours = [int(h) for h in hours_ms]
    # The plain hour filter reaches the scan; the exact test on both hours follows.
    names = [datetime.fromtimestamp(h / 1000, timezone.utc).strftime("%Y%m%d%H") for h in hours]
    df = df.where(hours_predicate([created, updated], names).column()) if names else df
    return (df.where(c_ms.isin(hours) & u_ms.isin(hours) & (c_ms != u_ms))
              .select(F.col(key), F.col(created.name), F.timestamp_millis(u_ms).alias("update_hour")))


def cross_day_counts(df: DataFrame, created: TimeColumn, updated: TimeColumn, tz: str = "UTC") -> DataFrame:
    """Rows per (creation day, update day) where the two days differ."""
    cday = text_day(F.col(created.name), created.pattern)
    uday = ms_to_day(epoch_ms(F.col(updated.name), updated.unit), tz)
    return (df.select(cday.alias("create_day"), uday.alias("dt"))
              .where(F.col("create_day").isNotNull() & F.col("dt").isNotNull() & (F.col("create_day") != F.col("dt")))
              .groupBy("create_day", "dt").agg(F.count(F.lit(1)).alias("n_rows")))


def hour_pair_histogram(df: DataFrame, created: TimeColumn, updated: TimeColumn) -> DataFrame:
    """Rows per (creation hour, update hour) pair, epoch-ms hour starts, NULL when unusable."""
    c_ms, u_ms = hour_keys(created, updated)
    return (df.select(c_ms.alias("c_hour"), u_ms.alias("u_hour"))
              .groupBy("c_hour", "u_hour").agg(F.count(F.lit(1)).alias("n")))


def pair_hours(hist: DataFrame) -> DataFrame:
    """Each histogram pair once per distinct hour it touches: ``c_hour, u_hour, hour, n``."""
    keys = F.array_distinct(F.array_compact(F.array(F.col("c_hour"), F.col("u_hour"))))
    return hist.select("c_hour", "u_hour", "n", F.explode(keys).alias("hour"))


def period_hours(spark: SparkSession, start_ms: int, n_hours: int) -> DataFrame:
    """The hours of a load period as epoch-ms starts (``hour`` column)."""
    return spark.range(n_hours).select((F.lit(start_ms) + F.col("id") * MS_PER_HOUR).alias("hour"))


def hourly_batch_sizes(df: DataFrame, created: TimeColumn, updated: TimeColumn,
                       start_ms: int, n_hours: int) -> DataFrame:
    """Rows each hour of a period would load (creation hour or update hour), zero included."""
    spark = df.sparkSession
    per_hour = pair_hours(hour_pair_histogram(df, created, updated)).groupBy("hour").agg(F.sum("n").alias("n"))
    return (period_hours(spark, start_ms, n_hours).join(per_hour, "hour", "left")
            .select(F.timestamp_millis("hour").alias("hour_start"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")))
