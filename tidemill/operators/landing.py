"""Audits and reshaping of a text landing table.

A landing table holds every value as text plus an integer day partition
``dt``.  Hourly loads that replace whole days leave older copies of a row in
other day partitions, and reruns can store a row twice; these operators find
the latest landed version of each id, compare the landing with its source, and
read the text back into types.  Ids are compared as exact text throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import landed_instant_ms, strict_integer, value_text
from tidemill.operators.changes import first_arrivals
from tidemill.operators.shape import day_partition


def latest_versions(landed: DataFrame, key: str = "id", partition: str = "dt",
                    version: str = "update_time") -> DataFrame:
    """The latest landed row of each id: greatest ``dt``, then greatest version number.

    The version column is read as an integer; NULL or non-integer text ranks
    lowest.  Identical copies collapse into one row.  The reduction is a
    partial ``max`` over a struct, so a key with many copies is combined on the
    map side.
    """
    others = [c for c in landed.columns if c != key]
    best = F.max(F.struct(F.col(partition).alias("__p"), strict_integer(F.col(version)).alias("__v"),
                          *[F.col(c) for c in others])).alias("best")
    return (landed.groupBy(key).agg(best)
                  .select(F.col(key), *[F.col(f"best.{c}").alias(c) for c in others])
                  .select(*landed.columns))


def outdated_rows(landed: DataFrame, source_ids: DataFrame, key: str = "id", partition: str = "dt",
                  version: str = "update_time") -> DataFrame:
    """The landed rows that a clean landing table would not hold, each once.

    A clean table has one row per key found in ``source_ids``: the greatest
    ``dt``, then the latest update instant, then the greatest row in column
    order.  ``n_removed`` counts the copies to remove, and ``stays`` tells
    whether one copy of the row is kept.
    """
    copies = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("n"))
    latest = F.max(F.struct(F.col(partition).alias("__p"), landed_instant_ms(F.col(version)).alias("__at"),
                            F.struct(*landed.columns).alias("row"))).alias("best")
    kept = landed.groupBy(F.col(key).alias("__k")).agg(latest).select("best.row.*").join(source_ids, key, "left_semi")
    # marks meet their rows by grouping on all columns, which spreads a key with many rows
    marked = copies.withColumn("kept", F.lit(0)).unionByName(kept.withColumns({"n": F.lit(0), "kept": F.lit(1)}))
    return (marked.groupBy(*landed.columns).agg((F.sum("n") - F.max("kept")).alias("n_removed"),
                                                (F.max("kept") == 1).alias("stays"))
                  .where(F.col("n_removed") > 0))


def duplicate_ids(landed: DataFrame, key: str = "id", partition: str = "dt") -> DataFrame:
    """Ids found in two or more day partitions, with how many and the first and last."""
    return (landed.groupBy(key)
                  .agg(F.count_distinct(partition).cast("int").alias("n_partitions"),
                       F.min(partition).alias("first_dt"), F.max(partition).alias("last_dt"))
                  .where(F.col("n_partitions") >= 2))


def reconcile(source: DataFrame, landed: DataFrame, time_columns, key: str = "id",
              partition: str = "dt", tz: str = "UTC") -> DataFrame:
    """Per day partition: source rows, landed ids, ids missing from and extra in the landing."""
    src = (source.select(value_text(F.col(key), source.schema[key].dataType).alias("__k"),
                         day_partition(time_columns, tz).alias("__d"))
                 .where(F.col("__d").isNotNull())
                 .withColumn("__s", F.lit(1)))
    lan = (landed.select(F.col(key).alias("__k"), F.col(partition).alias("__d"))
                 .where(F.col("__k").isNotNull()).distinct()
                 .withColumn("__l", F.lit(1)))
    both = src.join(lan, ["__k", "__d"], "full")
    return (both.groupBy(F.col("__d").alias(partition))
                .agg(F.count("__s").alias("n_source"),
                     F.count("__l").alias("n_landed"),
                     F.count(F.when(F.col("__s").isNotNull() & F.col("__l").isNull(), 1)).alias("n_missing"),
                     F.count(F.when(F.col("__l").isNotNull() & F.col("__s").isNull(), 1)).alias("n_extra")))


def to_typed(landed: DataFrame, integer_columns: dict, flag: str = "bad_cast") -> DataFrame:
    """Read integer columns of a text landing table back into types, flagging failures.

    ``integer_columns`` maps column name to type name (``bigint``, ``int``).
    Text converts when it is an optional '-' and digits that fit; anything
    else becomes NULL and sets ``flag`` on the row.
    """
    cols, bad = [], []
    for c in landed.columns:
        if c in integer_columns:
            typed = strict_integer(F.col(c), integer_columns[c])
            cols.append(typed.alias(c))
            bad.append(F.col(c).isNotNull() & typed.isNull())
        else:
            cols.append(F.col(c))
    flag_col = reduce(lambda a, b: a | b, bad) if bad else F.lit(False)
    return landed.select(*cols, F.coalesce(flag_col, F.lit(False)).alias(flag))


def snapshot_diff(source: DataFrame, landed: DataFrame, key: str = "id", partition: str = "dt") -> DataFrame:
    """Ids inserted, updated or deleted in the source since their latest landed version.

    The source row is rendered as text and compared column by column with the
    landed version (NULL equals NULL; case and spaces matter).
    """
    data_cols = [c for c in landed.columns if c != partition]
    old = latest_versions(landed, key, partition).select(*data_cols)
    new = source.select(*[value_text(F.col(f.name), f.dataType).alias(f.name) for f in source.schema.fields])
    new = new.toDF(*data_cols)
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in data_cols], F.lit(1).alias("o_here"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in data_cols], F.lit(1).alias("n_here"))
    joined = o.join(n, F.col(f"o_{key}") == F.col(f"n_{key}"), "full")
    same = reduce(lambda a, b: a & b, [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in data_cols])
    change = (F.when(F.col("o_here").isNull(), "inserted")
               .when(F.col("n_here").isNull(), "deleted")
               .when(~same, "updated"))
    return (joined.select(F.coalesce(F.col(f"o_{key}"), F.col(f"n_{key}")).alias(key), change.alias("change_type"))
                  .where(F.col("change_type").isNotNull()))


def silent_changes(source: DataFrame, landed: DataFrame, source_instant, key: str = "id", partition: str = "dt",
                   version: str = "update_time") -> DataFrame:
    """Source rows that differ from their landed version although their update time did not move on.

    The landed version is a key's latest row: greatest day partition, then update
    instant, then columns in table order.  ``source_instant`` is the source's update
    instant in epoch milliseconds.  One row per such key: ``changed_columns``, the names
    of the columns that differ (NULL equals NULL; case and spaces matter), and the
    update times of both sides as stored.
    """
    columns = [c for c in landed.columns if c != partition]
    at = landed_instant_ms(F.col(version))
    latest = F.max(F.struct(F.col(partition).alias("__p"), at.alias("at"), F.struct(*landed.columns).alias("row"))).alias("old")
    old = landed.groupBy(F.col(key).alias("__k")).agg(latest)
    texts = F.struct(*[value_text(F.col(f"`{f.name}`"), f.dataType).alias(c) for f, c in zip(source.schema.fields, columns)])
    new = source.select(texts.alias("new"), source_instant.alias("instant"), F.col(key), F.col(version).alias(f"source_{version}"))
    differing = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.row.{c}")), F.lit(c)) for c in columns]
    return (new.join(old, F.col(f"new.{key}") == F.col("__k"))
            .where(F.col("instant").isNull() | (F.col("instant") <= F.col("old.at")))
            .select(F.col("__k").alias(key), F.array_compact(F.array(*differing)).alias("changed_columns"),
                    f"source_{version}", F.col(f"old.row.{version}").alias(f"landed_{version}"))
            .where(F.size("changed_columns") > 0))


def stale_ids(landed: DataFrame, changes: DataFrame, key: str = "id", partition: str = "dt",
              version: str = "update_time", events_per_task: int = 1_000_000) -> DataFrame:
    """Landed ids whose source row changed after the landed version.

    The landed instant is the latest version's ``update_time`` (10-character
    text = seconds); rows without an integer time are skipped.  Change events
    count once per log_seq, as their earliest-received row.

    The events of an id with more than ``events_per_task`` of them are dealt to
    several groups, each of which meets a copy of the id's landed row.
    """
    latest = latest_versions(landed, key, partition, version)
    landed_at = (latest.select(F.col(key).alias("__k"), F.col(partition).alias("landed_dt"),
                               landed_instant_ms(F.col(version)).alias("__at"))
                       .where(F.col("__at").isNotNull()))
    events = (first_arrivals(changes, copies=None)
              .select(F.col(key).cast("string").alias("__k"), "log_seq", "event_ms"))
    groups = F.ceil(F.col("n") / events_per_task).cast("int")
    frequent = (changes.groupBy(F.col(key).cast("string").alias("__k")).agg(F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") > events_per_task).select("__k", groups.alias("__groups")))
    # at most one frequent id per events_per_task events: a list far smaller than the tables
    n_groups = F.coalesce("__groups", F.lit(1))
    events = events.join(F.broadcast(frequent), "__k", "left").withColumn("__g", F.pmod("log_seq", n_groups).cast("int"))
    landed_at = (landed_at.join(F.broadcast(frequent), "__k", "left")
                          .withColumn("__g", F.explode(F.sequence(F.lit(0), n_groups - 1))))
    later = (events.join(landed_at.drop("__groups"), ["__k", "__g"]).where(F.col("event_ms") > F.col("__at"))
                   .groupBy("__k", "__g", "landed_dt").agg(F.count(F.lit(1)).alias("n"), F.max("event_ms").alias("last")))
    return (later.groupBy(F.col("__k").alias(key), "landed_dt")
                 .agg(F.sum("n").alias("n_events"), F.max("last").alias("last_event_ms")))


def version_lag(landed: DataFrame, source: DataFrame, source_instant, key: str = "id",
                partition: str = "dt", version: str = "update_time") -> DataFrame:
    """Per landing day: ids whose latest landed version trails the source, and by how much.

    The latest landed version of each id (see :func:`latest_versions`) is
    compared with the source row of the same id text; ``source_instant`` is the
    source's update instant in epoch milliseconds.  Ids missing on either side,
    or without an integer time on either side, are not compared.
    """
    latest = latest_versions(landed, key, partition, version)
    landed_at = latest.select(F.col(key).alias("__k"), F.col(partition).alias(partition),
                              landed_instant_ms(F.col(version)).alias("__landed"))
    src = source.select(value_text(F.col(key), source.schema[key].dataType).alias("__k"),
                        source_instant.alias("__source"))
    both = landed_at.join(src, "__k").where(F.col("__landed").isNotNull() & F.col("__source").isNotNull())
    lag = F.col("__source") - F.col("__landed")
    return (both.groupBy(partition)
                .agg(F.count(F.lit(1)).alias("n_ids"),
                     F.count_if(lag > 0).alias("n_behind"),
                     F.max(F.when(lag > 0, lag)).alias("max_lag_ms")))


def partition_audit(landed: DataFrame, key: str = "id", partition: str = "dt",
                    version: str = "update_time") -> DataFrame:
    """Per day partition: rows, distinct rows, distinct ids and the newest landed update instant.

    Identical rows are first combined with their count, so repeats cost one
    row each in the second aggregation.
    """
    copies = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (copies.groupBy(partition)
                  .agg(F.sum("__n").cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).alias("n_distinct_rows"),
                       F.count_distinct(key).alias(f"n_{key}s"),
                       F.max(landed_instant_ms(F.col(version))).alias("last_update_ms")))


def approx_distinct_per_partition(landed: DataFrame, key: str = "id", partition: str = "dt",
                                  rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per day partition."""
    return (landed.groupBy(partition)
                  .agg(F.approx_count_distinct(key, rsd).cast("double").alias(f"approx_{key}s")))

