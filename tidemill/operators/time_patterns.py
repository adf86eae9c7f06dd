"""Find the text columns of a table that hold times, and the patterns these are written in.

A value is a time if all of it is a year from 2000 to 2099, then month, day and
optionally hour, minute and second, and these are a real time.  The fields
follow each other directly, all with two digits, or with a separator between any two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.functions.times import TimeColumn

_BETWEEN = "([-/.: ])([0-9]{1,2})"
CLOSE = r"^(20[0-9]{2})([0-9]{2})([0-9]{2})(?:([0-9]{2})(?:([0-9]{2})([0-9]{2})?)?)?\z"
APART = rf"^(20[0-9]{{2}}){_BETWEEN}{_BETWEEN}(?:{_BETWEEN}(?:{_BETWEEN}(?:{_BETWEEN}(?:[.]([0-9]{{1,6}}))?)?)?)?\z"
LETTERS = ("MM", "dd", "HH", "mm", "ss")
MARK = "\x01"
PARTS = 12              # the year, a separator and a field five times, and the fraction


def _parts(text: Column) -> Column:
    """The parts of a text that looks like a time, empty where it has none; another text gives NULL or fewer parts.

    One expression finds them all: which one follows from what comes after the year.
    """
    close = F.regexp_replace(text, CLOSE, MARK.join(["$1", *[f"{MARK}${i}" for i in range(2, 7)], ""]))
    apart = F.regexp_replace(text, APART, MARK.join(f"${i}" for i in range(1, PARTS + 1)))
    found = F.when(F.substring(text, 5, 1).between("0", "9"), close).otherwise(apart)
    return F.when(F.startswith(text, F.lit("20")) & ~F.contains(text, F.lit(MARK)), F.split(found, MARK))


def _fields(parts: Column) -> tuple[list[Column], list[Column], Column]:
    """The five fields after the year, the separators before them, and the fraction; empty where there are none."""
    return [F.get(parts, F.lit(i)) for i in range(2, 11, 2)], [F.get(parts, F.lit(i)) for i in range(1, 11, 2)], F.get(parts, F.lit(PARTS - 1))


def _time(parts: Column) -> Column:
    """The UTC instant that the parts stand for; NULL if they are no time."""
    fields, _, fraction = _fields(parts)
    number = lambda c: F.when(c == "", 0).otherwise(c.cast("int"))
    month, day, hour, minute, second = map(number, fields)
    exact = F.concat(second.cast("string"), F.lit("."), F.rpad(fraction, 6, "0")).cast("decimal(8,6)")
    real = F.when(second < 60, F.try_make_timestamp(F.get(parts, F.lit(0)).cast("int"), month, day, hour, minute, exact, F.lit("UTC")))
    return F.when(F.array_size(parts) == PARTS, real)


def _pattern(parts: Column) -> Column:
    """The pattern in which the parts were written; with any one-digit field, all fields have one letter."""
    fields, between, fraction = _fields(parts)
    short = F.greatest(*[(F.length(f) == 1).cast("int") for f in fields]) == 1
    written = [F.when(f == "", "").otherwise(F.concat(b, F.when(short, letters[0]).otherwise(letters))) for f, b, letters in zip(fields, between, LETTERS)]
    return F.concat(F.lit("yyyy"), *written, F.when(fraction == "", "").otherwise(F.concat(F.lit("."), F.repeat(F.lit("S"), F.length(fraction)))))


def time_patterns(df: DataFrame) -> DataFrame:
    """One row per text column and pattern found in it: ``n_rows``, ``first_time`` and ``last_time``.

    The table is read once, and values that are no time go no further than the scan.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    schema = "column_name string, pattern string, n_rows bigint, first_time timestamp, last_time timestamp"
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    values = F.array(*[F.struct(F.lit(n).alias("column_name"), _parts(F.col(f"`{n}`")).alias("parts")) for n in names])
    found = (df.select(F.explode(values).alias("v")).select("v.*").where(F.array_size("parts") == PARTS)
             .select("column_name", _pattern(F.col("parts")).alias("pattern"), _time(F.col("parts")).alias("time")).where(F.col("time").isNotNull()))
    return (found.groupBy("column_name", "pattern")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def as_time_columns(patterns: DataFrame, column: str) -> list[TimeColumn]:
    """The patterns found for one column, most frequent last, as an incremental load takes them."""
    found = patterns.where(F.col("column_name") == column).orderBy("n_rows").collect()
    return [TimeColumn(column, r["pattern"], strict=True) for r in found]
