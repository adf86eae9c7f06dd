"""Give a batch the shape of its target table.

All transforms are single ``select`` projections of built-in expressions, so
they fuse into the scan's whole-stage-codegen span and never shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.functions.text import strict_integer, value_text
from tidemill.functions.times import TimeColumn, day_number, epoch_ms, ms_to_local, parse_local


class SchemaMismatch(ValueError):
    """The batch cannot be written to the target table; nothing was written."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def convert_column(c: Column, source: T.DataType, target: T.DataType, name: str = "value") -> Column:
    """Convert one value from the source type to the target column's type.

    Text targets get :func:`value_text`; integer targets read text strictly
    (optional '-' and digits that fit, else NULL), and other targets read text
    where they can.  A number, date or time that does not fit the target type
    stops the job with the column's ``name``; so does a number that would lose
    its fraction or decimal places.  Only a double may round to a float.
    """
    if source == target:
        return c
    if isinstance(target, T.StringType):
        return value_text(c, source)
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL):
        return strict_integer(c, target.simpleString())
    if isinstance(target, (T.ArrayType, T.MapType, T.StructType)):
        return c.cast(target)
    fitted = c.try_cast(target)
    if isinstance(source, T.StringType):
        return fitted
    fits = fitted.isNotNull()
    if isinstance(source, T.DoubleType) and isinstance(target, T.FloatType):
        fits = (F.abs(fitted) != float("inf")) | (F.abs(c) == float("inf"))
    elif isinstance(source, T.NumericType) and isinstance(target, T.NumericType):
        fits = F.coalesce(fitted.try_cast(source) == c, F.lit(False))
    problem = F.raise_error(F.lit(f"column {name}: a {source.simpleString()} value does not fit {target.simpleString()}"))
    return F.when(c.isNotNull() & ~fits, problem.cast(target)).otherwise(fitted)


def unreadable_texts(df: DataFrame, target: T.StructType) -> Column:
    """How many text values of a row become NULL because the target's column of another type cannot hold them."""
    found = F.lit(0)
    for of_source, of_target in zip(df.schema.fields, target.fields):
        if isinstance(of_source.dataType, T.StringType) and not isinstance(of_target.dataType, T.StringType):
            text = F.col(f"`{of_source.name}`")
            found = found + (text.isNotNull() & convert_column(text, of_source.dataType, of_target.dataType).isNull()).cast("int")
    return found


def conform_to_table(df: DataFrame, target: T.StructType) -> DataFrame:
    """Rename and convert the batch's columns to ``target`` by position.

    Fails before anything is written when the batch has more columns than the
    target.  Target columns beyond the batch are filled with NULL.
    """
    src = df.schema.fields
    if len(src) > len(target.fields):
        raise SchemaMismatch(
            f"the batch has {len(src)} columns but the target only {len(target.fields)}: "
            f"{[f.name for f in src[len(target.fields):]]} would have no place")
    cols = []
    for i, tf in enumerate(target.fields):
        if i < len(src):
            sf = src[i]
            cols.append(convert_column(F.col(f"`{sf.name}`"), sf.dataType, tf.dataType, sf.name).alias(tf.name))
        else:
            cols.append(F.lit(None).cast(tf.dataType).alias(tf.name))
    return df.select(*cols)


def normalized_type(dtype: T.DataType) -> T.DataType:
    """The four-type reduction of a column type: int, bigint, double or string."""
    if isinstance(dtype, (T.ByteType, T.IntegerType)):
        return T.IntegerType()
    if isinstance(dtype, T.LongType):
        return T.LongType()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    return T.StringType()


def normalize_types(df: DataFrame) -> DataFrame:
    """Reduce every column to int, bigint, double or string."""
    return df.select(*[
        convert_column(F.col(f"`{f.name}`"), f.dataType, normalized_type(f.dataType)).alias(f.name)
        for f in df.schema.fields])


def stringify_columns(df: DataFrame, exclude=()) -> DataFrame:
    """Turn every column except ``exclude`` into its text form; NULL stays NULL."""
    keep = set(exclude)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in keep else value_text(F.col(f"`{f.name}`"), f.dataType)).alias(f.name)
        for f in df.schema.fields])


def time_column_local(tc: TimeColumn, tz: str = "UTC") -> Column:
    """Date or wall-clock time of one time column; NULL when absent or unusable."""
    if tc.unit == "date" and tc.is_typed:
        return F.col(tc.name)
    if tc.is_typed:
        return ms_to_local(F.unix_millis(F.col(tc.name)), tz)
    if tc.is_epoch:
        return ms_to_local(epoch_ms(F.col(tc.name), tc.unit), tz)
    return parse_local(F.col(tc.name), tc.pattern)


def time_column_day(tc: TimeColumn, tz: str = "UTC") -> Column:
    """``yyyyMMdd`` int of one time column; NULL when absent or unusable."""
    return day_number(time_column_local(tc, tz))


def _row_date(time_columns, tz: str) -> Column:
    """Date of the last listed time column that has a usable value."""
    date = F.lit(None).cast("date")
    for tc in time_columns:
        own = time_column_local(tc, tz).cast("date")
        date = F.when(F.col(tc.name).isNotNull(), own).otherwise(date) if tc.is_epoch else F.coalesce(own, date)
    return date


def day_partition(time_columns, tz: str = "UTC") -> Column:
    """Day of the last listed time column that has a usable value.

    An epoch number beyond year 9999 gives no day, rather than that of another column.
    """
    return day_number(_row_date(time_columns, tz))


def has_day_partition(time_columns, tz: str = "UTC") -> Column:
    """Whether :func:`day_partition` finds a day.

    Filter with this: a filter on the day itself reads the time columns once each
    for year, month and day, and code that long may be left uncompiled by the JVM.
    """
    return _row_date(time_columns, tz).isNotNull()


def derive_day_partition(df: DataFrame, time_columns, name: str = "dt", tz: str = "UTC",
                         on_missing: str = "keep") -> DataFrame:
    """Append the day partition column.

    The day comes from the *last* listed time column with a usable value, not
    the latest time.  ``on_missing="fail"`` stops the job on a row that no
    time column can place; ``"keep"`` leaves its day NULL.
    """
    dt = day_partition(time_columns, tz)
    if on_missing == "fail":
        dt = F.when(dt.isNull(), F.raise_error(F.lit("a row has no usable time column for its day partition")).cast("int")).otherwise(dt)
    elif on_missing != "keep":
        raise ValueError(f"on_missing must be 'keep' or 'fail', not {on_missing!r}")
    return df.withColumn(name, dt)


def untimed_reason(time_columns, tz: str = "UTC") -> Column:
    """Why a row has no day partition: ``no_time`` or ``bad_<column>``; NULL if it has one."""
    all_null = reduce(lambda a, b: a & b, [F.col(tc.name).isNull() for tc in time_columns])
    reason = F.lit("no_time")
    for tc in time_columns:
        bad = F.col(tc.name).isNotNull() & time_column_local(tc, tz).isNull()
        reason = F.when(~all_null & bad & (reason == "no_time"), F.lit(f"bad_{tc.name}")).otherwise(reason)
    return F.when(~has_day_partition(time_columns, tz), reason)


def untimed_rows(df: DataFrame, time_columns, tz: str = "UTC", name: str = "reason") -> DataFrame:
    """The rows no time column can place in a day partition, with the reason."""
    return df.where(~has_day_partition(time_columns, tz)).withColumn(name, untimed_reason(time_columns, tz))
