"""Text conversions for landing tables and their reverse.

Landing tables keep every source value as a string.  These expressions decide
how each Spark type is written, so that a value lands the same way whatever
the session settings, and how landed text is read back without trusting it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_utc_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` of an instant in UTC, trailing zeros dropped."""
    micros = F.unix_micros(_col(c).cast("timestamp"))
    ntz = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return ntz.cast("string")


def value_text(c: str | Column, dtype: T.DataType) -> Column:
    """Text form of a value of type ``dtype``; NULL stays NULL.

    Integers and decimals print as plain digits, booleans as ``true``/``false``,
    dates as ``yyyy-MM-dd``, timestamps in UTC, bytes as upper-case hex, and
    arrays, maps and structs as compact JSON with non-ASCII text kept and null
    struct fields left out.
    """
    v = _col(c)
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.TimestampType):
        return timestamp_utc_text(v)
    if isinstance(dtype, T.TimestampNTZType):
        return v.cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.upper(F.hex(v))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(v, {"ignoreNullFields": "true"})
    return v.cast("string")


def strict_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Read text as an integer only when it is an optional '-' and digits that fit.

    Unlike a cast, no surrounding space, '+' sign or fraction is accepted.
    """
    text = _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def landed_instant_ms(c: str | Column) -> Column:
    """Epoch milliseconds of a landed ``update_time`` text (10 characters = seconds)."""
    text = _col(c)
    v = strict_integer(text, "bigint")
    return F.when(F.length(text) == 10, v * 1000).otherwise(v)

