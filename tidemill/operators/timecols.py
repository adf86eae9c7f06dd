"""Normalise the time columns of a whole table.

Each function rewrites the named columns of a DataFrame in one projection of
built-in expressions.  ``on_error="fail"`` stops the job on text that is not a
valid time in its pattern; ``"null"`` turns it into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import format_epoch, parse_local, reformat_text, text_to_ms

_ERRORS = ("fail", "null")


def _rewrite(df: DataFrame, columns, make) -> DataFrame:
    names = set(columns)
    missing = names - set(df.columns)
    if missing:
        raise ValueError(f"no such columns: {sorted(missing)}")
    return df.select(*[make(F.col(f"`{c}`")).alias(c) if c in names else F.col(f"`{c}`") for c in df.columns])


def format_epoch_columns(df: DataFrame, columns, pattern: str, unit: str = "auto", tz: str = "UTC") -> DataFrame:
    """Epoch numbers to text in ``pattern`` (wall-clock time in ``tz``)."""
    return _rewrite(df, columns, lambda c: format_epoch(c, pattern, unit, tz))


def parse_time_columns(df: DataFrame, columns, pattern: str, tz: str = "UTC", on_error: str = "fail") -> DataFrame:
    """Patterned text (wall-clock time in ``tz``) to epoch milliseconds."""
    def make(c):
        ms = text_to_ms(c, pattern, tz)
        if on_error == "fail":
            return F.when(c.isNotNull() & ms.isNull(),
                          F.raise_error(F.concat(F.lit(f"not a time in pattern {pattern}: "), c)).cast("bigint")
                          ).otherwise(ms)
        return ms
    if on_error not in _ERRORS:
        raise ValueError(f"on_error must be one of {_ERRORS}, not {on_error!r}")
    return _rewrite(df, columns, make)


def validate_time_columns(df: DataFrame, columns, pattern: str, on_error: str = "fail") -> DataFrame:
    """Keep text that is a valid time in ``pattern``, written back in the same pattern."""
    return reformat_time_columns(df, columns, pattern, pattern, on_error)


def reformat_time_columns(df: DataFrame, columns, from_pattern: str, to_pattern: str,
                          on_error: str = "fail") -> DataFrame:
    """Text in one pattern to text in another; no zone shift."""
    def make(c):
        out = reformat_text(c, from_pattern, to_pattern)
        if on_error == "fail":
            return F.when(c.isNotNull() & parse_local(c, from_pattern).isNull(),
                          F.raise_error(F.concat(F.lit(f"not a time in pattern {from_pattern}: "), c))
                          .cast("string")).otherwise(out)
        return out
    if on_error not in _ERRORS:
        raise ValueError(f"on_error must be one of {_ERRORS}, not {on_error!r}")
    return _rewrite(df, columns, make)
