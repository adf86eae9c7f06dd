"""Hour-window filters over time columns.

An incremental load selects the rows created or changed in its batch hours.
Each filter here compares the *bare* source column with literals (ranges of
raw epoch numbers, dates, timestamps, or text bounds in the column's own
pattern), so Catalyst can push it into the Parquet scan or the JDBC ``WHERE``
clause instead of reading the whole table.  Only text whose order is not that of
its times, such as unpadded hours, has to be parsed first.

Two reading modes exist:

* ``overlap="once"`` (default): the hours are merged into the fewest
  half-open windows and one filter selects every matching row once;
* ``overlap="repeat"``: one read slice per distinct hour window with windows
  closed at ``HH:59:59.000``, so a row matching two hours is read twice.  This
  keeps loads compatible with hourly jobs that sliced their reads that way.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import (
    MS_PER_SECOND,
    SECONDS_RANGES,
    TimeColumn,
    format_wall_clock,
    hour_window_ms,
    is_text_ordered,
    merge_intervals,
    parse_hour,
    text_to_ms,
)

_ENDS = ("open", "last_second")


def _check_end(end: str) -> None:
    if end not in _ENDS:
        raise ValueError(f"end must be one of {_ENDS}, not {end!r}")


def _ceil_div(a: int, b: int) -> int:
    return -(-a // b)


def raw_epoch_ranges(windows_ms, unit: str = "auto") -> list[tuple[int, int]]:
    """Half-open ranges of *raw* column values whose instant lies in the windows.

    ``windows_ms`` are half-open epoch-millisecond windows.  With ``unit="auto"``
    a raw value is seconds when its text is 10 characters long, so the result
    holds the millisecond ranges outside the seconds bands plus the matching
    seconds ranges inside them.  The ranges are exact and merged.
    """
    seconds_bands = [(lo, hi + 1) for lo, hi in SECONDS_RANGES]
    out: list[tuple[int, int]] = []
    for lo, hi in merge_intervals(windows_ms):
        if unit == "ms":
            out.append((lo, hi))
        elif unit == "s":
            out.append((_ceil_div(lo, MS_PER_SECOND), _ceil_div(hi, MS_PER_SECOND)))
        elif unit == "auto":
            # millisecond reading: the window minus the seconds bands
            pieces = [(lo, hi)]
            for blo, bhi in seconds_bands:
                nxt = []
                for a, b in pieces:
                    if b <= blo or a >= bhi:
                        nxt.append((a, b))
                        continue
                    if a < blo:
                        nxt.append((a, blo))
                    if b > bhi:
                        nxt.append((bhi, b))
                pieces = nxt
            out.extend(pieces)
            # seconds reading: values inside a band whose x1000 lies in the window
            slo, shi = _ceil_div(lo, MS_PER_SECOND), _ceil_div(hi, MS_PER_SECOND)
            for blo, bhi in seconds_bands:
                a, b = max(slo, blo), min(shi, bhi)
                if a < b:
                    out.append((a, b))
        else:
            raise ValueError(f"unknown epoch unit {unit!r}")
    return merge_intervals(out)


@dataclass(frozen=True)
class WindowPredicate:
    """A condition on one or more time columns that can be rendered for Spark or SQL.

    ``terms`` holds ``(column, kind, values)``, and the terms are ORed.  ``kind`` is

    * ``"between"`` with a tuple of inclusive ``(lo, hi)`` bounds;
    * ``"in"`` with a tuple of texts, or ``"dates"`` with dates as ISO text;
    * ``"instants"`` with half-open ``(start, end)`` pairs of aware datetimes;
    * ``"parsed"`` with the text's pattern, its zone and half-open ranges of epoch milliseconds.
    """

    terms: tuple

    def column(self) -> Column:
        conds = []
        for name, kind, values in self.terms:
            c = F.col(name)
            if kind == "in":
                conds.append(c.isin(list(values)))
            elif kind == "dates":
                conds.append(c.isin([F.lit(v).cast("date") for v in values]))
            elif kind == "instants":
                conds.extend((c >= _instant(lo)) & (c < _instant(hi)) for lo, hi in values)
            elif kind == "parsed":
                pattern, tz, ranges = values
                at = text_to_ms(c, pattern, tz)
                conds.extend(at.between(lo, hi - 1) for lo, hi in ranges)
            else:
                conds.extend(c.between(lo, hi) for lo, hi in values)
        return reduce(or_, conds) if conds else F.lit(False)

    def sql(self, quote=lambda n: f"`{n}`") -> str:
        parts = []
        for name, kind, values in self.terms:
            q = quote(name)
            if kind == "in":
                texts = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
                parts.append(f"{q} IN ({texts})")
            elif kind == "dates":
                parts.append(f"{q} IN ({', '.join(f"DATE '{v}'" for v in values)})")
            elif kind == "instants":
                parts.extend(f"({q} >= {_wall_clock_sql(lo)} AND {q} < {_wall_clock_sql(hi)})" for lo, hi in values)
            elif kind == "parsed":
                raise ValueError(f"a database cannot compare column {name}, written as {values[0]}, with an hour; "
                                 "select its rows by conditions")
            else:
                for lo, hi in values:
                    if isinstance(lo, str):
                        lo, hi = "'" + lo.replace("'", "''") + "'", "'" + hi.replace("'", "''") + "'"
                    parts.append(f"({q} >= {lo} AND {q} <= {hi})")
        return " OR ".join(parts) if parts else "1 = 0"


def _instant(at: datetime) -> Column:
    return F.timestamp_micros(F.lit(int(at.timestamp()) * 1_000_000 + at.microsecond))


def _wall_clock_sql(at: datetime) -> str:
    return f"TIMESTAMP '{at.replace(tzinfo=None).isoformat(' ')}'"


def _typed_term(tc: TimeColumn, hours, tz: str, end: str):
    """A date matches any hour of its day; a timestamp matches the hour that holds it."""
    starts = sorted({parse_hour(h, tz) for h in hours})
    if tc.unit == "date":
        return (tc.name, "dates", tuple(sorted({s.date().isoformat() for s in starts})))
    length = timedelta(hours=1) if end == "open" else timedelta(minutes=59, seconds=59, microseconds=1)
    windows = []
    for start in starts:
        if windows and windows[-1][1] == start:
            windows[-1] = (windows[-1][0], start + length)
        else:
            windows.append((start, start + length))
    return (tc.name, "instants", tuple(windows))


def _parsed_term(tc: TimeColumn, hours, tz: str):
    """Ranges of the text's instants; a pattern without hours matches any hour of its day."""
    letters = re.sub("'[^']*'", "", tc.pattern)
    windows = []
    for h in hours:
        lo, hi = hour_window_ms(h, tz)
        if not set(letters) & set("HhKk"):
            lo = hour_window_ms(h[:8] + "00", tz)[0]
        windows.append((lo, hi))
    return (tc.name, "parsed", (tc.pattern, tz, tuple(merge_intervals(windows))))


def _text_bounds(tc: TimeColumn, hours, tz: str, end: str) -> list[tuple[str, str]]:
    bounds = []
    for h in hours:
        start = parse_hour(h, tz)
        last = start + timedelta(minutes=59, seconds=59, milliseconds=999 if end == "open" else 0)
        bounds.append((format_wall_clock(start, tc.pattern), format_wall_clock(last, tc.pattern)))
    return sorted(set(bounds))


def _column_term(tc: TimeColumn, hours, tz: str, end: str):
    if tc.is_typed:
        return _typed_term(tc, hours, tz, end)
    if tc.is_epoch:
        if end == "last_second":
            ranges = set()
            for h in hours:
                lo, hi = hour_window_ms(h, tz)
                # closed windows compare every epoch value as milliseconds, as
                # hour-sliced reads do, so seconds values only match by text
                for a, b in raw_epoch_ranges([(lo, hi - MS_PER_SECOND + 1)], "ms"):
                    ranges.add((a, b - 1))
            return (tc.name, "between", tuple(sorted(ranges)))
        windows = [hour_window_ms(h, tz) for h in hours]
        return (tc.name, "between", tuple((a, b - 1) for a, b in raw_epoch_ranges(windows, tc.unit)))
    if tc.strict or not is_text_ordered(tc.pattern):
        return _parsed_term(tc, hours, tz)
    bounds = _text_bounds(tc, hours, tz, end)
    if all(lo == hi for lo, hi in bounds):
        return (tc.name, "in", tuple(lo for lo, _ in bounds))
    return (tc.name, "between", tuple(bounds))


def hours_predicate(time_columns, hours, tz: str = "UTC", end: str = "open") -> WindowPredicate:
    """One predicate selecting rows whose any time column falls in any of the hours."""
    _check_end(end)
    hours = list(hours)
    if not hours:
        raise ValueError("at least one batch hour is needed")
    for h in hours:
        parse_hour(h, tz)
    return WindowPredicate(tuple(_column_term(tc, hours, tz, end) for tc in time_columns))


def hour_slice_predicates(time_columns, hours, tz: str = "UTC", end: str = "last_second") -> list[WindowPredicate]:
    """One predicate per distinct hour window, as the slices of a repeat-mode read."""
    seen: dict[WindowPredicate, None] = {}
    for h in hours:
        seen.setdefault(hours_predicate(time_columns, [h], tz, end), None)
    return list(seen)


def filter_epoch_window(df: DataFrame, column: str, hour: str, unit: str = "auto",
                        tz: str = "UTC", end: str = "open") -> DataFrame:
    """Rows whose epoch column falls in the batch hour."""
    return df.where(hours_predicate([TimeColumn(column, None, unit)], [hour], tz, end).column())


def filter_pattern_window(df: DataFrame, column: str, pattern: str, hour: str,
                          tz: str = "UTC") -> DataFrame:
    """Rows whose patterned text lies between the hour's first and last second.

    The comparison is plain text order, as the database would do it, so a day
    pattern selects the whole day of the hour.
    """
    return df.where(hours_predicate([TimeColumn(column, pattern)], [hour], tz).column())


def filter_any_time_column(df: DataFrame, time_columns, hour: str, tz: str = "UTC",
                           end: str = "open") -> DataFrame:
    """Rows created or changed in the hour: any time column in the window."""
    return df.where(hours_predicate(time_columns, [hour], tz, end).column())


def filter_hours(df: DataFrame, time_columns, hours, tz: str = "UTC", end: str = "open",
                 overlap: str = "once", slice_column: str | None = None) -> DataFrame:
    """Backfill filter over several hours.

    ``overlap="once"`` returns each matching row once through one merged
    filter; ``overlap="repeat"`` returns one copy per distinct hour window the
    row matches (see :func:`union_slices`).
    """
    if overlap == "once":
        return df.where(hours_predicate(time_columns, hours, tz, end).column())
    if overlap == "repeat":
        preds = hour_slice_predicates(time_columns, hours, tz, end)
        return union_slices(df, [p.column() for p in preds], slice_column)
    raise ValueError(f"overlap must be 'once' or 'repeat', not {overlap!r}")


def union_slices(df: DataFrame, conditions, slice_column: str | None = None) -> DataFrame:
    """``UNION ALL`` of ``df.where(c)`` for every condition, computed in one scan.

    Each row is emitted once per condition it satisfies (NULL never
    satisfies).  The scan is filtered by the OR of the conditions first, so
    the same pushdown applies as for a single filter.  ``slice_column`` keeps
    the 0-based index of the matching condition.
    """
    conds = [F.expr(c) if isinstance(c, str) else c for c in conditions]
    if not conds:
        raise ValueError("at least one slice condition is needed")
    matched = F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(conds)]))
    name = slice_column or "__slice"
    out = (df.where(reduce(or_, [c.isNotNull() & c for c in conds]))
             .select("*", F.explode(matched).alias(name)))
    return out if slice_column else out.drop(name)
