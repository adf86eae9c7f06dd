"""Time expressions that do not depend on the session time zone.

A load has to put a row into the same hour window and the same day partition
whatever ``spark.sql.session.timeZone`` the cluster runs with.  Every function
here therefore works on ``TIMESTAMP_NTZ`` values (wall-clock time with no zone)
or on plain epoch arithmetic, and converts between zones only through
``convert_timezone`` with explicit zone names.

Time columns come in three encodings:

* an epoch number (``pattern=None``), in milliseconds, seconds, or ``auto``,
  where a value whose decimal text is exactly 10 characters long (sign
  included) is read as seconds and anything else as milliseconds;
* patterned text such as ``yyyy-MM-dd-HH``, read as wall-clock time in the
  job's zone;
* dates and timestamps (``unit="date"`` or ``"timestamp"``).

Patterns made of the numeric fields ``yyyy MM dd HH mm ss SSS``, separators and
quoted text are parsed strictly (zero padded, real calendar date) with built-in
expressions only.  The short fields ``M d H m s`` take one or two digits.  Other
patterns fall back to Spark's own datetime formatter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Epoch values whose decimal text, minus sign included, is exactly 10 characters
# long: the ``auto`` unit reads these as seconds.
SECONDS_RANGES = ((-999_999_999, -100_000_000), (1_000_000_000, 9_999_999_999))

# First and last instant of the years 1 to 9999, which timestamps can represent.
_MIN_MS, _MAX_MS = -62_135_596_800_000, 253_402_300_799_999

_EPOCH_NTZ = "1970-01-01 00:00:00"

# Numeric pattern letters understood by the strict parser and formatter, with
# the field they fill and their width (1: one or two digits).
PATTERN_FIELDS = {
    "yyyy": ("year", 4),
    "MM": ("month", 2),
    "dd": ("day", 2),
    "HH": ("hour", 2),
    "mm": ("minute", 2),
    "ss": ("second", 2),
    "SSS": ("millis", 3),
    "M": ("month", 1),
    "d": ("day", 1),
    "H": ("hour", 1),
    "m": ("minute", 1),
    "s": ("second", 1),
}
_PATTERN_TOKEN = re.compile(r"'((?:[^']|'')*)'|([A-Za-z])\2*|[^']")


@dataclass(frozen=True)
class TimeColumn:
    """A source column that records when a row was created or changed.

    ``pattern=None`` marks an epoch number; ``unit`` is ``"ms"``, ``"s"`` or
    ``"auto"`` (10-character values are seconds), or ``"date"`` or
    ``"timestamp"`` for a column of that type.  Otherwise ``pattern`` is the
    text layout, e.g. ``"yyyy-MM-dd-HH"``.

    Hour windows compare text with the window's bounds as it is, which a scan
    can do, so text near the pattern may fall in; with ``strict`` only real
    times in the pattern do.
    """

    name: str
    pattern: str | None = None
    unit: str = "auto"
    strict: bool = False

    @property
    def is_typed(self) -> bool:
        return self.pattern is None and self.unit in ("date", "timestamp")

    @property
    def is_epoch(self) -> bool:
        return self.pattern is None and not self.is_typed


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Epoch numbers
# ---------------------------------------------------------------------------


def is_ten_chars(c: str | Column) -> Column:
    """True when the integer's decimal text, sign included, has 10 characters."""
    v = _col(c).cast("long")
    conds = [v.between(lo, hi) for lo, hi in SECONDS_RANGES]
    return conds[0] | conds[1]


def epoch_ms(c: str | Column, unit: str = "auto") -> Column:
    """Epoch milliseconds of an epoch column in the given unit."""
    v = _col(c).cast("long")
    if unit == "ms":
        return v
    if unit == "s":
        return v * MS_PER_SECOND
    if unit == "auto":
        return F.when(is_ten_chars(v), v * MS_PER_SECOND).otherwise(v)
    raise ValueError(f"unknown epoch unit {unit!r}; use 'ms', 's' or 'auto'")


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def ms_to_local(ms: str | Column, tz: str = "UTC") -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` in zone ``tz`` of an epoch-millisecond value."""
    m = _col(ms).cast("long")
    utc = F.when(m.between(_MIN_MS, _MAX_MS), F.timestamp_add("MILLISECOND", m, _epoch_ntz()))
    if tz in ("UTC", "Z", "Etc/UTC", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_to_ms(local: str | Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds of a wall-clock ``TIMESTAMP_NTZ`` read in zone ``tz``."""
    t = _col(local)
    if tz not in ("UTC", "Z", "Etc/UTC", "+00:00"):
        t = F.convert_timezone(F.lit(tz), F.lit("UTC"), t)
    # Field arithmetic on the wall-clock value: a timestamp difference would go
    # through the session zone and shift times inside its daylight-saving gaps.
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    millis = F.floor(F.date_part(F.lit("SECOND"), t) * 1000).cast("long")
    return (days * MS_PER_DAY + F.hour(t).cast("long") * MS_PER_HOUR
            + F.minute(t).cast("long") * 60_000 + millis)


def day_number(local: str | Column) -> Column:
    """``yyyyMMdd`` as an int, from a date or wall-clock timestamp."""
    t = _col(local)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def ms_to_day(ms: str | Column, tz: str = "UTC") -> Column:
    """``yyyyMMdd`` int of the day containing an epoch-millisecond instant in ``tz``."""
    return day_number(ms_to_local(ms, tz))


def ms_hour_start(ms: str | Column) -> Column:
    """Start of the UTC hour containing an epoch-millisecond instant, as a timestamp."""
    m = _col(ms).cast("long")
    return F.timestamp_millis(m - F.pmod(m, F.lit(MS_PER_HOUR)))


# ---------------------------------------------------------------------------
# Patterned text
# ---------------------------------------------------------------------------


def compile_pattern(pattern: str) -> list[tuple[str, str, int]] | None:
    """Split a datetime pattern into ``(kind, value, width)`` tokens.

    ``kind`` is ``"field"`` (value names the field) or ``"literal"``.  Returns
    ``None`` when the pattern has fields outside :data:`PATTERN_FIELDS`, or a
    short field right before another one, whose digits could not be told apart.
    """
    tokens: list[tuple[str, str, int]] = []
    end = 0
    for found in _PATTERN_TOKEN.finditer(pattern):
        if found.start() != end:
            return None
        end = found.end()
        quoted, letter = found.groups()
        if letter:
            if found[0] not in PATTERN_FIELDS or (tokens and tokens[-1][0] == "field" and tokens[-1][2] == 1):
                return None
            tokens.append(("field", *PATTERN_FIELDS[found[0]]))
        else:
            text = found[0] if quoted is None else quoted.replace("''", "'") or "'"
            tokens.append(("literal", text, len(text)))
    return tokens if end == len(pattern) else None


def is_text_ordered(pattern: str) -> bool:
    """Whether texts in ``pattern`` sort as their times do: padded fields from the year down."""
    tokens = compile_pattern(pattern)
    fields = [(value, width) for kind, value, width in tokens or [] if kind == "field"]
    return bool(fields) and fields == [f for f in PATTERN_FIELDS.values() if f[1] > 1][:len(fields)]


def pattern_regex(pattern: str) -> str | None:
    """Anchored regular expression matching exactly the text shape of ``pattern``."""
    tokens = compile_pattern(pattern)
    if tokens is None:
        return None
    digits = {1: "([0-9]{1,2})", 2: "([0-9]{2})", 3: "([0-9]{3})", 4: "([0-9]{4})"}
    body = "".join(digits[w] if k == "field" else re.escape(v) for k, v, w in tokens)
    return "^" + body + r"\z"


def parse_local(c: str | Column, pattern: str) -> Column:
    """Strictly parse text in ``pattern`` to a wall-clock ``TIMESTAMP_NTZ``.

    Invalid text (wrong length, unpadded fields, impossible dates, hour 24,
    surrounding spaces) gives NULL instead of failing the job.
    """
    text = _col(c)
    tokens = compile_pattern(pattern)
    if tokens is None:
        return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
    parts = {"year": F.lit(1970), "month": F.lit(1), "day": F.lit(1),
             "hour": F.lit(0), "minute": F.lit(0), "second": F.lit(0)}
    millis = None
    shape, fixed = pattern_regex(pattern), all(width > 1 for kind, _, width in tokens if kind == "field")
    pos, group = 1, 0
    for kind, value, width in tokens:
        if kind == "field":
            group += 1
            digits = F.substring(text, pos, width) if fixed else F.regexp_extract(text, shape, group)
            piece = digits.try_cast("int")
            if value == "millis":
                millis = piece
            else:
                parts[value] = piece
        pos += width
    seconds = parts["second"].cast("decimal(16,6)")
    if millis is not None:
        seconds = seconds + millis.cast("decimal(16,6)") / 1000
    ts = F.try_make_timestamp_ntz(parts["year"], parts["month"], parts["day"],
                                  parts["hour"], parts["minute"], seconds)
    # second 60 would roll into the next minute; a written time never has it
    return F.when(text.rlike(shape) & (parts["second"] < 60), ts)


def is_valid_text(c: str | Column, pattern: str) -> Column:
    """True when the text is a real time written exactly in ``pattern``; NULL for NULL."""
    text = _col(c)
    return F.when(text.isNotNull(), parse_local(text, pattern).isNotNull())


def format_local(local: str | Column, pattern: str) -> Column:
    """Write a wall-clock ``TIMESTAMP_NTZ`` in ``pattern`` without any zone shift."""
    t = _col(local)
    tokens = compile_pattern(pattern)
    if tokens is None:
        return F.date_format(t, pattern)
    getters = {
        "year": F.year, "month": F.month, "day": F.dayofmonth,
        "hour": F.hour, "minute": F.minute,
    }
    fmt = []
    args = []
    for kind, value, width in tokens:
        if kind == "literal":
            fmt.append(value.replace("%", "%%"))
        elif value == "second":
            fmt.append(f"%0{width}d")
            args.append(F.second(t))
        elif value == "millis":
            fmt.append("%03d")
            fraction = F.date_part(F.lit("SECOND"), t) - F.second(t)
            args.append(F.floor(fraction * 1000).cast("int"))
        else:
            fmt.append(f"%0{width}d")
            args.append(getters[value](t))
    return F.when(t.isNotNull(), F.format_string("".join(fmt), *args))


def text_to_ms(c: str | Column, pattern: str, tz: str = "UTC") -> Column:
    """Epoch milliseconds of patterned text read as wall-clock time in ``tz``."""
    return local_to_ms(parse_local(c, pattern), tz)


def text_day(c: str | Column, pattern: str) -> Column:
    """``yyyyMMdd`` int of the date written in the text (no zone shift)."""
    return day_number(parse_local(c, pattern))


def format_epoch(c: str | Column, pattern: str, unit: str = "auto", tz: str = "UTC") -> Column:
    """Render an epoch column as text in ``pattern``, as wall-clock time in ``tz``."""
    return format_local(ms_to_local(epoch_ms(c, unit), tz), pattern)


def reformat_text(c: str | Column, from_pattern: str, to_pattern: str) -> Column:
    """Rewrite patterned text in another pattern; invalid text gives NULL."""
    return format_local(parse_local(c, from_pattern), to_pattern)


# ---------------------------------------------------------------------------
# Batch hours (driver-side parameters, not data)
# ---------------------------------------------------------------------------

_HOUR_TEXT = re.compile(r"[0-9]{10}")


def parse_hour(hour: str, tz: str = "UTC") -> datetime:
    """Parse a ``yyyyMMddHH`` batch hour into an aware datetime in ``tz``.

    Raises ``ValueError`` for anything that is not exactly ten digits naming a
    real hour, so that a bad request fails before any data is read.
    """
    if not isinstance(hour, str) or not _HOUR_TEXT.fullmatch(hour):
        raise ValueError(f"batch hour {hour!r} is not ten digits yyyyMMddHH")
    try:
        naive = datetime(int(hour[0:4]), int(hour[4:6]), int(hour[6:8]), int(hour[8:10]))
    except ValueError as exc:
        raise ValueError(f"batch hour {hour!r} is not a real hour") from exc
    return naive.replace(tzinfo=ZoneInfo(tz))


def hour_window_ms(hour: str, tz: str = "UTC") -> tuple[int, int]:
    """Half-open epoch-millisecond window ``[start, end)`` of a batch hour."""
    start = parse_hour(hour, tz)
    lo = int(start.astimezone(timezone.utc).timestamp() * 1000)
    hi = int((start.astimezone(timezone.utc) + timedelta(hours=1)).timestamp() * 1000)
    return lo, hi


def merge_intervals(intervals) -> list[tuple[int, int]]:
    """Merge half-open integer intervals that overlap or touch."""
    out: list[list[int]] = []
    for lo, hi in sorted(intervals):
        if lo >= hi:
            continue
        if out and lo <= out[-1][1]:
            out[-1][1] = max(out[-1][1], hi)
        else:
            out.append([lo, hi])
    return [(a, b) for a, b in out]


def format_wall_clock(dt: datetime, pattern: str) -> str:
    """Write an aware or naive datetime in a numeric pattern (driver side)."""
    tokens = compile_pattern(pattern)
    if tokens is None:
        raise ValueError(f"pattern {pattern!r} is not supported for window bounds")
    values = {"year": dt.year, "month": dt.month, "day": dt.day, "hour": dt.hour,
              "minute": dt.minute, "second": dt.second, "millis": dt.microsecond // 1000}
    return "".join(f"{values[v]:0{w}d}" if k == "field" else v for k, v, w in tokens)
