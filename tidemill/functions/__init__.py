"""Column expressions shared by the operators: time encodings and text forms."""

from tidemill.functions.text import landed_instant_ms, strict_integer, timestamp_utc_text, value_text
from tidemill.functions.times import (
    TimeColumn,
    day_number,
    epoch_ms,
    format_epoch,
    format_local,
    hour_window_ms,
    is_ten_chars,
    is_valid_text,
    merge_intervals,
    ms_hour_start,
    ms_to_day,
    ms_to_local,
    parse_hour,
    parse_local,
    reformat_text,
    text_day,
    text_to_ms,
)

__all__ = [
    "TimeColumn", "day_number", "epoch_ms", "format_epoch", "format_local", "hour_window_ms",
    "is_ten_chars", "is_valid_text", "merge_intervals", "ms_hour_start", "ms_to_day", "ms_to_local",
    "parse_hour", "parse_local", "reformat_text", "text_day", "text_to_ms",
    "landed_instant_ms", "strict_integer", "timestamp_utc_text", "value_text",
]
