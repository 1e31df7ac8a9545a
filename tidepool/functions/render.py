"""Text renderings of events for sinks and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.time import col_of, format_millis


def null_as_text(c: Column | str) -> Column:
    """The value as a string, with null written as the text ``null``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def event_text(user: Column | str, url: Column | str, ts_ms: Column | str, zone: str = "UTC") -> Column:
    """``Event{user='U', url='R', timestamp=T}`` with T in ``zone`` as ``yyyy-MM-dd HH:mm:ss.f``."""
    stamp = F.when(col_of(ts_ms).isNull(), F.lit("null")).otherwise(format_millis(ts_ms, zone))
    return F.concat(F.lit("Event{user='"), null_as_text(user), F.lit("', url='"), null_as_text(url),
                    F.lit("', timestamp="), stamp, F.lit("}"))


def delimited(*cols: Column | str, sep: str = "|") -> Column:
    """Fields joined with ``sep``; nulls print as ``null`` (``concat_ws`` alone would skip them)."""
    return F.concat_ws(sep, *[null_as_text(c) for c in cols])


def window_report(key: Column | str, start: Column | str, end: Column | str,
                  high: Column | str, low: Column | str, zone: str = "UTC") -> Column:
    """One line naming a window's bounds, its key, and the highest and lowest value."""
    return F.format_string("window [%s, %s) sensor %s: max %s, min %s",
                           format_millis(start, zone), format_millis(end, zone),
                           col_of(key), col_of(high), col_of(low))
