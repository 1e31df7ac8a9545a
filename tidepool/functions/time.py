"""Event-time arithmetic on epoch-millisecond ``bigint`` columns.

Windows are half-open ``[start, end)`` and aligned to the epoch.  Flooring uses
``pmod`` so negative times land in the window below zero, as a floor should.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the ``size_ms`` window holding ``ts``: ``ts - pmod(ts - offset, size)``."""
    t = col_of(ts)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def to_wall_clock(ts: Column | str, zone: str = "UTC") -> Column:
    """Epoch milliseconds as a ``timestamp_ntz`` holding the wall-clock time in ``zone``.

    The result does not depend on the session time zone.
    """
    utc = F.timestamp_add("MILLISECOND", col_of(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if zone.upper() in ("UTC", "Z", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


#: The calendar repeats after 400 years of this many milliseconds.
CYCLE_MS = 12_622_780_800_000
#: Years 1 to 9999, which Spark formats itself, less a day for time zones.
FIRST_MS, LAST_MS = -62_135_510_400_000, 253_402_214_400_000


def format_millis(ts: Column | str, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: the fraction keeps 1 to 3 digits, trailing zeros removed.

    Any 64-bit value is rendered.  Times beyond the years 1 to 9999 are moved by
    whole calendar cycles, formatted, and get their own year back.
    """
    t = col_of(ts)
    far = (t < F.lit(FIRST_MS)) | (t > F.lit(LAST_MS))
    near = F.when(far, F.pmod(t, F.lit(CYCLE_MS))).otherwise(t)
    clock = to_wall_clock(near, zone)
    text = F.date_format(clock, "yyyy-MM-dd HH:mm:ss.SSS")
    cycles = ((t.cast("decimal(20,0)") - near) / F.lit(CYCLE_MS)).cast("bigint")
    own_year = F.concat((F.year(clock) + cycles * F.lit(400)).cast("string"), F.substr(text, F.lit(5)))
    return F.regexp_replace(F.when(far, own_year).otherwise(text), "0{1,2}$", "")
