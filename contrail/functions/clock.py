"""HHMM clock arithmetic.

Flight files store clock times as integers written HHMM (``905`` is 09:05).
Two conversions are used:

* :func:`clock_hours` - the on-time feature conversion to float32 hours.  It
  keeps the original feature definition exactly, including its quirks: the
  "hours + minutes/60" split only applies above 100, so 100 (01:00) becomes
  100/60 = 1.6666666 hours; values are not validated (2400 -> 24.0,
  1275 -> 13.25); the arithmetic is float32 with a cast after every step.
* :func:`clock_minutes` - plain minutes of the day, ``60*HH + MM``, used by
  the audit and network reports.

NULL in gives NULL out everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hours(t: Column | str) -> Column:
    """Float32 hours of an HHMM integer.

    Above 100: float32(floor(t/100)) + float32((t mod 100)/60), added in
    float32.  Otherwise: float32(t/60).  Each cast is part of the definition;
    computing in double and casting once gives different values for dozens of
    clock times, which can flip the duration flags.
    """
    t = _col(t)
    hours = F.floor(t / 100).cast("float")
    minutes = ((t % 100).cast("double") / 60).cast("float")
    return F.when(t > 100, hours + minutes).otherwise((t.cast("double") / 60).cast("float"))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """End minus start in float32; no midnight handling, so overnight legs go negative."""
    return (_col(end) - _col(start)).cast("float")


def exceeds_flag(reference: Column | str, value: Column | str) -> Column:
    """1 if ``value`` is strictly greater than ``reference``, 0 if not, NULL if either is NULL."""
    return (_col(value) > _col(reference)).cast("int")


def clock_minutes(t: Column | str) -> Column:
    """Minutes of the day of an HHMM integer: 60*floor(t/100) + t mod 100 (not validated)."""
    t = _col(t)
    return (F.floor(t / 100) * 60 + t % 100).cast("int")


def wrap_day_minutes(m: Column | str) -> Column:
    """Bring a minute difference into [0, 1440) by adding a day when it is negative."""
    m = _col(m)
    return F.when(m < 0, m + 1440).otherwise(m)


def wrap_signed_minutes(m: Column | str) -> Column:
    """Bring a minute difference into [-720, 720) by adding or subtracting whole days."""
    m = _col(m)
    return (F.pmod(m + 720, F.lit(1440)) - 720).cast("int")
