"""Text clean-up expressions for flight dates, registrations and lookup labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_date(s: Column | str) -> Column:
    """FL_DATE as a date, written either ``YYYY-MM-DD`` or ``M/D/YYYY``; NULL when unreadable.

    Each form is checked by pattern first, so no text reaches a parser that
    would raise under ANSI mode.
    """
    s = _col(s)
    iso = s.rlike(r"^\d{4}-\d{2}-\d{2}$")
    us = s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    return F.when(iso, F.try_to_date(s, "yyyy-MM-dd")).when(us, F.try_to_date(s, "M/d/yyyy"))


def clean_tail(s: Column | str) -> Column:
    """Registration trimmed of white space and upper-cased; NULL when nothing remains."""
    cleaned = F.upper(F.regexp_replace(_col(s), r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def after_last_colon(s: Column | str) -> Column:
    """Text after the last ``': '`` (the carrier code in ``'Airline name: CODE'``)."""
    s = _col(s)
    return F.when(s.contains(": "), F.regexp_extract(s, r"^.*: (.*)$", 1))


def before_last_colon(s: Column | str) -> Column:
    """Text before the last ``': '`` (the airline name without its code)."""
    s = _col(s)
    return F.when(s.contains(": "), F.regexp_extract(s, r"^(.*): .*$", 1)).otherwise(s)
