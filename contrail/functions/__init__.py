"""Column expressions shared by the operators; all run inside Spark's codegen."""

from contrail.functions.clock import (
    clock_hours,
    clock_minutes,
    elapsed_hours,
    exceeds_flag,
    wrap_day_minutes,
    wrap_signed_minutes,
)
from contrail.functions.text import clean_tail, flight_date, after_last_colon, before_last_colon

__all__ = [
    "clock_hours",
    "clock_minutes",
    "elapsed_hours",
    "exceeds_flag",
    "wrap_day_minutes",
    "wrap_signed_minutes",
    "clean_tail",
    "flight_date",
    "after_last_colon",
    "before_last_colon",
]
