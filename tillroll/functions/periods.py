"""Calendar arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

# Weeks run from Monday to Sunday, and quarters and years follow the calendar. For a fiscal calendar, append the
# last day of the week or the last month of the fiscal year, as in 'W-SAT', 'Q-JAN' or 'Y-JUN'.
GRAINS = {"D": "day", "W": "week", "M": "month", "Q": "quarter", "Y": "year"}
_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
_MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


class _Grain(NamedTuple):
    """A period of ``length`` days or months, offset by ``delay`` days or months from the start of a calendar ``unit``."""

    unit: str
    in_days: bool
    length: int
    delay: int = 0


_GRAIN_CODES = {
    "D": _Grain("day", True, 1),
    "W": _Grain("week", True, 7),
    "M": _Grain("month", False, 1),
    "Q": _Grain("quarter", False, 3),
    "Y": _Grain("year", False, 12),
    **{
        f"W-{day}": _Grain("week", True, 7, number % 7)
        for number, day in enumerate(_WEEKDAYS, 1)
    },
    **{
        f"Q-{month}": _Grain("quarter", False, 3, number % 3)
        for number, month in enumerate(_MONTH_NAMES, 1)
    },
    **{
        f"Y-{month}": _Grain("year", False, 12, number % 12)
        for number, month in enumerate(_MONTH_NAMES, 1)
    },
}


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week, month, quarter or year."""
    day, (unit, in_days, _, offset) = calendar_date(timestamp), _get_grain(grain)
    if not offset:
        return day if unit == "day" else F.trunc(day, unit)
    shift_date = F.date_add if in_days else F.add_months
    return shift_date(F.trunc(shift_date(day, -offset), unit), offset)


def periods_between(start: ColumnOrName, end: ColumnOrName, grain: str) -> Column:
    """Count the period boundaries between two timestamps: 31 January to 1 February is one month."""
    start_period = period_start(start, grain)
    end_period = period_start(end, grain)
    grain_spec = _get_grain(grain)
    if grain_spec.in_days:
        return (F.datediff(end_period, start_period) / grain_spec.length).cast("long")
    months = (
        (F.year(end_period) - F.year(start_period)) * 12
        + F.month(end_period)
        - F.month(start_period)
    )
    return (months / grain_spec.length).cast("long")


def add_periods(start: ColumnOrName, num_periods: Column | int, grain: str) -> Column:
    """Return the start date of the period ``num_periods`` after the one beginning on ``start``."""
    grain_spec = _get_grain(grain)
    return (F.date_add if grain_spec.in_days else F.add_months)(
        start, F.lit(num_periods).cast("int") * grain_spec.length
    )


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(calendar_date(timestamp).cast("string"), "-", 2)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def time_slot(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    """Bucket each day into slots of ``slot_seconds`` and return a slot ID that sorts chronologically across days."""
    second_of_day = (
        F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    )
    return F.unix_date(calendar_date(timestamp)).cast("long") * 86400 + F.floor(
        second_of_day / slot_seconds
    )


def _get_grain(code: str) -> _Grain:
    if code not in _GRAIN_CODES:
        raise ValueError(
            f"Unknown grain {code!r}; choose {', '.join(GRAINS)}, or one like W-SAT, Q-JAN or Y-JUN"
        )
    return _GRAIN_CODES[code]
