"""Working hours between two wall-clock instants.

Working time is 09:00-24:00 on Monday-Friday dates that are not holidays. Instead
of walking the days of each span, every instant is mapped to the working hours
elapsed since a fixed Monday:

    F(t) = 15 x (weekdays before date(t) - weekday holidays before date(t))
           + (date(t) is a working day ? clamp(hour-of-day(t) - 9, 0, 15) : 0)

and W(start, end) = F(end) - F(start). The weekday count is arithmetic on the
day number and the holiday count scans the (small, bounded) holiday list, so
each ticket costs O(holidays) inside one projection: no join, no explode, no
shuffle, whatever the span.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.functions.bind import bound

# A Monday: day numbers count from here so that weekday = day number mod 7.
_MONDAY = "1970-01-05"


def _work_holidays(holidays: list[_dt.date]) -> Column:
    """Literal array of the holidays that fall on a weekday (others change nothing)."""
    days = sorted({d for d in holidays if d.weekday() < 5})
    if not days:
        return F.array_compact(F.array(F.lit(None).cast("date")))
    return F.array(*[F.lit(d) for d in days])


def _elapsed_parts(ts: Column, hol: Column) -> tuple[Column, Column]:
    """(whole working days before date(ts), working hours of date(ts) before ts)."""
    day = ts.cast("date")
    n = F.datediff(day, F.lit(_MONDAY).cast("date"))
    r = F.pmod(n, F.lit(7))
    weekdays_before = ((n - r) / 7).cast("long") * 5 + F.least(r, F.lit(5))
    holidays_before = F.size(F.filter(hol, lambda h: h < day))
    is_work_day = (r < 5) & ~F.array_contains(hol, day)
    hour_of_day = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), ts) / F.lit(3.6e9)
    today = F.when(
        is_work_day,
        F.least(F.greatest(hour_of_day - C.WORKDAY_START_HOUR, F.lit(0.0)), F.lit(float(C.WORKDAY_HOURS))),
    ).otherwise(F.lit(0.0))
    return weekdays_before - holidays_before, today


def working_hours(start: Column, end: Column, holidays: list[_dt.date]) -> Column:
    """Hours of [start, end) inside the working window.

    Null when start is null; 0 when end is not after start. Additive:
    W(a, c) = W(a, b) + W(b, c) for a <= b <= c.
    """
    hol = _work_holidays(holidays)
    days_s, part_s = _elapsed_parts(start, hol)
    days_e, part_e = _elapsed_parts(end, hol)
    span = (days_e - days_s).cast("double") * C.WORKDAY_HOURS + (part_e - part_s)
    return (
        F.when(start.isNull(), F.lit(None).cast("double"))
        .when(end.isNull() | (end <= start), F.lit(0.0))
        .otherwise(span)
    )


_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = C.WORKDAY_HOURS * _HOUR_MICROS


def elapsed_working_micros(ts: Column, holidays: list[_dt.date]) -> Column:
    """F(t) as a whole number of microseconds, so that sums with it stay exact."""
    days, today = _elapsed_parts(ts, _work_holidays(holidays))
    return days * F.lit(_DAY_MICROS) + F.round(today * _HOUR_MICROS).cast("long")


def working_date(number: Column, holidays: list[_dt.date]) -> Column:
    """The working day with ``number`` working days before it since the fixed Monday.

    Among weekdays it is found ``k`` places further on, k being the holidays up to it. With
    the i-th holiday standing at weekday h_i, those are the holidays with h_i - i <= number.
    """
    monday = _dt.date.fromisoformat(_MONDAY)
    at = [divmod((d - monday).days, 7) for d in sorted({d for d in holidays if d.weekday() < 5})]
    moved = [5 * week + day - i for i, (week, day) in enumerate(at)]
    passed = F.array(*map(F.lit, moved)) if moved else F.array().cast("array<int>")

    def dated(weekday: Column) -> Column:
        day = F.pmod(weekday, F.lit(5))
        return F.date_add(F.lit(_MONDAY).cast("date"), ((weekday - day) / 5 * 7 + day).cast("int"))

    return bound(number, lambda n: bound(n + F.size(F.filter(passed, lambda h: h <= n)), dated))


def after_working_hours(start: Column, hours: Column, holidays: list[_dt.date]) -> Column:
    """The earliest instant at which ``hours`` (above 0) of working time have passed since ``start``.

    The inverse of ``working_hours``. Hours used up as a working day ends give the midnight
    after it, whatever day that begins. Null when either is null.
    """
    def moment(total: Column) -> Column:
        rest = F.pmod(total, F.lit(_DAY_MICROS))
        days = ((total - rest) / _DAY_MICROS).cast("long")
        # A full day is used up at its end, not at the start of the next working day.
        day = working_date(days - F.when(rest == 0, F.lit(1)).otherwise(F.lit(0)), holidays).cast("timestamp_ntz")
        into = F.when(rest == 0, F.lit(24 * _HOUR_MICROS)).otherwise(rest + C.WORKDAY_START_HOUR * _HOUR_MICROS)
        return F.timestamp_add("MICROSECOND", into, day)

    total = elapsed_working_micros(start, holidays) + F.round(hours * _HOUR_MICROS).cast("long")
    return F.when(start.isNotNull() & hours.isNotNull(), bound(total, moment))
