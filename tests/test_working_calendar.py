"""Backlog and predicted breach times against a walk along the calendar."""

import datetime as dt
import random

from pyspark.sql import functions as F

from deskpulse.operators.backlog import daily_backlog
from deskpulse.operators.workhours import after_working_hours

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
HOLIDAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 2, 12)]
SCHEMA = "id int, reported_at timestamp_ntz, resolved_end timestamp_ntz, hours double"


def _window(day):
    """The working time of a date, or none."""
    if day.weekday() > 4 or day in HOLIDAYS:
        return None
    start = dt.datetime.combine(day, dt.time())
    return start + 9 * HOUR, start + DAY


def _worked(start, end):
    total, day = dt.timedelta(), start.date()
    while dt.datetime.combine(day, dt.time()) < end:
        if w := _window(day):
            total += max(min(w[1], end) - max(w[0], start), dt.timedelta())
        day += DAY
    return total


def _walk(start, hours):
    left, day = hours * HOUR, start.date()
    while True:
        if w := _window(day):
            begin = max(w[0], start)
            if w[1] - begin >= left:
                return begin + left
            left -= max(w[1] - begin, dt.timedelta())
        day += DAY


def _moment(rnd):
    at = dt.datetime(2023, 12, 20) + dt.timedelta(days=rnd.randint(0, 60), seconds=rnd.randint(0, 86399), microseconds=rnd.randint(0, 999_999))
    return rnd.choice([at, at.replace(hour=0, minute=0, second=0, microsecond=0), at.replace(hour=9, minute=0, second=0, microsecond=0)])


def test_target_used_up_as_in_a_walk(spark):
    rnd = random.Random(1)
    rows = [(i, _moment(rnd), None, float(rnd.choice([6, 12, 15, 30, 105, 210, 0.5]))) for i in range(400)]
    rows += [(900, dt.datetime(2024, 3, 1, 20), None, 6.0), (901, None, None, 6.0), (902, dt.datetime(2024, 3, 1), None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = dict(df.select("id", after_working_hours(F.col("reported_at"), F.col("hours"), HOLIDAYS)).collect())
    for i, start, _, hours in rows:
        assert got[i] == (_walk(start, hours) if start and hours else None), (start, hours)
    assert got[900] == dt.datetime(2024, 3, 4, 11)


def test_backlog_as_counted_day_by_day(spark):
    rnd = random.Random(2)
    rows = [(i, _moment(rnd), rnd.choice([None, _moment(rnd)]), None) for i in range(150)]
    rows += [(900, None, dt.datetime(2024, 1, 2), None), (901, dt.datetime(2024, 6, 1), None, None)]
    as_of = dt.datetime(2024, 3, 15)
    got = [tuple(r) for r in daily_backlog(spark.createDataFrame(rows, SCHEMA), HOLIDAYS, as_of).orderBy("day").collect()]
    tickets = [(a, b) for _, a, b, _ in rows if a]
    day, want = min(a for a, _ in tickets).date(), []
    while day < as_of.date():
        night = dt.datetime.combine(day + DAY, dt.time())
        still = [a for a, b in tickets if a < night and (b is None or b >= night)]
        want.append((day, sum(a.date() == day for a, _ in tickets), sum(b is not None and b.date() == day for _, b in tickets),
                     len(still), sum(_worked(a, night) > 210 * HOUR for a in still)))
        day += DAY
    assert got == want and any(w[4] for w in want)


def test_backlog_without_tickets_by_then(spark):
    late = spark.createDataFrame([(1, dt.datetime(2024, 5, 1), None, None)], SCHEMA)
    assert daily_backlog(late, HOLIDAYS, dt.datetime(2024, 5, 1)).count() == 0
    assert daily_backlog(late.limit(0), [], dt.datetime(2024, 5, 1)).count() == 0
