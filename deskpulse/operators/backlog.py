"""The ticket backlog per calendar day, by a sweep over start and end events.

A ticket changes the counts on three days at most: when it comes in, when it uses up its
working time, and when it ends. These changes are summed per day and then added up along
the calendar. Work is proportional to the tickets, however long they were open, and what is
left after the sum has one row per day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.operators.workhours import elapsed_working_micros, working_date

COUNTS = ("opened", "closed", "open_at_end", "breached_at_end")
_MICROS = 3_600_000_000


def _change(day: Column, **counts: Column) -> Column:
    return F.struct(day.alias("day"), *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])


def daily_backlog(tickets: DataFrame, holidays: list[_dt.date], as_of: _dt.datetime) -> DataFrame:
    """Per day, from the first report to the last whole day before ``as_of``: tickets
    ``opened``, ``closed``, ``open_at_end`` of the day and, of these, ``breached_at_end``.

    Tickets without a reported time are left out. A ticket that ends before it starts, or on
    the day it came in, is open at no day's end. Days without tickets have rows, too.
    """
    first, last = F.col("reported_at").cast("date"), F.col("resolved_end").cast("date")
    # The first day at whose end more than the last severity band's hours have passed.
    limit = int(C.SEVERITY_BANDS[-1][0] * _MICROS)
    used_up = elapsed_working_micros(F.col("reported_at"), holidays) + limit
    late = working_date(F.floor(used_up / (C.WORKDAY_HOURS * _MICROS)), holidays)
    stays = last.isNull() | (first < last)
    breaches = last.isNull() | (F.col("late") < last)
    changes = F.array(
        _change(first, opened=F.lit(1), open_at_end=stays),
        _change(last, closed=F.lit(1), open_at_end=-stays.cast("int"), breached_at_end=-breaches.cast("int")),
        _change(F.col("late"), breached_at_end=breaches),
    )
    known = tickets.where("reported_at is not null").withColumn("late", late)
    daily = known.select(F.explode(changes).alias("c")).select("c.*").where("day is not null").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in COUNTS])
    until = F.date_sub(F.lit(as_of.date()), 1)
    start = known.agg(F.min(first).alias("first")).where(F.col("first") <= until)
    calendar = start.select(F.explode(F.sequence("first", until)).alias("day"))
    filled = calendar.join(daily, "day", "left").na.fill(0, list(COUNTS))
    so_far = Window.orderBy("day")  # over days, not tickets
    return filled.withColumns({c: F.sum(c).over(so_far) for c in ("open_at_end", "breached_at_end")})
