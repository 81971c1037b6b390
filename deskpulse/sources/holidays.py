"""The hand-typed public holiday list."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deskpulse.functions.dates import month_number, plain_number
from deskpulse.functions.text import strip_blank
from deskpulse.sources.tables import collect_bounded, require_columns

log = logging.getLogger(__name__)

HOLIDAY_COLUMNS = ("holiday_year", "holiday_month", "holiday_day")
# A holiday list is a calendar of a few dozen dates a year; anything beyond this is not one.
MAX_HOLIDAY_ROWS = 100_000


def _whole_number(raw: Column) -> Column:
    """A decimal number without fractional part ('2025', '2025.0'), else null."""
    n = plain_number(raw)
    return F.when(n == F.floor(n), n.try_cast("int"))


def holiday_dates(cells: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per distinct real holiday date (column ``holiday``).

    Month is a full English month name in any case, else a number; year and day
    are whole numbers. Rows with a missing or unreadable part, or no real
    calendar date, are dropped.
    """
    require_columns(cells, HOLIDAY_COLUMNS, "holiday list")
    y = _whole_number(strip_blank(F.col("holiday_year")))
    m_txt = strip_blank(F.col("holiday_month"))
    m = F.coalesce(month_number(m_txt), _whole_number(m_txt))
    d = _whole_number(strip_blank(F.col("holiday_day")))
    day = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    parsed = cells.select(day.alias("holiday"))
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("holiday").isNull()).alias("dropped"),
            F.count("holiday").alias("valid"),
        )
    return parsed.where(F.col("holiday").isNotNull()).distinct()


def holiday_list(cells: DataFrame) -> list[_dt.date]:
    """The clean holiday dates, sorted, as a small driver-side list for literal use.

    The list is bounded (MAX_HOLIDAY_ROWS) so it can be embedded in expressions
    that every task evaluates without a join.
    """
    obs = Observation("holiday_calendar")
    rows = collect_bounded(holiday_dates(cells, obs), MAX_HOLIDAY_ROWS, "holiday list")
    counts = obs.get
    log.info("holiday list: %s rows, %s dropped, %s repeated dates removed",
             counts.get("rows"), counts.get("dropped"), counts.get("valid", 0) - len(rows))
    return sorted(r["holiday"] for r in rows)
