"""From extract lines to one enriched ticket per data year and ticket number."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import sla as S
from deskpulse.functions.dates import hours_between, month_key, ntz_literal
from deskpulse.operators.workhours import working_hours

END_DATE_CANDIDATES = ("actual_resolved_at", "closed_at", "target_completed_at", "last_resolved_at")


def is_resolution_line(svt_title: Column) -> Column:
    """The service-target line measures resolution ('resolution' in any case)."""
    return F.coalesce(F.lower(svt_title).contains("resolution"), F.lit(False))


def prefer_resolution_rows(rows: DataFrame) -> DataFrame:
    """Per data year keep only resolution-target lines when the year has any, else all.

    The per-year flag is a partial aggregate. A data year has four digits, so the
    flags are at most 10,000 rows and are broadcast: no line moves for this choice,
    and no year is ever gathered into a single task.
    """
    flagged = rows.withColumn("_res", is_resolution_line(F.col("svt_title")))
    years = flagged.groupBy("data_year").agg(F.max("_res").alias("_year_has_res"))
    return (
        flagged.join(F.broadcast(years), "data_year")
        .where(F.col("_res") | ~F.col("_year_has_res"))
        .drop("_res", "_year_has_res")
    )


def latest_per_key(rows: DataFrame, keys: tuple[str, ...], order: str = "row_num") -> DataFrame:
    """One row per key: the one with the largest ``order`` value (null keys form one group).

    Implemented as max over a struct led by the order column, which Spark
    aggregates partially on the map side: a hot key (for example all lines
    without a ticket number) is reduced per partition before the shuffle.
    """
    payload = [c for c in rows.columns if c not in keys and c != order]
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(order, *payload)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def resolved_end() -> Column:
    """First non-null end date candidate, in the fixed order of END_DATE_CANDIDATES."""
    return F.coalesce(*[F.col(c) for c in END_DATE_CANDIDATES])


def enrich_tickets(tickets: DataFrame, holidays: list[_dt.date], as_of: _dt.datetime) -> DataFrame:
    """Add resolved end, both notions of open, hours, severity, SLA outcome and buckets."""
    now = ntz_literal(as_of)
    df = tickets.withColumn("resolved_end", resolved_end())
    df = df.withColumns({
        "ticket_status": F.when(F.col("resolved_end").isNull(), F.lit("Open")).otherwise(F.lit("Closed")),
        "status_open": S.is_open_status(F.col("status")),
        "working_hours": working_hours(F.col("reported_at"), F.coalesce("resolved_end", now), holidays),
        "calendar_hours": hours_between(F.col("reported_at"), F.coalesce("resolved_end", now)),
        # greatest() skips nulls, so the null start is guarded explicitly.
        "ticket_age_hours": F.when(F.col("reported_at").isNotNull(),
                                   F.greatest(hours_between(F.col("reported_at"), now), F.lit(0.0))),
    })
    df = df.withColumn("severity", S.severity(F.col("working_hours")))
    return df.withColumns({
        "sla_met": S.sla_met(F.col("working_hours"), F.col("severity")),
        "start_bucket": S.business_bucket(F.col("reported_at")),
        "resolved_bucket": S.business_bucket(F.col("resolved_end")),
        "start_hour_bucket": S.hour_bucket(F.col("reported_at")),
        "resolved_hour_bucket": S.hour_bucket(F.col("resolved_end")),
        "start_day": S.day_name(F.col("reported_at")),
        "resolved_day": S.day_name(F.col("resolved_end")),
        "month": month_key(F.col("reported_at")),
        "duration_bucket": S.duration_bucket(F.col("working_hours")),
    })


def join_on_ticket(left: DataFrame, right: DataFrame, how: str = "inner",
                   keys: tuple[str, ...] = ("data_year", "incident_id")) -> DataFrame:
    """Join on the ticket key where a null ticket number matches a null one: the lines
    without a number form one ticket per data year and must not fall out of a join."""
    renamed = {k: f"_right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*renamed.values())
