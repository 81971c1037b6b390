"""Column expressions that grade tickets against the service-level agreement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse import config as C


def half_even(c: Column, digits: int) -> Column:
    """Round half to even, the rounding every report table uses."""
    return F.bround(c, digits)


def severity(working_hours: Column) -> Column:
    """Severity band of working hours (bounds inclusive); '' when unknown."""
    out = F.when(working_hours.isNull(), F.lit(""))
    for bound, label in C.SEVERITY_BANDS:
        out = out.when(working_hours <= bound, F.lit(label))
    return out.otherwise(F.lit(C.BREACH_SEVERITY))


def sla_met(working_hours: Column, sev: Column) -> Column:
    """True within target, false for a breach, null when working hours are unknown."""
    return F.when(working_hours.isNull(), F.lit(None).cast("boolean")).otherwise(
        sev != F.lit(C.BREACH_SEVERITY)
    )


def duration_bucket(hours: Column) -> Column:
    """Report band of working hours: right edge included, 0 in the first band."""
    out = F.when(hours.isNull() | (hours < 0), F.lit(None).cast("string"))
    for edge, label in C.DURATION_BANDS:
        out = out.when(hours <= edge, F.lit(label))
    return out


def business_bucket(ts: Column) -> Column:
    """'' / 'Weekend' / 'Business Hours' (from 09:00) / 'After Hours'; holidays ignored."""
    return (
        F.when(ts.isNull(), F.lit(""))
        .when(F.weekday(ts) >= 5, F.lit("Weekend"))
        .when(F.hour(ts) >= C.WORKDAY_START_HOUR, F.lit("Business Hours"))
        .otherwise(F.lit("After Hours"))
    )


def hour_bucket(ts: Column) -> Column:
    """Clock-hour slot such as '09:00-10:00'; 23 wraps to '23:00-00:00'; '' when null."""
    h = F.hour(ts)
    return F.when(ts.isNull(), F.lit("")).otherwise(
        F.format_string("%02d:00-%02d:00", h, F.pmod(h + 1, F.lit(24)))
    )


def day_name(ts: Column) -> Column:
    """English weekday name, null when null."""
    return F.date_format(ts, "EEEE")


def is_open_status(status: Column) -> Column:
    """Status is exactly one of the open statuses (case and blanks count; null is not open)."""
    return F.coalesce(status.isin(*C.OPEN_STATUSES), F.lit(False))


def severity_model(sev: Column) -> Column:
    """Model severity class S1-S4: breach labels and unknown values fold into S4."""
    s = F.trim(sev)
    up = F.upper(s)
    return (
        F.when(up.startswith("S4") & (up.contains("BREACH") | up.contains("+")), F.lit("S4"))
        .when(F.coalesce(s.isin("S1", "S2", "S3", "S4"), F.lit(False)), s)
        .otherwise(F.lit("S4"))
    )


def severity_number(sev_model: Column) -> Column:
    return F.substring(sev_model, 2, 1).cast("int")


def sla_target_hours(sev_model: Column) -> Column:
    out = None
    for label, hours in C.SLA_TARGET_HOURS.items():
        out = (F.when if out is None else out.when)(sev_model == label, F.lit(hours))
    return out.otherwise(F.lit(C.SLA_TARGET_HOURS["S4"]))


def sla_breached(met: Column) -> Column:
    """1 unless the SLA is known to be met (an unknown outcome counts as a breach)."""
    return F.when(F.coalesce(met, F.lit(False)), F.lit(0)).otherwise(F.lit(1))


def risk_level(risk: Column) -> Column:
    return (
        F.when(risk >= C.HIGH_RISK, F.lit("HIGH"))
        .when(risk >= C.MEDIUM_RISK, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
