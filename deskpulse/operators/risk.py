"""Breach-risk scoring, action tiers, predicted breach times and forgotten tickets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.functions import sla as S
from deskpulse.functions.dates import hours_between, ntz_literal

SEVERITY_CLASSES = tuple(C.SLA_TARGET_HOURS)


def urgency_boost(is_open: Column, age_ratio: Column) -> Column:
    """Extra risk for open tickets that have used up much of their target."""
    out = F.when(~is_open | age_ratio.isNull(), F.lit(0))
    for threshold, boost in C.URGENCY_STEPS:
        out = out.when(age_ratio > threshold, F.lit(boost))
    return out.otherwise(F.lit(0))


def with_urgency(df: DataFrame) -> DataFrame:
    ratio = F.least(F.greatest(F.col("ticket_age_hours") / F.col("sla_target_hours"), F.lit(0.0)), F.lit(3.0))
    df = df.withColumns({
        "is_open": S.is_open_status(F.col("status")),
        # least/greatest skip nulls: keep an unknown age unknown.
        "age_ratio": F.when(F.col("ticket_age_hours").isNotNull(), ratio),
    })
    return df.withColumn("urgency_boost", urgency_boost(F.col("is_open"), F.col("age_ratio")))


def clip_risk(x: Column) -> Column:
    return S.half_even(F.least(F.greatest(x, F.lit(0.0)), F.lit(100.0)), 1)


def rule_based_risk(df: DataFrame, cat_history: DataFrame, sev_history: DataFrame) -> DataFrame:
    """Breach risk = severity history + 30 x category breach rate + urgency boost, 0-100.

    Both history tables have one row per category / severity class (bounded by
    the rule set and the four classes), so they are broadcast.
    """
    glob = cat_history.where(F.col("scope") == "global").select("breach_rate").first()
    global_rate = glob["breach_rate"] if glob is not None else None
    cats = cat_history.where(F.col("scope") == "category").select(
        "category", F.col("breach_rate").alias("_cat_rate"))
    sev = sev_history.select("severity_model", F.col("breach_pct").alias("_sev_pct"))
    defaults = F.create_map(*[x for k, v in C.DEFAULT_SEVERITY_RISK.items() for x in (F.lit(k), F.lit(v))])
    df = with_urgency(df).join(F.broadcast(cats), "category", "left").join(F.broadcast(sev), "severity_model", "left")
    rate = F.coalesce(F.col("_cat_rate"), F.lit(global_rate).cast("double"))
    cat_risk = F.coalesce(F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0)) * C.CATEGORY_RISK_WEIGHT, F.lit(0.0))
    sev_risk = F.coalesce(F.col("_sev_pct"), F.try_element_at(defaults, F.col("severity_model")))
    df = df.withColumn("breach_risk", clip_risk(sev_risk + cat_risk + F.col("urgency_boost")))
    return df.withColumn("risk_level", S.risk_level(F.col("breach_risk"))).drop("_cat_rate", "_sev_pct")


def action_tier(sev: Column, risk: Column) -> Column:
    """Disjoint tiers of open tickets."""
    return (
        F.when(F.coalesce(F.lower(sev).contains("breach"), F.lit(False)), F.lit("Already Breached"))
        .when(risk >= C.HIGH_RISK, F.lit("AT RISK"))
        .when(risk >= C.MEDIUM_RISK, F.lit("Monitor"))
        .otherwise(F.lit("Low"))
    )


def with_tiers(df: DataFrame) -> DataFrame:
    return df.withColumn("tier", F.when(F.col("is_open"), action_tier(F.col("severity"), F.col("breach_risk"))))


def with_predicted_breach(df: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Breach time estimate: the working target converted at 15 working hours per
    calendar day (weekends and holidays ignored), from the reported time."""
    micros = F.round(F.col("sla_target_hours") * (24.0 * 3.6e9) / C.WORKDAY_HOURS).cast("long")
    at = F.when(F.col("reported_at").isNotNull() & F.col("sla_target_hours").isNotNull(),
                F.timestamp_add("MICROSECOND", micros, F.col("reported_at")))
    df = df.withColumn("predicted_breach_at", at)
    df = df.withColumn("hours_until_breach",
                       S.half_even(hours_between(ntz_literal(as_of), F.col("predicted_breach_at")), 1))
    return df.withColumn("past_due", F.coalesce(F.col("hours_until_breach") < 0, F.lit(False)))


def zombie_flag(df: DataFrame) -> Column:
    return (
        F.col("is_open")
        & F.coalesce(F.col("ticket_age_hours") > C.ZOMBIE_AGE_MULTIPLE * F.col("sla_target_hours"), F.lit(False))
        & ~F.coalesce(F.lower(F.col("severity")).contains("breach"), F.lit(False))
    )
