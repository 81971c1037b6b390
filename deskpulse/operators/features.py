"""Ticket features shared by the rule-based score, the model and the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.functions import sla as S
from deskpulse.functions.dates import hours_between, month_key
from deskpulse.functions.text import strip_blank
from deskpulse.operators.quantiles import exact_quantiles
from deskpulse.operators.tickets import join_on_ticket

UNCLASSIFIED = "Unclassified"


def latest_classification_per_ticket(classified: DataFrame) -> DataFrame:
    """Per non-null ticket number, the classification row with the largest row number."""
    return (
        classified.where(F.col("incident_id").isNotNull())
        .groupBy("incident_id")
        .agg(F.max(F.struct("row_num", "category", "reason", "confidence")).alias("_c"))
        .select("incident_id", F.col("_c.category").alias("category"),
                F.col("_c.reason").alias("reason"), F.col("_c.confidence").alias("confidence"))
    )


def merge_classification(tickets: DataFrame, classified: DataFrame) -> DataFrame:
    """Attach category, reason and confidence; tickets without one are 'Unclassified'."""
    cls = latest_classification_per_ticket(classified).withColumn("_matched", F.lit(True))
    merged = tickets.join(cls, "incident_id", "left")
    return merged.withColumns({
        "category": F.coalesce(F.trim(F.col("category")), F.lit(UNCLASSIFIED)),
        "reason": F.coalesce(F.col("reason"), F.lit(UNCLASSIFIED)),
        "classified": F.coalesce(F.col("_matched"), F.lit(False)),
    }).drop("_matched")


def model_fields(df: DataFrame) -> DataFrame:
    """Model severity class, its number and SLA target, and the breach label."""
    df = df.withColumn("severity_model", S.severity_model(F.col("severity")))
    return df.withColumns({
        "severity_num": S.severity_number(F.col("severity_model")),
        "sla_target_hours": S.sla_target_hours(F.col("severity_model")),
        "sla_breached": S.sla_breached(F.col("sla_met")),
    })


def time_features(df: DataFrame) -> DataFrame:
    """Creation-time features; defaults stand in when the reported date is unknown."""
    ts = F.col("reported_at")
    fallback = F.when(F.col("actual_resolved_at").isNotNull() & F.col("actual_reported_at").isNotNull(),
                      hours_between(F.col("actual_reported_at"), F.col("actual_resolved_at")))
    df = df.withColumns({
        "resolution_hours": F.coalesce(F.col("calendar_hours"), fallback),
        "hour_reported": F.coalesce(F.hour(ts), F.lit(9)),
        "day_of_week": F.coalesce(F.weekday(ts), F.lit(0)),
        "month_num": F.coalesce(F.month(ts), F.lit(1)),
        "quarter": F.coalesce(F.quarter(ts), F.lit(1)),
    })
    def flag(c: Column) -> Column:
        return c.cast("int")

    return df.withColumns({
        "is_monday": flag(F.col("day_of_week") == 0),
        "is_friday": flag(F.col("day_of_week") == 4),
        "is_weekend": flag(F.col("day_of_week") >= 5),
        "is_after_hours": flag((F.col("start_bucket") == "After Hours") | (F.col("hour_reported") < 9)),
        "is_qtr_end": flag(F.col("month_num").isin(3, 6, 9, 12)),
    })


def application(product_t2: Column) -> Column:
    up = F.upper(product_t2)
    out = None
    for k in C.APPLICATION_KEYWORDS:
        cond = F.coalesce(up.contains(k), F.lit(False))
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out.otherwise(F.lit("OTHER"))


def dimension_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "application": application(F.col("product_t2")),
        "functional_area": strip_blank(F.col("product_t3")),
        "resolver_team": strip_blank(F.col("team")),
        "report_month": month_key(F.col("reported_at")),
    })


def training_rows(merged: DataFrame) -> DataFrame:
    """Tickets that are not open by status: the history the model and rates learn from."""
    return merged.where(~S.is_open_status(F.col("status")))


HISTORY_QUANTILES = {"median_hours": 0.5, "p75_hours": 0.75, "p90_hours": 0.9}


def category_history(train: DataFrame) -> DataFrame:
    """Breach rate, exact resolution-hour percentiles and count per category, plus a
    'global' row over all training rows. Percentiles come from ``exact_quantiles``
    (distributed ranking), so a dominant category is not held in one task."""
    aggs = [F.avg("sla_breached").cast("double").alias("breach_rate"), F.count(F.lit(1)).alias("tickets")]
    per_cat = train.groupBy("category").agg(*aggs)
    per_cat = join_on_ticket(per_cat, exact_quantiles(train, ["category"], "resolution_hours", HISTORY_QUANTILES),
                             "left", keys=("category",))
    # The all-rows quantiles are one row of three numbers: carried as literals.
    gq = exact_quantiles(train, [], "resolution_hours", HISTORY_QUANTILES).first()
    overall = train.agg(*aggs).withColumns(
        {name: F.lit(gq[name] if gq is not None else None).cast("double") for name in HISTORY_QUANTILES})
    cols = ["scope", "category", "breach_rate", *HISTORY_QUANTILES, "tickets"]
    return per_cat.withColumn("scope", F.lit("category")).select(*cols).unionByName(
        overall.withColumns({"scope": F.lit("global"), "category": F.lit(None).cast("string")}).select(*cols))


def severity_history(train: DataFrame) -> DataFrame:
    return train.groupBy("severity_model").agg(
        (F.avg("sla_breached") * 100.0).alias("breach_pct"), F.count(F.lit(1)).alias("tickets"))
