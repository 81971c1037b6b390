"""What changed between two runs: of the enriched tickets, and of the classification rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.classify import classify
from deskpulse.sources.rules import RuleSet

KEY = ("data_year", "incident_id")
COMPARED = ("ticket_status", "severity")
CONFIDENCES = ("LOW", "MEDIUM", "HIGH")


def ticket_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Tickets that only one run has, or whose status or severity differs.

    Both tables have one row per data year and ticket number; a missing number is a key like
    any other. They are stacked and grouped, so each is shuffled once and null keys meet.
    """
    def rows(run: DataFrame, name: str) -> DataFrame:
        return run.select(*KEY, F.struct(*COMPARED).alias(name))

    both = rows(before, "before").unionByName(rows(now, "now"), allowMissingColumns=True)
    pairs = both.groupBy(*KEY).agg(F.max("before").alias("before"), F.max("now").alias("now"))
    return pairs.where(~F.col("before").eqNullSafe(F.col("now"))).select(
        *KEY, F.col("before.ticket_status").alias("status_before"), F.col("before.severity").alias("severity_before"),
        F.col("now.ticket_status").alias("status_now"), F.col("now.severity").alias("severity_now"))


def classify_twice(rows: DataFrame, first: RuleSet, second: RuleSet) -> DataFrame:
    """Each classification row with its category, confidence and scores under two rule sets
    (``category_1``, ``category_2``, ...). Both are worked out side by side, without a join."""
    picked = ("category", "confidence", "match_debug")
    kept = rows.select("row_num", "service_request_id", "incident_id", "desc_extract")
    for number, rules in enumerate((first, second), 1):
        names = {c: f"{c}_{number}" for c in picked}
        kept = classify(kept, rules).select(*kept.columns, *[F.col(c).alias(n) for c, n in names.items()])
    return kept


def moved_categories(twice: DataFrame) -> DataFrame:
    """Rows per pair of categories, and how many of them are placed with less confidence now."""
    levels = F.array(*map(F.lit, CONFIDENCES))
    weaker = F.array_position(levels, F.col("confidence_2")) < F.array_position(levels, F.col("confidence_1"))
    return twice.groupBy("category_1", "category_2").agg(
        F.count(F.lit(1)).alias("ticket_rows"), F.count_if(weaker).alias("weaker"))
