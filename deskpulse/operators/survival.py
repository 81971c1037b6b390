"""How many tickets outlast each SLA limit, with open tickets counted for as long as they ran.

Leaving open tickets out, or taking them as solved now, makes a category look faster than it
is. The Kaplan-Meier estimate multiplies, over the times at which tickets were solved, the
share of those still running that went on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import SLA_TARGET_HOURS

_HOUR = 3_600_000_000
_MINUTE = 60_000_000


def outlast_shares(tickets: DataFrame, limits: tuple[float, ...] = tuple(SLA_TARGET_HOURS.values())) -> DataFrame:
    """Per ``category`` and limit in working hours: ``tickets``, ``running`` ones and ``outlast_share``.

    ``tickets`` has ``category``, ``working_hours`` and ``solved``; rows without hours are left
    out. The share is 1 where nothing was solved within the limit.

    Tickets are first counted per category and time. Times before a given one are then added up
    in two steps, over minutes and within the minute: a category has as many minutes as the
    longest limit, whatever its number of tickets, so no task holds all of a large category.
    """
    at = F.round(F.col("working_hours") * _HOUR).cast("long")
    beyond = int(max(limits) * _HOUR) + 1  # later times only count as still running at the limits
    timed = tickets.where("working_hours is not null").select("category", "solved", F.least(at, F.lit(beyond)).alias("at"))
    times = timed.groupBy("category", "at").agg(F.count(F.lit(1)).alias("n"), F.count_if("solved").alias("solved"))
    times = times.withColumn("minute", F.floor(F.col("at") / _MINUTE))

    up_to = Window.partitionBy("category").orderBy(F.desc("minute"))
    minutes = times.groupBy("category", "minute").agg(F.sum("n").alias("_n"))
    minutes = minutes.select("category", "minute", F.sum("_n").over(up_to).alias("from_minute"))
    earlier = Window.partitionBy("category", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("minute") == F.col("_minute"))
    at_risk = F.col("from_minute") - F.coalesce(F.sum("n").over(earlier), F.lit(0))
    steps = times.join(minutes.withColumnsRenamed({"category": "_category", "minute": "_minute"}), same).withColumn(
        "goes_on", 1 - F.col("solved") / at_risk)

    def share(limit: float) -> Column:
        return F.coalesce(F.product(F.when(F.col("at") <= int(limit * _HOUR), F.col("goes_on"))), F.lit(1.0))

    per_limit = [F.struct(F.lit(int(h)).alias("sla_limit_hours"), F.col(f"_{i}").alias("outlast_share")) for i, h in enumerate(limits)]
    shares = steps.groupBy("category").agg(
        F.sum("n").alias("tickets"), F.sum(F.col("n") - F.col("solved")).alias("running"),
        *[share(h).alias(f"_{i}") for i, h in enumerate(limits)])
    return shares.select("category", "tickets", "running", F.explode(F.array(*per_limit)).alias("limit")).select(
        "category", "limit.sla_limit_hours", "tickets", "running", "limit.outlast_share")
