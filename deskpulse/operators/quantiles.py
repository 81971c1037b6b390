"""Exact quantiles per group that scale with the group, not with one task.

Spark's exact ``percentile`` keeps a value-count map per group in one task; a hot
group (a third of all tickets in one category) would have to fit in memory there.
Here the values are range-partitioned and ranked across all tasks
(``ranking.global_rank``), each group's first rank and size come from a small
aggregate, and only the one or two rows at each target rank are kept and
interpolated: linear between ranks, the value at position q x (n - 1) counting from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.ranking import global_rank
from deskpulse.operators.tickets import join_on_ticket

_ALL = "_all_rows"


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Per group of ``keys`` (all rows when empty), one column per name in ``qs`` with the
    exact quantile of the non-null ``value``s. Groups whose values are all null are absent."""
    group = list(keys) or [_ALL]
    vals = df.where(F.col(value).isNotNull())
    if not keys:
        vals = vals.withColumn(_ALL, F.lit(0))
    vals = vals.select(*group, F.col(value).cast("double").alias("_v"))
    ranked = global_rank(vals, [F.asc(k) for k in group] + [F.asc("_v")], name="_g")
    sizes = ranked.groupBy(*group).agg(F.min("_g").alias("_start"), F.count(F.lit(1)).alias("_n"))
    pos = {name: F.lit(q) * (F.col("_n") - 1) for name, q in qs.items()}
    bounds = sizes.select(*group, "_start", *[
        c for name, p in pos.items()
        for c in (F.floor(p).alias(f"_lo_{name}"), F.ceil(p).alias(f"_hi_{name}"),
                  (p - F.floor(p)).alias(f"_f_{name}"))])
    local = F.col("_g") - F.col("_start")
    at = join_on_ticket(ranked, bounds, keys=tuple(group)).withColumn("_i", local)
    wanted = None
    for name in qs:
        c = (F.col("_i") == F.col(f"_lo_{name}")) | (F.col("_i") == F.col(f"_hi_{name}"))
        wanted = c if wanted is None else wanted | c
    picked = at.where(wanted)
    aggs = []
    for name in qs:
        lo = F.max(F.when(F.col("_i") == F.col(f"_lo_{name}"), F.col("_v")))
        hi = F.max(F.when(F.col("_i") == F.col(f"_hi_{name}"), F.col("_v")))
        frac = F.max(F.col(f"_f_{name}"))
        aggs.append((lo + frac * (hi - lo)).alias(name))
    out = picked.groupBy(*group).agg(*aggs)
    return out.drop(_ALL) if not keys else out
