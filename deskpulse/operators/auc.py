"""Area under the ROC curve per group, exact and without gathering a group.

The area is the share of (breached, met) pairs that the score puts in the right order, ties
counting half. Rows are first summed per group and score. These sums are sorted over many
partitions, each counts the lower-scored rows of its own part, and the counts of all earlier
parts are added: one group may hold all rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_auc(df: DataFrame, keys: list[str], score: str, label: str = "label") -> DataFrame:
    """``keys``, ``rows``, ``positives`` and ``auc`` (null where only one label occurs)."""
    one = F.col(label) == 1
    cells = df.groupBy(*keys, F.col(score).alias("_score")).agg(
        F.count_if(one).alias("_pos"), F.count_if(~one).alias("_neg"))
    order = [*keys, "_score"]
    parts = cells.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    # A part is a bounded share of the cells; there is one row per part and group in ``totals``.
    within = Window.partitionBy("_part", *keys).orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part", *keys).agg(F.sum("_neg").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    named = totals.withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(keys)} | {"_part": "_p"})
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    below = F.coalesce(F.sum("_neg").over(within), F.lit(0))
    ranked = parts.withColumn("_below", below).join(named, same)
    right = F.sum(F.col("_pos") * (F.col("_below") + F.col("_before") + F.col("_neg") / 2))
    pos, neg = F.sum("_pos"), F.sum("_neg")
    return ranked.groupBy(*keys).agg(
        (pos + neg).alias("rows"), pos.alias("positives"), F.when((pos > 0) & (neg > 0), right / (pos * neg)).alias("auc"))
