"""Distributed ranking and top-k helpers.

A global rank over an unbounded table must not funnel every row through one
task (what ``row_number()`` over an unpartitioned window does). ``global_rank``
range-partitions and sorts the rows, numbers them inside each partition with
``monotonically_increasing_id`` (consecutive within a partition), and adds the
row count of all earlier partitions, a table with one row per partition.

The numbered rows are persisted before they are counted, so the per-partition
counts and the rows they are added to come from one physical partitioning
(adaptive execution may coalesce two independent reads of a shuffle
differently). A lost cached block is recomputed from the same range shuffle and
sort, which yields the same numbering.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order)."""
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return ranked.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1).drop("_mid", "_part", "_off")


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k (k is small: a report list)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
