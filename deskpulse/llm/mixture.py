"""Mix sources to target weights by systematic sampling.

Each source's target share of words follows its weight, up to ``max_copies``
times the words it has. Documents of a source stand in a fixed order; each is
expected ``target / source size`` times, these expectations are summed up along
the order, one random offset is added, and a document is taken once for each
whole number that its stretch of the sum crosses. As neighbours in the order
have similar sizes, the words taken come within about one long document of the
target, where independent draws would scatter.

Scale: the running sum doesn't run through a source in one task. Documents fall
into cells (source, size class, hash bucket); cells are counted first, a cell's
start is the count of the cells before it, and documents are numbered only
within their cell. A source has at most ``BUCKETS`` cells per size class, so the
table of cells stays small however large the source.

Defined cases: a null text has no words; documents of a source without any words
are taken as often as its rate of 0 says, never; null is a source of its own and
sorts last; repeated rows are separate documents; the same rows and seed give the
same mix. Helper columns can't clash with the columns of ``docs``; ``size``,
``source_size``, ``target``, ``copies`` and ``taken`` replace columns so named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.columns import SPACE_WORD, group_key, packed, unpacked

BUCKETS = 64
CLASSES_PER_DOUBLING = 8
OFFSETS = 64


def cyclic_weight(rank: Column, steps: int = 3) -> Column:
    """Weights 1, 2, ..., ``steps``, repeating along the order of the sources (rank from 0)."""
    return (rank % steps + 1).cast("double")


def source_targets(cells: DataFrame, max_copies: int) -> DataFrame:
    """Per source: its size and target words, given sizes per cell.

    All words are shared by weight; a source stops at ``max_copies`` times its
    size and what it can't take is shared among the others. That is a common
    level t with target = min(max_copies * size, t * weight): with sources in the
    order in which they fill up, the level after the first k are full is what
    they leave over the weight of the rest.
    """
    everything = Window.partitionBy()
    sizes = cells.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    ranked = sizes.withColumn("_weight", cyclic_weight(F.row_number().over(Window.orderBy("_source")) - 1))
    limit = (F.col("source_size") * max_copies).cast("double")
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "_source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        ranked.withColumn("_limit", limit)
        .withColumn("_total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_full", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_rest", F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_rest"))
    )
    # The first source that doesn't fill up at its level sets the level of all after it.
    open_from = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    found = level.withColumn("_common", F.first(open_from, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.coalesce(F.least("_limit", F.col("_common") * F.col("_weight")), F.col("_limit"))
    return found.select("_source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, max_copies: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (both of its source),
    ``copies`` (how often the mix takes the document) and ``taken`` (words taken)."""
    size = F.regexp_count(F.coalesce(F.col("_row.text"), F.lit("")), F.lit(SPACE_WORD)).cast("long")
    order = F.xxhash64(F.lit(seed), F.col("_row.doc_id"), F.col("_row.text"))
    rows = packed(docs).withColumns({"_size": size, "_source": group_key(F.col("_row.source")), "_order": order})
    rows = rows.withColumns(
        {
            "_class": F.floor(F.log2(F.col("_size") + 1) * CLASSES_PER_DOUBLING).cast("int"),
            "_bucket": F.pmod(F.col("_order"), F.lit(BUCKETS)).cast("int"),
        }
    )
    cell = ["_source", "_class", "_bucket"]
    cells = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("_docs"), F.sum("_size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("_start", F.coalesce(F.sum("_docs").over(earlier), F.lit(0))).join(
        source_targets(cells, max_copies), "_source"
    )
    within = Window.partitionBy(*cell).orderBy("_order", F.col("_row.doc_id"), "_size")
    placed = rows.withColumn("_place", F.row_number().over(within)).join(starts.drop("_docs", "_words"), cell)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    end = F.col("_start") + F.col("_place")

    def copies_from(offset: Column) -> Column:
        crossed = F.floor(end * rate + offset) - F.floor((end - 1) * rate + offset)
        return F.least(crossed, F.lit(max_copies)).cast("long")

    # Of so many offsets, each source takes the one whose words come closest to its target.
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1 << 30)) / float(1 << 30)
    tried = [F.pmod(drawn + i / OFFSETS, F.lit(1.0)) for i in range(OFFSETS)]
    words = placed.groupBy("_source").agg(
        F.first("target").alias("_aim"), *[F.sum(copies_from(o) * F.col("_size")).alias(f"_words_{i}") for i, o in enumerate(tried)]
    )
    missed = [F.struct(F.abs(F.col(f"_words_{i}") - F.col("_aim")).alias("by"), o.alias("offset")) for i, o in enumerate(tried)]
    placed = placed.join(words.select("_source", F.array_min(F.array(*missed))["offset"].alias("_offset")), "_source")
    copies = copies_from(F.col("_offset"))
    return unpacked(
        placed,
        {
            "size": F.col("_size"),
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "copies": copies,
            "taken": copies * F.col("_size"),
        },
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it was taken, numbered by ``copy`` from 1."""
    repeated = mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.drop("copies")
