"""Connected components of an undirected link table by repeated contraction.

Every round each node joins the neighbour (or itself) whose hash under a fresh
seed is smallest, and links are redrawn between the joined groups. A constant
share of the nodes disappears per round, whatever the shape of the graph, so
chains and stars of any length need few rounds. Work is joins and aggregates
over links; no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import shared_dir


def _rank(node: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), node).alias("h"), node.alias("node"))


def connected_components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(``node``, ``group``) for every node of ``links`` (``a``, ``b``, both long).

    ``group`` is one node of the component, the same for all its nodes. Null ends,
    loops and repeated links are ignored. Lineage is cut each round in the shared
    checkpoint folder, so a lost executor repeats one round at most.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    members = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node")).checkpoint()
    for seed in range(max_rounds):
        if edges.isEmpty():
            return members
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = (
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(_rank(F.col("b"), seed)).alias("best"))
            .select("node", F.least(F.col("best"), _rank(F.col("node"), seed))["node"].alias("into"))
            .checkpoint()
        )
        ends = edges.join(joined.toDF("a", "into_a"), "a").join(joined.toDF("b", "into_b"), "b")
        edges = (
            ends.where("into_a <> into_b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
            .distinct()
            .checkpoint()
        )
        members = (
            members.join(joined.toDF("group", "into"), "group", "left")
            .select("node", F.coalesce("into", "group").alias("group"))
            .checkpoint()
        )
    raise RuntimeError(f"links are not contracted after {max_rounds} rounds")
