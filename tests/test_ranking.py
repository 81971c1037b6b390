"""Distributed ranking against a sort on the driver."""

import random

from pyspark.sql import functions as F

from deskpulse.operators.ranking import global_rank, top_k


def test_global_rank_is_a_permutation_in_order(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice([10.0, 20.5, 30.0, None]), f"id{rnd.randrange(1000):04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, risk double, name string").repartition(13)
    order = [F.desc_nulls_last("risk"), F.asc("name"), F.asc("k")]
    ranked = global_rank(df, order).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 2001))
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[0]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["k"] for r in by_rank] == [r[0] for r in expected]


def test_top_k_small(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "k long, v double")
    top = top_k(df, 5, [F.desc("v"), F.asc("k")]).collect()
    assert [(r["rank"], r["k"]) for r in top] == [(1, 6), (2, 13), (3, 20), (4, 27), (5, 34)]
