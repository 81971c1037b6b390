"""Distributed exact quantiles against a sort on the driver, with a dominant group."""

import random

from pyspark.sql import functions as F

from deskpulse.operators.quantiles import exact_quantiles


def _interp(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(v) - 1)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_matches_sorted_interpolation(spark):
    rnd = random.Random(1)
    # One group holds most rows; one group has a single value; one has only nulls.
    rows = [("hot", rnd.random() * 100) for _ in range(3000)] + [("a", float(i)) for i in range(10)]
    rows += [("one", 5.0), ("nulls", None), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    qs = {"p50": 0.5, "p75": 0.75, "p90": 0.9}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    assert "nulls" not in got
    for g in ("hot", "a", "one", None):
        vals = [v for k, v in rows if k == g and v is not None]
        for name, q in qs.items():
            assert abs(got[g][name] - _interp(vals, q)) < 1e-9
    overall = exact_quantiles(df, [], "v", {"p95": 0.95}).first()["p95"]
    assert abs(overall - _interp([v for _, v in rows if v is not None], 0.95)) < 1e-9
    spark_exact = df.where(F.col("g") == "hot").agg(F.percentile("v", 0.9)).first()[0]
    assert abs(got["hot"]["p90"] - spark_exact) < 1e-9

