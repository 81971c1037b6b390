"""Model mechanics on a planted signal built here: split sizes, held-out accuracy,
calibration range and an exact save/reload round trip. A short tree count keeps
the test quick; the shipped parameters are those of config.ModelParams."""

import dataclasses
import gc
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.operators import boosting as B
from deskpulse.operators import model as M
from deskpulse.operators.auc import grouped_auc

FAST = C.ModelParams(max_iter=15, folds=3)


def _planted(spark, n=600, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sev = rnd.randint(1, 4)
        hour = rnd.randint(0, 23)
        label = 1 if (sev == 4 and rnd.random() < 0.8) or rnd.random() < 0.05 else 0
        feats = [float(sev), float(C.SLA_TARGET_HOURS[f"S{sev}"])] + [rnd.random() for _ in range(5)] + \
            [float(hour), float(rnd.randint(0, 6))] + [float(rnd.randint(0, 1)) for _ in range(4)] + \
            [float(rnd.randint(1, 12)), float(rnd.randint(1, 4)), 0.0] + [float(rnd.randint(0, 5)) for _ in range(4)]
        rows.append((2025, None if i == 0 else f"INC{i:06d}", label, *feats))
    schema = "data_year int, incident_id string, label int, " + ", ".join(f"{f} double" for f in M.FEATURES)
    return spark.createDataFrame(rows, schema)


def test_stratified_split_sizes(spark):
    data = _planted(spark)
    split = M.stratified_split(data, 0.2, 42)
    counts = {(r["part"], r["label"]): r["n"] for r in split.groupBy("part", "label").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = data.count()
    assert sum(v for (p, _), v in counts.items() if p == "test") == math.ceil(0.2 * total)
    for label in (0, 1):
        n_label = counts.get(("test", label), 0) + counts.get(("train", label), 0)
        assert abs(counts.get(("test", label), 0) - 0.2 * n_label) < 1
    again = M.stratified_split(data, 0.2, 42)
    assert sorted(map(tuple, split.select("incident_id", "part").collect()), key=str) == \
        sorted(map(tuple, again.select("incident_id", "part").collect()), key=str)


def test_calibrated_model_learns_and_round_trips(spark, tmp_path):
    data = _planted(spark)
    split = M.stratified_split(data, 0.2, 42)
    train = split.where("part = 'train'").drop("part")
    test = split.where("part = 'test'").drop("part")
    base = M.fit_gbt(train, FAST)
    assert M.auc(M.gbt_prob(base, test), "raw_prob") > 0.75
    cal = M.fit_calibrated(train, FAST)
    scored = cal.predict(test)
    assert scored.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    assert M.auc(scored, "prob") > 0.75
    share = train.agg(F.avg("label")).first()[0]
    brier = scored.agg(F.avg((F.col("prob") - F.col("label")) ** 2)).first()[0]
    const = test.agg(F.avg((F.lit(share) - F.col("label")) ** 2)).first()[0]
    assert brier <= const
    enc = spark.createDataFrame([("category", "A", 0)], "field string, value string, code int")
    hist = spark.createDataFrame([("global", None, 0.1, 1.0, 2.0, 3.0, 10)],
                                 "scope string, category string, breach_rate double, median_hours double, "
                                 "p75_hours double, p90_hours double, tickets long")
    path = str(tmp_path / "model")
    M.save_model(cal, base, path, enc, hist, {"auc": 0.9})
    loaded, base2, enc2, hist2, meta = M.load_model(spark, path)
    again = loaded.predict(test)
    a = {r["incident_id"]: r["prob"] for r in scored.collect()}
    b = {r["incident_id"]: r["prob"] for r in again.collect()}
    raw = [r["raw_prob"] for m in (base, base2) for r in M.gbt_prob(m, test).orderBy("incident_id").collect()]
    assert raw[: len(raw) // 2] == raw[len(raw) // 2 :]
    assert a == b and meta["auc"] == 0.9 and enc2.count() == 1 and hist2.count() == 1


def test_models_grown_together_equal_models_grown_alone(spark):
    data = _planted(spark, 400)
    sets = M.calibration_sets(FAST, F.lit(True))
    together, maps = M.fit_together(data, FAST, sets)
    for k, one in enumerate(sets):
        alone, its_map = M.fit_together(data, FAST, [one])
        assert np.allclose(together.leaf[:, k], alone.leaf[:, 0]) and (together.cut[:, k] == alone.cut[:, 0]).all()
        assert np.allclose(maps[k], its_map[0])


def test_evaluation_covers_all_folds(spark):
    split = M.stratified_split(_planted(spark), 0.2, 42)
    models = M.fit_breach_models(split, FAST, evaluate=True)
    assert len(models.refits) == FAST.folds
    mean, std = M.cross_validated_auc(split, models.refits, FAST)
    assert 0.75 < mean <= 1 and 0 <= std < 0.2


def test_isotonic_map_is_the_closest_rising_one():
    cells = [(0.1, 4, 1), (0.2, 4, 3), (0.3, 2, 0), (0.5, 1, 1), (0.5, 3, 3), (0.9, 5, 5)]
    x, y = M.isotonic_map(cells)
    assert x == [0.1, 0.2, 0.3, 0.5, 0.9] and y == [0.25, 0.5, 0.5, 1.0, 1.0]
    assert M.isotonic_map([]) == ([0.0], [0.0])


@pytest.mark.parametrize("groups", [1, 3])
def test_auc_counts_pairs_in_order(spark, groups):
    rnd = random.Random(groups)
    rows = [(rnd.choice([None, *range(groups - 1)]) if groups > 1 else 0, rnd.randint(0, 20) / 20, rnd.randint(0, 1)) for _ in range(300)]
    rows.append((77, 0.5, 1))
    found = {r["g"]: r["auc"] for r in grouped_auc(spark.createDataFrame(rows, "g int, score double, label int"), ["g"], "score").collect()}
    for g in {r[0] for r in rows}:
        pos, neg = ([s for k, s, y in rows if k == g and y == label] for label in (1, 0))
        pairs = [(p > n) + (p == n) / 2 for p in pos for n in neg]
        assert found[g] == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_joint_counts_equal_counts_by_feature():
    """Features that follow from others, and those counted together, get the sums of their own bins."""
    rng = np.random.default_rng(3)
    month, hour, free = rng.integers(0, 12, 900), rng.integers(0, 24, 900), rng.integers(0, 60, 900)
    bins = np.stack([month // 3, month, hour, (hour > 17).astype(int), free]).astype(np.uint8)
    offsets = np.concatenate(([0], np.cumsum([4, 12, 24, 2, 60])))
    uses = rng.random((2, 900)) < 0.7
    block = B._Block(bins, (rng.random(900) < 0.3).astype(float), uses, rng.integers(0, 2**63, 900).astype(np.uint64), np.zeros((2, 900)))
    layout = B._Layout.of(B._met(block, offsets), offsets)
    assert sorted(f for g in layout.groups for f in g) == [1, 2, 4] and len(layout.groups) == 2
    trees = B.BoostedTrees([], np.zeros(2), *[np.zeros((0, 2, n), int) for n in (3, 3, 4)], np.zeros((2, 5)))
    feature, cut = np.array([[2, 1, 4]] * 2), np.array([[11, 5, 30]] * 2)
    sums = B._sums(block, 0, trees, feature, cut, 1, np.ones(2), 1.0, layout) @ layout.spread
    for m in range(2):
        for f, first in enumerate(offsets[:-1]):
            for node, side in enumerate((bins[2] <= 11, bins[2] > 11)):
                want = np.bincount(bins[f][uses[m] & side], (block.label - 0.5)[uses[m] & side], np.diff(offsets)[f])
                assert np.allclose(sums[0, m, node, first : offsets[f + 1]], want)


def test_breach_rows_weigh_as_much_as_the_others(spark):
    """Without anything to tell rows apart, one breach in ten must come out at even odds."""
    data = spark.range(400).selectExpr("id", "cast(id % 10 = 0 as int) as label", "1.0D as x", "2.0D as y")
    params = C.ModelParams(max_iter=5, subsampling_rate=1.0)
    trees = B.fit_boosted(data, ["x", "y"], [F.lit(True)], F.xxhash64("id"), params)
    assert data.select(trees.probabilities(["x", "y"])[0]).first()[0] == pytest.approx(0.5, abs=0.01)


def test_sums_of_one_child_give_both():
    """Rows are summed for one child of each split; what the parent's sums leave is the other child."""
    rng = np.random.default_rng(8)
    bins = np.stack([rng.integers(0, n, 700) for n in (9, 20, 5)]).astype(np.uint8)
    offsets = np.array([0, 9, 29, 34])
    block = B._Block(bins, (rng.random(700) < 0.3).astype(float), rng.random((2, 700)) < 0.8,
                     rng.integers(0, 2**63, 700).astype(np.uint64), rng.normal(size=(2, 700)))
    layout = B._Layout.of(B._met(block, offsets), offsets)
    trees = B.BoostedTrees([], np.zeros(2), *[np.zeros((0, 2, n), int) for n in (3, 3, 4)], np.zeros((2, 3)))
    feature, cut = np.array([[0, 1, 2], [1, 0, 0]]), np.array([[3, 10, 2], [15, 4, B.BINS]])
    side = np.array([[0, 1], [1, 0]])

    def sums(level, side=None):
        return B._sums(block, 4, trees, feature, cut, level, np.ones(2), 0.85, layout, side)

    assert np.allclose(B._both_children(sums(2, side), sums(1), side), sums(2))


def test_rows_are_shared_among_the_cores():
    assert B._tasks(100, 12) == 1 and B._tasks(400_000, 12) == 12
    assert B._tasks(20_000_000, 12) == 24


def test_workers_set_loaded_modules_apart(spark):
    """What was loaded before the first tree isn't looked through again after each of its short tasks."""
    M.fit_gbt(_planted(spark), dataclasses.replace(FAST, max_iter=1))
    workers = spark.sparkContext.parallelize(range(16), 16)
    assert max(workers.map(lambda _: gc.get_freeze_count()).collect()) > 0
