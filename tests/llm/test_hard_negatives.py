"""Hard negatives against brute force over all rows."""

import math
import random

import numpy as np
import pytest

from deskpulse.llm import hard_negatives as H


def _brute_force(rows, step, k=5):
    clean = {}
    for i, label, v in rows:
        if label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        clean.setdefault(i, (label, [math.floor(256 * x) for x in v]))
    out = []
    for a in (i for i in clean if i % step == 0):
        scored = sorted((-sum(x * y for x, y in zip(v, clean[a][1], strict=False)), i, label) for i, (label, v) in clean.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == clean[a][0]][:k]:
            fit = [(-s, i) for s, i, label in scored if label != clean[a][0] and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, r + 1, n, -p, s) for r, (s, n) in enumerate(fit[:k])]
    return sorted(out)


def _rows(seed, n, width=6, spread=0.3):
    """Made-up vectors around few centres, with ties, repeats and unusable rows."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, rnd.randrange(3), [c + rnd.gauss(0, spread) for c in rnd.choice(centres)]) for i in range(n)]
    rows[3:6] = [(3, None, rows[3][2]), (4, 1, None), (5, 1, [math.nan] * width)]
    rows[7] = (7, 0, [math.inf] + [0.0] * (width - 1))
    rows[8] = (8, 0, [None] + [0.0] * (width - 1))
    rows[20:30] = [(i, i % 2, rows[20][2]) for i in range(20, 30)]
    rows[31] = (31, 1, rows[31][2][:4])
    return rows


SCHEMA = "id long, label int, vector array<double>"


@pytest.mark.parametrize(("slices", "blocks"), [(10_000, 500), (70, 9)])
def test_equals_brute_force(spark, slices, blocks):
    rows = _rows(1, 300)
    found = H.hard_negatives(spark.createDataFrame(rows + rows[:40], SCHEMA), "id % 10 = 0", slice_rows=slices, block_rows=blocks)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, 10)


def test_bounds_hold_and_spare_work_where_anchors_are_close():
    rng = np.random.default_rng(2)
    anchors = rng.integers(90, 110, (40, 8))
    rows = rng.integers(-300, 300, (2000, 8))
    scored = []

    def wanted(i, least, most):
        exact = rows @ anchors[i]
        assert (least <= exact).all() and (exact <= most).all()
        marked = most >= 100_000
        scored.append(marked.sum())
        return marked

    for i, at, scores in H.scores_by_tree(anchors, rows, wanted):
        assert (scores == rows[at] @ anchors[i]).all()
        assert set(np.flatnonzero(rows @ anchors[i] >= 100_000)) <= set(at)
    assert sum(scored[1:]) < 0.7 * len(rows) * (len(anchors) - 1)


def test_scores_beyond_the_precision_of_doubles():
    anchors, rows = np.array([[2**30 + 1, 1]]), np.array([[2**30 + 1, 1], [2**30 - 1, 3]])
    ((_, _, scores),) = H.scores_by_tree(anchors, rows, lambda i, least, most: np.ones(2, bool))
    assert scores.tolist() == [(2**30 + 1) ** 2 + 1, 2**60 - 1 + 3]


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame(_rows(3, 40), SCHEMA)
    assert H.hard_negatives(df, "id < 0").count() == 0
    assert H.hard_negatives(df.limit(0), "id % 10 = 0").count() == 0
