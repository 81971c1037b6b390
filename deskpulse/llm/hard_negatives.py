"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Anchors are scored against all rows, by inner product. Within a block of anchors a spanning
tree of short edges is built, and walked from its root: a row's score at an anchor differs
from its score at the parent by at most the length of the edge times the norm of the row.
These bounds rule out most rows of a child where anchors lie close together; only rows whose
bounds reach into a window of interest are scored exactly. Where bounds are wide all rows
are scored, and the result is the same.

Scale: rows are dealt into slices and anchors into blocks, both of bounded size, and every
slice meets every block in a task of its own. A task returns its best rows per anchor, of
which the best are kept. Nothing is broadcast, and no label's rows are gathered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import shared_dir

_EXACT_IN_DOUBLE = 2.0**53


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Points in an order that has parents first, each one's parent (-1: none) and distance to it.

    The shortest edge to the tree is taken next, so the tree is a minimum spanning tree.
    """
    square = (points**2).sum(axis=1)
    near, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    order, left = [], np.ones(len(points), bool)
    at = 0
    for _ in range(len(points)):
        order.append(at)
        left[at] = False
        away = np.sqrt(np.maximum(square + square[at] - 2 * (points @ points[at]), 0))
        closer = left & (away < near)
        near[closer], parent[closer] = away[closer], at
        at = int(np.where(left, near, np.inf).argmin())
    return order, parent, near


def scores_by_tree(
    anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, row numbers, their exact scores) for every anchor.

    ``wanted(anchor, least, most)`` gets bounds of all scores and marks the rows to score.
    """
    points, others = anchors.astype(np.float64), rows.astype(np.float64)
    norms, sizes = np.linalg.norm(others, axis=1), np.linalg.norm(points, axis=1)
    if norms.max(initial=0) * sizes.max(initial=0) < _EXACT_IN_DOUBLE:
        anchors, rows = points, others
    order, parent, edge = spanning_tree(points)
    children = np.bincount(parent[parent >= 0], minlength=len(points))
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i in order:
        if parent[i] < 0:
            middle, around = np.zeros(len(rows)), sizes[i] * norms
        else:
            middle, around = known[parent[i]]
            around = around + edge[i] * norms
            children[parent[i]] -= 1
            if not children[parent[i]]:
                del known[parent[i]]
        slack = 1 + 1e-9 * (np.abs(middle) + around)  # for rounding in roots and products
        at = np.flatnonzero(wanted(i, middle - around - slack, middle + around + slack))
        if 2 * len(at) > len(rows):
            every = rows @ anchors[i]
            middle, around, exact = every.astype(np.float64), np.zeros(len(rows)), every[at]
        else:
            exact = rows[at] @ anchors[i]
            middle, around = middle.copy(), around.copy()
            middle[at], around[at] = exact, 0
        if children[i]:
            known[i] = middle, around
        yield i, at, exact.astype(np.int64)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end count as zero."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def _tables(anchors: pd.DataFrame, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    width = max(map(len, [*anchors["vector"], *rows["vector"]]), default=0)
    return _matrix(anchors["vector"], width), _matrix(rows["vector"], width)


def _best(at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores, highest scores first, ties by id."""
    order = np.lexsort((ids[at], -scores))
    return ids[at][order], scores[order]


def _reaching(least: np.ndarray, most: np.ndarray, open_: np.ndarray, sure: np.ndarray, k: int) -> np.ndarray:
    """Of the ``open_`` rows, those that may still be among the ``k`` best, given rows ``sure`` to count."""
    if np.count_nonzero(sure) < k:
        return open_
    return open_ & (most >= np.partition(least[sure], -k)[-k])


def _positives(k: int):
    names = ["anchor_id", "positive_id", "positive_score"]

    def positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if anchors.empty or rows.empty:
            return pd.DataFrame(columns=names, dtype=np.int64)
        a, x = _tables(anchors, rows)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        own, mine = anchors["id"].to_numpy(), anchors["label"].to_numpy()

        def wanted(i: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            alike = (labels == mine[i]) & (ids != own[i])
            return _reaching(least, most, alike, alike, k)

        out = []
        for i, at, scores in scores_by_tree(a, x, wanted):
            best, score = _best(at, scores, ids)
            out += [(own[i], *pair) for pair in zip(best[:k], score[:k], strict=True)]
        return pd.DataFrame(out, columns=names, dtype=np.int64)

    return positives


def _negatives(k: int, percent: int):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if anchors.empty or rows.empty:
            return pd.DataFrame(columns=names, dtype=np.int64)
        a, x = _tables(anchors, rows)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        own, mine = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        pairs = [[(p["positive_id"], p["positive_score"]) for p in found] for found in anchors["positives"]]

        def wanted(i: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            other, out = labels != mine[i], np.zeros(len(ids), bool)
            for high in {score for _, score in pairs[i]}:
                low = high * percent / 100
                inside = other & (least >= low) & (most <= high)
                out |= _reaching(least, most, other & (most >= low) & (least <= high), inside, k)
            return out

        out = []
        for i, at, scores in scores_by_tree(a, x, wanted):
            best, score = _best(at, scores, ids)
            for positive, high in pairs[i]:
                first = int(np.searchsorted(-score, -high))
                for n, s in zip(best[first : first + k].tolist(), score[first : first + k].tolist(), strict=True):
                    if percent * high <= 100 * s:
                        out.append((own[i], positive, high, n, s))
        return pd.DataFrame(out, columns=names, dtype=np.int64)

    return negatives


def integer_vectors(table: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` with components floor(``scale`` x), of all usable rows."""
    component = F.col("vector")
    broken = F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table.select("id", "label", F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~broken
    )
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _first(rows: DataFrame, k: int, keys: list[str], score: str, name: str) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    slice_rows: int = 10_000,
    block_rows: int = 500,
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the first
    ``negatives`` rows of other labels that score no more than it and at least ``percent`` of it.

    ``table`` has ``id``, ``label`` and ``vector``; ``is_anchor`` is a condition on ``id``.
    Scores are integer inner products of components floor(``scale`` x) and must fit 64 bits;
    higher scores come first, then smaller ids. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Defined cases: rows with a null id, label or vector, or a null or non-finite component
    take no part; of rows that repeat an id the one with the smallest label and vector
    counts; shorter vectors are filled up with zeros; a positive without such a negative has
    no rows; other columns are ignored. An empty table gives an empty result.
    """
    shared_dir(table.sparkSession)
    rows = integer_vectors(table, scale).checkpoint()
    anchors = rows.where(is_anchor)
    slices, blocks = (max(1, math.ceil(df.count() / n)) for df, n in ((rows, slice_rows), (anchors, block_rows)))

    def dealt(df: DataFrame, own: int, name: str, others: int, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(name)
        return df.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def met(anchors: DataFrame, function, schema: str) -> DataFrame:
        left = dealt(anchors, blocks, "block", slices, "slice").groupBy("slice", "block")
        right = dealt(rows, slices, "slice", blocks, "block").groupBy("slice", "block")
        return left.cogroup(right).applyInPandas(function, schema)

    pair = "anchor_id long, positive_id long, positive_score long"
    best = _first(met(anchors, _positives(positives), pair), positives, ["anchor_id"], "positive_score", "positive_id")
    each = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = met(anchors.join(each, "id").checkpoint(), _negatives(negatives, percent), f"{pair}, negative_id long, negative_score long")
    kept = _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return kept.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
