"""Gradient-boosted trees, many models grown at the same time.

Cross-validation and calibration need the same trees fitted on many subsets of one table.
Fitted one by one, each tree level of each model is a Spark job of its own, and a small
table costs mostly the start of jobs. Here all models grow together: features are cut into
bins once, and one job per tree level sums the gradients of every model by node and bin.
The driver gets these sums only, whose size depends on models, nodes and bins and not on
the rows, and picks the best split of each node.

Rows stay in blocks on the executors with the scores they have so far. After each tree the
scores are brought up to date in a new cached copy. A lost block is worked out again from
the stored rows and the trees grown since.

Of the two nodes that a split makes, rows are summed for the lighter one only. The other's
sums are what its parent's sums leave.

Loss is logistic, steps are Newton steps with a small penalty, and every tree sees a share
of the rows drawn by their hash.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import config as C

BINS = 64
# Added to every node's curvature, and the least a node must have, in rows at even odds x 4.
PENALTY = LEAST = 1.0
# Copies build on each other for so many trees; the next one starts from the stored rows, so
# that no job carries the history of hundreds of copies.
COPIES_IN_A_ROW = 75
# A task has rows enough to be worth its start, and not more than fit in memory at ease.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 1 << 13, 1 << 20
# Rows of a block, and cells of a joint histogram: both few enough to stay in a core's cache.
BLOCK_ROWS, JOINT_CELLS = 1 << 16, 1024
_TURN = np.uint64(0x9E3779B97F4A7C15)


def _bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Per feature and row the number of edges below the value."""
    return np.stack([np.searchsorted(e, values[:, f]) for f, e in enumerate(edges)]).astype(np.uint8)


def _places(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Where each row stands in one tree after ``levels`` splits, counted from the left.

    Each node's question is put to all rows: comparing whole columns of small numbers is
    much faster than looking up every row's own node."""
    at, cut = np.zeros(bins.shape[1], np.uint8), cut.astype(np.uint8)  # the type of the bins, to compare bytes
    for level in range(levels):
        first = (1 << level) - 1
        right = bins[feature[first]] > cut[first]
        for node in range(1, 1 << level):
            right ^= (right ^ (bins[feature[first + node]] > cut[first + node])) & (at == node)
        at = 2 * at + right
    return at


@dataclass
class BoostedTrees:
    """Models as complete trees of equal depth; a row goes right where its bin is above the cut."""

    edges: list[np.ndarray]  # per feature
    start: np.ndarray  # model
    feature: np.ndarray  # tree, model, inner node
    cut: np.ndarray  # tree, model, inner node
    leaf: np.ndarray  # tree, model, leaf
    gain: np.ndarray  # model, feature

    @property
    def depth(self) -> int:
        return self.leaf.shape[-1].bit_length() - 1

    def only(self, models: list[int]) -> BoostedTrees:
        return BoostedTrees(self.edges, self.start[models], self.feature[:, models], self.cut[:, models],
                            self.leaf[:, models], self.gain[models])

    def since(self, tree: int) -> BoostedTrees:
        """The trees from number ``tree`` on, for tasks that have the scores of those before."""
        return BoostedTrees([], self.start, self.feature[tree:], self.cut[tree:], self.leaf[tree:], self.gain[:, :0])

    def added(self, bins: np.ndarray) -> np.ndarray:
        """What the trees add to each row's log-odds, by model and row."""
        out = np.zeros((len(self.start), bins.shape[1]))
        for t in range(len(self.leaf)):
            for m, of_model in enumerate(out):
                of_model += self.leaf[t, m][_places(bins, self.feature[t, m], self.cut[t, m], self.depth)]
        return out

    def probabilities(self, columns: list[str]) -> Column:
        """Probability of label 1 under every model, as an array column."""

        @F.pandas_udf("array<double>")
        def scored(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for features in batches:
                values = np.stack([f.to_numpy(np.float64) for f in features], axis=1)
                log_odds = self.start + self.added(_bins(values, self.edges)).T
                yield pd.Series(list(1 / (1 + np.exp(-log_odds))))

        return scored(*columns)


@dataclass
class _Block:
    """Some rows: bins by feature, labels, which models use them, random draws, log-odds so far by model."""

    bins: np.ndarray
    label: np.ndarray
    uses: np.ndarray
    draw: np.ndarray
    log_odds: np.ndarray

    def up_to_date(self, trees: BoostedTrees) -> _Block:
        return _Block(self.bins, self.label, self.uses, self.draw, self.log_odds + trees.added(self.bins))


def bin_edges(data: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Per feature up to ``BINS`` - 1 values that part its rows about evenly."""
    shares = [i / BINS for i in range(1, BINS)]
    found = data.agg(*[F.percentile_approx(F.col(f).cast("double"), shares, 10_000).alias(f) for f in features]).first()
    return [np.unique(np.array(found[f] or [], np.float64)) for f in features]


def _blocks(data: DataFrame, features: list[str], label: str, uses: list[Column], key: Column, edges: list[np.ndarray]):
    used = [f"_use{m}" for m in range(len(uses))]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
            joined = [np.concatenate(p, axis=-1) for p in zip(*parts, strict=True)]
            return pd.DataFrame([[len(joined[1]), *(p.tobytes() for p in joined)]], columns=["n", "bins", "label", "uses", "draw"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            held.append((_bins(batch[features].to_numpy(np.float64), edges), batch["_label"].to_numpy(np.float64),
                         batch[used].to_numpy(bool).T, batch["_draw"].to_numpy(np.int64)))
            if sum(len(h[1]) for h in held) >= BLOCK_ROWS:
                yield block(held)
                held = []
        if held:
            yield block(held)

    rows = data.select(*features, F.col(label).alias("_label"), *[u.alias(n) for u, n in zip(uses, used, strict=True)], key.alias("_draw"))
    stored = rows.mapInPandas(packed, "n int, bins binary, label binary, uses binary, draw binary")

    def unpacked(row) -> _Block:
        uses = np.frombuffer(row.uses, bool).reshape(-1, row.n)
        return _Block(np.frombuffer(row.bins, np.uint8).reshape(-1, row.n), np.frombuffer(row.label), uses,
                      np.frombuffer(row.draw, np.uint64), np.zeros((len(uses), 1)))

    return stored.where("n > 0").rdd.map(unpacked)


def _total(parts, fold: np.ufunc = np.add) -> np.ndarray:
    """All arrays folded into one; many partitions are folded among themselves first."""
    return parts.treeReduce(fold, depth=1 if parts.getNumPartitions() <= 32 else 2)


def _met(block: _Block, offsets: np.ndarray) -> np.ndarray:
    """Which bins of which features occur together in a row."""
    out = np.zeros((offsets[-1], offsets[-1]), bool)
    at = block.bins + offsets[:-1, None]
    for f, mine in enumerate(at):
        for others in at[f:]:
            out[mine, others] = True
    return out | out.T


@dataclass
class _Layout:
    """How the sums of all features come from few joint histograms.

    Many features follow from another one (the quarter from the month, a category's breach
    rate from the category): their sums are sums over that feature's bins. Those left are
    counted together where their combined bins are few."""

    sizes: np.ndarray  # bins of each feature
    groups: list[list[int]]  # features counted together
    spread: np.ndarray  # bin of a counted feature, in order of the groups; bin of any feature

    @staticmethod
    def of(met: np.ndarray, offsets: np.ndarray) -> _Layout:
        sizes, spans = np.diff(offsets), [slice(a, b) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        source: dict[int, int] = {}
        for f in sorted(range(len(sizes)), key=lambda f: (-sizes[f], f)):
            source[f] = next((g for g in source.values() if (met[spans[g], spans[f]].sum(axis=1) <= 1).all()), f)
        groups: list[list[int]] = []
        for f in [f for f, g in source.items() if f == g]:
            room = [g for g in groups if np.prod(sizes[g]) * sizes[f] <= JOINT_CELLS]
            room[0].append(f) if room else groups.append([f])
        counted = [f for g in groups for f in g]
        spread = np.zeros((sizes[counted].sum(), offsets[-1]))
        for f, at in zip(counted, np.cumsum(sizes[counted]) - sizes[counted], strict=True):
            for g in (g for g, by in source.items() if by == f):
                spread[at : at + sizes[f], spans[g]] = met[spans[f], spans[g]]
        return _Layout(sizes, groups, spread)


def _settled(block: _Block) -> _Block:
    """The block as it is, in a worker that is quickly ready for the next task.

    PySpark's workers collect garbage after every task. With hundreds of short jobs, looking
    through all loaded modules each time takes longer than the sums, so they are set apart once."""
    if not gc.get_freeze_count():
        gc.freeze()
    return block


def _sums(block: _Block, number: int, trees: BoostedTrees, feature: np.ndarray, cut: np.ndarray, level: int,
          weight: np.ndarray, share: float, layout: _Layout, side: np.ndarray | None = None) -> np.ndarray:
    """Gradient and curvature of the block's rows by model, node and bin of the counted features,
    for tree ``number``.

    ``trees`` are those that the block's log-odds lack. With ``side``, which has 0 (left) or 1
    by model and parent node, only that child of each parent is summed.
    """
    nodes = 1 << level if side is None else side.shape[1]
    counted = int(sum(layout.sizes[g].sum() for g in layout.groups))
    mixed = (block.draw ^ np.uint64(number + 1)) * _TURN
    drawn = (mixed ^ (mixed >> np.uint64(29))) * _TURN >> np.uint64(11) < np.uint64(int(share * 2**53))
    log_odds = np.broadcast_to(block.log_odds, block.uses.shape)
    if len(trees.leaf):
        log_odds = log_odds + trees.added(block.bins)
    cells = [np.ravel_multi_index(tuple(block.bins[g]), tuple(layout.sizes[g])) for g in layout.groups]
    out = np.empty((2, len(weight), nodes, counted))
    for m, uses in enumerate(block.uses):
        places, wanted = _places(block.bins, feature[m], cut[m], level), uses & drawn
        if side is not None:
            wanted &= np.isin(places, 2 * np.arange(nodes) + side[m], kind="table")
            places >>= 1
        row = np.flatnonzero(wanted)
        p, y = 1 / (1 + np.exp(-trees.start[m] - log_odds[m, row])), block.label[row]
        w = np.where(y > 0, weight[m], 1.0)
        slope, bend = w * (y - p), w * p * (1 - p)
        node, at = places[row].astype(np.int64), 0
        for group, cell in zip(layout.groups, cells, strict=True):
            shape = (nodes, *layout.sizes[group])
            place = node * int(np.prod(shape[1:])) + cell[row]
            joint = [np.bincount(place, x, int(np.prod(shape))).reshape(shape) for x in (slope, bend)]
            for axis, size in enumerate(shape[1:], 1):
                others = tuple(a for a in range(1, len(shape)) if a != axis)
                for k in (0, 1):
                    out[k, m, :, at : at + size] = joint[k].sum(axis=others)
                at += size
    return out


def _best_splits(sums: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per model and node: the bin to cut after, its gain, the Newton steps on both sides, and
    the side with less curvature."""
    before = np.concatenate((np.zeros((*sums.shape[:3], 1)), sums.cumsum(axis=3)), axis=3)
    first = np.repeat(offsets[:-1], np.diff(offsets))
    slope, bend = before[..., 1:] - before[..., first]
    all_slope, all_bend = (before[..., offsets[1]] - before[..., 0])[..., None]
    rest_slope, rest_bend = all_slope - slope, all_bend - bend

    def worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g**2 / (h + PENALTY)

    gain = worth(slope, bend) + worth(rest_slope, rest_bend) - worth(all_slope, all_bend)
    gain = np.where((bend >= LEAST) & (rest_bend >= LEAST), gain, 0.0)
    # Of splits that part the rows alike, the first is taken, whatever the rounding of their sums.
    cell = (gain >= gain.max(axis=2, keepdims=True) * (1 - 1e-9)).argmax(axis=2)
    best = [np.take_along_axis(x, cell[..., None], axis=2)[..., 0] for x in (gain, slope, bend, rest_slope, rest_bend)]
    split = best[0] > 1e-9
    left = np.where(split, best[1] / (best[2] + PENALTY), all_slope[..., 0] / (all_bend[..., 0] + PENALTY))
    right = np.where(split, best[3] / (best[4] + PENALTY), 0.0)
    # Without a split all rows go left.
    return np.where(split, cell, -1), np.where(split, best[0], 0.0), left, right, np.where(split, best[4] <= best[2], 1)


def _both_children(summed: np.ndarray, parents: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level from those of one child per parent."""
    left = np.where(side[None, :, :, None] == 0, summed, parents - summed)
    return np.stack((left, parents - left), axis=3).reshape(*parents.shape[:2], -1, parents.shape[3])


def _tasks(rows: int, cores: int) -> int:
    """Tasks that share so many rows: one per core, fewer for few rows, more for very many."""
    return min(max(1, rows // LEAST_TASK_ROWS), cores * max(1, -(-rows // (cores * MOST_TASK_ROWS))))


def fit_boosted(data: DataFrame, features: list[str], uses: list[Column], key: Column, params: C.ModelParams,
                label: str = "label") -> BoostedTrees:
    """One model per condition in ``uses``, each fitted on the rows that meet it.

    Rows of label 1 weigh negatives / positives of the model's rows. ``key`` is a 64-bit hash
    that names a row, from which the rows of each tree are drawn.
    """
    edges = bin_edges(data, features)
    offsets = np.concatenate(([0], np.cumsum([len(e) + 1 for e in edges])))
    tasks = _tasks(data.count(), data.sparkSession.sparkContext.defaultParallelism)
    rows = _blocks(data.repartition(tasks, key), features, label, uses, key, edges).persist(StorageLevel.MEMORY_AND_DISK)
    counts = _total(rows.map(lambda b: np.stack([np.count_nonzero(b.uses & (b.label == y), axis=1) for y in (0, 1)]).astype(float)))
    layout = _Layout.of(_total(rows.map(lambda b: _met(b, offsets)), np.logical_or), offsets)
    needed = _Layout(layout.sizes, layout.groups, np.empty(0))
    weight = np.where(counts.min(axis=0) > 0, counts[0] / np.maximum(counts[1], 1), 1.0)
    start = np.log((counts[1] * weight + 0.5) / (counts[0] + 0.5))
    models, inner = len(uses), (1 << params.max_depth) - 1
    trees = BoostedTrees(edges, start, np.zeros((0, models, inner), np.uint8), np.zeros((0, models, inner), np.uint8),
                         np.zeros((0, models, inner + 1)), np.zeros((models, len(features))))
    owner = np.repeat(np.arange(len(features)), np.diff(offsets))
    copies = [rows]
    for t in range(params.max_iter):
        if t:
            known, before = (t - 1, copies[-1]) if t % COPIES_IN_A_ROW else (0, rows)
            copies.append(before.map(lambda b, new=trees.since(known): b.up_to_date(new)).persist(StorageLevel.MEMORY_AND_DISK))
        feature, cut = np.zeros((models, inner), np.uint8), np.full((models, inner), BINS, np.uint8)
        sums = side = None
        for level in range(params.max_depth):
            job = (t, trees.since(t), feature, cut, level, weight, params.subsampling_rate, needed, side)
            summed = _total(copies[-1].map(lambda b, job=job: _sums(_settled(b), *job)))
            sums = summed if side is None else _both_children(summed, sums, side)
            cell, gain, left, right, side = _best_splits(sums @ layout.spread, offsets)
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            found = cell >= 0
            feature[:, nodes] = np.where(found, owner[cell], 0)
            cut[:, nodes] = np.where(found, cell - offsets[owner[cell]], BINS)
            np.add.at(trees.gain, (np.arange(models)[:, None], feature[:, nodes]), gain)
        if len(copies) > 2:
            copies.pop(1).unpersist()
        leaf = params.step_size * np.stack((left, right), axis=2).reshape(models, -1)
        trees = BoostedTrees(edges, start, np.concatenate((trees.feature, feature[None])), np.concatenate((trees.cut, cut[None])),
                             np.concatenate((trees.leaf, leaf[None])), trees.gain)
    for kept in copies:
        kept.unpersist()
    return trees
