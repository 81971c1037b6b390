"""Near-duplicate documents by SimHash and generalised pigeonhole search.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most
``max_bits``, and linked documents form groups. Comparing all pairs is avoided by
the generalised pigeonhole principle: cut the bits into parts and give part i a
threshold t_i with sum(t_i + 1) = max_bits + 1; fingerprints within ``max_bits``
then agree within t_i bits on at least one part. (t_i = -1 leaves part i out.)

* Bits that rarely vary independently share a part, so each part stays selective.
* For every number of parts, dynamic programming allots the thresholds that cost
  least: rows to shuffle plus pairs to compare, estimated on a sample.
* Each distinct fingerprint is filed under its value of each part and probes all
  values within t_i bits. Entries of one value are compared with numpy; the task
  keeps a spanning forest of the links it finds, so a group of near copies costs
  one link per member and never all its pairs.

Scale: exact copies collapse before the search. A value held by more than
``block`` fingerprints is cut into blocks and its pairs of blocks are dealt to
different tasks, so one hot value bounds neither memory nor the longest task.
The sample (at most ``sample`` fingerprints) steers cost only; results are exact
for any allotment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.columns import ROW_KEY, bounded_sample, packed, unpacked, with_row_key
from deskpulse.llm.components import connected_components
from deskpulse.session import shared_dir

BITS = 64
# Estimated cost of shuffling one entry, in comparisons of two fingerprints.
ENTRY_COST = 1000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: each bit is the majority of that bit over the hashes of
    all word shingles (repeats count); 0 without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    k = min(shingle, len(tokens))
    starts = np.concatenate(([0], ends[: len(tokens) - k])).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts, (ends[k - 1 :] - 1).tolist(), strict=True)])
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 19):
        block = np.frombuffer(hashes[at : at + (1 << 19)], np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts)).view(">u8")[0])


def fingerprint_column(shingle: int):
    @F.pandas_udf(T.LongType())
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash


def partition_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits to ``parts`` parts of even size, correlated bits together.

    Starting from the bit with least spread, a part takes the bit most correlated
    with those it has: redundant bits then weaken one part instead of all.
    """
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).mean(axis=0))
    scaled = centred / np.maximum(spread, 1e-9)
    related = np.abs(scaled.T @ scaled) / max(1, len(sample))
    left, out = set(range(BITS)), []
    for i in range(parts):
        part = [min(left, key=lambda b: (spread[b], b))]
        left.discard(part[0])
        for _ in range(len(left) // (parts - i) if i < parts - 1 else len(left)):
            part.append(max(left, key=lambda b: (related[b, part].sum(), -b)))
            left.discard(part[-1])
        out.append(sorted(part))
    return out


def _extract(values: np.ndarray, part: list[int]) -> np.ndarray:
    key = np.zeros(len(values), np.uint64)
    for at, bit in enumerate(part):
        key |= ((values >> np.uint64(bit)) & np.uint64(1)) << np.uint64(at)
    return key


def _costs(sample: np.ndarray, part: list[int], total: int, top: int) -> list[float]:
    """Estimated cost of thresholds -1, 0, ..., ``top`` on one part for ``total`` fingerprints."""
    keys, chance = _extract(sample, part), []
    near = np.zeros(top + 1)
    few = keys[:: max(1, len(keys) // 500)]
    for key in few:
        near += np.bincount(np.minimum(np.bitwise_count(keys ^ key), top + 1), minlength=top + 2)[: top + 1]
    near[0] -= len(few)  # itself
    chance = np.cumsum(near) / max(1, len(few) * (len(keys) - 1))
    # A sample sees no pair where the true chance is small; even bits give a floor.
    even = np.cumsum([comb(len(part), d) for d in range(top + 1)]) / 2.0 ** len(part)
    probes = np.cumsum([comb(len(part), d) for d in range(top + 1)])
    each = total * (probes + 1.0) * ENTRY_COST + np.maximum(chance, even) * float(total) ** 2
    return [0.0, *each]


def allot_thresholds(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds t_i >= -1 with sum(t_i + 1) = ``budget`` at least total cost."""
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * budget
    for options in costs:
        best = [
            min(
                ((b[0] + options[t], [*b[1], t - 1]) for t in range(min(s, len(options) - 1) + 1) if (b := best[s - t])),
                default=None,
            )
            for s in range(budget + 1)
        ]
    return best[budget] or (float("inf"), [])


def plan_search(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Cheapest parts and thresholds for ``total`` distinct fingerprints."""
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        cut = partition_bits(sample, parts)
        cost, thresholds = allot_thresholds([_costs(sample, p, total, min(max_bits, 3)) for p in cut], max_bits + 1)
        best = min(best, (cost, list(zip(cut, thresholds, strict=False))), key=lambda x: x[0])
    return [(p, t) for p, t in best[1] if t >= 0]


def _entries(plan: list[tuple[list[int], int]]):
    """Rows (bucket, probe, fp): where each fingerprint is filed and what it probes."""
    flips = []
    for part, t in plan:
        masks = [0]
        for d in range(1, t + 1):
            masks += [sum(1 << b for b in c) for c in combinations(range(len(part)), d)]
        flips.append(np.array(masks, np.uint64))

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                fps = batch["fp"].to_numpy()[at : at + 2000]
                for number, (part, t) in enumerate(plan):
                    keys = _extract(fps.view(np.uint64), part)
                    filed = [(keys, fps, False)]
                    if t > 0:
                        probed = (keys[:, None] ^ flips[number][None, :]).ravel()
                        filed.append((probed, np.repeat(fps, len(flips[number])), True))
                    for key, fp, probe in filed:
                        yield pd.DataFrame({"part": np.int32(number), "value": key.view(np.int64), "probe": probe, "fp": fp})

    return entries


def _forest(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between two sets of fingerprints."""
    nodes = np.unique(np.concatenate((left, right)))
    tree = np.arange(len(nodes))
    left_at, right_at = np.searchsorted(nodes, left), np.searchsorted(nodes, right)
    out = []
    step = max(1, 2_000_000 // len(right))
    for at in range(0, len(left), step):
        near = np.bitwise_count(left[at : at + step, None] ^ right[None, :]) <= max_bits
        for row in np.flatnonzero(near.any(axis=1)):
            mine, linked = left_at[at + row], right_at[near[row]]
            while len(linked := linked[tree[linked] != tree[mine]]):
                out.append((int(nodes[mine]), int(nodes[linked[0]])))
                tree[tree == tree[linked[0]]] = tree[mine]
    return out


def _verify(max_bits: int):
    """Links among the entries of each bucket; rows of a bucket arrive together, in order."""

    def of_bucket(fps: np.ndarray, probe: np.ndarray) -> list[tuple[int, int]]:
        fps = fps.view(np.uint64)
        filed = np.unique(fps[~probe])
        probing = np.unique(fps[probe]) if probe.any() else filed
        return _forest(probing, filed, max_bits) if len(filed) and len(probing) else []

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["part", "value", "low", "high"]
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[names].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            links = _of_runs(rows, starts, len(rows), of_bucket, last=False)
            rest = rows.iloc[starts[-1] :] if len(rows) else None
            yield links
        if rest is not None and len(rest):
            yield _of_runs(rest, np.array([0]), len(rest), of_bucket, last=True)

    return verify


def _of_runs(rows: pd.DataFrame, starts: np.ndarray, end: int, of_bucket, last: bool) -> pd.DataFrame:
    fps, probe = rows["fp"].to_numpy(), rows["probe"].to_numpy(dtype=bool)
    ends = np.r_[starts[1:], end]
    if not last:
        starts, ends = starts[:-1], ends[:-1]
    several = ends - starts > 1
    found = [x for a, b in zip(starts[several], ends[several], strict=True) for x in of_bucket(fps[a:b], probe[a:b])]
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def fingerprint_links(fps: DataFrame, max_bits: int, sample: int = 20_000, block: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (``fp``) within ``max_bits``."""
    total = fps.count()
    drawn = bounded_sample(fps, sample, "fp").toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    if total < 2:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    entries = fps.mapInPandas(_entries(plan_search(drawn, total, max_bits)), "part int, value long, probe boolean, fp long")
    crowded = entries.groupBy("part", "value").count().where(F.col("count") > block)
    blocks = F.ceil(F.col("count") / block).cast("int")
    crowded = crowded.select("part", "value", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda x: F.struct(F.least(x, own).alias("low"), F.greatest(x, own).alias("high")),
    )
    whole = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    dealt = entries.join(crowded, ["part", "value"], "left").select(
        "part", "value", "probe", "fp", F.explode(F.when(F.col("blocks").isNull(), whole).otherwise(others)).alias("pair")
    )
    bucket = ["part", "value", "low", "high"]
    return (
        dealt.select("part", "value", "pair.low", "pair.high", "probe", "fp")
        .repartition(*bucket)
        .sortWithinPartitions(*bucket)
        .mapInPandas(_verify(max_bits), "a long, b long")
    )


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` that it reaches over links.

    Defined cases: texts without words have fingerprint zero and link like any
    other; shorter texts than a shingle are one shingle; repeated rows stay and
    share a group; a row without ``doc_id`` gets its group's smallest id, null if
    there is none. An empty table gives an empty result.
    """
    marked = docs.select("doc_id", fingerprint_column(shingle)("text").alias("fp"))
    marked, placed = _grouped(marked, max_bits)
    smallest = placed.join(marked.groupBy("fp").agg(F.min("doc_id").alias("id")), "fp").groupBy("group").agg(F.min("id").alias("component_id"))
    named = placed.join(smallest, "group").select("fp", "component_id").checkpoint()
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _grouped(marked: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``marked`` (with ``fp``) stored, and the ``group`` of each of its distinct fingerprints."""
    shared_dir(marked.sparkSession)
    marked = marked.checkpoint()
    distinct = marked.select("fp").distinct().checkpoint()
    groups = connected_components(fingerprint_links(distinct, max_bits))
    placed = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    return marked, placed.select("fp", F.coalesce("group", "fp").alias("group"))


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` reduced to one row of each group: the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so different texts under one id are judged each on
    its own and no group loses its last row. A row without ``doc_id`` stays only where its
    group has none with one. Of equal rows one stays.
    """
    fp = fingerprint_column(shingle)("text").alias("fp")
    marked, placed = _grouped(with_row_key(docs, "doc_id", "text").select("doc_id", *ROW_KEY, fp), max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", *ROW_KEY)
    first = marked.join(placed, "fp").groupBy("group").agg(F.min(order).alias("row")).select(*[f"row.{k}" for k in ROW_KEY])
    rows = packed(docs).withColumns({"doc_id": F.col("_row.doc_id"), "text": F.col("_row.text")})
    left = with_row_key(rows, "doc_id", "text").select("_row", *ROW_KEY).join(first, ROW_KEY)
    number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(ROW_KEY[0]))
    return unpacked(left.withColumn("_number", number).where("_number = 1"), {})
