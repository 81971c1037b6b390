"""Find passages that recur, exactly or nearly, in other documents.

Texts are read as sequences of word shingles. For a random hash function, all
subsequences whose smallest hash stands at the same place form a compact window:
the subtree of that place in the Cartesian tree of the hashes. A text of n shingles
has about 2n/t windows that hold a subsequence of t shingles or more, and two texts
sharing a long passage have, for nearly every function, windows with the same
smallest hash around it. So windows are joined on that hash, document pairs that
meet under enough functions become candidates, and their texts are compared.

A common smallest hash doesn't make two passages alike, so the first document that has
it may be the wrong one to compare with. Where windows are shared, every run of
``min_words`` words is therefore looked up as a whole, too: each document is compared
with the first that has exactly this run, and no exact copy is missed.

The first holder may still be too different where two later documents are alike. So there
is a second look: shorter runs, of which every near copy must keep one, are taken from all
places that no passage found so far accounts for, and every two documents that share one
there are compared.

Scale: at first, documents with a common hash or run are not paired with each other. Each is
paired with the group's smallest ``doc_id``, so a passage held by a third of all
documents costs one comparison per document and distinct partner; the smallest id is
found by an aggregate that is reduced per task first. In the second look exact copies of an
earlier passage are left out, as that passage stands for them. Its pairs grow with the square
of the documents that share a run but no passage with the run's first holder.

Verification keeps stretches in which at least ``similarity`` of the distinct shingles
of both sides are common and which are ``min_words`` long.

Defined cases: null, empty and short texts have no passages; rows without ``doc_id``
can't be named and are left out; repeats within one document, or in rows that share
its ``doc_id``, don't count; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.hashing import word_hashes

_FUNCTIONS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_TURN = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(32)
MATCH = "doc_id long, first_word long, last_word long, other_id long, other_first long, other_last long, similarity double"


def shingle_hashes(text: str | None, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words (split at white space, ASCII letters lower-cased)."""
    w = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if len(w) < k:
        return np.empty(0, np.uint64)
    out = w[: len(w) - k + 1].copy()
    for i in range(1, k):
        out *= _TURN
        out ^= out >> _HALF
        out += w[i : len(w) - k + 1 + i]
    return out


def _sliding(values: np.ndarray, t: int, fold: np.ufunc, empty: int) -> np.ndarray:
    """``fold`` over every ``t`` consecutive columns, from running folds inside blocks of ``t``."""
    n = values.shape[1]
    whole = np.full((len(values), -(-n // t) * t), empty, np.uint64)
    whole[:, :n] = values
    blocks = whole.reshape(len(values), -1, t)
    ahead = fold.accumulate(blocks, axis=2).reshape(len(values), -1)
    back = fold.accumulate(blocks[:, :, ::-1], axis=2)[:, :, ::-1].reshape(len(values), -1)
    return fold(back[:, : n - t + 1], ahead[:, t - 1 : n])


def compact_windows(shingles: np.ndarray, t: int, functions: int) -> list[tuple[int, int, int, int]]:
    """(function, smallest hash, first, last shingle) of all compact windows that hold ``t`` shingles.

    Only places that are smallest within some ``t`` neighbours can have so wide a
    window, and so can the smaller places that bound it; the tree is therefore built
    from these few places alone.
    """
    n = len(shingles)
    if n < t:
        return []
    mixed = (shingles[None, :] ^ (shingles >> _HALF)[None, :]) * _FUNCTIONS[:functions, None]
    mixed ^= mixed >> _HALF
    low = _sliding(mixed, t, np.minimum, 2**64 - 1)
    edge = np.zeros((functions, t - 1), np.uint64)
    widest = _sliding(np.concatenate((edge, low, edge), axis=1), t, np.maximum, 0)
    out = []
    for f in range(functions):
        places = np.flatnonzero(widest[f] == mixed[f])
        values = mixed[f][places].tolist()
        stack: list[tuple[int, int, int]] = []  # (hash, first shingle of its window, last place), hashes rising
        for at, value in zip([*places.tolist(), n], [*values, -1], strict=True):
            first = stack[-1][2] + 1 if stack else 0
            while stack and stack[-1][0] > value:
                held, first, _ = stack.pop()
                if at - first >= t:
                    out.append((f, held, first, at - 1))
            if stack and stack[-1][0] == value:
                stack[-1] = (value, stack[-1][1], at)
            else:
                stack.append((value, first, at))
    return out


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts compressed one by one: they are shuffled twice, by document and by partner."""
    for batch in batches:
        yield batch.assign(text=[zlib.compress(x.encode("utf-8", "surrogatepass")) for x in batch["text"]])


def _unpacked(text: bytes) -> str:
    return zlib.decompress(text).decode("utf-8", "surrogatepass")


def _windows(k: int, t: int, functions: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [compact_windows(shingle_hashes(x, k), t, functions) for x in part["text"]]
                rows = np.array([w for f in found for w in f], np.uint64).reshape(-1, 4)
                yield pd.DataFrame(
                    {
                        # The lowest bits name the function: equal hashes of different functions don't meet.
                        "sign": ((rows[:, 1] & ~np.uint64(3)) | rows[:, 0]).view(np.int64),
                        "doc_id": np.repeat(part["doc_id"].to_numpy(np.int64), [len(f) for f in found]),
                        "first": rows[:, 2].astype(np.int32),
                        "last": rows[:, 3].astype(np.int32),
                    }
                )

    return windows


def _runs(marked: np.ndarray, gap: int) -> list[tuple[int, int]]:
    """Stretches (first, end) of marked places that are at most ``gap`` apart."""
    at = np.flatnonzero(marked)
    if not len(at):
        return []
    cuts = np.flatnonzero(np.diff(at) > gap)
    firsts, lasts = np.concatenate(([0], cuts + 1)), np.concatenate((cuts, [len(at) - 1]))
    return list(zip(at[firsts].tolist(), (at[lasts] + 1).tolist(), strict=True))


def numbered(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with small numbers for their hashes, the same for equal ones: sets of these are flags in an array."""
    numbers = np.unique(np.concatenate((a, b)), return_inverse=True)[1]
    return numbers[: len(a)], numbers[len(a) :]


def _flags(present: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, bool)
    out[present] = True
    return out


def common_passages(
    a: np.ndarray, b: np.ndarray, within: list[tuple[int, int]], t: int, k: int, similarity: float
) -> list[tuple[int, int, int, int, float]]:
    """Verified (first, end) shingles in ``a``, the same in ``b``, and their similarity.
    Both are ``numbered``.

    One changed word breaks ``k`` shingles, so up to two such breaks in a row are
    bridged; what is bridged lowers the similarity of the stretch. Where a stretch is
    too different as a whole, its parts are tried with one break bridged, then none.
    """
    near = np.zeros(len(a), bool)
    for first, last in within:
        near[first : last + 1] = True
    size = 1 + max(a.max(initial=0), b.max(initial=0))
    marked = _flags(b, size)[a] & near
    out = []
    todo = [(s, e, 2 * k) for s, e in _runs(marked, 2 * k)]
    while todo:
        s, e, gap = todo.pop()
        if e - s < t:
            continue
        mine = _flags(a[s:e], size)
        theirs = _runs(mine[b], gap)
        u, v = max(theirs, key=lambda r: r[1] - r[0])
        other = _flags(b[u:v], size)
        alike = np.count_nonzero(mine & other) / np.count_nonzero(mine | other)
        if alike >= similarity:
            out.append((s, e, u, v, alike))
        elif gap > 1:
            less = gap - k if gap > k else 1
            todo += [(s + x, s + y, less) for x, y in _runs(marked[s:e], less)]
    return out


def run_hashes(shingles: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive shingles, from two overlapping runs of a power of two."""
    if len(shingles) < length:
        return np.empty(0, np.uint64)
    out, span = shingles ^ np.uint64(length), 1
    while span < length:
        step = min(span, length - span)
        out = out[:-step] * _TURN + (out[step:] ^ (out[step:] >> _HALF))
        out ^= out >> _HALF
        span += step
    return out


def covered_starts(n: int, length: int, windows: np.ndarray, functions: int) -> np.ndarray:
    """Places where ``length`` shingles begin that lie in a window of each function.

    ``windows`` has rows (function, first, last shingle).
    """
    votes = np.zeros(max(0, n - length + 1), np.int64)
    for f in np.unique(windows[:, 0]):
        wide = windows[(windows[:, 0] == f) & (windows[:, 2] - windows[:, 1] >= length - 1)]
        edges = np.zeros(len(votes) + 1, np.int64)
        np.add.at(edges, wide[:, 1], 1)
        np.add.at(edges, wide[:, 2] - length + 2, -1)
        votes += np.cumsum(edges[:-1]) > 0
    return np.flatnonzero(votes == functions)


def _shared_runs(k: int, t: int, functions: int):
    """Hashes of all runs of ``t`` shingles that other documents may have, too."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, found = batch.iloc[at : at + 500], []
                for text, held in zip(part["text"], part["held"], strict=True):
                    shingles, held = shingle_hashes(_unpacked(text), k), np.asarray(held, np.int64)
                    windows = np.stack((held & 3, held >> 32, (held & 0xFFFFFFFF) >> 2), axis=1)
                    # Rows that repeat a doc_id with another text may be shorter than its windows.
                    windows = windows[windows[:, 2] < len(shingles)]
                    # Exact copies share the windows of all functions.
                    found.append(np.unique(run_hashes(shingles, t)[covered_starts(len(shingles), t, windows, functions)]))
                ids = np.repeat(part["doc_id"].to_numpy(np.int64), [len(f) for f in found])
                yield pd.DataFrame({"run": np.concatenate(found).view(np.int64), "doc_id": ids})

    return runs


def _sampled(parts: np.ndarray, spread: int) -> np.ndarray:
    """Places of few hashes, chosen by their values, of which every ``spread`` places in a row hold one."""
    if len(parts) < spread:
        return np.empty(0, np.int64)
    return np.flatnonzero(np.isin(parts, _sliding(parts[None, :], spread, np.minimum, 2**64 - 1)[0]))


def _inside(at: np.ndarray, length: int, passages: list[tuple[int, int]]) -> np.ndarray:
    """Which runs of ``length`` words that begin at ``at`` lie within one of the passages (first, last word)."""
    out = np.zeros(len(at), bool)
    for first, last in passages:
        out |= (at >= first) & (at + length - 1 <= last)
    return out


def _unsettled_runs(k: int, part: int):
    """Hashes of runs of which every unbroken stretch of ``part`` shingles holds one, without those
    in exact copies of earlier passages. ``unmatched``: no passage found so far holds the run."""
    spread = (part + 1) // 2
    short = part - spread + 1

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, unmatched = [], []
            for text, known in zip(batch["text"], batch["known"], strict=True):
                parts = run_hashes(shingle_hashes(_unpacked(text), k), short)
                at = _sampled(parts, spread)
                if known is not None:
                    at = at[~_inside(at, short + k - 1, [(p["first_word"], p["last_word"]) for p in known if p["similarity"] == 1])]
                    matched = _inside(at, short + k - 1, [(p["first_word"], p["last_word"]) for p in known])
                else:
                    matched = np.zeros(len(at), bool)
                found.append(parts[at])
                unmatched.append(~matched)
            ids = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f) for f in found])
            yield pd.DataFrame({"run": np.concatenate(found).view(np.int64), "doc_id": ids, "unmatched": np.concatenate(unmatched)})

    return runs


def _first_holders(held: DataFrame, key: str) -> DataFrame:
    """``key`` and the smallest ``doc_id`` (``other_id``) of all keys that several documents hold."""
    # The largest row instead of the largest id: all columns are read, as in the join with the
    # result, so both share one shuffle.
    rows = F.max(F.struct("doc_id", *[c for c in held.columns if c not in (key, "doc_id")]))
    first = held.groupBy(key).agg(F.min("doc_id").alias("other_id"), rows["doc_id"].alias("_most"))
    return first.where("other_id < _most").drop("_most")


def repeated_passages(
    docs: DataFrame, min_words: int = 50, shingle: int = 5, similarity: float = 0.8, functions: int = 3, enough: int = 2
) -> DataFrame:
    """Passages of at least ``min_words`` words that another document has, too.

    One row per passage: ``doc_id``, ``first_word``, ``last_word`` (from 0, inclusive), the
    same of the document with the smallest id that holds it (``other_id``,
    ``other_first``, ``other_last``), and ``similarity`` of the two.
    """
    t = min_words - shingle + 1
    part = max(1, (t - shingle + 1) // 2)  # one changed word leaves an unbroken run of this length
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = texts.mapInPandas(_windows(shingle, t, functions), "sign long, doc_id long, first int, last int")
    packed_texts = texts.mapInPandas(_packed, "doc_id long, text binary")
    # Shuffled once, for the smallest ids and for the join with them.
    windows = windows.where("sign is not null and doc_id is not null").repartition("sign")
    held = windows.join(_first_holders(windows, "sign"), "sign").withColumn("function", F.col("sign").bitwiseAND(3))
    alike = (
        held.where("doc_id <> other_id")
        .groupBy("doc_id", "other_id")
        .agg(F.count_distinct("function").alias("_functions"), F.collect_set(F.struct("first", "last")).alias("within"))
        .where(F.col("_functions") >= enough)
        .drop("_functions")
    )
    packed = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last").cast("long") * 4 + F.col("function")
    ranges = held.groupBy("doc_id").agg(F.collect_list(packed).alias("held"))
    runs = packed_texts.join(ranges, "doc_id").mapInPandas(_shared_runs(shingle, t, functions), "run long, doc_id long")
    runs = runs.where("run is not null and doc_id is not null").repartition("run")
    same = runs.join(_first_holders(runs, "run"), "run").where("doc_id <> other_id").select("doc_id", "other_id")
    # A pair found by its runs alone has no windows to look into, only whole texts.
    both_ways = alike.unionByName(same.distinct(), allowMissingColumns=True)
    pairs = both_ways.groupBy("doc_id", "other_id").agg(F.first("within", ignorenulls=True).alias("within"))
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, last = [], None
            for x in batch.itertuples(index=False):
                if x.other_id != last:  # rows of one partner come in a row
                    last, other = x.other_id, shingle_hashes(_unpacked(x.other_text), shingle)
                a, b = numbered(shingle_hashes(_unpacked(x.text), shingle), other)
                found = common_passages(a, b, [(0, len(a))], t, shingle, similarity)
                if x.within is not None:
                    # Strays outside the windows can make a stretch too different that is alike inside them.
                    inside = common_passages(a, b, [(w["first"], w["last"]) for w in x.within], t, shingle, similarity)
                    found += [m for m in inside if all(m[1] <= f[0] or m[0] >= f[1] for f in found)]
                for s, e, u, v, alike in found:
                    rows.append((x.doc_id, s, e + shingle - 2, x.other_id, u, v + shingle - 2, alike))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCH.split(", ")])

    def compared(pairs: DataFrame) -> DataFrame:
        # All joins read the same shuffle of the texts.
        own, other = packed_texts.alias("own"), packed_texts.alias("other")
        both = pairs.join(own, pairs.doc_id == F.col("own.doc_id")).join(other, F.col("other_id") == F.col("other.doc_id"))
        rows = both.select("own.doc_id", "own.text", "other_id", F.col("other.text").alias("other_text"), "within")
        return rows.mapInPandas(verify, MATCH)

    # Read twice: for the result and for the second look.
    found = compared(pairs).where("doc_id is not null").repartition("doc_id")
    known = found.groupBy("doc_id").agg(F.collect_list(F.struct(*[c.split()[0] for c in MATCH.split(", ")[1:]])).alias("known"))
    left = packed_texts.join(known, "doc_id", "left").mapInPandas(
        _unsettled_runs(shingle, part), "run long, doc_id long, unmatched boolean")
    left = left.where("run is not null and doc_id is not null").repartition("run")
    one, two = left.alias("one"), left.alias("two")
    others = one.join(two, (F.col("one.run") == F.col("two.run")) & (F.col("one.doc_id") > F.col("two.doc_id"))
                      & (F.col("one.unmatched") | F.col("two.unmatched")))
    others = others.select(F.col("one.doc_id").alias("doc_id"), F.col("two.doc_id").alias("other_id")).distinct()
    found = found.unionByName(compared(others.withColumn("within", F.lit(None).cast(pairs.schema["within"].dataType))))
    names = [c.split()[0] for c in MATCH.split(", ")]
    each = found.groupBy("doc_id").agg(F.collect_set(F.struct(*names[1:])).alias("all"))

    def held_earlier(row: Column) -> Column:
        return F.exists(
            "all",
            lambda x: (x["other_id"] < row["other_id"])
            & (x["first_word"] <= row["first_word"])
            & (x["last_word"] >= row["last_word"]),
        )

    return each.select("doc_id", F.explode(F.filter("all", lambda row: ~held_earlier(row))).alias("row")).select("doc_id", "row.*")
