"""Spelling variants: words one edit apart, and the common form each rare one stands for.

The vocabulary is a finite-state acceptor. Composed with a transducer that changes one
letter, and with the acceptor again, it accepts exactly the pairs of words that differ by
one inserted, deleted or replaced letter. The composition is walked on minimised acceptors:
both sides read the same letters, then the edit, then letters that both still accept.

Scale: the walk is dealt out by its first states. Two words either agree in their first
``start`` letters or, as one edit can't be in both places, in their last ones. So every
word is filed by its beginning and, reversed, by its end, and each task composes acceptors
of words that share such states. A beginning with more than ``block`` words is cut into
blocks, and pairs of blocks are composed in different tasks: no beginning, however common,
is ever gathered in one place. Only words and pairs of near words move, never documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import shared_dir

_WORD_BITS = (1 << 64) - 1
#: One state: whether a word may end here, the (letter, next state) arcs, and the lengths
#: modulo 64 of all that can still follow, as bits.
State = tuple[bool, tuple[tuple[str, int], ...], int]


def minimal_acceptor(words: list[str]) -> list[State]:
    """States of the smallest acceptor of ``words`` (sorted, distinct); the last is the first to enter."""
    states: list[State] = []
    known: dict[tuple, int] = {}
    open_states: list[list] = [[False, []]]  # along the letters of the word before

    def close(depth: int, word: str) -> None:
        while len(open_states) > depth + 1:
            key = _key(open_states.pop())
            if key not in known:
                known[key] = len(states)
                states.append((*key, _lengths(key, states)))
            open_states[-1][1].append((word[len(open_states) - 1], known[key]))

    last = ""
    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        close(shared, last)
        open_states.extend([False, []] for _ in range(len(word) - shared))
        open_states[-1][0] = True
        last = word
    close(0, last)
    key = _key(open_states[0])
    states.append((*key, _lengths(key, states)))
    return states


def _key(state: list) -> tuple:
    return state[0], tuple(state[1])


def _lengths(key: tuple, states: list[State]) -> int:
    after = 0
    for _, to in key[1]:
        after |= states[to][2]
    return (after << 1 | after >> 63) & _WORD_BITS | key[0]


def _both_accept(a: list[State], i: int, b: list[State], j: int, but: str) -> Iterator[str]:
    """All that can follow in state ``i`` of ``a`` and ``j`` of ``b`` alike, unless it starts with ``but``."""
    path: list[str] = []
    todo = [(i, j, 0, "")]
    while todo:
        i, j, depth, letter = todo.pop()
        del path[max(0, depth - 1) :]
        path.append(letter)
        (ends, arcs, _), (other_ends, other_arcs, _) = a[i], b[j]
        if ends and other_ends:
            yield "".join(path)
        theirs = dict(other_arcs)
        for letter, to in arcs:
            to_other = theirs.get(letter)
            if to_other is not None and a[to][2] & b[to_other][2] and (depth or letter != but):
                todo.append((to, to_other, depth + 1, letter))


def one_edit_apart(a: list[State], b: list[State], start: int) -> Iterator[tuple[str, str]]:
    """Pairs of a word of ``a`` and one of ``b`` that differ by one edit after ``start`` common
    letters; for one and the same acceptor, each pair once."""
    same = a is b
    path: list[str] = []
    todo = [(len(a) - 1, len(b) - 1, 0, "")]
    while todo:
        i, j, depth, letter = todo.pop()
        del path[max(0, depth - 1) :]
        path.append(letter)
        (_, arcs, _), (_, other_arcs, _) = a[i], b[j]
        if depth >= start:
            head = None
            for x, to in arcs:
                edits = [(to, j, "", x)] if a[to][2] & b[j][2] else []
                edits += [(to, k, y, "") for y, k in other_arcs if (x < y if same else x != y) and a[to][2] & b[k][2]]
                for to_a, to_b, y, but in edits:
                    for rest in _both_accept(a, to_a, b, to_b, but):
                        head = head or "".join(path)
                        yield head + x + rest, head + y + rest
            if not same:
                for y, k in other_arcs:
                    for rest in _both_accept(a, i, b, k, y) if a[i][2] & b[k][2] else ():
                        head = head or "".join(path)
                        yield head + rest, head + y + rest
        theirs = dict(other_arcs)
        todo += [(to, theirs[x], depth + 1, x) for x, to in arcs if x in theirs]


def _pairs(start: int):
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        backward, low, high = bool(rows["backward"].iloc[0]), rows["low"].iloc[0], rows["high"].iloc[0]
        sides = [minimal_acceptor(sorted(rows["path"][rows["own"] == own])) for own in dict.fromkeys((low, high))]
        found = one_edit_apart(sides[0], sides[-1], start)
        if backward:
            turned = ((x[::-1], y[::-1]) for x, y in found)
            # Pairs that also begin alike are found by their beginnings.
            found = ((x, y) for x, y in turned if x[:start] != y[:start])
        return pd.DataFrame(found, columns=["word", "other"], dtype=object)

    return pairs


def near_words(words: DataFrame, start: int = 3, block: int = 20_000) -> DataFrame:
    """Each pair (``word``, ``other``) of the distinct words in ``words`` that is one edit apart, once.

    Words need ``2 * start`` letters or more.
    """
    both_ways = F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("path")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("path")),
    )
    filed = words.select(F.explode(both_ways).alias("w")).select("w.*").withColumn("start", F.substring("path", 1, start))
    sizes = filed.groupBy("backward", "start").count()
    crowded = sizes.where(F.col("count") > block).select("backward", "start", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    tasks = max(1, math.ceil(words.count() / block))
    own = F.pmod(F.xxhash64("path"), F.col("blocks")).cast("int")
    dealt = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, own).alias("low"), F.greatest(other, own).alias("high")),
    )
    whole = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    # Other beginnings share a task, as one acceptor.
    group = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("start"), F.lit(tasks)).cast("string")).otherwise(F.concat(F.lit("="), "start"))
    placed = filed.join(crowded, ["backward", "start"], "left").select(
        "backward", group.alias("group"), "path", F.coalesce(own, F.lit(0)).alias("own"),
        F.explode(F.when(F.col("blocks").isNull(), whole).otherwise(dealt)).alias("pair"),
    )
    placed = placed.select("backward", "group", "path", "own", "pair.low", "pair.high")
    return placed.groupBy("backward", "group", "low", "high").applyInPandas(_pairs(start), "word string, other string")


def spelling_variants(counts: DataFrame, factor: int = 10, min_letters: int = 7) -> DataFrame:
    """Every word of ``counts`` (``word``, ``n``) with its near words and the form it stands for.

    ``n_near`` is the number of words one edit away; ``form`` the most frequent of them (of
    several, the first in code-point order) if it is at least ``factor`` times as frequent,
    else null; ``form_n`` its frequency; ``root`` the word at the end of the forms' forms.

    Defined cases: repeated words add up; null words and words of fewer than ``min_letters``
    letters (six at least) are left out; case and accents count as differences; other
    columns are ignored. An empty table gives an empty result.
    """
    shared_dir(counts.sparkSession)
    long_enough = F.char_length("word") >= max(6, min_letters)
    words = counts.where(long_enough).groupBy("word").agg(F.sum("n").cast("long").alias("n")).checkpoint()
    pairs = near_words(words)
    each = pairs.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("p"))
    near = each.select("p.word", "p.other").join(words.toDF("other", "other_n"), "other")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    common = -F.col("best.less") >= factor * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # Frequencies grow by ``factor`` from form to form, which bounds the steps; each round doubles those taken.
    most = judged.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.floor(math.log(most, factor)) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
