"""Spelling variants against brute force over all pairs of words."""

import random

import pytest

from deskpulse.llm import spelling


def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _words(seed, n, letters="abcé"):
    rnd = random.Random(seed)
    made = {"".join(rnd.choices(letters, k=rnd.randint(6, 9))) for _ in range(n)}
    for w in rnd.sample(sorted(made), len(made) // 3):
        i = rnd.randrange(len(w))
        made.add(w[:i] + rnd.choice(letters) * rnd.randint(0, 2) + w[i + 1 :])
    return sorted(w for w in made if len(w) >= 6)


def _all_pairs(words):
    return {frozenset((a, b)) for i, a in enumerate(words) for b in words[i + 1 :] if _near(a, b)}


def test_acceptor_is_minimal_and_accepts_its_words_alone():
    words = _words(1, 200)
    states = spelling.minimal_acceptor(words)
    accepted = list(spelling._both_accept(states, len(states) - 1, states, len(states) - 1, ""))
    assert sorted(accepted) == words
    assert len({s[:2] for s in states}) == len(states)


@pytest.mark.parametrize("seed", range(5))
def test_composition_finds_every_pair_once(seed):
    words = _words(seed, 150)
    whole = spelling.minimal_acceptor(words)
    found = list(spelling.one_edit_apart(whole, whole, 0))
    assert len(found) == len(set(map(frozenset, found))) and set(map(frozenset, found)) == _all_pairs(words)
    left, right = words[::2], words[1::2]
    found = list(spelling.one_edit_apart(spelling.minimal_acceptor(left), spelling.minimal_acceptor(right), 0))
    across = {p for p in _all_pairs(words) if len(p & set(left)) == 1}
    assert len(found) == len(across) and set(map(frozenset, found)) == across


@pytest.mark.parametrize("block", [20_000, 7])
def test_distributed_pairs_equal_brute_force(spark, block):
    words = _words(9, 250)
    df = spark.createDataFrame([(w,) for w in words], "word string")
    found = [(r.word, r.other) for r in spelling.near_words(df, block=block).collect()]
    assert len(found) == len(set(map(frozenset, found)))
    assert set(map(frozenset, found)) == _all_pairs(words)


def _expected(counts):
    out = {}
    for w, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _near(w, o))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        out[w] = (form, n, len(near), counts[form] if form else None)
    return out


def test_forms_and_roots(spark):
    rnd = random.Random(2)
    counts = {w: int(10 ** rnd.uniform(0.3, 5)) for w in _words(12, 250) if len(w) >= 7}
    # A made-up chain of misspellings, each ten times rarer than the last.
    counts |= {"colouring": 50_000, "colourin": 4_000, "colouri": 300}
    want = _expected(counts)
    rows = [(w, n - 1, None) for w, n in counts.items()] + [(w, 1, "x") for w in counts] + [(None, 5, None), ("short", 9, None)]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, root string")).collect()}
    assert set(got) == set(want)
    for w, (form, n, n_near, form_n) in want.items():
        root = w
        while want[root][0]:
            root = want[root][0]
        assert (got[w].form, got[w].n, got[w].n_near, got[w].form_n, got[w].root) == (form, n, n_near, form_n, root)
    assert got["colouri"].root == "colouring"


def test_very_long_words_and_an_empty_table(spark):
    long = "xy" * 20_000
    df = spark.createDataFrame([(long, 100), (long[1:], 2)], "word string, n long")
    assert {r.word: r.form for r in spelling.spelling_variants(df).collect()} == {long: None, long[1:]: long}
    assert spelling.spelling_variants(df.limit(0)).count() == 0
