"""Line dedup, quality, licenses, decontamination and mixing against plain-Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.decontamination import benchmark_hits, drop_contaminated, plain_words
from deskpulse.llm.columns import ROW_KEY, with_row_key
from deskpulse.llm.licenses import scan_licenses
from deskpulse.llm.line_dedup import drop_repeated_lines
from deskpulse.llm.mixture import emit_copies, mix_sources
from deskpulse.llm.quality import NAMES, judge_quality, robust_centres

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
FOOTER = "All rights belong to their Écrivains"


def some_words(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_repeated_lines(documents):
    texts = [None, "", "\n", f"a\n {FOOTER}\t\nb", f"{FOOTER.translate(LOWER)}\nc\n", f"{FOOTER}\n{FOOTER}", "short\nshort", "short", "short\n" + "x" * 19]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, f"{FOOTER}\nno id")]
    docs = documents(rows).withColumn("n_lines", F.lit("clash"))
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_dropped"]
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()}
    assert got == {
        (0, None, 1, 0), (1, "", 1, 0), (2, "\n", 2, 0), (3, "a\nb", 3, 1), (4, "c\n", 3, 1),
        (5, texts[5], 2, 0), (6, texts[6], 2, 0), (7, "short", 1, 0), (8, texts[8], 2, 0), (None, "no id", 2, 1),
    }
    assert found.count() == len(rows)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_quality_counts_and_outliers(documents):
    rng = random.Random(1)
    clean = [some_words(i, rng.randrange(80, 400)) for i in range(120)]
    junk = [" ".join(w + "###" for w in some_words(900 + i, 100).split()) for i in range(5)]
    odd = [None, "", " \n\t", "a b c a b c a b c", "one two\none two\n\nthree", "same " * 300]
    docs = documents(clean + junk + odd + clean[:1])
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(got) == docs.count()
    for i, text in enumerate(clean + junk + odd):
        w = SPACED.findall(text or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        inside = {p for j in range(len(w) - 2) if runs[w[j], w[j + 1], w[j + 2]] > 1 for p in (j, j + 1, j + 2)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(w) < 50 or 100 * len(inside) > 50 * len(w))
    assert all(got[i].kept for i in range(120)) and not any(got[i].kept for i in range(120, 131))
    assert judge_quality(docs.limit(0)).count() == 0


def test_licenses(documents):
    notice = "you may not use this file except in compliance with the License"
    texts = [
        "Released under the MIT License, MIT license.", "mit the license", None, "", "General-Public LICENSE",
        f"x y Licensed under the Apache License, Version 2.0 (the License); {notice}.",
        "Licensed under CC BY-NC 4.0.", "MITé license",
        "Redistribution and use in source and binary forms, with or even without modification, are permitted provided that the following conditions are met",
    ]
    got = {r.doc_id: r for r in scan_licenses(documents(texts)).collect()}
    assert [(got[0].n_phrases, got[0].first_word, got[0].last_word)] == [(2, 3, 5)]
    labels = [",".join(got[i].labels) for i in range(len(texts))]
    assert labels == ["mit", "", "", "", "gpl", "apache", "cc-by-nc", "", "bsd"]
    assert got[1].score == 0 and got[2].n_words == 0 and got[2].first_word is None and 0.8 <= got[8].score < 1
    assert scan_licenses(documents([])).count() == 0


def test_licenses_with_changed_words(documents):
    cases = {
        "Licensed under the Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under the Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "Licensed under CC BY 4.0.": "cc-by",
        "This Source Code Form is subject to the conditions of the Mozilla Public License, v. 2.0.": "mpl",
        "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met": "bsd",
    }
    got = {r.doc_id: ",".join(r.labels) for r in scan_licenses(documents(list(cases))).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_decontamination(spark, documents, seed):
    rng = random.Random(seed)
    items = [(i, some_words(50 + i, rng.choice([1, 3, 9, 10, 11, 40]))) for i in range(12)]
    items += [(3, items[0][1]), (20, None), (21, " .,"), (None, some_words(99, 12))]
    texts = [None, "", items[5][1]]
    for i in range(30):
        piece = rng.choice(items[:12])[1].split()
        a = rng.randrange(len(piece))
        texts.append(" ".join([some_words(200 + i, 30), *piece[a : a + rng.randrange(1, 41)], some_words(300 + i, 5)]).upper())
    docs, bench = documents(texts), spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = PLAIN.findall((text or "").translate(LOWER))
        n = min(10, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[a : a + n])].add(item)
    want = {}
    for i, text in enumerate(texts):
        w = PLAIN.findall((text or "").translate(LOWER))
        at = [(a, n) for n in range(1, 11) for a in range(len(w) - n + 1) if tuple(w[a : a + n]) in windows]
        if at:
            hit = {p for a, n in at for p in range(a, a + n)}
            found = {str(x) for a, n in at for x in windows[tuple(w[a : a + n])] if x is not None}
            want[i] = (len(hit), sorted(found))
    hits = with_row_key(docs, "doc_id", "text").join(benchmark_hits(docs, bench), ROW_KEY)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in hits.collect()} == want
    left = drop_contaminated(docs.withColumn("_key_a", F.lit(1)), bench)
    assert {r.doc_id for r in left.collect()} == set(range(len(texts))) - set(want) and "_key_a" in left.columns
    assert benchmark_hits(docs, bench.limit(0)).count() == 0 and drop_contaminated(docs.limit(0), bench).count() == 0
    assert docs.select(F.size(plain_words(F.col("text"))).alias("n")).agg(F.min("n")).first()[0] == 0


def test_mixture(documents):
    rng = random.Random(5)
    sources = ["a", "b", "B", "é", None, "hot"]
    rows = [(i, some_words(i, rng.randrange(5, 60)), sources[i % 5]) for i in range(500)]
    rows += [(1000 + i, some_words(i, 40), "hot") for i in range(1500)] + [(7, None, "empty"), rows[0]]
    docs = documents(rows).withColumn("target", F.lit("clash"))
    mixed = mix_sources(docs)
    got = mixed.collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full = set()
    while True:  # share what full sources leave until no other one overflows
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and level * weight[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for s in order:
        assert targets[s] == pytest.approx(3 * sizes[s] if s in full else level * weight[s])
        assert abs(taken[s] - targets[s]) <= 60
    assert sorted(map(str, mix_sources(docs.repartition(7)).collect())) == sorted(map(str, got))
    assert emit_copies(mixed).count() == sum(r.copies for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_digest_of_untouched_text(documents):
    """Texts without recurring lines come back byte by byte."""
    text = "Été 😀\r\n" * 3
    row = drop_repeated_lines(documents([text])).first()
    assert hashlib.sha256(row.text.encode()).digest() == hashlib.sha256(text.encode()).digest()


def test_a_fifth_of_junk_does_not_move_the_centre(spark):
    """Statistics made up for the test: one group in five sits closely together, far from the rest."""
    rng = random.Random(3)
    usual, junk = [(6, 1), (1.6, 0.1), (0.05, 0.02), (0.1, 0.05), (0.1, 0.03)], [(4, 0.05), (3, 0.01), (0.5, 0.01), (0.8, 0.01), (0.4, 0.01)]
    rows = [("en", "web", rng.randrange(32), *[rng.gauss(*x) for x in (junk if i % 5 == 0 else usual)]) for i in range(1500)]
    centres = robust_centres(spark.createDataFrame(rows, ["_lang", "_source", "_salt", *NAMES])).collect()
    assert len(centres) == 1
    for i, (mean, spread) in enumerate(usual):
        assert abs(centres[0][f"m_{i}"] - mean) < spread / 4
