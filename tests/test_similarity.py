"""Similarity search against a brute-force computation over rows built here."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.operators import similarity as SI

STOP = ["the", "for", "on"]

# Made-up knowledge-base summaries and ticket summaries for the test.
KB = [
    ("n01", "Posting failed for invoice", "Posting"), ("n02", "Posting failed on deal", "Posting"),
    ("n03", "Wrong price for cargo", "Price"), ("n04", "Price mismatch on invoice", "Price"),
    ("n05", "Cannot log in", "Access"), ("n06", "Password expired for user", "Access"),
    ("n07", "Report blank for desk", "Report"), ("n08", "Invoice posting failed twice", "Posting"),
    ("n09", "Deal price wrong again", "Price"), ("n10", "Log in blocked", "Access"),
    ("n11", "Queue delayed", "Interface"), ("n12", "the for on", "Other"),
]
QUERIES = [(2025, "Q1", "Posting failed invoice", "Posting"), (2025, "Q2", "price wrong", "Access"),
           (2025, None, "zzz unknown words", "Report"), (2024, "Q4", "log in log in", "Other")]


def _tokens(text):
    toks = [t for t in re.findall(r"\w\w+", text.lower()) if t not in STOP]
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def _brute(k=C.SIMILAR_TOP_K):
    docs = {n: Counter(_tokens(s)) for n, s, _ in KB}
    df = Counter(t for c in docs.values() for t in c)
    total = Counter()
    for c in docs.values():
        total.update(c)
    vocab = sorted((t for t in df if df[t] >= 2), key=lambda t: (-total[t], t))[: C.VOCAB_MAX_TERMS]
    idf = {t: math.log((1 + len(KB)) / (1 + df[t])) + 1 for t in vocab}

    def vec(c):
        raw = {t: c[t] * idf[t] for t in c if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        return {t: v / norm for t, v in raw.items()} if norm else {}

    kvec = {n: vec(c) for n, c in docs.items()}
    cat = {n: k for n, _, k in KB}
    out = {}
    for year, inc, s, qcat in QUERIES:
        q = vec(Counter(_tokens(s)))
        scored = []
        for n in kvec:
            cos = sum(w * kvec[n].get(t, 0.0) for t, w in q.items())
            scored.append((cos + (C.SAME_CATEGORY_BONUS if cat[n] == qcat else 0.0), n))
        scored.sort(key=lambda x: (-x[0], x[1]))
        out[(year, inc)] = [(n, round(sc, 9)) for sc, n in scored[:k]]
    return out


def _frames(spark):
    kb = spark.createDataFrame([(2024, f"I{n}", n, s, k, "") for n, s, k in KB],
                               "data_year int, incident_id string, note string, summary string, category string, "
                               "closed_day string")
    queries = spark.createDataFrame(QUERIES, "data_year int, incident_id string, summary string, category string")
    vocab = SI.vocabulary(kb, STOP)
    kw = SI.kb_weights(kb, vocab, STOP)
    keys = ["data_year", "incident_id"]
    qw = SI.normalised_weights(SI.term_counts(queries, keys, "summary", STOP), vocab, keys)
    return kb, queries, vocab, kw, qw


def _collect(top):
    got = {}
    for r in top.orderBy("pos").collect():
        got.setdefault((r["data_year"], r["incident_id"]), []).append((r["kb_note"], round(r["score"], 9)))
    return got


def test_exact_top_entries_match_brute_force(spark):
    kb, queries, vocab, kw, qw = _frames(spark)
    assert _collect(SI.similar_entries(queries, kb, qw, kw)) == _brute()


def test_weights_have_unit_length(spark):
    kb, queries, vocab, kw, qw = _frames(spark)
    for r in kw.groupBy("note").agg(F.sum(F.col("weight") ** 2).alias("s")).collect():
        assert abs(r["s"] - 1.0) < 1e-9


def test_approximate_scores_are_exact_for_returned_pairs(spark):
    kb, queries, vocab, kw, qw = _frames(spark)
    cands = SI.champion_candidates(qw, kw, kb, per_term=1)
    approx = _collect(SI.similar_entries(queries, kb, qw, kw, candidates=cands))
    exact = _brute()
    for key, entries in approx.items():
        full = dict(_brute(k=len(KB))[key])
        for note, score in entries:
            assert abs(full[note] - score) < 1e-9
    assert set(approx) == set(exact)


def test_suggestions_skip_repeated_note_keys(spark):
    top = spark.createDataFrame(
        [(2025, "Q1", 1, "Fix A", 0.9, 0.9), (2025, "Q1", 2, "fix a ", 0.8, 0.8), (2025, "Q1", 3, "Fix B", 0.7, 0.7),
         (2025, "Q1", 4, "Fix C", 0.2, 0.2), (2025, "Q1", 5, "Fix D", 0.1, 0.1)],
        "data_year int, incident_id string, pos int, kb_note string, cosine double, score double")
    kb = spark.createDataFrame([(n, "s", "c", "") for n in ("Fix A", "fix a ", "Fix B", "Fix C", "Fix D")],
                               "note string, summary string, category string, closed_day string")
    tickets = spark.createDataFrame([(2025, "Q1", "sum", "c", 50.0, "MEDIUM")],
                                    "data_year int, incident_id string, summary string, category string, "
                                    "breach_risk double, risk_level string")
    rows = SI.suggestions(top, kb, tickets).orderBy("rank").collect()
    assert [(r["rank"], r["resolution"], r["confidence"]) for r in rows] == [
        (1, "Fix A", "HIGH"), (2, "Fix B", "HIGH"), (3, "Fix C", "LOW")]
