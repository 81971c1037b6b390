"""Toxicity, personal data, near duplicates, recurring passages and archive derivatives."""

import gzip
import json
import random

import numpy as np
from pyspark.sql import functions as F

from deskpulse.llm import personal_data, tagger
from deskpulse.llm.components import connected_components
from deskpulse.llm.passages import repeated_passages
from deskpulse.llm.simhash import fingerprint, fingerprint_links, keep_one_per_group, plan_search, simhash_groups
from deskpulse.llm.toxicity import fit_toxicity, toxicity_score
from deskpulse.llm.warc import build_derivatives, derive, digest, from_warc, to_warc, readable_text


def some_words(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def test_toxicity_on_held_out_texts(spark, documents):
    # Made-up insults stand in for toxic language.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text = some_words(i, 60).split()
        if i % 4 == 0:
            text[5:5] = rng.sample(["grobnik", "slurpo", "vexwit", "dolthead"], 2)
        rows.append((i, " ".join(text)))
    docs = documents([*rows, (900, None), (901, ""), (None, "grobnik")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(0, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert 0 < len(model.slots) < 2000
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(F.col("text"), model).alias("s")).collect()}
    right = [(scores[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95 and scores[900] == scores[901] and 0 < scores[900] < 0.5
    untaught = fit_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity_score(F.col("text"), untaught).alias("s")).agg(F.max("s")).first()[0] < 0.3


def test_tagger_gradients_and_paths():
    rng = np.random.default_rng(0)
    w = tagger.fresh(5, 3, np.ones((3, 3), bool), 1)
    chars, tags = rng.integers(0, 5, (4, 6)), rng.integers(0, 3, (4, 6))
    _, grads = tagger.loss_and_gradients(w, chars, tags)
    for p, g in zip(w.each(), grads.each(), strict=True):
        at = tuple(rng.integers(0, s) for s in p.shape)
        old, step = p[at], 1e-5
        p[at] = old + step
        up = tagger.loss_and_gradients(w, chars, tags)[0]
        p[at] = old - step
        down = tagger.loss_and_gradients(w, chars, tags)[0]
        p[at] = old
        assert abs((up - down) / (2 * step) - g[at]) < 1e-6
    scores, move = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    paths = np.array(np.meshgrid(*[range(3)] * 5)).reshape(5, -1).T
    worth = [scores[range(5), p].sum() + move[p[:-1], p[1:]].sum() for p in paths]
    assert tagger.best_path(scores, move).tolist() == paths[int(np.argmax(worth))].tolist()


def test_personal_data(documents):
    # Invented addresses and numbers.
    rng = random.Random(4)

    def card(valid=True):
        digits = [rng.randrange(10) for _ in range(15)]
        return next(c for d in range(10) if personal_data.passes_luhn(c := "".join(map(str, [*digits, d]))) == valid)

    def text(i, thing):
        letters = str.maketrans("0123456789", "aeioubcdfg")
        return f"{some_words(i, 8).translate(letters)} {thing} {some_words(i + 1, 8).translate(letters)}"

    things = [lambda: card(), lambda: f"u{rng.randrange(99)}@mail.example.com", lambda: f"10.{rng.randrange(255)}.3.{rng.randrange(255)}",
              lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}", lambda: "version 2"]
    texts = [text(i, things[i % 5]()) for i in range(400)]
    odd = [None, "", "999.1.1.1", "@x.y", "a@b.c_d@e.f é😀 g@h.i", text(1, card(valid=False)), "7" * 5000, "1@" * 300]
    docs = documents(texts + odd)
    model = personal_data.fit_tagger(docs, steps=150)
    got = {r.doc_id: r.s for r in docs.select("doc_id", personal_data.personal_spans(F.col("text"), model).alias("s")).collect()}
    kinds = ["card", "email", "ip", "phone"]
    for i in range(400):
        assert [s.kind for s in got[i] if s.pattern] == (kinds[i % 5 : i % 5 + 1] if i % 5 < 4 else [])
    assert [got[400 + i] for i in range(2)] == [[], []]
    assert [(s.start, s.end) for s in got[404] if s.pattern] == [(0, 5), (5, 11), (15, 20)]
    # The tagger alone finds nearly all that the patterns do in texts that it didn't see.
    fresh = [text(5000 + i, things[i % 4]()) for i in range(100)]
    found = personal_data.tagged_spans(fresh, model)
    assert np.mean([set(personal_data.pattern_spans(t)[0]) == set(f) for t, f in zip(fresh, found, strict=True)]) > 0.8
    assert personal_data.fit_tagger(documents(["no such thing"])) is None
    assert personal_data.redacted("to a@b.cd now", [(3, 9, "email")]) == "to [email] now"


def components(pairs, nodes):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_connected_components(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (200, 201), (201, 200)]
    links = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    got = {r.node: r.group for r in connected_components(links).collect()}
    want = components(pairs, {x for p in pairs for x in p})
    assert {frozenset(n for n in got if got[n] == g) for g in got.values()} == {
        frozenset(n for n in want if want[n] == g) for g in want.values()}


def test_near_duplicate_groups(documents):
    rng = random.Random(8)
    texts = [some_words(i, rng.randrange(0, 120)) for i in range(150)]
    for i in range(150):
        words = texts[rng.randrange(150)].split()
        if words:
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", texts[0], "two words"]
    docs = documents([*enumerate(texts), (3, texts[3])])
    prints = [fingerprint(t, 4) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = components(pairs, range(len(texts)))
    got = simhash_groups(docs).collect()
    assert len(got) == docs.count()
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id]) for r in got)
    kept = keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values())) and kept.columns == docs.columns
    assert simhash_groups(docs.limit(0)).count() == 0 and keep_one_per_group(docs.limit(0)).count() == 0


def test_no_text_is_lost_where_texts_share_an_id(documents):
    a, b = some_words(1, 60), some_words(2, 60)
    kept = keep_one_per_group(documents([(2, b), (5, a), (5, b), (7, a), (None, a), (None, "alone here"), (2, b)]))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(2, b), (5, a), (None, "alone here")], key=str)


def test_search_plans_lose_no_link(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = centres[rng.integers(0, 40, 400)]
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))
    fps = np.unique(np.concatenate((centres, near)))
    for total in (10**3, 10**7, 10**10):  # larger tables get wider parts and more probes
        plan = plan_search(fps, total, 4)
        assert sum(t + 1 for _, t in plan) == 5
    table = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    for block in (20_000, 7):  # with and without crowded values cut into blocks
        links = {(r.a, r.b) for r in fingerprint_links(table, 4, block=block).collect()}
        at = {int(x): i for i, x in enumerate(fps.view(np.int64))}
        want = [(i, j) for i in range(len(fps)) for j in range(i) if int(fps[i] ^ fps[j]).bit_count() <= 4]
        assert components([(at[a], at[b]) for a, b in links], range(len(fps))) == components(want, range(len(fps)))


def test_recurring_passages(documents):
    shared, near = some_words(1, 55), some_words(2, 120).split()
    changed = " ".join([*near[:60], "other", *near[61:]])
    texts = [f"{some_words(10 + i, 80)} {shared} {some_words(40 + i, 70)}" for i in range(12)]
    texts += [" ".join(near), f"{some_words(77, 30)} {changed}", some_words(78, 300), None, "", shared[:200], f"{shared} {shared}"]
    docs = documents([*enumerate(texts), (12, texts[12]), (None, texts[0])])
    got = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(got) == {*range(1, 12), 13, 18}
    assert all((got[i].first_word, got[i].last_word, got[i].other_id, got[i].similarity) == (80, 134, 0, 1.0) for i in range(1, 12))
    assert (got[13].first_word, got[13].last_word, got[13].other_id) == (30, 149, 12) and 0.8 <= got[13].similarity < 1
    assert repeated_passages(docs.limit(0)).count() == 0


def test_recurring_passages_beside_a_looser_variant(documents):
    rows, n = [], 40
    for i in range(n):
        passage = some_words(5000 + i, 50).split()
        looser = passage.copy()
        looser[17], looser[33] = "changed", "words"
        for at, words in ((i, looser), (100 + i, passage), (200 + i, passage)):
            rows.append((at, " ".join([some_words(6000 + at, 60), *words, some_words(7000 + at, 60)])))
    got = {(r.doc_id, r.other_id, r.first_word, r.last_word) for r in repeated_passages(documents(rows)).collect()}
    assert got == {(200 + i, 100 + i, 60, 109) for i in range(n)}


def test_near_copies_whose_parts_stand_in_earlier_documents(documents):
    """Two near copies find each other where earlier documents hold all their shorter runs, but no whole passage."""
    rows = []
    for i in range(40):
        passage = some_words(7000 + i, 60).split()
        near = [*passage[:29], "other", *passage[30:]]
        for at, words in ((i, passage[:40]), (100 + i, passage[20:]), (200 + i, passage), (300 + i, near)):
            rows.append((at, " ".join([some_words(9000 + at, 60), *words, some_words(9500 + at, 60)])))
    got = {(r.doc_id, r.other_id) for r in repeated_passages(documents(rows)).collect()}
    assert got == {(300 + i, 200 + i) for i in range(40)}


def test_archive_derivatives(spark):
    # An invented page with markup that real pages get wrong.
    page = "<html lang=de><head><title>A &amp; B</title></head><body><script>x('<p>')</script><p>Grüße<br>dort <a href='/x?a=1&amp;b'>hin</a><p>2 &lt; 3"
    payload = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\nX-A: b\r\n\r\n" + page.encode("latin-1")
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2026-01-05T00:00:00Z", "WARC-Block-Digest": "sha1:GIVEN"}
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [(headers, payload), ({**headers, "WARC-Record-ID": "<urn:uuid:2>"}, image), (None, None), ({"WARC-Type": "request"}, b"GET /")]
    got = build_derivatives(spark.createDataFrame(rows, "headers map<string,string>, payload binary")).collect()
    by = {(r.record_type, r.refers_to): r for r in got}
    meta, text = by["metadata", "<urn:uuid:1>"], by["conversion", "<urn:uuid:1>"]
    assert bytes(text.payload).decode() == "Grüße\ndort hin\n2 < 3"
    facts = json.loads(bytes(meta.payload))
    assert (facts["title"], facts["language"], facts["links"], facts["status"]) == ("A & B", "de", ["/x?a=1&b"], 200)
    assert facts["conversion"] == text.record_id and facts["source_block_digest"] == "sha1:GIVEN" and ["X-A", "b"] in facts["http_headers"]
    assert text.headers["WARC-Target-URI"] == "http://a.example/" and text.headers["WARC-Block-Digest"] == digest(bytes(text.payload))
    assert ("conversion", "<urn:uuid:2>") not in by and len(got) == 4
    file = b"".join(to_warc(r.headers, bytes(r.payload)) for r in got)
    assert list(from_warc(file)) == [(r.headers, bytes(r.payload)) for r in got]


def test_archive_derivatives_of_a_compressed_response():
    # An invented page, sent compressed and in two chunks.
    data = gzip.compress("<html><title>Grüße</title><p>dort".encode())
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in (data[:20], data[20:])) + b"0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    for body in (chunks, data):
        meta, text = derive({"WARC-Record-ID": "<urn:uuid:1>"}, head + body)
        assert json.loads(meta[2])["title"] == "Grüße" and text[2].decode().endswith("dort")


def test_archive_derivatives_keep_what_the_source_says():
    headers = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-IP-Address": "192.0.2.1", "WARC-Block-Digest": "sha1:GIVEN"}
    meta, text = derive(headers, b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\nhello")
    assert json.loads(meta[2])["warc_headers"] == headers
    assert text[1]["WARC-Source-Block-Digest"] == "sha1:GIVEN" and text[1]["WARC-Source-Payload-Digest"] == digest(b"hello")


def test_page_text_without_closed_head():
    assert readable_text("<head><title>T</title><meta charset=utf-8><body><p>Hello") == "Hello"
    assert readable_text("<title>T</title><style>p{}</style>Hello <b>you</b>") == "Hello you"
