"""Find benchmark passages in training documents by winnowing.

A benchmark item contributes every window of ``window`` consecutive words (a
shorter item is one window of its own length). Of the k-word hashes in a span of
``window`` words the smallest is kept as fingerprint. Both sides choose by the
same rule, so two texts that share a window share a fingerprint inside it: the
join on fingerprints misses no window, and looks at a fraction of the positions.
Hits are then extended: the windows around each shared fingerprint are compared
word by word with the items' windows.

Scale: everything is a built-in expression. Documents shuffle only the positions
that the (usually broadcast) benchmark fingerprints leave, and texts are read
again only for documents with a hit. Items sharing a window are listed once per
window, so common passages don't multiply rows.

Defined cases: null and wordless texts contain nothing; repeated documents get
equal results; items without ``item_id`` mark words but are not listed; an empty
benchmark marks nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.columns import (
    PLAIN_WORD,
    ROW_KEY,
    ascii_lower,
    gram_hashes,
    let,
    packed,
    positions,
    unpacked,
    with_row_key,
    words,
)


def plain_words(text: Column) -> Column:
    return words(ascii_lower(text), PLAIN_WORD)


def winnowed(tokens: Column, window: int) -> Column:
    """Array of (``at``, ``gram``): the k-word hashes that are smallest in some span of ``window`` words."""
    k = (window + 1) // 2
    spans = window - k + 1

    def chosen(grams: Column) -> Column:
        lows = F.transform(
            positions(F.size(grams) - (spans - 1)),
            lambda i: F.least(*[F.get(grams, i + j) for j in range(spans)]) if spans > 1 else F.get(grams, i),
        )

        def picked(low: Column) -> Column:
            def is_low(i: Column) -> Column:
                around = [F.get(low, i - j) for j in range(spans)]
                return (F.greatest(*around) if spans > 1 else around[0]) == F.get(grams, i)

            at = F.filter(positions(F.size(grams)), is_low)
            return F.transform(at, lambda i: F.struct(i.alias("at"), F.get(grams, i).alias("gram")))

        return let(lows, picked)

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: let(gram_hashes(h, k), chosen))


def _windows(tokens: Column, starts: Column, length: int) -> Column:
    return F.transform(
        starts,
        lambda s: F.struct(s.alias("start"), F.array_join(F.slice(tokens, s + 1, F.lit(length)), " ").alias("window")),
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per distinct row of ``docs`` with a hit: its row key, ``n_hit`` words inside
    occurring windows and ``items``, the sorted ids (as text) of the items they are from."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("tokens"))
    items = items.where(F.size("tokens") > 0).withColumn("length", F.least(F.size("tokens"), F.lit(window)))
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    texts = with_row_key(docs.select("doc_id", "text"), "doc_id", "text").drop("doc_id")
    found = [_hits_of_length(texts, items.where(F.col("length") == n), n) for n in lengths]
    if not found:
        return texts.limit(0).select(*ROW_KEY, F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    hits = reduce(DataFrame.unionByName, found).groupBy(*ROW_KEY).agg(
        F.flatten(F.collect_list("covered")).alias("covered"), F.flatten(F.collect_list("items")).alias("items")
    )
    return hits.select(
        *ROW_KEY,
        F.size(F.array_distinct("covered")).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
    )


def _hits_of_length(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Hits of windows of one length: ``covered`` word positions and ``items`` per row key."""
    k = (length + 1) // 2
    tokens = F.col("tokens")
    prints = items.select(F.explode(winnowed(tokens, length)).alias("p")).select("p.gram").distinct()
    passages = (
        items.select("item", F.explode(_windows(tokens, positions(F.size(tokens) - (length - 1)), length)).alias("w"))
        .groupBy("w.window")
        .agg(F.collect_set("item").alias("items"))
    )
    seeds = (
        texts.select(*ROW_KEY, F.explode(winnowed(plain_words(F.col("text")), length)).alias("p"))
        .select(*ROW_KEY, "p.at", "p.gram")
        .join(prints, "gram", "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("at").alias("seeds"))
    )
    reach = length - k

    def around(n: Column) -> Column:
        near = F.transform(
            F.col("seeds"), lambda p: F.sequence(F.greatest(p - reach, F.lit(0)), F.least(p, n - length))
        )
        return F.array_distinct(F.flatten(near))

    opened = texts.dropDuplicates(ROW_KEY).join(seeds, ROW_KEY)
    candidates = opened.select(
        *ROW_KEY, F.explode(let(plain_words(F.col("text")), lambda w: _windows(w, around(F.size(w)), length))).alias("w")
    )
    return (
        candidates.select(*ROW_KEY, "w.start", "w.window")
        .join(passages, "window")
        .groupBy(*ROW_KEY)
        .agg(
            F.array_distinct(
                F.flatten(F.transform(F.collect_list("start"), lambda s: F.sequence(s, s + (length - 1))))
            ).alias("covered"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that contain a benchmark window."""
    hits = benchmark_hits(docs, benchmark, window).select(*ROW_KEY)
    rows = packed(docs).withColumns({"doc_id": F.col("_row.doc_id"), "text": F.col("_row.text")})
    keyed = with_row_key(rows, "doc_id", "text").select("_row", *ROW_KEY)
    return unpacked(keyed.join(hits, ROW_KEY, "left_anti"), {})
