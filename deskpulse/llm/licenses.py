"""Find license notices by diagonal voting on word k-grams.

Every run of k words of a document is hashed and joined to the positions where
the license templates have the same run. Matches of one copied passage share the
same offset between document and template, so they are counted per diagonal;
neighbouring diagonals (a word added or lost) are merged, and a span is accepted
when its k-grams cover enough of the template's words, so a replaced word costs
little more than itself. Notices of related licenses differ in a word or two: of
overlapping spans only the one with most words found stays.

Phrases that must stand word by word are templates of a single k-gram, with k set to
their length: one vote covers them, and their diagonals are never merged.

Scale: the templates are constants of this module, so their positions are a small
broadcast table of fixed size; documents are scanned once and only matching
positions are shuffled.

Defined cases: null and wordless texts have no labels and score 0; repeated rows
get equal results; extra columns are not carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.columns import PLAIN_WORD, ROW_KEY, ascii_lower, gram_hashes, let, with_row_key, words

# Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Customary notices by label: what projects put into files to state their terms.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
for _code, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES += [
        (f"cc-{_code.lower()}", f"This work is licensed under a Creative Commons {_name} 4.0 International License."),
        (f"cc-{_code.lower()}", f"Licensed under the Creative Commons {_name} 4.0 International License."),
        (f"cc-{_code.lower()}", f"Licensed under CC {_code} 4.0."),
        (f"cc-{_code.lower()}", f"Licensed under the CC {_code} 4.0 license."),
    ]

NOTICE_GRAM = 3


def _tokens(text: Column) -> Column:
    return words(ascii_lower(text), PLAIN_WORD)


def _grams(tokens: Column, lengths: list[int]) -> Column:
    """(``at``, ``gram``) of every run of each of the given numbers of words."""

    def of(hashes: Column) -> Column:
        return F.flatten(
            F.array(
                *[
                    F.transform(gram_hashes(hashes, k), lambda g, i: F.struct(i.alias("at"), g.alias("gram")))
                    for k in lengths
                ]
            )
        )

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), of)


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]]) -> tuple[DataFrame, list[int]]:
    """Where each template has which k-gram, and the values of k in use."""
    rows = [(label, text, len(text.split()), True) for text, label in phrases.items()]
    rows += [(label, text, NOTICE_GRAM, False) for label, text in notices]
    lengths = sorted({k for _, _, k, _ in rows})
    table = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "template int, label string, text string, k int, phrase boolean"
    ).withColumn("_words", _tokens(F.col("text")))
    size = (F.size("_words") - F.col("k") + 1).alias("grams")
    placed = [
        table.where(F.col("k") == k).select("template", "label", "phrase", "k", size, F.explode(_grams(F.col("_words"), [k])).alias("g"))
        for k in lengths
    ]
    whole = placed[0]
    for more in placed[1:]:
        whole = whole.unionByName(more)
    return whole.select("template", "label", "phrase", "k", "grams", F.col("g.at").alias("place"), "g.gram"), lengths


def license_spans(
    docs: DataFrame, phrases: dict[str, str], notices: list[tuple[str, str]], drift: int = 3, min_cover: float = 0.8
) -> DataFrame:
    """Accepted spans of ``docs`` (row key, ``text``): ``label``, ``phrase``, ``first`` and
    ``last`` word, and ``cover``, the share of the template's (or, if longer, the span's) words found in k-grams.

    A diagonal is the word at which the template would start. Votes are summed per
    diagonal first; diagonals within ``drift`` of the one before join its span.
    """
    places, lengths = template_positions(docs.sparkSession, phrases, notices)
    matches = (
        docs.select(*ROW_KEY, F.explode(_grams(_tokens(F.col("text")), lengths)).alias("g"))
        .select(*ROW_KEY, "g.at", "g.gram")
        .join(F.broadcast(places), "gram")
    )
    template = ["template", "label", "phrase", "k", "grams"]
    votes = matches.groupBy(*ROW_KEY, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    along = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(drift)
    merged = (
        votes.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*ROW_KEY, *template, "span")
        .agg(
            F.flatten(F.collect_list("places")).alias("places"),
            F.min("first").alias("first"),
            (F.max("last") + F.col("k") - 1).alias("last"),
        )
    )
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("k") - 1)))
    found = F.size(F.array_distinct(covered))
    # Added words count against a span as missing ones do.
    cover = found / F.greatest(F.col("grams") + F.col("k") - 1, F.col("last") - F.col("first") + 1)
    spans = merged.select(*ROW_KEY, F.struct("label", "phrase", "first", "last", found.alias("found"), cover.alias("cover")).alias("span"))
    each = spans.where(F.col("span.cover") >= min_cover).groupBy(*ROW_KEY).agg(F.collect_list("span").alias("all"))

    def outdone(s: Column) -> Column:
        return ~s["phrase"] & F.exists(
            "all",
            lambda x: ~x["phrase"]
            & (x["first"] <= s["last"])
            & (x["last"] >= s["first"])
            & (F.struct(x["found"], x["cover"]) > F.struct(s["found"], s["cover"])),
        )

    best = each.select(*ROW_KEY, F.explode(F.filter("all", lambda s: ~outdone(s))).alias("span"))
    return best.select(*ROW_KEY, "span.label", "span.phrase", "span.first", "span.last", "span.cover")


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, notices: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_phrases``, ``first_word`` and ``last_word`` (of
    phrase starts), ``phrase_labels`` and ``labels`` (sorted arrays) and ``score``, the best
    cover of any template (0 without a span)."""
    rows = with_row_key(docs.select("doc_id", "text"), "doc_id", "text")
    at = F.when(F.col("phrase"), F.col("first"))
    found = (
        license_spans(rows, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
        .groupBy(*ROW_KEY)
        .agg(
            F.size(F.collect_set(at)).alias("n_phrases"),
            F.min(at).alias("first_word"),
            F.max(at).alias("last_word"),
            F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("phrase_labels"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.max("cover").alias("score"),
        )
    )
    none = F.array().cast("array<string>")
    sized = rows.select("doc_id", *ROW_KEY, F.size(_tokens(F.col("text"))).cast("long").alias("n_words"))
    return sized.join(found, ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
