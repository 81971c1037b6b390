"""Pipeline stages on tables with columns of their own that clash, or without optional ones."""

import corpus_pipeline

SHARED = "this line stands in many documents"


def test_line_stage_keeps_clashing_columns_and_needs_no_length(spark):
    rows = [(i, f"{SHARED}\nline {i} alone", 7, i) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, n_dropped int")
    got = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    want = [(i, f"line {i} alone" if i < 3 else f"{SHARED}\nline 3 alone", 7, i) for i in range(4)]
    assert sorted(map(tuple, got.collect())) == want


def test_line_stage_updates_the_length(spark):
    docs = spark.createDataFrame([(i, f"{SHARED}\nx{i}", 99) for i in range(3)], "doc_id long, text string, n_chars long")
    assert sorted(r.n_chars for r in corpus_pipeline.without_repeated_lines(spark, docs, "").collect()) == [2, 2, 99]
