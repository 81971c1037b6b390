"""Description clean-up and extraction on hand-made texts with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from deskpulse.functions.text import extract_description, normalize_whitespace, strip_blank

CLEANED = [
    ("a\t b\r\n  c\rd", "a b\nc\nd"),
    ("\u3000x\u3000\u3000y \n", "x y"),
    ("  ", ""),
    (None, None),
]
# Made-up ticket forms: (description, problem statement).
EXTRACTED = [
    (None, ""),
    (" \n ", ""),
    ("Description: screen is blank Please provide: user id", "screen is blank"),
    ("Name: x\nDESCRIPTION - printer\njams daily", "printer\njams daily"),
    ("desc: slow login please  provide - time", "slow login"),
    ("Issue - cannot export", "cannot export"),
    ("Description: Please provide: id", "Please provide: id"),
    ("Printer is on fire", "Printer is on fire"),
    ("Description\nline one\n\nline two\nPlease provide\nname", "line one line two"),
    ("please provide\nDescription\nDescription\nonly this\nplease  provide: id\nno more", "only this"),
    ("Description\nplease provide", "Description\nplease provide"),
    ("see\ndescription\nto the end\nplease provided", "to the end please provided"),
]


def _results(spark, texts, expression):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r.x for r in rows.select("i", expression(F.col("t")).alias("x")).orderBy("i").collect()]


def test_white_space(spark):
    assert _results(spark, [t for t, _ in CLEANED], normalize_whitespace) == [w for _, w in CLEANED]


@pytest.mark.parametrize("case", range(len(EXTRACTED)))
def test_problem_statement(spark, case):
    text, want = EXTRACTED[case]
    assert _results(spark, [text], extract_description) == [want]


def test_blanks_of_any_kind_are_stripped(spark):
    blanks = ["", " ", "\t\n", "\x85", "\u00a0", "\u2003", "\u3000 "]
    texts = [None, *blanks, *(f"{a}{x}{b}" for a in blanks for b in blanks for x in ("a", "a b", "\u00e9\u3000!", "~"))]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_blank(F.col("t"))).collect()
    assert all(found == (t and t.strip()) for t, found in rows)
