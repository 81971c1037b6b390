"""Text clean-up of free-text ticket fields."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.bind import bound

# Separator between a form label and its value: optional blanks, one of ':', '_'
# or '-', optional blanks.
_SEP = r"\s*[:_-]\s*"

# Templated description forms, tried in order: a labelled block ending at
# "please provide", the labelled rest of the text, each for the labels
# "description", "desc" and "issue", then a leading "issue -" line.
DESCRIPTION_PATTERNS = (
    rf"description{_SEP}(.*?)\bplease\s*provide{_SEP}",
    rf"description{_SEP}(.*)$",
    rf"\bdesc{_SEP}(.*?)\bplease\s*provide{_SEP}",
    rf"\bdesc{_SEP}(.*)$",
    rf"\bissue{_SEP}(.*?)\bplease\s*provide{_SEP}",
    rf"\bissue{_SEP}(.*)$",
    r"^issue\s*-\s*(.+)$",
)


# All characters with the Unicode property White_Space.
_BLANKS = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_blank(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Unicode, line ends too)."""
    # Trimming a set of characters walks through the whole text, so it is left to texts that
    # may need it: no character from '!' to '~' is blank.
    last = F.substring(c, -1, 1)
    return F.when((c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f"), c).otherwise(F.btrim(c, F.lit(_BLANKS)))


def normalize_whitespace(c: Column) -> Column:
    """Canonical blanks: U+3000 to space, CR LF and CR to LF, runs of spaces/tabs to
    one space, no blanks after a line end, stripped. Idempotent; null stays null."""
    x = F.replace(c, F.lit("\u3000"), F.lit(" "))
    x = F.replace(F.replace(x, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    # Single spaces stay as they are and need no replacement.
    x = F.regexp_replace(x, " [ \t]+|\t[ \t]*", " ")
    # After the previous step a line end is followed by at most one space.
    x = F.replace(x, F.lit("\n "), F.lit("\n"))
    return bound(x, strip_blank)


# Lines of a form that has its label and its text on lines of their own.
_LABEL_LINE = r"(?iU)^description\s*[:_-]?\s*$"
_STOP_LINE = r"(?iU)^please\s*provide\s*([:_-]|$)"


def _text_below_label(t: Column) -> Column:
    """What stands below a line 'description', up to a line 'please provide' or the end.

    Text on the label's own line needs no rule here: the labelled forms take it first."""

    def first(lines: Column, pattern: str) -> Column:
        return F.array_position(F.transform(lines, lambda line: line.rlike(pattern)), True)

    def below(lines: Column) -> Column:
        label = first(lines, _LABEL_LINE)
        return F.when(label > 0, F.slice(lines, label + 1, F.size(lines))).otherwise(F.array().cast("array<string>"))

    def above(lines: Column) -> Column:
        stop = first(lines, _STOP_LINE)
        return F.when(stop > 0, F.slice(lines, F.lit(1), stop - 1)).otherwise(lines)

    lines = F.transform(F.split(t, "\n"), strip_blank)
    block = bound(bound(lines, below), above)
    return normalize_whitespace(F.array_join(F.filter(block, lambda x: (x != "") & ~x.rlike(_LABEL_LINE)), " "))


# Characters that match an ASCII letter case-insensitively in Unicode mode but do not
# lower-case to it, with the letter they stand for.
_CASE_FOLD_FROM = "İıſK"
_CASE_FOLD_TO = "iisk"


def folded_lower(c: Column) -> Column:
    """Lower case with the few non-ASCII letters that match ASCII letters folded, so a
    plain ``contains`` of an ASCII word is a safe pre-test for a case-insensitive regex."""
    # Letters are looked up one by one, which plain ASCII texts don't need.
    return bound(c, lambda x: F.lower(
        F.when(F.octet_length(x) > F.length(x), F.translate(x, _CASE_FOLD_FROM, _CASE_FOLD_TO)).otherwise(x)))


# The words each form needs before its regex can match (the cheap pre-test).
_PATTERN_WORDS = (("description", "provide"), ("description",), ("desc", "provide"), ("desc",), ("issue", "provide"),
                  ("issue",), ("issue",))


def extract_description(description: Column) -> Column:
    """The problem statement of a templated ticket description.

    The first form in DESCRIPTION_PATTERNS whose normalised capture is non-empty
    wins; else the lines between a 'description' label line and a 'please provide'
    line; else the whole normalised text. Null or blank input gives ''.
    """

    def from_text(t: Column) -> Column:
        def from_forms(low: Column) -> Column:
            def form(pattern: str, words: tuple[str, ...]) -> Column:
                # A part of normalised text only needs its ends stripped.
                found = bound(F.regexp_extract(t, f"(?isU){pattern}", 1), lambda x: F.nullif(strip_blank(x), F.lit("")))
                return F.when(reduce(and_, [low.contains(w) for w in words]), found)

            candidates = [form(p, words) for p, words in zip(DESCRIPTION_PATTERNS, _PATTERN_WORDS)]
            line_rule = F.when(low.contains("description"), F.nullif(_text_below_label(t), F.lit("")))
            return F.coalesce(*candidates, line_rule, t)

        return F.when(t.isNull() | (t == ""), F.lit("")).otherwise(bound(folded_lower(t), from_forms))

    # Both are read many times, and conditions would work them out again each time.
    return bound(normalize_whitespace(description), from_text)
