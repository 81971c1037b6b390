"""Rule-based ticket classification.

Every rule is a literal regular expression, so Spark compiles each pattern once
per task and evaluates all of them inside one projection. Scoring, the fallback
rules, the winner pick and the reason are array expressions on the row's own
hits: classification needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.functions.bind import bound
from deskpulse.functions.dates import epoch_micros, parse_reported
from deskpulse.functions.text import extract_description, folded_lower, strip_blank
from deskpulse.sources.rules import OTHERS, PatternLabel, Rule, RuleSet

# Matching semantics of every rule: case-insensitive, Unicode word characters and
# boundaries, '.' stops only at '\n'.
REGEX_FLAGS = "(?iUd)"
# Rules per generated projection; keeps each generated method small.
RULE_CHUNK = 100
EMPTY_REASON = "Low confidence / ambiguous: empty description."

# Date columns that decide which line of a duplicate group is classified, most
# recent first.
RECENCY_ORDER = ("last_modified_at", "actual_resolved_at", "closed_at", "last_resolved_at",
                 "reported_at", "actual_reported_at", "reopened_at")
_LONG_MAX = 9223372036854775807


def with_description_extract(extract: DataFrame) -> DataFrame:
    return extract.withColumn("desc_extract", extract_description(F.col("description")))


def recency_keys() -> list[Column]:
    """Sort keys (ascending = preferred) for RECENCY_ORDER: each date descending, nulls last."""
    return [F.coalesce(-epoch_micros(F.col(c)), F.lit(_LONG_MAX)).alias(f"_k{i}")
            for i, c in enumerate(RECENCY_ORDER)]


def classification_rows(extract: DataFrame) -> DataFrame:
    """One row per (service request, ticket, extracted text), nulls equal to nulls:
    the line with the most recent dates (descending, nulls last, in RECENCY_ORDER),
    then the smallest row number.

    A partial min-aggregate over a sort-key struct, so duplicate-heavy groups are
    reduced map-side before the shuffle.
    """
    df = with_description_extract(extract).withColumn("reported_at", parse_reported(F.col("reported_date")))
    return (
        df.groupBy("service_request_id", "incident_id", "desc_extract")
        .agg(F.min(F.struct(*recency_keys(), F.col("row_num"))).alias("_first"))
        .select("_first.row_num", "service_request_id", "incident_id", "desc_extract")
    )


def rule_text(desc_extract: Column) -> Column:
    """The text rules run on: the first 4000 characters, lower-cased."""
    return F.lower(F.substring(F.coalesce(desc_extract, F.lit("")), 1, C.MAX_RULE_TEXT))


def pattern_matches(text: Column, regex: str) -> Column:
    return text.rlike(REGEX_FLAGS + regex)


def _gated(text: Column, folded: Column, rule: Rule) -> Column:
    """The rule's regex, behind its word pre-test when it has one (``contains`` is far
    cheaper than a case-insensitive Unicode regex scan and rejects most texts)."""
    if not rule.gate:
        return pattern_matches(text, rule.regex)
    pretest = None
    for words in rule.gate:
        alt = None
        for w in words:
            c = folded.contains(w)
            alt = c if alt is None else alt & c
        pretest = alt if pretest is None else pretest | alt
    return pretest & pattern_matches(text, rule.regex)


def _hit_array(text: Column, rules: list[Rule]) -> Column:
    if not rules:
        return F.array().cast("array<struct<sheet_row:int,category:string,score:int,cue:string>>")
    # Every rule's pre-test reads the folded text; it is worked out once per row.
    return bound(folded_lower(text), lambda folded: _hits(text, folded, rules))


def _hits(text: Column, folded: Column, rules: list[Rule]) -> Column:
    chunks = []
    for i in range(0, len(rules), RULE_CHUNK):
        part = [
            F.when(_gated(text, folded, r),
                   F.struct(F.lit(r.sheet_row).alias("sheet_row"), F.lit(r.category).alias("category"),
                            F.lit(r.score).alias("score"), F.lit(r.cue).alias("cue")))
            for r in rules[i:i + RULE_CHUNK]
        ]
        chunks.append(F.filter(F.array(*part), lambda h: h.isNotNull()))
    return chunks[0] if len(chunks) == 1 else F.concat(*chunks)


def _fallback_array(text: Column, fallback: list[PatternLabel]) -> Column:
    if not fallback:
        return F.array().cast("array<struct<category:string,points:int>>")
    return F.filter(F.array(*[
        F.when(pattern_matches(text, f.regex), F.struct(F.lit(f.label).alias("category"),
                                                  F.lit(f.points).alias("points")))
        for f in fallback
    ]), lambda h: h.isNotNull())


def category_sums(hits: Column, weight: str) -> Column:
    """Per distinct category (first-appearance order): the sum of the hit weights."""

    def sums(found: Column) -> Column:
        cats = F.array_distinct(F.transform(found, lambda h: h["category"]))
        return F.transform(cats, lambda c: F.struct(
            c.alias("category"),
            F.aggregate(F.filter(found, lambda h: h["category"] == c), F.lit(0).cast("long"),
                        lambda acc, h: acc + h[weight].cast("long")).alias("score"),
        ))

    # Hits that are still to be searched for would be searched for again for every category.
    return bound(hits, sums)


def _lexicon_labels(text: Column, lexicon: list[PatternLabel]) -> Column:
    if not lexicon:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(pattern_matches(text, x.regex), F.lit(x.label)) for x in lexicon]),
                    lambda v: v.isNotNull())


def _cap_tokens(s: Column, n: int) -> Column:
    def capped(text: Column) -> Column:
        return bound(F.split(strip_blank(text), r"(?U)\s+"), lambda tokens: F.when(
            F.size(tokens) > n, F.array_join(F.slice(tokens, 1, n), " ")).otherwise(text))

    return bound(s, capped)


def tie_ranking(rule_set: RuleSet) -> Callable[[Column], Column]:
    """Maps a (category, score) to a struct that sorts the winner first: highest score,
    then the category's place in the tie-break order, then its name."""
    rank = rule_set.tie_rank()
    known = F.create_map(*[x for c, i in rank.items() for x in (F.lit(c), F.lit(i))]) if rank else None
    unknown = F.lit(len(rank) + 1)

    def entry(s: Column) -> Column:
        place = unknown if known is None else F.coalesce(F.try_element_at(known, s["category"]), unknown)
        return F.struct((-s["score"]).alias("neg"), place.alias("rnk"), s["category"].alias("category"),
                        s["score"].alias("score"))

    return entry


def classify(rows: DataFrame, rule_set: RuleSet, text_col: str = "desc_extract") -> DataFrame:
    """Add rule hits, category scores, the picked category with confidence,
    the top-three debug string and the reason to classification rows."""
    text = rule_text(F.col(text_col))
    df = rows.withColumn("_text", text).withColumn(
        "hits", F.when(F.col("_text") == "", _hit_array(F.lit(""), [])).otherwise(_hit_array(F.col("_text"), rule_set.rules)))
    primary = F.filter(category_sums(F.col("hits"), "score"), lambda s: s["score"] > 0)
    df = df.withColumn("_primary", primary)
    fallback = F.filter(category_sums(_fallback_array(F.col("_text"), rule_set.fallback), "points"),
                        lambda s: s["score"] > 0)
    df = df.withColumns({
        "from_fallback": F.size("_primary") == 0,
        "scores": F.when(F.col("_text") == "", F.array().cast("array<struct<category:string,score:bigint>>"))
        .when(F.size("_primary") > 0, F.col("_primary")).otherwise(fallback),
    })

    df = df.withColumn("_ranked", F.array_sort(F.transform("scores", tie_ranking(rule_set))))
    winner = F.try_element_at(F.col("_ranked"), F.lit(1))
    df = df.withColumns({
        "category": F.when(F.size("_ranked") > 0, winner["category"]).otherwise(F.lit(OTHERS)),
        "_win_score": F.when(F.size("_ranked") > 0, winner["score"]).otherwise(F.lit(0)),
        "match_debug": F.array_join(F.transform(F.slice("_ranked", 1, 3), lambda s: F.concat(
            s["category"], F.lit(":"), s["score"].cast("string"))), "; "),
    })
    df = df.withColumn(
        "confidence",
        F.when(F.col("_win_score") >= C.CONFIDENCE_HIGH, F.lit("HIGH"))
        .when(F.col("_win_score") >= C.CONFIDENCE_MEDIUM, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW")),
    )
    cues = F.slice(F.array_distinct(F.transform(
        F.filter("hits", lambda h: h["category"] == F.col("category")), lambda h: h["cue"])), 1, C.MAX_REASON_CUES)
    cues = bound(cues, lambda own: F.when(F.size(own) > 0, own).otherwise(
        F.slice(_lexicon_labels(F.col("_text"), rule_set.lexicon), 1, C.MAX_REASON_CUES)))
    reason = F.concat(F.lit("Matched "), F.col("category"), F.lit(" using cues: "),
                      F.array_join(cues, ", "), F.lit("."))
    empty = F.col("_text") == ""
    df = df.withColumns({
        "reason": F.when(empty, F.lit(EMPTY_REASON)).otherwise(_cap_tokens(reason, C.MAX_REASON_TOKENS)),
        "match_debug": F.when(empty, F.lit("")).otherwise(F.col("match_debug")),
    })
    return df.drop("_text", "_primary", "_ranked", "_win_score")


def rule_hits(classified: DataFrame) -> DataFrame:
    """One row per (row, matching rule)."""
    return classified.select("row_num", F.explode("hits").alias("h")).select(
        "row_num", "h.sheet_row", "h.category", "h.score")


def category_scores(classified: DataFrame) -> DataFrame:
    """One row per (row, scoring category), flagged when the scores come from the fallback rules."""
    return classified.select("row_num", "from_fallback", F.explode("scores").alias("s")).select(
        "row_num", "s.category", F.col("s.score").alias("score"), "from_fallback")
