"""What each classification rule contributes, and phrases that new rules could use.

A rule decides a row when the row would get another category without it. Every row carries
its rule hits, so the category without one rule follows from the row's own sums: no rule is
matched again. Only where a row's last scoring category hangs on one rule are the
second-chance rules asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.classify import category_sums, pattern_matches, rule_text, tie_ranking
from deskpulse.operators.similarity import terms
from deskpulse.sources.rules import OTHERS, RuleSet

_HIT = "array<struct<source:string,rule_id:int,category:string,points:bigint>>"


def _hit(source: str, rule_id: Column, category: Column, points: Column) -> Column:
    return F.struct(F.lit(source).alias("source"), rule_id.cast("int").alias("rule_id"), category.alias("category"),
                    points.cast("long").alias("points"))


def _second_chance_hits(text: Column, rule_set: RuleSet) -> Column:
    found = [F.when(pattern_matches(text, f.regex), _hit("fallback", F.lit(f.seq), F.lit(f.label), F.lit(f.points)))
             for f in rule_set.fallback]
    return F.array_compact(F.array(*found)) if found else F.array().cast(_HIT)


def _scoring(sums: Column) -> Column:
    return F.filter(sums, lambda s: s["score"] > 0)


def _without(sums: Column, hit: Column) -> Column:
    """The categories that still score when one hit is taken back."""
    return _scoring(F.transform(sums, lambda s: F.struct(
        s["category"].alias("category"),
        (s["score"] - F.when(s["category"] == hit["category"], hit["points"]).otherwise(F.lit(0))).alias("score"))))


def rule_coverage(classified: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Per rule of the sheet and second-chance rule: rows it ``hits``, hits of the
    ``same_category`` as the row's, and ``decisive`` ones. Rules without hits have a row, too.

    Second-chance rules count only on rows where no category scores without them.
    """
    ranked = tie_ranking(rule_set)

    def winner(scores: Column) -> Column:
        return F.coalesce(F.array_min(F.transform(scores, ranked))["category"], F.lit(OTHERS))

    rows = classified.select(
        "category", rule_text(F.col("desc_extract")).alias("text"),
        F.transform("hits", lambda h: _hit("sheet", h["sheet_row"], h["category"], h["score"])).alias("first"))
    rows = rows.withColumn("first_sums", category_sums(F.col("first"), "points"))
    asked = (F.col("text") != "") & (
        (F.size(_scoring(F.col("first_sums"))) == 0)
        | F.exists("first", lambda h: F.size(_without(F.col("first_sums"), h)) == 0))
    rows = rows.withColumn("second", F.when(asked, _second_chance_hits(F.col("text"), rule_set)).otherwise(F.array().cast(_HIT)))
    rows = rows.withColumn("second_sums", category_sums(F.col("second"), "points"))
    placed = F.size(_scoring(F.col("first_sums"))) > 0

    def judged(hit: Column, without: Column) -> Column:
        return F.struct(hit["source"].alias("source"), hit["rule_id"].alias("rule_id"),
                        (hit["category"] == F.col("category")).alias("same"), (winner(without) != F.col("category")).alias("decides"))

    def first_rule(hit: Column) -> Column:
        left = _without(F.col("first_sums"), hit)
        return judged(hit, F.when(F.size(left) > 0, left).otherwise(_scoring(F.col("second_sums"))))

    first = F.transform("first", first_rule)
    second = F.transform(F.when(placed, F.array().cast(_HIT)).otherwise(F.col("second")),
                         lambda hit: judged(hit, _without(F.col("second_sums"), hit)))
    counts = rows.select(F.explode(F.concat(first, second)).alias("h")).groupBy("h.source", "h.rule_id").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if("h.same").alias("same_category"), F.count_if("h.decides").alias("decisive"))
    rules = [("sheet", r.sheet_row, r.category) for r in rule_set.rules]
    rules += [("fallback", f.seq, f.label) for f in rule_set.fallback]
    listed = classified.sparkSession.createDataFrame(rules, "source string, rule_id int, category string")
    return listed.join(counts, ["source", "rule_id"], "left").na.fill(0, ["hits", "same_category", "decisive"])


def rule_candidates(classified: DataFrame, stop_words: list[str], least_rows: int = 2) -> DataFrame:
    """Terms of at least ``least_rows`` unplaced rows, with the share of all their rows that is unplaced.

    Terms too rare among unplaced rows are dropped before those of all other rows are counted.
    """
    each = classified.select((F.col("category") == OTHERS).alias("unplaced"), F.explode(
        F.array_distinct(terms(rule_text(F.col("desc_extract")), stop_words))).alias("term"))
    common = each.where("unplaced").groupBy("term").agg(F.count(F.lit(1)).alias("others_rows")).where(F.col("others_rows") >= least_rows)
    placed = each.where("not unplaced").join(common.select("term"), "term", "left_semi").groupBy("term").count()
    both = common.join(placed, "term", "left").withColumn("all_rows", F.col("others_rows") + F.coalesce("count", F.lit(0)))
    return both.select("term", "others_rows", "all_rows", (F.col("others_rows") / F.col("all_rows")).alias("others_share")).orderBy(
        F.desc("others_share"), F.desc("others_rows"), "term")
