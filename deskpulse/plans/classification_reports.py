"""Classification tables: text clean-up, rule loading, rule hits, the pick and its quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions import sla as S
from deskpulse.functions.text import extract_description, normalize_whitespace
from deskpulse.operators import changes as CH
from deskpulse.operators import classify as CL
from deskpulse.operators import rule_coverage as RC
from deskpulse.plans.pipeline import TicketPipeline, pipeline
from deskpulse.session import run_dir
from deskpulse.sources import rules as RU


def whitespace_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = pipeline(spark, data_dir).extract.select("row_num", "description").dropDuplicates(["row_num"])
    return ex.select("row_num", normalize_whitespace(F.col("description")).alias("normalized"))


def description_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = pipeline(spark, data_dir).extract.select("row_num", "description").dropDuplicates(["row_num"])
    return ex.select("row_num", extract_description(F.col("description")).alias("desc_extract"))


def classification_input_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).classification_rows


def rule_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.rules_frame(spark, pipeline(spark, data_dir).rule_set.rules)


def rule_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded rules as rule-sheet rows (compiled regex in the pattern column), also
    written as a CSV file below the shared folder."""
    path = f"{run_dir(spark, 'exports')}/rule_sheet_csv"
    return RU.write_rule_sheet(spark, pipeline(spark, data_dir).rule_set.rules, path)


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.rule_hits(pipeline(spark, data_dir).classified)


def category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.category_scores(pipeline(spark, data_dir).classified)


def category_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).classified.select("row_num", "category", "confidence", "match_debug")


def classification_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).classified.select("row_num", "reason")


def coverage(classified: DataFrame) -> DataFrame:
    return classified.groupBy("category").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "category")


def class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage(pipeline(spark, data_dir).classified)


def quality(classified: DataFrame) -> DataFrame:
    """Share of 'Others' and of HIGH / LOW confidence, with the 20 per cent alarm."""
    agg = classified.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("category") == "Others").alias("others"),
        F.count_if(F.col("confidence") == "HIGH").alias("high"),
        F.count_if(F.col("confidence") == "LOW").alias("low"),
    )

    def pct(c: str):
        return S.half_even(F.when(F.col("total") > 0, F.col(c) * 100.0 / F.col("total")).otherwise(0.0), 1)

    return agg.select(
        "total", "others", pct("others").alias("others_pct"), "high", pct("high").alias("high_pct"),
        "low", pct("low").alias("low_pct"),
        F.coalesce(F.try_divide("others", "total") > 0.20, F.lit(False)).alias("others_alarm"),
    )


def class_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality(pipeline(spark, data_dir).classified)


def merge_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).merged.select("data_year", "incident_id", "category", "reason", "confidence")


def match_rate(merged: DataFrame) -> DataFrame:
    """Share of tickets that found a classification."""
    return merged.agg(F.count(F.lit(1)).alias("tickets"), F.count_if("classified").alias("matched")).withColumn(
        "match_rate", F.when(F.col("tickets") > 0, F.col("matched") / F.col("tickets")))


def merge_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, tickets with a classification, and their ratio."""
    return match_rate(pipeline(spark, data_dir).merged)


def classification_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule, the rows it hits and those whose category hangs on it: rules to retire."""
    p = pipeline(spark, data_dir)
    return RC.rule_coverage(p.classified, p.rule_set)


def new_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common phrases of tickets that no rule could place: material for new rules."""
    p = pipeline(spark, data_dir)
    return RC.rule_candidates(p.classified, p.stop_words)


def compare_rule_sheets(p: TicketPipeline, edited: DataFrame, out_dir: str) -> DataFrame:
    """What an edited rule sheet would change, before it goes live: rows per pair of present
    and new category. The rows that move are written to ``out_dir``/moved_rows.

    The second-chance rules and the tie-break order stay as they are."""
    fallback, order, lexicon = (p.table(t) for t in ("fallback_rules", "category_order", "cue_lexicon"))
    new_rules = RU.load_rule_set(edited, fallback, order, lexicon)
    path = f"{out_dir}/compared_rows"
    CH.classify_twice(p.classification_rows, p.rule_set, new_rules).write.parquet(path)
    both = p.spark.read.parquet(path)
    both.where("category_1 <> category_2").write.parquet(f"{out_dir}/moved_rows")
    return CH.moved_categories(both)
