"""Feature, history, risk and report tables over the merged and scored tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.functions import sla as S
from deskpulse.operators.quantiles import exact_quantiles
from deskpulse.operators.ranking import global_rank, top_k
from deskpulse.operators.tickets import join_on_ticket
from deskpulse.plans.pipeline import pipeline

KEY = ("data_year", "incident_id")


def _by_risk() -> list[Column]:
    return [F.desc("breach_risk"), F.asc_nulls_last("incident_id"), F.asc("data_year")]


def ticket_dimension_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).merged.select(
        *KEY, "application", "functional_area", "resolver_team", "category", "report_month")


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).category_history


def severity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).severity_history


def rule_based_breach_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).scored.select(*KEY, "is_open", "urgency_boost", "breach_risk", "risk_level")


def _open(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).open_view


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _open(spark, data_dir).select(*KEY, "tier", "breach_risk")


def tier_count_row(open_view: DataFrame) -> DataFrame:
    r = F.col("breach_risk")
    return open_view.agg(
        F.count(F.lit(1)).alias("open_total"),
        F.count_if(r >= C.HIGH_RISK).alias("high"),
        F.count_if((r >= C.MEDIUM_RISK) & (r < C.HIGH_RISK)).alias("medium"),
        F.count_if(r < C.MEDIUM_RISK).alias("low"),
        F.count_if(F.col("tier") == "AT RISK").alias("at_risk"),
        F.count_if(F.col("tier") == "Already Breached").alias("already_breached"),
        F.count_if(F.col("tier") == "Monitor").alias("monitor"),
    )


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_count_row(_open(spark, data_dir))


def predicted_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    return _open(spark, data_dir).select(*KEY, "predicted_breach_at", "hours_until_breach", "past_due")


def zombies(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("is_zombie")).select(
        *KEY, "ticket_age_hours", "sla_target_hours", "team", "category",
        (F.col("ticket_age_hours") / F.col("sla_target_hours")).alias("age_ratio"))


def zombie_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return zombies(pipeline(spark, data_dir).scored).orderBy(F.desc("ticket_age_hours"), "incident_id")


def open_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    per_cat = _open(spark, data_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("breach_risk").alias("avg_risk"),
        F.count_if(F.col("breach_risk") >= C.HIGH_RISK).alias("high"))
    return per_cat.orderBy(F.desc("avg_risk"), "category").limit(15)


def team_board(open_view: DataFrame) -> DataFrame:
    return open_view.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.count(F.lit(1)).alias("total_open"),
        F.count_if(F.col("tier") == "AT RISK").alias("at_risk"),
        F.count_if(F.col("tier") == "Already Breached").alias("already_breached"),
        F.count_if(F.col("tier") == "Monitor").alias("monitor"),
        S.half_even(F.avg("breach_risk"), 1).alias("avg_risk"),
    ).orderBy(F.desc("at_risk"), "team")


def team_risk_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_board(_open(spark, data_dir))


def alert_summary_rows(open_view: DataFrame, as_of) -> DataFrame:
    counts = tier_count_row(open_view)
    labelled = [("Total Open Tickets", "open_total"), ("AT RISK", "at_risk"),
                ("Already Breached", "already_breached"), ("Monitor", "monitor"), ("Low Risk", "low")]
    entries = [F.struct(F.lit("Report Date").alias("label"), F.lit(as_of.strftime("%Y-%m-%d")).alias("value"))]
    entries += [F.struct(F.lit(lbl).alias("label"), F.col(c).cast("string").alias("value")) for lbl, c in labelled]
    return counts.select(F.inline(F.array(*entries)))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return alert_summary_rows(p.open_view, p.as_of)


def rank_high_risk(scored: DataFrame) -> DataFrame:
    high = scored.where(F.col("breach_risk") >= C.HIGH_RISK)
    return global_rank(high, _by_risk()).select(
        "rank", "incident_id", "data_year", "breach_risk", "risk_level", "severity", "status", "category", "team")


def high_risk_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_high_risk(pipeline(spark, data_dir).scored)


def rank_open(open_view: DataFrame) -> DataFrame:
    return global_rank(open_view, _by_risk()).select(
        "rank", "incident_id", "data_year", "breach_risk", "tier", "ticket_age_hours", "team", "assignee")


def open_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_open(_open(spark, data_dir))


def top5_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five riskiest AT RISK tickets; the five riskiest open ones when none is at risk."""
    open_view = _open(spark, data_dir)
    at_risk = open_view.where(F.col("tier") == "AT RISK")
    candidates = at_risk if at_risk.limit(1).count() > 0 else open_view
    top = top_k(candidates, 5, _by_risk())
    line = F.concat(F.coalesce(F.col("incident_id"), F.lit("")), F.lit(" | "),
                    F.format_string("%.1f", F.col("breach_risk")), F.lit("% | "), F.coalesce(F.col("team"), F.lit("")))
    return top.select(F.col("rank").cast("int"), "incident_id", "breach_risk", "tier", line.alias("line"))


SEVERITY_ORDER = ("S1", "S2", "S3", "S4", C.BREACH_SEVERITY)


def breach_rate_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    order = F.create_map(*[x for i, s in enumerate(SEVERITY_ORDER) for x in (F.lit(s), F.lit(i + 1))])
    m = pipeline(spark, data_dir).merged.where(F.col("severity").isin(*SEVERITY_ORDER))
    return m.groupBy("severity").agg((F.avg("sla_breached") * 100.0).alias("breach_pct")).select(
        F.try_element_at(order, F.col("severity")).alias("ord"), "severity", "breach_pct").orderBy("ord")


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    m = pipeline(spark, data_dir).merged.where(F.col("report_month").isNotNull())
    return m.groupBy("report_month").agg(F.count(F.lit(1)).alias("tickets")).orderBy("report_month")


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _open(spark, data_dir).groupBy("risk_level").agg(F.count(F.lit(1)).alias("tickets"))


def category_rates(merged: DataFrame) -> DataFrame:
    """Per classified category: tickets and unrounded breach percentage."""
    return merged.where(F.col("category") != "Unclassified").groupBy("category").agg(
        F.count(F.lit(1)).alias("tickets"), (F.avg("sla_breached") * 100.0).alias("_pct"))


def category_breach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rates(pipeline(spark, data_dir).merged).select(
        "category", "tickets", S.half_even(F.col("_pct"), 1).alias("breach_pct"))


def top_breach_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = category_rates(pipeline(spark, data_dir).merged)
    return rates.orderBy(F.desc("_pct"), "category").limit(12).select("category", F.col("_pct").alias("breach_pct"))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = pipeline(spark, data_dir).merged
    counts = m.groupBy("category").agg(
        F.count("incident_id").alias("tickets"),
        F.sum("sla_breached").cast("long").alias("breached"),
        S.half_even(F.avg("sla_breached") * 100.0, 1).alias("breach_rate_pct"),
        S.half_even(F.avg("resolution_hours"), 1).alias("avg_hrs"),
    )
    medians = exact_quantiles(m, ["category"], "resolution_hours", {"_median": 0.5})
    out = join_on_ticket(counts, medians, "left", keys=("category",))
    return out.select("category", "tickets", "breached", "breach_rate_pct", "avg_hrs",
                      S.half_even(F.col("_median"), 1).alias("median_hrs")).orderBy(F.desc("breach_rate_pct"), "category")


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category quantiles from a mergeable sketch (rank error at most n/10000):
    constant memory per group however large the history."""
    train = pipeline(spark, data_dir).training
    q = F.percentile_approx("resolution_hours", [0.5, 0.75, 0.9], 10000)
    return train.groupBy("category").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q")).select(
        "category", "tickets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p75"), F.col("_q")[2].alias("p90"))


HIST_BINS = 40


def resolution_histogram(merged: DataFrame) -> DataFrame:
    """40 equal-width bins of positive resolution hours below their exact 95th percentile."""
    v = merged.select(F.col("resolution_hours").alias("v")).where(F.col("v") > 0)
    top = exact_quantiles(v, [], "v", {"p": 0.95}).first()
    p95 = top["p"] if top is not None else None
    if p95 is None:
        return merged.sparkSession.createDataFrame(
            [], "bin int, lo double, hi double, tickets bigint, median_hours double, mean_hours double")
    kept = v.where(F.col("v") < F.lit(p95))
    stats = kept.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                     F.avg("v").alias("mean"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return merged.sparkSession.createDataFrame(
            [], "bin int, lo double, hi double, tickets bigint, median_hours double, mean_hours double")
    median = exact_quantiles(kept, [], "v", {"m": 0.5}).first()["m"]
    lo, hi = float(stats["lo"]), float(stats["hi"])
    step = (hi - lo) / HIST_BINS

    def edge(k: Column) -> Column:
        return F.when(k >= HIST_BINS, F.lit(hi)).otherwise(F.lit(lo) + k.cast("double") * F.lit(step))

    if step > 0:
        guess = F.least(F.greatest(F.floor((F.col("v") - lo) / step), F.lit(0)), F.lit(HIST_BINS - 1)).cast("int")
        idx = F.when(F.col("v") < edge(guess), guess - 1).when(
            (F.col("v") >= edge(guess + 1)) & (guess != HIST_BINS - 1), guess + 1).otherwise(guess)
    else:
        idx = F.lit(HIST_BINS - 1)  # all values equal the upper edge, which belongs to the last bin
    counts = kept.groupBy((idx + 1).alias("bin")).agg(F.count(F.lit(1)).alias("tickets"))
    bins = merged.sparkSession.range(1, HIST_BINS + 1).select(F.col("id").cast("int").alias("bin"))
    return bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.lit(float(median)).alias("median_hours"), F.lit(float(stats["mean"])).alias("mean_hours"),
    ).orderBy("bin")


def resolution_hours_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution_histogram(pipeline(spark, data_dir).merged)


def display_fields(open_view: DataFrame) -> DataFrame:
    sev, risk = F.col("severity"), F.col("breach_risk")
    row_class = (F.when(F.coalesce(sev.contains("Breach"), F.lit(False)), F.lit("row-red"))
                 .when(risk >= 70, F.lit("row-orange")).when(risk >= 40, F.lit("row-gold")).otherwise(F.lit("")))
    pill = (F.when(risk >= 90, F.lit("pill-red")).when(risk >= 70, F.lit("pill-orange"))
            .when(risk >= 40, F.lit("pill-gold")).otherwise(F.lit("pill-green")))
    return open_view.select(
        *KEY, F.date_format("reported_at", "dd MMM yyyy HH:mm").alias("raised_on"),
        F.substring("summary", 1, 100).alias("summary_100"), row_class.alias("row_class"),
        pill.alias("pill_class"), S.half_even(F.col("ticket_age_hours"), 1).alias("age_hrs"))


def report_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return display_fields(_open(spark, data_dir))


def rate_colour(pct: Column) -> Column:
    """Colour label of a breach rate."""
    return F.when(pct >= 50, F.lit("red")).when(pct >= 25, F.lit("gold")).otherwise(F.lit("green"))


def breach_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate of closed tickets per resolver team and category, worst first."""
    closed = pipeline(spark, data_dir).training.where(F.col("category") != "Unclassified")
    rates = closed.groupBy(F.coalesce("resolver_team", F.lit("Unknown")).alias("team"), "category").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("sla_breached").cast("long").alias("breached"))
    pct = F.col("breached") * 100.0 / F.col("tickets")
    return rates.withColumn("breach_pct", pct).withColumn("colour", rate_colour(F.col("breach_pct"))).orderBy(
        F.desc("breach_pct"), F.desc("tickets"), "team", "category")
