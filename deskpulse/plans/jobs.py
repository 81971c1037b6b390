"""End-to-end jobs that publish tables.

Each job takes an output folder and writes its tables there as parquet (or CSV
where a spreadsheet reads it). The ``*_run`` functions taking (spark, data_dir)
run a job into a fresh folder below ``spark.checkpoint.dir`` and return the
index of what was written, read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.functions import sla as S
from deskpulse.functions.dates import ntz_literal
from deskpulse.operators.ranking import global_rank
from deskpulse.plans import classification_reports as CR
from deskpulse.plans import model_reports as MR
from deskpulse.plans import risk_reports as RR
from deskpulse.plans import sla_reports as SR
from deskpulse.plans import suggestion_reports as SG
from deskpulse.plans import views as V
from deskpulse.plans.pipeline import TicketPipeline, pipeline
from deskpulse.session import run_dir
from deskpulse.sources import extract as EX
from deskpulse.sources import rules as RU
from deskpulse.sources.runs import append_run, newest_run, run_name

log = logging.getLogger(__name__)

ENRICHED_COLUMNS = (
    "data_year", "incident_id", "row_num", "reported_at", "resolved_end", "ticket_status", "status_open",
    "working_hours", "severity", "sla_met", "calendar_hours", "ticket_age_hours", "start_bucket",
    "resolved_bucket", "start_hour_bucket", "resolved_hour_bucket", "start_day", "resolved_day", "month",
    "duration_bucket",
)


def _write_dated(df: DataFrame, path: str, run_date: str) -> None:
    """Add one run's rows under its date. A repeated run of a date is added beside the first."""
    append_run(df.withColumn("run_date", F.lit(run_date)), path, "run_date")


def read_latest_run(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest run of the newest date of a dated report table."""
    df = spark.read.parquet(path)
    newest = df.agg(F.max(F.struct(F.col("run_date").cast("string"), F.col("run").cast("string"))).alias("r")).first()["r"]
    if newest is None:
        raise FileNotFoundError(f"no run of {path}")
    same = (F.col("run_date").cast("string") == newest[0]) & (F.col("run").cast("string") == newest[1])
    return df.where(same).drop("run_date", "run")


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The enriched tickets of every data year, as last written."""
    return newest_run(spark, path, "data_year")


def _index(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table, path, rows) for every written table, counted from storage."""
    def rows(name: str, path: str) -> int:
        return newest_run(spark, path, *(["data_year"] if name == "enriched_tickets" else [])).count()

    return spark.createDataFrame([(name, path, rows(name, path)) for name, path in tables.items()],
                                 "table string, path string, rows bigint")


def ingest_job(p: TicketPipeline, out_dir: str) -> dict:
    """Typed extract rows written partitioned by data year; returns the ingest counts."""
    return EX.write_typed_extract(p.ingested, f"{out_dir}/typed_extract")


def enrichment_job(p: TicketPipeline, out_dir: str) -> dict[str, str]:
    """Enriched tickets partitioned by data year, the year summary and the date-quality
    counts. Run again, it replaces the years it has tickets of and leaves others alone;
    the summaries cover all years present."""
    spark = p.spark
    obs = Observation("enrichment")
    enriched = p.tickets.select(*ENRICHED_COLUMNS).observe(
        obs, F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("reported_at") > ntz_literal(p.as_of)).alias("future_reported"),
        F.count_if(F.col("resolved_end") < F.col("reported_at")).alias("end_before_start"))
    path = f"{out_dir}/enriched_tickets"
    append_run(enriched, path, "data_year")
    log.info("enrichment: %s", obs.get)
    stored = read_enriched(spark, path)
    tables = {"enriched_tickets": path,
              "year_summary": f"{out_dir}/year_summary", "date_quality": f"{out_dir}/date_quality"}
    append_run(SR.year_summary(stored), tables["year_summary"])
    append_run(SR.date_quality(stored, p.as_of), tables["date_quality"])
    return tables


def classification_job(p: TicketPipeline, out_dir: str) -> dict[str, str]:
    """The classified rows with coverage and quality tables, and the rule sheet as loaded."""
    obs_in, obs_out = Observation("classification_in"), Observation("classification_out")
    classified = p.classified.select(
        "row_num", "service_request_id", "incident_id", "desc_extract", "category", "reason", "match_debug",
        "confidence").observe(obs_out, F.count(F.lit(1)).alias("rows"))
    tables = {"classified": f"{out_dir}/classified", "class_coverage": f"{out_dir}/class_coverage",
              "class_quality": f"{out_dir}/class_quality"}
    append_run(classified, tables["classified"])
    p.extract.observe(obs_in, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    log.info("classification: %s input lines, %s classified rows, %s duplicates removed",
             obs_in.get.get("rows"), obs_out.get.get("rows"), obs_in.get.get("rows", 0) - obs_out.get.get("rows", 0))
    stored = newest_run(p.spark, tables["classified"])
    append_run(CR.coverage(stored), tables["class_coverage"])
    append_run(CR.quality(stored), tables["class_quality"])
    RU.write_rule_sheet(p.spark, p.rule_set.rules, f"{out_dir}/rule_sheet_csv/{run_name()}")
    log.info("rule sheet: %d rules, %d invalid patterns", len(p.rule_set.rules), p.rule_set.invalid_patterns)
    return tables


def scoring_job(p: TicketPipeline, out_dir: str) -> dict[str, str]:
    """Scored tickets (risk, tier, predicted breach, zombie flag), history and suggestions."""
    tables = {"scored_tickets": f"{out_dir}/scored_tickets", "category_history": f"{out_dir}/category_history",
              "severity_history": f"{out_dir}/severity_history", "suggestions": f"{out_dir}/suggestions"}
    append_run(p.published, tables["scored_tickets"])
    append_run(p.category_history, tables["category_history"])
    append_run(p.severity_history, tables["severity_history"])
    append_run(p.similarity.for_tickets(p.published), tables["suggestions"])
    log.info("match rate: %s", CR.match_rate(p.merged).first().asDict())
    return tables


MASTER_TABLES = ("master_data", "open_risk_ranked", "high_risk", "category_summary", "monthly_trend",
                 "resolution_suggestions", "zombie_tickets", "monthly_health", "data_quality", "model_info")


def master_table(p: TicketPipeline, name: str) -> DataFrame:
    """One table of the master report. Only ``model_info`` needs the cross-validated model."""
    spark, d = p.spark, p.data_dir
    if name == "master_data":
        return p.published.drop("hits")
    if name == "open_risk_ranked":
        return RR.rank_open(p.published.where(F.col("is_open")))
    if name == "high_risk":
        return RR.rank_high_risk(p.published)
    if name == "resolution_suggestions":
        return p.similarity.for_tickets(p.published)
    if name == "zombie_tickets":
        return RR.zombies(p.published)
    reports = {"category_summary": RR.category_summary, "monthly_trend": SR.monthly_trend,
               "monthly_health": SR.monthly_health, "data_quality": SR.column_missing_profile,
               "model_info": MR.model_info_table}
    return reports[name](spark, d)


def master_report(p: TicketPipeline, out_dir: str, names: tuple[str, ...] = MASTER_TABLES) -> dict[str, str]:
    """The master-report tables of one run date; ``names`` limits them to those needed."""
    if "model_info" in names and p.model.has_model:
        p.model.models(evaluate=True)  # one training run for scoring and evaluation
    run_date = p.as_of.strftime("%Y-%m-%d")
    tables = {}
    for name in names:
        tables[name] = f"{out_dir}/master/{name}"
        _write_dated(master_table(p, name), tables[name], run_date)
    return tables


def alert_report(p: TicketPipeline, out_dir: str) -> dict[str, str]:
    """The alert report: summary, tier lists, all open ranked, by team, fixes and zombies."""
    scored = p.published
    open_view = scored.where(F.col("is_open"))
    by_risk = [F.desc("breach_risk"), F.asc_nulls_last("incident_id")]
    reports = {
        "summary": RR.alert_summary_rows(open_view, p.as_of),
        "at_risk": open_view.where(F.col("tier") == "AT RISK").orderBy(*by_risk),
        "already_breached": open_view.where(F.col("tier") == "Already Breached").orderBy(*by_risk),
        "monitor": open_view.where(F.col("tier") == "Monitor").orderBy(*by_risk),
        "all_open_ranked": global_rank(open_view.select(*V.VIEW_COLUMNS), by_risk + [F.asc("data_year")]),
        "by_team": RR.team_board(open_view),
        "suggested_fixes": SG.suggested_fixes(open_view, p.similarity.for_tickets(scored)),
        "zombies": RR.zombies(scored),
    }
    run_date = p.as_of.strftime("%Y-%m-%d")
    tables = {}
    for name, df in reports.items():
        tables[name] = f"{out_dir}/alert/{name}"
        _write_dated(df, tables[name], run_date)
    return tables


DASHBOARD_CHARTS = ("category_summary", "monthly_trend", "model_info")


def dashboard_views_from(spark: SparkSession, reports_dir: str, filters: dict | None = None, search: str = "",
                         cap: int = V.ROW_CAP, charts: tuple[str, ...] = DASHBOARD_CHARTS) -> dict[str, DataFrame]:
    """Rebuild the dashboard's views from the newest published alert and master tables.

    Ticket lists follow the filters and the search text and show at most ``cap`` rows;
    counts cover all filtered tickets. ``charts`` names the master tables to show."""
    def alert(name: str) -> DataFrame:
        return read_latest_run(spark, f"{reports_dir}/alert/{name}")

    def shown(rows: DataFrame, by: str = "breach_risk") -> DataFrame:
        return V.sort_view(rows, by, descending=True).where(F.col("pos") <= cap)

    def chosen(rows: DataFrame) -> DataFrame:
        return V.search_rows(V.filter_tickets(rows, **(filters or {})), search)

    view = alert("all_open_ranked").drop("rank")
    filtered = chosen(view)
    views = {"kpis": V.kpis(filtered), "options": V.option_lists(view), "rows": shown(filtered)}
    for tier in ("at_risk", "already_breached", "monitor"):
        views[tier] = shown(chosen(alert(tier).select(*V.VIEW_COLUMNS)))
    views["zombies"] = shown(filtered.where(F.col("is_zombie")), by="ticket_age_hours")
    views |= {name: alert(name) for name in ("summary", "by_team", "suggested_fixes")}
    master = {name: read_latest_run(spark, f"{reports_dir}/master/{name}") for name in charts}
    if "category_summary" in master:
        master["category_summary"] = master["category_summary"].orderBy(F.desc("breach_rate_pct"), "category").limit(15)
    return views | master


def ticket_sla_enrichment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job and return the enriched tickets read back from storage."""
    p = pipeline(spark, data_dir)
    out = run_dir(spark, "enrichment")
    ingest_job(p, out)
    tables = enrichment_job(p, out)
    return read_enriched(spark, tables["enriched_tickets"]).select(
        "data_year", "incident_id", "row_num", "reported_at", "resolved_end", "ticket_status", "working_hours",
        "severity", "sla_met")


def ticket_classification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    tables = classification_job(p, run_dir(spark, "classification"))
    return newest_run(spark, tables["classified"])


def breach_risk_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    out = run_dir(spark, "scoring")
    tables = {**enrichment_job(p, out), **classification_job(p, out), **scoring_job(p, out)}
    return _index(spark, tables)


def master_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return _index(spark, master_report(p, run_dir(spark, "reports")))


def alert_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return _index(spark, alert_report(p, run_dir(spark, "reports")))


def dashboard_views_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, read them back and build the dashboard views; returns each
    view's rows as JSON records with the view name."""
    p = pipeline(spark, data_dir)
    out = run_dir(spark, "dashboard")
    master_report(p, out, DASHBOARD_CHARTS)
    alert_report(p, out)
    built = dashboard_views_from(spark, out, V.DEMO_FILTER)
    parts = [df.select(F.lit(name).alias("view"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
                       .alias("record")) for name, df in built.items()]
    out_df = parts[0]
    for part in parts[1:]:
        out_df = out_df.unionByName(part)
    return out_df


def run_figures(p: TicketPipeline, scored: DataFrame) -> DataFrame:
    """The headline figures of a run, in one row over its scored tickets."""
    is_open, tier = F.col("is_open"), F.col("tier")
    rate = S.half_even(F.avg("sla_breached") * 100.0, 1)
    return scored.agg(
        F.count(F.lit(1)).alias("total_tickets"), F.count_if("classified").alias("matched"), rate.alias("breach_rate_pct"),
        F.lit("model" if p.model.has_model else "rules").alias("scored_by"),
        F.lit(p.similarity.kb.count()).cast("long").alias("knowledge_base"),
        F.count_if(is_open).alias("open_total"), F.count_if(tier == "AT RISK").alias("at_risk"),
        F.count_if(tier == "Already Breached").alias("already_breached"), F.count_if(tier == "Monitor").alias("monitor"),
        F.count_if(is_open & (F.col("breach_risk") < C.MEDIUM_RISK)).alias("low_risk"),
        F.count_if("is_zombie").alias("zombies"), F.count_if(is_open & F.col("past_due")).alias("past_due"))


def metric_value(spark: SparkSession, path: str, metric: str) -> str:
    """A figure of the newest run by its name, 'N/A' when the run has none."""
    found = read_latest_run(spark, path).where(F.col("metric") == metric).select("value").first()
    return found["value"] if found and found["value"] is not None else "N/A"


def daily_summary_job(p: TicketPipeline, out_dir: str) -> dict[str, str]:
    """Write the run's scored tickets as its master table and its headline figures by name."""
    run_date = p.as_of.strftime("%Y-%m-%d")
    tables = {"master_data": f"{out_dir}/master/master_data", "run_summary": f"{out_dir}/master/run_summary"}
    _write_dated(p.published.drop("hits"), tables["master_data"], run_date)
    figures = run_figures(p, read_latest_run(p.spark, tables["master_data"]))
    named = figures.select(*[F.col(c).cast("string").alias(c) for c in figures.columns])
    _write_dated(named.unpivot([], figures.columns, "metric", "value"), tables["run_summary"], run_date)
    return tables


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the daily run: publish its scored tickets and figures, and return the figures."""
    p = pipeline(spark, data_dir)
    tables = daily_summary_job(p, run_dir(spark, "daily"))
    log.info("tickets past their predicted breach: %s", metric_value(spark, tables["run_summary"], "past_due"))
    return run_figures(p, read_latest_run(spark, tables["master_data"])).select(
        "total_tickets", "matched", "breach_rate_pct", "scored_by", "knowledge_base", "open_total", "at_risk",
        "already_breached", "monitor", "low_risk", "zombies", "past_due")
