"""SLA tables: extract typing, deduplication, per-ticket SLA fields and year summaries.

Every function takes (spark, data_dir) and returns a DataFrame over the tables in
that folder; ``plans.pipeline`` shares the stages between them.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions import sla as S
from deskpulse.functions.dates import hours_between, month_key, ntz_literal, parse_reported, parse_serial, parse_text_datetime
from deskpulse.operators import features as FE
from deskpulse.operators import tickets as TK
from deskpulse.operators.quantiles import exact_quantiles
from deskpulse.operators import backlog as BL
from deskpulse.operators.changes import ticket_changes
from deskpulse.operators.survival import outlast_shares
from deskpulse.operators.tickets import join_on_ticket
from deskpulse.operators.workhours import after_working_hours
from deskpulse.plans.pipeline import pipeline
from deskpulse.sources import extract as EX
from deskpulse.sources import holidays as HO

KEY = ("data_year", "incident_id")


def _per_row_num(df: DataFrame) -> DataFrame:
    """Lines that share a row number are copies: keep one of each."""
    return df.dropDuplicates(["row_num"])


def reported_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw reported-date cell read leniently, one row per extract line."""
    ex = pipeline(spark, data_dir).extract.select("row_num", "reported_date")
    return _per_row_num(ex).withColumn("reported_at", parse_reported(F.col("reported_date")))


def reported_date_majority_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported-date column read in one mode for all rows: day serials (1-80000)
    only when they yield strictly more readable values than the text formats."""
    ex = pipeline(spark, data_dir).extract.select("row_num", "reported_date")
    text = parse_text_datetime(F.col("reported_date"))
    serial = parse_serial(F.col("reported_date"), 1.0, 80000.0, inclusive=True)
    counts = ex.agg(F.count(text).alias("text"), F.count(serial).alias("serial")).first()
    use_serial = counts["serial"] > counts["text"]
    return _per_row_num(ex).select(
        "row_num", (serial if use_serial else text).alias("reported_at"),
        F.lit("serial" if use_serial else "text").alias("mode"))


def year_sheet_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.year_sheets(pipeline(spark, data_dir).extract)


def ticket_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).ingested.select(
        "incident_id", "row_num", "sheet_name", "reported_at", "data_year", "reported_unreadable")


def resolution_row_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row_num(pipeline(spark, data_dir).preferred.select(
        "row_num", "data_year", "incident_id", "svt_title"))


def latest_row_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = pipeline(spark, data_dir).ingested.select("data_year", "incident_id", "row_num")
    return TK.latest_per_key(rows, KEY)


def holiday_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return HO.holiday_dates(pipeline(spark, data_dir).table("holiday_cells"))


def latest_extract_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return EX.latest_extract(pipeline(spark, data_dir).table("extract_files"))


def _tickets(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return pipeline(spark, data_dir).tickets.select(*KEY, *cols)


def ticket_sla_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched ticket table: one row per (data_year, incident_id)."""
    return _tickets(spark, data_dir, "row_num", "reported_at", "resolved_end", "ticket_status",
                    "working_hours", "severity", "sla_met")


def resolved_end_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "resolved_end", "ticket_status", "status_open")


def working_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "working_hours")


def calendar_hours_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "calendar_hours", "ticket_age_hours")


def severity_and_sla_met(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "severity", "sla_met")


def ticket_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "start_bucket", "resolved_bucket", "start_hour_bucket",
                    "resolved_hour_bucket", "start_day", "resolved_day", "month")


def duration_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "duration_bucket")


def year_summary(tickets: DataFrame) -> DataFrame:
    """Counts per data year plus a 'TOTAL' row whose rate is recomputed from the sums.

    One rollup pass: the grand total comes from the same partial aggregates as the
    year rows, so the ticket table is computed and scanned once.
    """
    counts = ["total", "closed", "open", "met", "breached"]
    agg = tickets.rollup("data_year").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ticket_status") == "Closed").alias("closed"),
        F.count_if(F.col("ticket_status") == "Open").alias("open"),
        F.count_if(F.col("sla_met")).alias("met"),
        F.count_if(~F.col("sla_met")).alias("breached"),
        F.grouping_id().alias("_gid"),
    )
    label = F.when(F.col("_gid") == 1, F.lit("TOTAL")).otherwise(F.col("data_year").cast("string"))
    rate = S.half_even(F.when(F.col("total") > 0, F.col("breached") * 100.0 / F.col("total")).otherwise(0.0), 1)
    return agg.select(label.alias("data_year"), *counts, rate.alias("breach_rate_pct"))


def year_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_summary(pipeline(spark, data_dir).tickets)


def severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).tickets.groupBy("data_year", "severity").agg(
        F.count(F.lit(1)).alias("tickets"))


def date_quality(tickets: DataFrame, as_of) -> DataFrame:
    return tickets.groupBy("data_year").agg(
        F.count_if(F.col("reported_at") > ntz_literal(as_of)).alias("future_reported"),
        F.count_if(F.col("reported_at").isNotNull() & F.col("resolved_end").isNotNull()
                   & (F.col("resolved_end") < F.col("reported_at"))).alias("end_before_start"),
    )


def date_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return date_quality(p.tickets, p.as_of)


PROFILED_COLUMNS = ("reported_at", "severity", "summary", "team", "resolution_note", "product_t2", "product_t3")


def column_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of the report columns, one aggregate pass then unpivoted."""
    t = pipeline(spark, data_dir).tickets
    wide = t.agg(F.count(F.lit(1)).alias("total"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in PROFILED_COLUMNS])
    long = wide.unpivot("total", list(PROFILED_COLUMNS), "column_name", "missing")
    pct = S.half_even(F.when(F.col("total") > 0, F.col("missing") * 100.0 / F.col("total")).otherwise(0.0), 1)
    return long.select("column_name", "total", "missing", pct.alias("missing_pct"),
                       S.half_even(100.0 - pct, 1).alias("populated_pct"))


def sla_tickets_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched tickets with the breach label and resolution hours (no classification needed)."""
    return FE.time_features(FE.model_fields(pipeline(spark, data_dir).tickets))


def severity_model_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_tickets_with_features(spark, data_dir).select(
        *KEY, "severity_model", "severity_num", "sla_target_hours", "sla_breached")


def ticket_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_tickets_with_features(spark, data_dir).select(
        *KEY, "resolution_hours", "hour_reported", "day_of_week", "is_monday", "is_friday", "is_weekend",
        "is_after_hours", "month_num", "quarter", "is_qtr_end")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = sla_tickets_with_features(spark, data_dir).withColumn("report_month", month_key(F.col("reported_at")))
    return t.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("sla_breached").cast("long").alias("breached"),
        S.half_even(F.avg("sla_breached") * 100.0, 1).alias("breach_rate_pct"),
        S.half_even(F.avg("resolution_hours"), 1).alias("avg_hrs"),
    )


def monthly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = sla_tickets_with_features(spark, data_dir).withColumn("report_month", month_key(F.col("reported_at")))
    sev = F.col("severity")
    keys = ("data_year", "report_month")
    medians = exact_quantiles(t, list(keys), "working_hours", {"_median": 0.5})
    counts = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ticket_status") == "Closed").alias("closed"),
        F.sum("sla_breached").cast("long").alias("breached"),
        S.half_even(F.avg("sla_breached") * 100.0, 1).alias("breach_rate_pct"),
        S.half_even(F.avg("working_hours"), 1).alias("avg_working_hrs"),
        F.count_if(sev == "S1").alias("s1_count"),
        F.count_if(sev == "S2").alias("s2_count"),
        F.count_if(sev == "S3").alias("s3_count"),
        F.count_if(sev.startswith("S4")).alias("s4_count"),
    )
    out = join_on_ticket(counts, medians, "left", keys=keys)
    return out.select(*keys, "total", "closed", "breached", "breach_rate_pct", "avg_working_hrs",
                      S.half_even(F.col("_median"), 1).alias("median_working_hrs"),
                      "s1_count", "s2_count", "s3_count", "s4_count")


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets opened, closed, still open and over their SLA, per calendar day."""
    p = pipeline(spark, data_dir)
    return BL.daily_backlog(p.tickets.select("reported_at", "resolved_end"), p.holidays, p.as_of)


def predicted_breach_working_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each open ticket uses up its SLA target, nights, weekends and holidays skipped."""
    p = pipeline(spark, data_dir)
    t = FE.model_fields(p.tickets.where("status_open"))
    at = after_working_hours(F.col("reported_at"), F.col("sla_target_hours"), p.holidays)
    left = S.half_even(hours_between(ntz_literal(p.as_of), F.col("predicted_breach_at")), 1)
    return t.select(*KEY, at.alias("predicted_breach_at")).withColumn("hours_until_breach", left).withColumn(
        "past_due", F.coalesce(F.col("hours_until_breach") < 0, F.lit(False)))


_SQL_DIR = Path(__file__).with_name("sql")


def duckdb_statement(name: str) -> str:
    """DuckDB statement that states independently what the SLA query ``name`` returns,
    over the input tables registered as views under their own names: the shared
    ticket prefix (sql/sla_tickets.sql) followed by the query's own part."""
    prefix = (_SQL_DIR / "sla_tickets.sql").read_text()
    return prefix + "\n" + (_SQL_DIR / f"{name}.sql").read_text()


def run_as_of(extract: DataFrame, holidays: list[_dt.date], as_of: _dt.datetime) -> DataFrame:
    """Status and severity per ticket as a run at ``as_of`` over these extract lines finds them."""
    used = ("incident_id", "sheet_name", "row_num", "reported_date", "svt_title", "status", *TK.END_DATE_CANDIDATES)
    rows = TK.prefer_resolution_rows(EX.ingest_extract(extract.select(*used)))
    return TK.enrich_tickets(TK.latest_per_key(rows, KEY), holidays, as_of).select(*KEY, "ticket_status", "severity")


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New tickets, closures, reopenings and new severities since the last working day's run.

    That run is repeated over the lines that were there: those last changed before it."""
    p = pipeline(spark, data_dir)
    days_back = {0: 3, 6: 2}.get(p.as_of.weekday(), 1)  # to Friday from Monday and Sunday
    last_run = p.as_of - _dt.timedelta(days=days_back)
    known = F.col("last_modified_at").isNull() | (F.col("last_modified_at") < ntz_literal(last_run))
    return ticket_changes(run_as_of(p.extract.where(known), p.holidays, last_run), run_as_of(p.extract, p.holidays, p.as_of))


def sla_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category the share of tickets that outlasts each SLA limit, open ones included."""
    tickets = pipeline(spark, data_dir).merged
    return outlast_shares(tickets.select("category", "working_hours", (F.col("ticket_status") == "Closed").alias("solved")))
