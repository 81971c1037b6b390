"""Jobs that run again into the same folder, with a changed extract in between."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.plans import jobs
from deskpulse.plans.model_reports import drift_rows
from deskpulse.plans.pipeline import TicketPipeline, pipeline
from deskpulse.sources.tables import read_table

FAST = dataclasses.replace(C.ModelParams(), max_iter=3, folds=2)


def _copy_tables(spark, source, target, extract):
    for name in ("holiday_cells", "rule_sheet", "fallback_rules", "category_order", "cue_lexicon", "stop_words"):
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    extract.write.parquet(f"{target}/ticket_extract.parquet")


def test_stages_follow_a_changed_extract(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    extract = read_table(spark, small_dir, "ticket_extract")
    _copy_tables(spark, small_dir, folder, extract)
    before = pipeline(spark, folder)
    assert pipeline(spark, folder) is before
    extract.limit(5).write.mode("append").parquet(f"{folder}/ticket_extract.parquet")
    assert pipeline(spark, folder) is not before
    assert pipeline(spark, folder).extract.count() == extract.count() + 5


def test_headline_figures_are_found_by_name(spark, small_dir, tmp_path):
    p = TicketPipeline(spark, small_dir, C.RunConfig(model=FAST))
    tables = jobs.daily_summary_job(p, str(tmp_path))
    figures = jobs.run_figures(p, p.published).first().asDict()
    for name, value in figures.items():
        assert jobs.metric_value(spark, tables["run_summary"], name) == str(value)
    assert jobs.metric_value(spark, tables["run_summary"], "unheard of") == "N/A"
    assert figures["scored_by"] == "model" and figures["total_tickets"] == p.merged.count()
    tiers = figures["at_risk"] + figures["monitor"] + figures["already_breached"]
    assert tiers <= figures["open_total"] <= tiers + figures["low_risk"]


def test_drift_uses_the_history_of_the_day(spark, small_dir):
    closed = TicketPipeline(spark, small_dir).training.persist()
    since = dt.datetime(2025, 1, 1)
    rows = {r.report_month: r for r in drift_rows(closed, since, FAST).collect()}
    newer = closed.where(F.col("reported_at") >= F.lit("2025-01-01").cast("timestamp_ntz"))
    assert rows["ALL"].tickets == newer.count() == sum(r.tickets for m, r in rows.items() if m != "ALL")
    assert rows["ALL"].auc > 0.6 and rows["ALL"].retrain == (rows["ALL"].auc < 0.65)
    early = {r.report_month: r for r in drift_rows(closed, dt.datetime(2000, 1, 1), FAST).collect()}
    assert early["ALL"].tickets > 0 and all(r.auc is None and r.retrain is None for r in early.values())
    assert [tuple(r) for r in drift_rows(closed, dt.datetime(2100, 1, 1), FAST).collect()] == [("ALL", 0, 0, None, None)]
