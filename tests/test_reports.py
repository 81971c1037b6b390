"""Risk steps, tiers, view filters and published reports on small tables made up for the tests."""

import dataclasses
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.operators import risk as R
from deskpulse.plans import jobs
from deskpulse.plans import risk_reports as RR
from deskpulse.plans.model_reports import score_tickets
from deskpulse.plans.pipeline import TicketPipeline

AS_OF = dt.datetime(2026, 1, 5)


def test_urgency_boost_steps_exclude_their_lower_bound(spark):
    rows = [(1, True, 0.5), (2, True, 0.51), (3, True, 0.75), (4, True, 0.76), (5, True, 1.0), (6, True, 1.01),
            (7, False, 3.0), (8, True, None)]
    df = spark.createDataFrame(rows, "i int, is_open boolean, ratio double")
    got = {r["i"]: r["b"] for r in df.select("i", R.urgency_boost(F.col("is_open"), F.col("ratio")).alias("b")).collect()}
    assert got == {1: 0, 2: 8, 3: 8, 4: 15, 5: 15, 6: 25, 7: 0, 8: 0}


def test_tiers_start_at_40_and_70_and_breach_comes_first(spark):
    rows = [(1, True, "S1", 70.0), (2, True, "S1", 69.9), (3, True, "S2", 40.0), (4, True, "S2", 39.9),
            (5, True, C.BREACH_SEVERITY, 5.0), (6, False, "S1", 99.0), (7, True, None, 80.0)]
    df = R.with_tiers(spark.createDataFrame(rows, "i int, is_open boolean, severity string, breach_risk double"))
    assert {r["i"]: r["tier"] for r in df.collect()} == {
        1: "AT RISK", 2: "Monitor", 3: "Monitor", 4: "Low", 5: "Already Breached", 6: None, 7: "AT RISK"}
    counts = RR.tier_count_row(df.where("is_open")).first().asDict()
    assert counts == {"open_total": 6, "high": 2, "medium": 2, "low": 2, "at_risk": 2, "already_breached": 1,
                      "monitor": 2}


def test_zombies_are_older_than_twice_their_target_and_not_breached(spark):
    rows = [(1, True, 48.0, 24.0, "S3"), (2, True, 48.1, 24.0, "S3"), (3, True, 99.0, 24.0, C.BREACH_SEVERITY),
            (4, False, 99.0, 24.0, "S3"), (5, True, None, 24.0, "S3"), (6, True, 99.0, 24.0, None)]
    df = spark.createDataFrame(
        rows, "i int, is_open boolean, ticket_age_hours double, sla_target_hours double, severity string")
    flags = {r["i"]: r["z"] for r in df.select("i", R.zombie_flag(df).alias("z")).collect()}
    assert flags[2] and not any(flags[i] for i in (1, 3, 4, 5))


def test_predicted_breach_spreads_the_target_over_15_hour_days(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 4), 15.0), (None, 15.0), (dt.datetime(2026, 1, 1), 30.0)],
                               "reported_at timestamp_ntz, sla_target_hours double")
    got = [(r["predicted_breach_at"], r["hours_until_breach"], r["past_due"])
           for r in R.with_predicted_breach(df, AS_OF).collect()]
    assert got == [(dt.datetime(2026, 1, 5), 0.0, False), (None, None, False), (dt.datetime(2026, 1, 3), -48.0, True)]


def _view(spark):
    rows = [(2025, "A", dt.datetime(2025, 10, 1), "T1", 50.0), (2025, "B", dt.datetime(2025, 12, 31, 23, 59, 59), "T1", 60.0),
            (2026, "C", dt.datetime(2026, 1, 1), "T1", 70.0), (2025, "D", None, "T1", 80.0),
            (2025, "E", dt.datetime(2025, 11, 1), None, 90.0)]
    return spark.createDataFrame(
        rows, "data_year int, incident_id string, reported_at timestamp_ntz, team string, breach_risk double")


def test_team_board_averages_and_leaves_out_unassigned(spark):
    view = _view(spark).withColumn("tier", F.when(F.col("breach_risk") >= 70, "AT RISK").otherwise("Monitor"))
    assert [tuple(r) for r in RR.team_board(view).collect()] == [("T1", 4, 2, 0, 2, 65.0)]


@pytest.fixture(scope="module")
def short_run(spark, small_dir):
    """A run with few trees; all other settings are the shipped ones."""
    config = C.RunConfig(model=dataclasses.replace(C.ModelParams(), max_iter=3, folds=2))
    return TicketPipeline(spark, small_dir, config)


def test_published_risk_comes_from_the_model(short_run):
    rows = short_run.published.select("risk_source", "breach_risk", "risk_level", "is_open", "tier").collect()
    assert len(rows) == short_run.merged.count() and {r["risk_source"] for r in rows} == {"model"}
    for r in rows:
        level = "HIGH" if r["breach_risk"] >= 70 else "MEDIUM" if r["breach_risk"] >= 40 else "LOW"
        assert r["risk_level"] == level and (r["tier"] is not None) == r["is_open"]
        if r["tier"] == "AT RISK":
            assert level == "HIGH"


def test_rules_score_when_history_is_too_short(short_run):
    model = type(short_run.model)(short_run)
    model.training_set = short_run.model.training_set.limit(0)
    rows = score_tickets(model).select("risk_source", "breach_risk")
    assert {r["risk_source"] for r in rows.collect()} == {"rules"}
    assert rows.select("breach_risk").exceptAll(short_run.scored.select("breach_risk")).count() == 0


def test_dashboard_shows_what_the_reports_published(spark, short_run, tmp_path):
    out = str(tmp_path)
    jobs.alert_report(short_run, out)
    charts = ("category_summary", "monthly_trend")
    jobs.master_report(short_run, out, charts)
    views = jobs.dashboard_views_from(spark, out, cap=7, charts=charts)
    published = short_run.published.where("is_open")
    assert views["kpis"].first()["all_open"] == published.count()
    for name, tier in (("at_risk", "AT RISK"), ("already_breached", "Already Breached"), ("monitor", "Monitor")):
        want = sorted((r[0] for r in published.where(F.col("tier") == tier).select("breach_risk").collect()), reverse=True)
        assert [r["breach_risk"] for r in views[name].orderBy("pos").collect()] == want[:7]
    assert views["zombies"].count() == min(7, published.where("is_zombie").count())
    assert views["by_team"].count() == published.where("team is not null").select("team").distinct().count()
    assert 0 < views["category_summary"].count() <= 15 and views["monthly_trend"].count() > 0
    record = views["rows"].select(F.to_json(F.struct("*")).alias("r")).first()["r"]
    assert "breach_risk" in json.loads(record)
