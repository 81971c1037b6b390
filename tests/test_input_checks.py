"""Inputs that are incomplete or out of range, and empty tables."""

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.tickets import prefer_resolution_rows
from deskpulse.plans.classification_reports import quality
from deskpulse.plans.risk_reports import resolution_histogram
from deskpulse.sources.holidays import holiday_dates
from deskpulse.sources.tables import read_table


def test_missing_holiday_column_fails(spark, tmp_path):
    spark.createDataFrame([("2025", "May")], "holiday_year string, holiday_month string").write.parquet(str(tmp_path / "holiday_cells.parquet"))
    with pytest.raises(ValueError, match="holiday_day"):
        read_table(spark, str(tmp_path), "holiday_cells")


def test_over_long_numbers_are_unreadable(spark):
    rows = [("20250000000", "May", "1"), ("2025", "99999999999", "1"), ("2025", "May", "2")]
    cells = spark.createDataFrame(rows, "holiday_year string, holiday_month string, holiday_day string")
    assert [str(r.holiday) for r in holiday_dates(cells).collect()] == ["2025-05-02"]


def test_quality_of_an_empty_table(spark):
    row = quality(spark.createDataFrame([], "category string, confidence string")).first()
    assert (row.total, row.others_pct, row.others_alarm) == (0, 0.0, False)


def test_equal_hours_fill_the_last_bin(spark):
    hours = spark.createDataFrame([(2.0,)] * 30 + [(9.0,)] * 3, "resolution_hours double")
    bins = {r.bin: r.tickets for r in resolution_histogram(hours).collect()}
    assert len(bins) == 40 and bins[40] == 30 and sum(bins.values()) == 30


def test_preferring_resolution_lines_moves_no_line(spark):
    lines = spark.createDataFrame([(2024, "Resolution Time"), (2024, "x"), (2025, None)], "data_year int, svt_title string")
    kept = prefer_resolution_rows(lines.withColumn("n", F.lit(1)))
    assert sorted((r.data_year, r.svt_title) for r in kept.collect()) == [(2024, "Resolution Time"), (2025, None)]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = prefer_resolution_rows(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
