"""Streaming jobs over the extract, run to completion over the drops present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.plans.pipeline import pipeline
from deskpulse.session import run_dir
from deskpulse.streaming import extract_stream as ST


def drop_glob(data_dir: str) -> str:
    """Extract drops of a folder: files named ticket_extract*.parquet (the full extract
    and any daily increments written beside it)."""
    return f"{data_dir.rstrip('/')}/ticket_extract*.parquet"


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = run_dir(spark, purpose)
    return f"{base}/table", f"{base}/checkpoint"


def extract_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ckpt = _paths(spark, "stream-ingest")
    return ST.ingest_stream(spark, drop_glob(data_dir), table, ckpt).select(
        "data_year", "incident_id", "row_num", "svt_title")


def stream_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    table, ckpt = _paths(spark, "stream-summary")
    return ST.year_summary_stream(spark, drop_glob(data_dir), table, ckpt, p.holidays, p.as_of)


def stream_classify_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    table, ckpt = _paths(spark, "stream-classify")
    return ST.classify_stream(spark, drop_glob(data_dir), table, ckpt, p.rule_set)
