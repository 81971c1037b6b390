"""Declared schemas of the input tables and readers that never infer types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _TS, _L, _I, _D = T.StringType(), T.TimestampNTZType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTRACT_SCHEMA = _schema(
    ("incident_id", _S), ("service_request_id", _S), ("sheet_name", _S), ("row_num", _L),
    ("reported_date", _S), ("actual_reported_at", _TS), ("actual_resolved_at", _TS),
    ("closed_at", _TS), ("target_completed_at", _TS), ("last_resolved_at", _TS),
    ("last_modified_at", _TS), ("reopened_at", _TS), ("svt_title", _S), ("status", _S),
    ("priority", _S), ("summary", _S), ("description", _S), ("resolution_note", _S),
    ("team", _S), ("assignee", _S), ("product_t2", _S), ("product_t3", _S),
    ("customer_org", _S), ("customer_dept", _S), ("overall_resolution_s", _D),
)
HOLIDAY_SCHEMA = _schema(("holiday_year", _S), ("holiday_month", _S), ("holiday_day", _S))
RULE_SHEET_SCHEMA = _schema(
    ("sheet_row", _I), ("category", _S), ("pattern", _S), ("score", _S),
    ("description", _S), ("enabled", _S),
)
FALLBACK_SCHEMA = _schema(("seq", _I), ("pattern", _S), ("category", _S), ("points", _I))
CATEGORY_ORDER_SCHEMA = _schema(("category", _S), ("priority_idx", _I))
CUE_LEXICON_SCHEMA = _schema(("seq", _I), ("pattern", _S), ("label", _S))
STOP_WORDS_SCHEMA = _schema(("word", _S))
EXTRACT_FILES_SCHEMA = _schema(("file_name", _S), ("modified_at", _TS), ("size_bytes", _L))

SCHEMAS = {
    "ticket_extract": EXTRACT_SCHEMA,
    "holiday_cells": HOLIDAY_SCHEMA,
    "rule_sheet": RULE_SHEET_SCHEMA,
    "fallback_rules": FALLBACK_SCHEMA,
    "category_order": CATEGORY_ORDER_SCHEMA,
    "cue_lexicon": CUE_LEXICON_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "extract_files": EXTRACT_FILES_SCHEMA,
}

REQUIRED = {"holiday_cells": ("holiday_year", "holiday_month", "holiday_day")}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder under its declared schema.

    The declared schema would fill a missing column with nulls; for ``REQUIRED`` ones,
    without which results are silently wrong, the file itself must have them.
    """
    path = table_path(data_dir, name)
    if name in REQUIRED:
        require_columns(spark.read.parquet(path), REQUIRED[name], name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def folder_version(spark: SparkSession, data_dir: str) -> tuple:
    """Number, total size and newest change of the files below a folder: differs once a table changes.

    Only the file listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime").cast("string")).first())


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small configuration table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is meant to be a small lookup table")
    return rows
