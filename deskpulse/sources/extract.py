"""The ticket extract: file selection, typed ingest and year labelling."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deskpulse.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES, parse_reported
from deskpulse.functions.text import strip_blank
from deskpulse.sources.runs import append_run

log = logging.getLogger(__name__)

_YEAR = r"20[0-9]{2}"


def sheet_year(sheet_name: Column) -> Column:
    """Year a worksheet stands for: the first '20' + two digits in its name, else null."""
    found = F.regexp_extract(sheet_name, _YEAR, 0)
    return F.when(found != "", found.cast("int"))


def year_sheets(extract: DataFrame) -> DataFrame:
    """One row per distinct sheet name with the year it stands for and whether a run reads it.

    If any sheet names a year, sheets without one are skipped (year 0); if none
    does, every sheet is read with year 0 and its rows are split by reported year.
    """
    sheets = extract.select("sheet_name").distinct()
    trimmed = strip_blank(F.col("sheet_name"))
    y = F.when(trimmed.rlike(f"^{_YEAR}$"), trimmed.cast("int")).otherwise(sheet_year(F.col("sheet_name")))
    sheets = sheets.withColumn("year", y)
    any_year = sheets.where(F.col("year").isNotNull()).limit(1).count() > 0
    return sheets.select(
        "sheet_name",
        F.coalesce("year", F.lit(0)).alias("year"),
        (F.col("year").isNotNull() | F.lit(not any_year)).alias("used"),
    )


def ingest_extract(extract: DataFrame) -> DataFrame:
    """Typed extract rows with ``reported_at``, ``data_year`` and ``reported_unreadable``.

    Rows of sheets that name no year are dropped when some sheet names one;
    otherwise the data year is the reported year and rows not after 2000 drop.
    Repeated lines stay repeated.
    """
    df = extract.withColumns({
        "reported_at": parse_reported(F.col("reported_date")),
        "_sheet_year": sheet_year(F.col("sheet_name")),
    })
    any_year = df.where(F.col("_sheet_year").isNotNull()).limit(1).count() > 0
    if any_year:
        df = df.where(F.col("_sheet_year").isNotNull()).withColumn("data_year", F.col("_sheet_year"))
    else:
        df = df.withColumn("data_year", F.year("reported_at")).where(F.col("data_year") > 2000)
    df = df.drop("_sheet_year").withColumn(
        "reported_unreadable",
        F.col("reported_date").isNotNull() & (strip_blank(F.col("reported_date")) != "")
        & F.col("reported_at").isNull(),
    )
    return df


def write_typed_extract(ingested: DataFrame, path: str) -> dict:
    """Write typed rows by data year, in place of those years' earlier rows; return the ingest counts."""
    obs = Observation("extract_ingest")
    observed = ingested.observe(obs, F.count_if("reported_unreadable").alias("unreadable_reported"),
                                F.count(F.lit(1)).alias("rows"))
    append_run(observed, path, "data_year")
    counts = obs.get
    log.info("typed extract written to %s: %s", path, counts)
    return counts


def latest_extract(files: DataFrame, suffix: str = "xlsx") -> DataFrame:
    """The extract file whose name carries the latest date.

    Names must read 'Incident Raw Data - <d> <Mon or Month> <yyyy>.<suffix>' (any case),
    with nothing before or after; impossible dates are skipped. Ties go to the
    greatest name. Raises when no file qualifies.
    """
    months = "|".join(MONTH_NAMES + MONTH_ABBREVIATIONS)
    pattern = rf"(?i)^incident raw data - ([0-9]{{1,2}}) ({months}) ([0-9]{{4}})\.{suffix}$"
    name = F.col("file_name")
    mon = F.lower(F.regexp_extract(name, pattern, 2))
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES) for x in (F.lit(m), F.lit(i + 1))],
                          *[x for i, m in enumerate(MONTH_ABBREVIATIONS) if m != "may"
                            for x in (F.lit(m), F.lit(i + 1))])
    snap = F.try_make_timestamp_ntz(
        F.regexp_extract(name, pattern, 3).cast("int"), F.try_element_at(lookup, mon),
        F.regexp_extract(name, pattern, 1).cast("int"), F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")
    dated = files.where(name.rlike(pattern)).select("file_name", snap.alias("snapshot_date"))
    dated = dated.where(F.col("snapshot_date").isNotNull())
    best = dated.orderBy(F.desc("snapshot_date"), F.desc("file_name")).limit(1)
    if best.count() == 0:
        raise FileNotFoundError(f"no file named 'Incident Raw Data - <d> <Mon> <yyyy>.{suffix}' with a real date")
    return best
