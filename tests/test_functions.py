"""Column functions on small hand-built rows, odd rows included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from deskpulse.functions import sla as S
from deskpulse.functions.dates import parse_reported, parse_serial, parse_text_datetime
from deskpulse.functions.text import extract_description, normalize_whitespace
from deskpulse.operators.workhours import working_hours


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_parse_reported_formats_and_junk(spark):
    cells = ["2024-01-05 09:30:00", " 2024-01-05 ", "5 Jan 2024", "05 jan 2024", "45292.5", "19999",
             "60000", "TBC", "31/02/2024", "0", "", None, "2024-02-30", "١٢٣٤٥", "31 Feb 2024"]
    got = _one(spark, [(c,) for c in cells], "c string", parse_reported(F.col("c")))
    assert got == [
        dt.datetime(2024, 1, 5, 9, 30), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5),
        dt.datetime(2024, 1, 1, 12, 0), None, None, None, None, None, None, None, None, None, None,
    ]


def test_text_and_serial_of_same_instant_agree(spark):
    got = _one(spark, [("2024-01-01 12:00:00",), ("45292.5",)], "c string", parse_reported(F.col("c")))
    assert got[0] == got[1]


def test_majority_serial_mode_bounds(spark):
    got = _one(spark, [("1",), ("80000",), ("0",), ("80001",)], "c string",
               parse_serial(F.col("c"), 1.0, 80000.0, inclusive=True))
    assert got[0] == dt.datetime(1899, 12, 31) and got[1] is not None and got[2] is None and got[3] is None
    assert _one(spark, [("45292",)], "c string", parse_text_datetime(F.col("c"))) == [None]


def test_normalize_whitespace(spark):
    # Made-up description text for the test.
    raw = "　 Hello\r\n\t  world\r again  \t here \n"
    got = _one(spark, [(raw,), (None,)], "c string", normalize_whitespace(F.col("c")))
    assert got == ["Hello\nworld\nagain here", None]
    twice = _one(spark, [(got[0],)], "c string", normalize_whitespace(F.col("c")))
    assert twice == [got[0]]


@pytest.mark.parametrize("text,expected", [
    ("Hello,\r\nDescription: printer jams\r\nPlease provide: logs", "printer jams"),
    ("DESC - screen frozen", "screen frozen"),
    ("Issue - cannot book deal", "cannot book deal"),
    ("Description\nfirst line\nsecond line\nPlease provide\nx", "first line second line"),
    ("just some text", "just some text"),
    ("   ", ""),
    (None, ""),
])
def test_extract_description(spark, text, expected):
    assert _one(spark, [(text,)], "c string", extract_description(F.col("c"))) == [expected]


def test_severity_bounds_and_buckets(spark):
    hours = [None, 0.0, 6.0, 6.0001, 12.0, 105.0, 210.0, 210.5, 4.0, 99999.0, 100000.0]
    sev = _one(spark, [(h,) for h in hours], "h double", S.severity(F.col("h")))
    assert sev == ["", "S1", "S1", "S2", "S2", "S3", "S4", "S4+ (Breach)", "S1", "S4+ (Breach)", "S4+ (Breach)"]
    buckets = _one(spark, [(h,) for h in hours], "h double", S.duration_bucket(F.col("h")))
    assert buckets == [None, "<=4h", "4-8h", "4-8h", "8-12h", "72-105h", "140-210h", ">210h", "<=4h", ">210h", None]


def test_hour_bucket_wraps_and_business_bucket(spark):
    ts = [dt.datetime(2025, 3, 7, 23, 59), dt.datetime(2025, 3, 8, 10, 0), dt.datetime(2025, 3, 10, 8, 59), None]
    rows = [(t,) for t in ts]
    assert _one(spark, rows, "t timestamp_ntz", S.hour_bucket(F.col("t"))) == [
        "23:00-00:00", "10:00-11:00", "08:00-09:00", ""]
    assert _one(spark, rows, "t timestamp_ntz", S.business_bucket(F.col("t"))) == [
        "Business Hours", "Weekend", "After Hours", ""]


def _walk(start, end, holidays):
    """Day-by-day walk: hours of [start, end) in 09:00-24:00 on working days."""
    if start is None:
        return None
    if end <= start:
        return 0.0
    total, day = 0.0, start.date()
    while day <= end.date():
        if day.weekday() < 5 and day not in holidays:
            lo = max(start, dt.datetime.combine(day, dt.time(9)))
            hi = min(end, dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))
            if hi > lo:
                total += (hi - lo).total_seconds() / 3600.0
        day += dt.timedelta(days=1)
    return total


def test_working_hours_matches_day_walk(spark):
    holidays = [dt.date(2025, 1, 1), dt.date(2025, 3, 10), dt.date(2025, 3, 15)]
    rnd = random.Random(7)
    base = dt.datetime(2024, 12, 20)
    rows = []
    for _ in range(300):
        s = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 120), microseconds=rnd.randrange(10**6))
        e = s + dt.timedelta(minutes=rnd.randrange(-600, 60 * 24 * 40))
        rows.append((s, e))
    # Edge rows: Friday 23:59, Saturday start, end at midnight, empty and reversed spans, null start.
    rows += [(dt.datetime(2025, 3, 7, 23, 59), dt.datetime(2025, 3, 11, 10, 0)),
             (dt.datetime(2025, 3, 8, 12, 0), dt.datetime(2025, 3, 9, 12, 0)),
             (dt.datetime(2025, 3, 11, 9, 0), dt.datetime(2025, 3, 12, 0, 0)),
             (dt.datetime(2025, 3, 11, 9, 0), dt.datetime(2025, 3, 11, 9, 0)),
             (dt.datetime(2025, 3, 12, 9, 0), dt.datetime(2025, 3, 11, 9, 0)),
             (None, dt.datetime(2025, 3, 11, 9, 0))]
    got = _one(spark, rows, "s timestamp_ntz, e timestamp_ntz", working_hours(F.col("s"), F.col("e"), holidays))
    for (s, e), w in zip(rows, got):
        ref = _walk(s, e, set(holidays))
        assert (w is None and ref is None) or abs(w - ref) < 1e-6, (s, e, w, ref)


def test_working_hours_additive(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(100):
        a = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 100000))
        b = a + dt.timedelta(minutes=rnd.randrange(0, 20000))
        c = b + dt.timedelta(minutes=rnd.randrange(0, 20000))
        rows.append((a, b, c))
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
    hol = [dt.date(2025, 2, 3)]
    out = df.select(working_hours(F.col("a"), F.col("c"), hol).alias("ac"),
                    (working_hours(F.col("a"), F.col("b"), hol) + working_hours(F.col("b"), F.col("c"), hol)).alias("s"))
    for r in out.collect():
        assert abs(r["ac"] - r["s"]) < 1e-9
