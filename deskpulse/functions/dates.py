"""Lenient date parsing and wall-clock arithmetic on ``timestamp_ntz`` columns.

Ticket timestamps are naive local wall-clock times. All arithmetic here stays in
``timestamp_ntz`` so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
MONTH_ABBREVIATIONS = tuple(m[:3] for m in MONTH_NAMES)

# Day zero of spreadsheet day serials.
SERIAL_EPOCH = "1899-12-30 00:00:00"

_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_MON_YEAR = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ'{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def month_number(name: Column, abbreviations: bool = False) -> Column:
    """Month 1-12 from an English month name (or abbreviation), any case; else null."""
    names = MONTH_ABBREVIATIONS if abbreviations else MONTH_NAMES
    lookup = F.create_map(*[x for i, m in enumerate(names) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, F.lower(name))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), d.cast("int"),
                                    F.lit(0), F.lit(0), F.lit(0))


def parse_text_datetime(raw: Column) -> Column:
    """Trimmed text read as 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd' or 'd MMM yyyy'; else null."""
    s = F.trim(raw)
    dmy = [F.regexp_extract(s, _DAY_MON_YEAR, i) for i in (1, 2, 3)]
    return F.when(
        s.rlike(_ISO_DATETIME) | s.rlike(_ISO_DATE), s.try_cast("timestamp_ntz")
    ).when(
        s.rlike(_DAY_MON_YEAR), _ymd(dmy[2], month_number(dmy[1], abbreviations=True), dmy[0])
    )


def serial_to_timestamp(number: Column) -> Column:
    """Spreadsheet day serial (fraction = time of day) to a timestamp, to the microsecond."""
    micros = F.round(number * F.lit(86400.0 * 1e6)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.expr(f"TIMESTAMP_NTZ'{SERIAL_EPOCH}'"))


def plain_number(raw: Column) -> Column:
    """Trimmed text read as a plain ASCII decimal number; else null."""
    s = F.trim(raw)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))


def parse_serial(raw: Column, low: float, high: float, inclusive: bool) -> Column:
    n = plain_number(raw)
    inside = (n >= low) & (n <= high) if inclusive else (n > low) & (n < high)
    return F.when(inside, serial_to_timestamp(n))


def parse_reported(raw: Column) -> Column:
    """Lenient reading of a hand-kept date cell.

    Text in one of the fixed formats, or a spreadsheet day serial strictly between
    20000 and 60000 (1954-2064). Anything else, including Unicode digits, is null.
    Each cell is read on its own.
    """
    return F.coalesce(parse_text_datetime(raw), parse_serial(raw, 20000.0, 60000.0, inclusive=False))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 wall clock."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def hours_between(start: Column, end: Column) -> Column:
    """Wall-clock hours from start to end (negative when end precedes start)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def month_key(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp, null when null."""
    return F.date_format(ts, "yyyy-MM")
