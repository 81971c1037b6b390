"""Extract files with moved and renamed headings and cut-off lines, made up for the tests."""

import datetime as dt

import pytest

from deskpulse.sources.drops import load_newest_drop, match_headings


def test_headings_are_matched_whatever_their_case_and_order():
    assert match_headings(["Detailed Decription", " INCIDENT ID ", "Row Num"]) == {"description": 0, "incident_id": 1, "row_num": 2}
    assert match_headings(["status", "ID of the Incident*", "Incident identifier"])["incident_id"] == 1
    assert match_headings(["Incident_ID", "description", "Detailed Description"])["description"] == 1
    with pytest.raises(ValueError, match="ticket-number"):
        match_headings(["incident", "service_request_id"])


def test_newest_drop_is_loaded_and_broken_lines_are_kept_apart(spark, tmp_path):
    folder = tmp_path / "drop zone"
    folder.mkdir()
    (folder / "Incident Raw Data - 9 Dec 2025.csv").write_text("incident_id\nINC0\n")
    (folder / "incident raw data - 05 January 2026.csv").write_text(
        "unknown,Detailed Description,row_num, INCIDENT ID ,closed_at,overall_resolution_s\n"
        'x,"two\nlines, ""quoted"" ",1, INC1,2026-01-02 03:04:05.000006,1.5\n'
        "cut off\n"
        'x,"",2,INC2,not a date,\n'
        "x,d,3,INC3,,,one cell too many\n", newline="")
    (folder / "notes.csv").write_text("incident_id\nINC9\n")
    tables = load_newest_drop(spark, str(folder), str(tmp_path / "out"))
    got = spark.read.parquet(tables["tickets"]).orderBy("row_num").collect()
    assert [(r.row_num, r.incident_id, r.description, r.closed_at, r.overall_resolution_s) for r in got] == [
        (1, " INC1", 'two\nlines, "quoted" ', dt.datetime(2026, 1, 2, 3, 4, 5, 6), 1.5), (2, "INC2", None, None, None)]
    assert {r.source_file for r in got} == {"incident raw data - 05 January 2026.csv"} and got[0].team is None
    broken = {r.broken_line for r in spark.read.parquet(tables["broken_lines"]).collect()}
    assert broken == {"cut off", "x,d,3,INC3,,,one cell too many"}


def test_a_folder_without_dated_files_is_refused(spark, tmp_path):
    (tmp_path / "Incident Raw Data - 31 Feb 2026.csv").write_text("incident_id\nINC0\n")
    with pytest.raises(FileNotFoundError):
        load_newest_drop(spark, str(tmp_path), str(tmp_path / "out"))
