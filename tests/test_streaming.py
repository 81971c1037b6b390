"""Stream jobs against the batch operators, across two drops and a restart."""

import os

from pyspark.sql import functions as F
from deskpulse.operators import tickets as TK
from deskpulse.sources import extract as EX
from deskpulse.sources.tables import read_table
from deskpulse.streaming import extract_stream as ST


def _batch_tickets(extract):
    rows = TK.prefer_resolution_rows(EX.ingest_extract(extract))
    return TK.latest_per_key(rows.select("data_year", "incident_id", "row_num", "svt_title"),
                             ("data_year", "incident_id"))


def test_ingest_survives_restart_between_drops(spark, small_dir, tmp_path):
    extract = read_table(spark, small_dir, "ticket_extract")
    drops = tmp_path / "drops"
    # Two daily drops: the second holds later file positions, including later lines of
    # tickets already seen in the first, so it must replace their earlier choice.
    extract.where(F.col("row_num") % 2 == 0).write.parquet(str(drops / "ticket_extract-day1.parquet"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = ST.ingest_stream(spark, str(drops / "ticket_extract*.parquet"), table, ckpt)
    first_rows = first.count()
    extract.where(F.col("row_num") % 2 == 1).write.parquet(str(drops / "ticket_extract-day2.parquet"))
    # Second run restarts from the checkpoint and reads only the new drop.
    got = ST.ingest_stream(spark, str(drops / "ticket_extract*.parquet"), table, ckpt).select(
        "data_year", "incident_id", "row_num", "svt_title")
    want = _batch_tickets(extract)
    assert first_rows > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    batches = {int(p.split("=")[1]) for p in os.listdir(table) if p.startswith("batch_id=")}
    assert batches == {0, 1}


def test_drop_of_many_files_is_one_batch(spark, small_dir, tmp_path):
    """The parts of a drop are read together, not one task after the other."""
    extract = read_table(spark, small_dir, "ticket_extract")
    extract.repartition(5).write.parquet(str(tmp_path / "drops" / "ticket_extract-day1.parquet"))
    table = str(tmp_path / "table")
    got = ST.ingest_stream(spark, str(tmp_path / "drops" / "ticket_extract*.parquet"), table, str(tmp_path / "ckpt"))
    assert got.count() == _batch_tickets(extract).count()
    assert [p for p in os.listdir(table) if p.startswith("batch_id=")] == ["batch_id=0"]
