"""Incremental processing of extract drops with Structured Streaming.

New extract files in a drop folder are read as a stream (``trigger(availableNow)``:
process everything present, then stop). Per-key state lives in Spark's
checkpointed state store, so a stopped and restarted query neither loses nor
repeats rows. Each micro-batch upserts the changed keys into a table that is
partitioned by batch id. A replayed batch adds equal rows to its partition, which
change nothing: the current value of a key is its row in the newest batch.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.dates import parse_reported
from deskpulse.operators import classify as CL
from deskpulse.operators import tickets as TK
from deskpulse.sources.extract import sheet_year
from deskpulse.sources.rules import RuleSet
from deskpulse.sources.tables import EXTRACT_SCHEMA

TICKET_FIELDS = ("svt_title", "status", "reported_at", "actual_resolved_at", "closed_at", "target_completed_at",
                 "last_resolved_at")


def read_drops(spark: SparkSession, source: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The extract drop folder (or file) as a stream, under the declared schema.

    Batches are measured in bytes, not files: a drop of many part files is read by all cores
    at once, and the state is loaded and stored once for it instead of once per file."""
    return spark.readStream.schema(EXTRACT_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)


def _upsert_sink(table: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("append").parquet(f"{table}/batch_id={batch_id}")
    return write


def run_to_end(stream: DataFrame, table: str, checkpoint: str, output_mode: str = "update",
               finish: Callable[[DataFrame], DataFrame] = lambda changed: changed) -> None:
    """Process everything the source holds now, then stop. ``finish`` works on the changed keys
    of a batch before they are written."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(_upsert_sink(table, finish))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def current_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest batch."""
    df = spark.read.parquet(table)
    newest = df.groupBy(*keys).agg(F.max(F.struct("batch_id", *[c for c in df.columns
                                                                 if c not in keys and c != "batch_id"])).alias("_r"))
    return newest.select(*keys, "_r.*").drop("batch_id")


# -- deduplicated ticket table ----------------------------------------------------

def ticket_state(rows: DataFrame) -> DataFrame:
    """Streaming aggregate per (mode, data_year, incident_id): the latest line overall
    and the latest resolution line. Both year-labelling modes are kept (by sheet
    year, by reported year) because which one applies depends on all rows seen."""
    rows = rows.withColumns({"reported_at": parse_reported(F.col("reported_date")),
                             "_sheet_year": sheet_year(F.col("sheet_name"))})
    modes = F.array(
        F.when(F.col("_sheet_year").isNotNull(), F.struct(F.lit("sheet").alias("mode"),
                                                          F.col("_sheet_year").alias("data_year"))),
        F.when(F.year("reported_at") > 2000, F.struct(F.lit("reported").alias("mode"),
                                                     F.year("reported_at").alias("data_year"))),
    )
    exploded = rows.withColumn("_m", F.explode(F.filter(modes, lambda m: m.isNotNull()))).select(
        F.col("_m.mode").alias("mode"), F.col("_m.data_year").alias("data_year"), "incident_id", "row_num",
        *TICKET_FIELDS)
    line = F.struct("row_num", *TICKET_FIELDS)
    res = TK.is_resolution_line(F.col("svt_title"))
    return exploded.groupBy("mode", "data_year", "incident_id").agg(
        F.max(line).alias("latest_any"), F.max(F.when(res, line)).alias("latest_res"))


def tickets_from_state(state: DataFrame) -> DataFrame:
    """Resolve the stored state into one ticket per (data_year, incident_id)."""
    any_sheet = state.where(F.col("mode") == "sheet").limit(1).count() > 0
    state = state.where(F.col("mode") == ("sheet" if any_sheet else "reported"))
    years = state.groupBy("data_year").agg(F.max(F.col("latest_res").isNotNull()).alias("_has_res"))
    chosen = state.join(F.broadcast(years), "data_year").withColumn(
        "_t", F.when(F.col("_has_res"), F.col("latest_res")).otherwise(F.col("latest_any")))
    return chosen.where(F.col("_t").isNotNull()).select("data_year", "incident_id", "_t.*")


def ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Run the deduplicating ingest over all present drops; return the ticket table."""
    run_to_end(ticket_state(read_drops(spark, source)), table, checkpoint)
    return tickets_from_state(current_rows(spark, table, ["mode", "data_year", "incident_id"]))


def year_summary_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        holidays: list[_dt.date], as_of: _dt.datetime) -> DataFrame:
    """The per-year SLA summary over the deduplicated tickets of every drop so far."""
    from deskpulse.plans.sla_reports import year_summary

    tickets = ingest_stream(spark, source, table, checkpoint)
    return year_summary(TK.enrich_tickets(tickets, holidays, as_of))


# -- classification -----------------------------------------------------------------

CLASSIFIED_ONCE = ["service_request_id", "incident_id", "desc_extract"]


def classification_state(rows: DataFrame) -> DataFrame:
    """Streaming aggregate per (request, ticket, extracted text): the most recently dated line."""
    df = CL.with_description_extract(rows).withColumn("reported_at", parse_reported(F.col("reported_date")))
    return df.groupBy(*CLASSIFIED_ONCE).agg(F.min(F.struct(*CL.recency_keys(), "row_num")).alias("_first"))


def classify_stream(spark: SparkSession, source: str, table: str, checkpoint: str, rule_set: RuleSet) -> DataFrame:
    """Run the classification over all present drops; return the classified rows.

    The rules read the extracted text alone, which all lines of a group share. They therefore run
    on the groups that a batch changed, not on each of its lines, and the state holds no results."""
    def classified(changed: DataFrame) -> DataFrame:
        return CL.classify(changed, rule_set).select(
            *CLASSIFIED_ONCE, "_first.row_num", "category", "confidence", "match_debug", "reason")

    run_to_end(classification_state(read_drops(spark, source)), table, checkpoint, finish=classified)
    return current_rows(spark, table, CLASSIFIED_ONCE).select("row_num", "category", "confidence", "match_debug", "reason")
