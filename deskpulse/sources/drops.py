"""Load the newest dated extract file of a drop folder.

Extract files are typed up and exported by hand: columns change places, headings change
their spelling, and a line may be cut off. The headings are matched to the ticket schema,
every cell is read as text and typed leniently, and lines with too few or too many cells
are kept apart with their text, so that nothing of a file is lost unseen.

A drop is one CSV file or a folder of part files under its name, each with headings. Cells
may hold line breaks, so a single file is read by one task; large extracts should come in parts.
"""

from __future__ import annotations

import logging
import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.sources.extract import latest_extract
from deskpulse.sources.tables import EXTRACT_SCHEMA

log = logging.getLogger(__name__)

TICKET_NUMBER = "incident_id"
# Headings under which extracts carry the description, as they are spelt there.
DESCRIPTION_HEADINGS = ("Detailed Decription", "Detailed Description")
BROKEN = "broken_line"

_CSV = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _plain(heading: str) -> str:
    """A heading without case, outer blanks and the difference between blanks and underscores."""
    return re.sub(r"[\s_]+", "_", heading.strip().lower())


def match_headings(headings: list[str]) -> dict[str, int]:
    """Position of each ticket column among a file's headings; columns it lacks are absent.

    The ticket number may stand under any heading with 'incident' and 'id' in it. A file
    without one is refused. Of headings that read alike, the first counts.
    """
    plain = [_plain(h) for h in headings]
    found = {name: plain.index(name) for name in EXTRACT_SCHEMA.names if name in plain}
    if TICKET_NUMBER not in found:
        likely = [i for i, h in enumerate(plain) if "incident" in h and "id" in h.replace("incident", "")]
        if not likely:
            raise ValueError(f"no ticket-number heading among: {', '.join(headings)}")
        found[TICKET_NUMBER] = likely[0]
    for name in map(_plain, DESCRIPTION_HEADINGS):
        if "description" not in found and name in plain:
            found["description"] = plain.index(name)
    return found


def list_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the files and of the folders of part files directly below ``folder``."""
    root = folder.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    below = F.element_at(F.split("path", re.escape(f"/{root}/")), -1)
    return files.select(F.split(below, "/")[0].alias("file_name")).distinct()


def _typed(cell: Column, kind: T.DataType) -> Column:
    """A cell's value; empty text and what can't be read as ``kind`` are null."""
    text = F.when(cell != "", cell)
    return text if isinstance(kind, T.StringType) else F.trim(text).try_cast(kind)


def read_drop(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one extract file under the ticket schema, plus ``broken_line``.

    A line whose number of cells differs from the headings' has only ``broken_line``, its text.
    """
    headings = spark.read.options(**_CSV).csv(path).columns
    at = match_headings(headings)
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(headings))]
                         + [T.StructField(BROKEN, T.StringType())])
    lines = spark.read.options(**_CSV, columnNameOfCorruptRecord=BROKEN).schema(cells).csv(path)
    whole = F.col(BROKEN).isNull()
    return lines.select(*[
        (F.when(whole, _typed(F.col(f"c{at[f.name]}"), f.dataType)) if f.name in at else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in EXTRACT_SCHEMA], BROKEN)


def load_newest_drop(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the newest drop's tickets and its broken lines as two tables; return their paths.

    'Newest' goes by the date in the name, not by the time of the file. Both tables name the
    ``source_file``. Raises when no file name has a date or no heading can be the ticket number.
    """
    name = latest_extract(list_drops(spark, folder), "csv").first()["file_name"]
    rows = read_drop(spark, f"{folder.rstrip('/')}/{name}").withColumn("source_file", F.lit(name))
    tables = {"tickets": f"{out_dir}/tickets", "broken_lines": f"{out_dir}/broken_lines"}
    whole, broken = Observation("tickets"), Observation("broken_lines")
    count = F.count(F.lit(1)).alias("rows")
    # Parsed once for both tables. A reader of fewer columns wouldn't notice missing cells, either.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rows.where(F.col(BROKEN).isNull()).drop(BROKEN).observe(whole, count).write.parquet(tables["tickets"])
    rows.where(F.col(BROKEN).isNotNull()).select("source_file", BROKEN).observe(broken, count).write.parquet(
        tables["broken_lines"])
    rows.unpersist()
    log.info("%s: %s ticket rows, %s broken lines", name, whole.get.get("rows"), broken.get.get("rows"))
    return tables
