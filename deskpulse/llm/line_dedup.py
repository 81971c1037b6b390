"""Drop lines that recur across documents (menus, footers, notices).

Every line is normalised and hashed; a hash found in enough distinct documents
marks its lines for removal everywhere but in the document with the largest id,
so one copy of each line survives. The remaining lines keep their order.

Scale: only (hash, document) pairs are shuffled for counting, reduced per task
first. A line that a third of all documents hold meets its verdict in a join
whose keys carry a salt, so its rows spread over many tasks. Texts are shuffled
once, to meet the hashes that they lose.

Defined cases: a null or empty text is one empty line and stays as it is; rows
that repeat a ``doc_id`` count as one document; rows without ``doc_id`` don't
count towards the threshold but lose marked lines. An input column named
``n_lines`` or ``n_dropped`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.columns import ROW_KEY, SPACES, ascii_lower, packed, unpacked, with_row_key

SALTS = 32
_STRIP = SPACES.encode()


def _line_hashes(text: Column, min_chars: int) -> Column:
    """Distinct hashes of the normalised lines that are long enough to be judged."""
    lines = F.transform(F.split(ascii_lower(text), "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)))
    return F.array_distinct(
        F.transform(F.filter(lines, lambda x: F.char_length(x) >= min_chars), lambda x: F.xxhash64(x))
    )


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("dropped", T.LongType())]))
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Texts without the lines whose normalised form has one of the given hashes."""
    for texts, hashes in batches:
        kept, dropped = [], []
        for text, drop in zip(texts, hashes, strict=True):
            if text is None or drop is None:
                kept.append(None)
                dropped.append(0)
                continue
            gone = {int(h) & 0xFFFFFFFFFFFFFFFF for h in drop}
            lines = text.encode("utf-8", "surrogatepass").split(b"\n")
            left = [x for x in lines if xxhash.xxh64_intdigest(x.strip(_STRIP).lower(), 42) not in gone]
            kept.append(b"\n".join(left).decode("utf-8", "surrogatepass"))
            dropped.append(len(lines) - len(left))
        yield pd.DataFrame({"text": pd.Series(kept, dtype=object), "dropped": pd.Series(dropped, dtype="int64")})


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` cleaned, plus ``n_lines`` (before) and ``n_dropped``.

    A line's normal form has white space stripped at both ends and A-Z
    lower-cased; forms under ``min_chars`` characters are never dropped.
    """
    rows = with_row_key(docs.select("doc_id", "text"), "doc_id", "text")
    held = rows.select("doc_id", *ROW_KEY, F.explode(_line_hashes(F.col("text"), min_chars)).alias("_line"))
    common = (
        held.groupBy("_line")
        .agg(F.count_distinct("doc_id").alias("_docs"), F.max("doc_id").alias("_keeper"))
        .where(F.col("_docs") >= min_docs)
        .select("_line", "_keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    )
    lost = (
        held.withColumn("_salt", F.pmod(F.col(ROW_KEY[0]), F.lit(SALTS)).cast("int"))
        .join(common, ["_line", "_salt"])
        .where(~F.col("doc_id").eqNullSafe(F.col("_keeper")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("_line").alias("_lost"))
    )
    whole = packed(docs)
    whole = whole.withColumns({"doc_id": F.col("_row.doc_id"), "text": F.col("_row.text")})
    judged = with_row_key(whole, "doc_id", "text").drop("doc_id", "text").join(lost, ROW_KEY, "left")
    text, marked = F.col("_row.text"), F.col("_lost").isNotNull()
    cleaned = judged.withColumn("_new", _without(F.when(marked, text), F.col("_lost")))
    return unpacked(
        cleaned,
        {
            "text": F.when(marked, F.col("_new.text")).otherwise(text),
            "n_lines": F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)).cast("long"),
            "n_dropped": F.coalesce(F.col("_new.dropped"), F.lit(0)).cast("long"),
        },
    )
