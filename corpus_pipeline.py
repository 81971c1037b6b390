"""Turn a table of raw documents into a training mix.

``STAGES`` lists (name, function); each function takes (spark, docs, data_dir) and
returns what is left of ``docs``. ``run`` applies them to the ``documents`` table,
writing and rereading each result in the shared checkpoint folder, so a lost
executor or a restart of a task never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.decontamination import drop_contaminated
from deskpulse.llm.line_dedup import drop_repeated_lines
from deskpulse.llm.mixture import emit_copies, mix_sources
from deskpulse.llm.simhash import keep_one_per_group
from deskpulse.llm.toxicity import fit_toxicity, toxicity_score
from deskpulse.session import run_dir
from deskpulse.sources.tables import table_path

TOXIC_FROM = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity_score(F.col("text"), model) < TOXIC_FROM)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur across documents; ``n_chars`` follows the text."""
    own = {c: f"_own_{c}" for c in ("n_lines", "n_dropped") if c in docs.columns}
    cleaned = drop_repeated_lines(docs.withColumnsRenamed(own), min_chars=20, min_docs=3)
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", shorter)
    return cleaned.drop("n_lines", "n_dropped").withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle=4, max_bits=4)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")), window=10)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or skip documents so that sources reach their target share of words."""
    return emit_copies(mix_sources(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
