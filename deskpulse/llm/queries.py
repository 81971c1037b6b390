"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir), runs over whole tables and returns one
row per document, except for the archive derivatives (one row per record).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import (
    bpe,
    decontamination,
    licenses,
    line_dedup,
    mixture,
    passages,
    personal_data,
    quality,
    simhash,
    toxicity,
)
from deskpulse.llm.columns import ROW_KEY, with_row_key
from deskpulse.sources.tables import table_path

TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _listed(values: Column) -> Column:
    return F.array_join(values, ",")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on the labels that aren't held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, rule verdict and outlier verdict of every document."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after removal of recurring ones, with a digest of the rest."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that a document shares with another."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"), min_words=50)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        _listed(F.col("phrase_labels")).alias("base_labels"),
        _listed(F.col("labels")).alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans as kind:start:end."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = personal_data.fit_tagger(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), model).alias("found"))
    by_pattern = F.filter("found", lambda s: s["pattern"])

    def written(spans: Column) -> Column:
        return _listed(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def counted(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten or more words found in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, _table(spark, data_dir, "benchmark"), window=10)
    sized = with_row_key(docs, "doc_id", "text").select(
        "doc_id", *ROW_KEY, F.size(decontamination.plain_words(F.col("text"))).cast("long").alias("n_words")
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sized.join(hits, ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(_listed(items), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from every document."""
    mixed = mixture.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests.

    ``tokenizer`` is a tokenizer file; by default the byte-level one of the folder TOKENIZER_DIR.
    """
    vocabulary = bpe.load_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = _table(spark, data_dir, "documents").select("doc_id", bpe.token_ids(F.col("text"), vocabulary).alias("ids"))
    text = bpe.token_text(F.col("ids"), vocabulary)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(text, 256).alias("decoded_sha256"),
    )
