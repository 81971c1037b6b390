"""The daily ticket pipeline as one lazily built DataFrame graph.

``TicketPipeline`` wires the operators together over one data folder. Each stage
is built on first use; those that many reports read (the rule classification, the
merged and the scored tickets) are written to the shared folder once per pipeline.
Every report in ``plans.reports`` is a few lines on top of these stages.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import RunConfig
from deskpulse.operators import classify as CL
from deskpulse.operators import features as FE
from deskpulse.operators import risk as RK
from deskpulse.operators import similarity as SI
from deskpulse.operators import tickets as TK
from deskpulse.session import run_dir
from deskpulse.sources import extract as EX
from deskpulse.sources import holidays as HO
from deskpulse.sources import rules as RU
from deskpulse.sources.tables import folder_version, read_table

_PIPELINES: dict[tuple, "TicketPipeline"] = {}


class TicketPipeline:
    """All stages of a run over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, config: RunConfig | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config or RunConfig()

    @property
    def as_of(self) -> _dt.datetime:
        return self.config.as_of

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _stored(self, df: DataFrame, name: str, keep_tasks: bool = False) -> DataFrame:
        """Write a stage to the shared folder and read it back.

        What builds on it starts from files: plans stay short, and a lost executor
        costs a reread, not the stages before. A plain write merges small shuffle partitions;
        ``keep_tasks`` caches the rows first, which keeps them, for costly work per row.
        """
        path = f"{self._folder}/{name}"
        kept = df.persist(StorageLevel.MEMORY_AND_DISK) if keep_tasks else df
        kept.write.parquet(path)
        if keep_tasks:
            kept.unpersist()
        return self.spark.read.parquet(path)

    @cached_property
    def _folder(self) -> str:
        return run_dir(self.spark, "stages")

    # -- inputs -------------------------------------------------------------
    @cached_property
    def extract(self) -> DataFrame:
        return self.table("ticket_extract")

    @cached_property
    def holidays(self) -> list[_dt.date]:
        return HO.holiday_list(self.table("holiday_cells"))

    @cached_property
    def rule_set(self) -> RU.RuleSet:
        return RU.load_rule_set(self.table("rule_sheet"), self.table("fallback_rules"),
                                self.table("category_order"), self.table("cue_lexicon"))

    @cached_property
    def stop_words(self) -> list[str]:
        return RU.stop_word_list(self.table("stop_words"))

    # -- SLA ----------------------------------------------------------------
    @cached_property
    def ingested(self) -> DataFrame:
        return EX.ingest_extract(self.extract)

    @cached_property
    def preferred(self) -> DataFrame:
        return TK.prefer_resolution_rows(self.ingested)

    @cached_property
    def tickets(self) -> DataFrame:
        """One enriched ticket per (data_year, incident_id), with all its line's columns."""
        # The free-text description is only read by classification, which works on
        # the extract lines directly; leaving it out keeps the dedup shuffle narrow.
        latest = TK.latest_per_key(self.preferred.drop("description"), ("data_year", "incident_id"))
        return TK.enrich_tickets(latest, self.holidays, self.as_of)

    # -- classification -----------------------------------------------------
    @cached_property
    def classification_rows(self) -> DataFrame:
        return CL.classification_rows(self.extract)

    @cached_property
    def classified(self) -> DataFrame:
        return self._stored(CL.classify(self.classification_rows, self.rule_set), "classified", keep_tasks=True)

    # -- merge, features, history, risk ------------------------------------
    @cached_property
    def merged(self) -> DataFrame:
        """Enriched tickets with their classification and features; read by the history
        aggregates, the scoring, the knowledge base and the model, so it is stored."""
        df = FE.merge_classification(self.tickets, self.classified)
        return self._stored(FE.dimension_features(FE.time_features(FE.model_fields(df))), "merged")

    @cached_property
    def training(self) -> DataFrame:
        return FE.training_rows(self.merged)

    @cached_property
    def category_history(self) -> DataFrame:
        return FE.category_history(self.training).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def severity_history(self) -> DataFrame:
        return FE.severity_history(self.training)

    @cached_property
    def scored(self) -> DataFrame:
        """Merged tickets with the rule-based breach risk, tiers, predicted breach and zombie flag."""
        df = RK.rule_based_risk(self.merged, self.category_history, self.severity_history)
        df = RK.with_predicted_breach(RK.with_tiers(df), self.as_of)
        return self._stored(df.withColumn("is_zombie", RK.zombie_flag(df)), "scored")

    @cached_property
    def open_view(self) -> DataFrame:
        return self.scored.where(F.col("is_open"))

    @cached_property
    def published(self) -> DataFrame:
        """Scored tickets as the daily run publishes them: by the breach model, or by the
        rules where the history is too short to fit one."""
        from deskpulse.plans.model_reports import score_tickets

        return self._stored(score_tickets(self.model), "published")

    @cached_property
    def similarity(self) -> "SuggestionStages":
        return SuggestionStages(self)

    @cached_property
    def model(self):
        """Training data, split, models and metrics of the breach model (built on first use)."""
        from deskpulse.plans.model_reports import ModelStages

        return ModelStages(self)


def pipeline(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> TicketPipeline:
    """The pipeline of a data folder, shared by every report built in this session until the
    folder's tables change."""
    key = (id(spark), spark.sparkContext.applicationId, data_dir.rstrip("/"), config, folder_version(spark, data_dir))
    p = _PIPELINES.get(key)
    if p is None:
        p = _PIPELINES[key] = TicketPipeline(spark, data_dir, config)
    return p


class SuggestionStages:
    """Knowledge base, vocabulary, weights and top lists of one pipeline."""

    def __init__(self, p: TicketPipeline):
        self.p = p

    @cached_property
    def kb(self) -> DataFrame:
        return SI.knowledge_base(self.p.merged).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def vocab(self) -> DataFrame:
        return SI.vocabulary(self.kb, self.p.stop_words).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def kb_weights(self) -> DataFrame:
        return SI.kb_weights(self.kb, self.vocab, self.p.stop_words)

    @cached_property
    def queries(self) -> DataFrame:
        return SI.query_tickets(self.p.open_view)

    @cached_property
    def query_weights(self) -> DataFrame:
        keys = ["data_year", "incident_id"]
        return SI.normalised_weights(SI.term_counts(self.queries, keys, "summary", self.p.stop_words), self.vocab, keys)

    @cached_property
    def top(self) -> DataFrame:
        return SI.similar_entries(self.queries, self.kb, self.query_weights, self.kb_weights).persist(
            StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def suggestions(self) -> DataFrame:
        return self.for_tickets(self.p.scored).persist(StorageLevel.MEMORY_AND_DISK)

    def for_tickets(self, scored: DataFrame) -> DataFrame:
        """Suggestions that carry the breach risk of ``scored``."""
        return SI.suggestions(self.top, self.kb, scored)
