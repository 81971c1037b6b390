"""Breach-model tables: training set, encodings, split, models, metrics and scoring."""

from __future__ import annotations

import datetime as dt
import time
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.functions import sla as S
from deskpulse.functions.dates import ntz_literal
from deskpulse.operators import features as FE
from deskpulse.operators import model as M
from deskpulse.operators.auc import grouped_auc
from deskpulse.operators.risk import clip_risk, with_tiers
from deskpulse.operators.tickets import join_on_ticket
from deskpulse.plans.pipeline import TicketPipeline, pipeline
from deskpulse.session import run_dir

KEY = ["data_year", "incident_id"]


class ModelStages:
    """Training data, split, boosted and calibrated models and their metrics for one pipeline."""

    def __init__(self, p: TicketPipeline):
        self.p = p
        self.params = p.config.model
        self._models: M.BreachModels | None = None

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write training rows to the shared folder in files sized by volume, and read them back.

        Boosting runs several jobs per tree. On a small history their cost is that of
        starting tasks, so few full partitions fit much faster than many near-empty ones.
        Rows are sorted, because the rows drawn for a tree depend on their order.
        """
        path = f"{run_dir(self.p.spark, 'model_data')}/{name}"
        df.hint("rebalance").sortWithinPartitions(*KEY).write.parquet(path)
        return self.p.spark.read.parquet(path)

    @cached_property
    def encodings(self) -> DataFrame:
        return M.encodings(self.p.training).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def training_set(self) -> DataFrame:
        """Stored, because every model fit and fold reads it many times."""
        return self._stored(M.training_set(self.p.training, self.p.category_history, self.encodings), "training_set")

    @cached_property
    def has_model(self) -> bool:
        return self.training_set.limit(1).count() > 0

    @cached_property
    def split(self) -> DataFrame:
        split = M.stratified_split(self.training_set, self.params.test_fraction, self.params.seed)
        return self._stored(split, "split")

    @cached_property
    def train_part(self) -> DataFrame:
        return self.split.where(F.col("part") == "train").drop("part")

    @cached_property
    def test_part(self) -> DataFrame:
        return self.split.where(F.col("part") == "test").drop("part")

    @cached_property
    def class_weight(self) -> float:
        return M.class_weight(self.train_part)

    def models(self, evaluate: bool = False) -> M.BreachModels:
        """The fitted models. The refits that only evaluation needs are grown with the others
        where none is fitted yet; a report that evaluates should therefore ask first."""
        if self._models is None or (evaluate and not self._models.refits):
            t = time.time()
            self._models = M.fit_breach_models(self.split, self.params, evaluate)
            self.train_seconds = time.time() - t
        return self._models

    @property
    def base_model(self) -> M.BoostedTrees:
        return self.models().base

    @property
    def calibrated(self) -> M.CalibratedModel:
        return self.models().calibrated

    @cached_property
    def test_scored(self) -> DataFrame:
        return self.calibrated.predict(self.test_part).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def metrics(self) -> dict[str, float]:
        refits = self.models(evaluate=True).refits
        test = self.test_scored
        auc = M.auc(test, "prob")
        single_label = test.select("label").distinct().count() < 2
        cv_mean, cv_std = (0.0, 0.0) if single_label else M.cross_validated_auc(self.split, refits, self.params)
        out = {"auc": auc, "cv_auc_mean": cv_mean, "cv_auc_std": cv_std}
        out.update(M.class_report(test, "prob"))
        out["train_rows"] = float(self.train_part.count())
        out["test_rows"] = float(test.count())
        return out

    @cached_property
    def scoring_features(self) -> DataFrame:
        """All merged tickets with the twenty features, nulls replaced by the exact
        median of that feature over all merged tickets."""
        feats = M.feature_table(self.p.merged, self.p.category_history, self.encodings)
        return M.fill_with_medians(feats, feats)


def _stages(spark: SparkSession, data_dir: str) -> ModelStages:
    return pipeline(spark, data_dir).model


def breach_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).training_set


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).encodings


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).split.select(*KEY, "part")


def gbt_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    if not st.has_model:
        return spark.createDataFrame([], "data_year int, incident_id string, raw_prob double")
    return M.gbt_prob(st.base_model, st.test_part).select(*KEY, "raw_prob")


def calibrated_breach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    if not st.has_model:
        return spark.createDataFrame([], "data_year int, incident_id string, prob double")
    return st.test_scored.select(*KEY, "prob")


METRIC_ORDER = ("auc", "cv_auc_mean", "cv_auc_std", "precision_0", "recall_0", "f1_0", "precision_1",
                "recall_1", "f1_1", "train_rows", "test_rows")


def model_evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    if not st.has_model:
        return spark.createDataFrame([], "metric string, value double")
    m = st.metrics
    return spark.createDataFrame([(k, float(m[k])) for k in METRIC_ORDER], "metric string, value double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    if not st.has_model:
        return spark.createDataFrame([], "feature string, importance double")
    return spark.createDataFrame(list(M.feature_importance(st.base_model).items()), "feature string, importance double").orderBy(F.desc("importance"), "feature")


def score_tickets(st: ModelStages) -> DataFrame:
    """The scored tickets with the model's risk: calibrated breach probability x 100 plus
    the urgency boost; risk level and action tier follow it. ``risk_source`` is 'model',
    or 'rules' where the history is too short for a model and the rule-based risk stands."""
    scored = st.p.scored
    if not st.has_model:
        return scored.withColumn("risk_source", F.lit("rules"))
    probs = st.calibrated.predict(st.scoring_features.select(*KEY, *M.FEATURES)).select(*KEY, "prob")
    risk = clip_risk(F.col("prob") * 100.0 + F.col("urgency_boost"))
    out = join_on_ticket(scored, probs, "left").withColumns(
        {"breach_risk": risk, "risk_level": S.risk_level(risk), "risk_source": F.lit("model")})
    return with_tiers(out.drop("prob"))


def model_breach_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_tickets(_stages(spark, data_dir)).select(*KEY, "breach_risk", "risk_level")


def persist_and_reload(st: ModelStages, path: str) -> DataFrame:
    """Save the models with encodings, history and metrics; reload and score again."""
    spark = st.p.spark
    feats = st.scoring_features.select(*KEY, *M.FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    saved = st.calibrated.predict(feats).select(*KEY, F.col("prob").alias("prob_saved"))
    meta = {"auc": round(M.auc(st.test_scored, "prob"), 3), "class_weight": round(st.class_weight, 2),
            "trained_at": time.strftime("%Y-%m-%dT%H:%M:%S"), "train_seconds": round(st.train_seconds, 1)}
    M.save_model(st.calibrated, st.base_model, path, st.encodings, st.p.category_history, meta)
    loaded_model, *_ = M.load_model(spark, path)
    loaded = loaded_model.predict(feats).select(*KEY, F.col("prob").alias("prob_loaded"))
    return join_on_ticket(saved, loaded)


def model_persist_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    if not st.has_model:
        return spark.createDataFrame([], "data_year int, incident_id string, prob_saved double, prob_loaded double")
    return persist_and_reload(st, run_dir(spark, "model"))


def model_info_table(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    as_of = st.p.as_of.strftime("%Y-%m-%d")
    if not st.has_model:
        rows = [("Model", "Rule-based"), ("Training rows", "0"), ("Test rows", "0"), ("ROC-AUC", ""),
                ("CV AUC mean", ""), ("CV AUC std", ""), ("Features", str(len(M.FEATURES))), ("As of", as_of)]
    else:
        m = st.metrics
        rows = [("Model", "Calibrated gradient-boosted trees"), ("Training rows", str(int(m["train_rows"]))),
                ("Test rows", str(int(m["test_rows"]))), ("ROC-AUC", f"{m['auc']:.3f}"),
                ("CV AUC mean", f"{m['cv_auc_mean']:.3f}"), ("CV AUC std", f"{m['cv_auc_std']:.3f}"),
                ("Features", str(len(M.FEATURES))), ("As of", as_of)]
    return spark.createDataFrame(rows, "label string, value string")


def drift_rows(closed: DataFrame, since: dt.datetime, params: C.ModelParams) -> DataFrame:
    """A model fitted on the history as it stood at ``since``, tested on the tickets after it.

    One row per month of report and one, 'ALL', over all of them. Only tickets both reported
    and resolved by then are history; category statistics and codes come from it alone."""
    day = ntz_literal(since)
    history = closed.where((F.col("reported_at") < day) & (F.col("resolved_end") < day))
    newer = closed.where(F.col("reported_at") >= day)
    stats, codes = FE.category_history(history), M.encodings(history)
    train = M.training_set(history, stats, codes).persist(StorageLevel.MEMORY_AND_DISK)
    has_model = train.select("label").distinct().count() == 2
    if has_model:
        known = M.feature_table(history, stats, codes)
        model = M.fit_calibrated(train, params)
        scored = model.predict(M.fill_with_medians(M.feature_table(newer, stats, codes), known))
        found = scored.select("report_month", F.col("sla_breached").alias("label"), "prob").persist(StorageLevel.MEMORY_AND_DISK)
    else:
        # Without a model all tickets score alike, and no AUC is given.
        found = newer.select("report_month", F.col("sla_breached").alias("label"), F.lit(0.0).alias("prob"))
    auc = F.col("auc") if has_model else F.lit(None)
    months = grouped_auc(found, ["report_month"], "prob")
    total = grouped_auc(found, [], "prob").select(F.lit("ALL").alias("report_month"), "rows", "positives", "auc")
    return months.unionByName(total).select(
        "report_month", F.coalesce("rows", F.lit(0)).cast("long").alias("tickets"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("breached"), auc.cast("double").alias("auc"),
    ).withColumn("retrain", F.col("auc") < C.RETRAIN_BELOW_AUC)


def model_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the breach model does on newer tickets, by month, and whether to retrain it."""
    p = pipeline(spark, data_dir)
    return drift_rows(p.training, C.DRIFT_FROM, p.config.model)
