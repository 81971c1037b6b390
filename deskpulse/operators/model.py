"""Breach model: training table, encodings, stratified split, weighted boosted trees,
isotonic calibration over folds, evaluation and persistence.

Training runs where the data is: feature rows stay DataFrames, folds are conditions on a
row's hash and never copies of the data, and the models of all folds grow together
(``operators.boosting``).
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import config as C
from deskpulse.operators.auc import grouped_auc
from deskpulse.operators.boosting import BoostedTrees, fit_boosted
from deskpulse.operators.ranking import global_rank

KEY = ["data_year", "incident_id"]
FEATURES = list(C.MODEL_FEATURES)

# Dimension fields encoded as alphabetical codes, with the stand-in for a missing value.
ENCODED_FIELDS = (("category", "category", "Unknown", "category_enc"),
                  ("application", "application", "OTHER", "app_enc"),
                  ("functional_area", "functional_area", "Unknown", "func_enc"),
                  ("resolver_team", "resolver_team", "Unknown", "team_enc"))


def encodings(train: DataFrame) -> DataFrame:
    """(field, value, code): per field the distinct training values in code-point order,
    code = position from 0. Values are numbered over many partitions, as free-text fields
    may take any number of them."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(F.col(c), F.lit(d)).alias("value"))
                       for f, c, d, _ in ENCODED_FIELDS])
    values = train.select(F.explode(fields).alias("v")).select("v.*").distinct()
    ranked = global_rank(values, [F.asc("field"), F.asc("value")], name="_rank")
    first = ranked.groupBy("field").agg(F.min("_rank").alias("_first"))
    return ranked.join(first, "field").select("field", "value", (F.col("_rank") - F.col("_first")).cast("int").alias("code"))


def apply_encodings(df: DataFrame, enc: DataFrame) -> DataFrame:
    """Add the *_enc codes; a value absent from the training list takes code 0."""
    for f, c, d, out in ENCODED_FIELDS:
        codes = enc.where(F.col("field") == f).select(F.col("value").alias(f"_v_{f}"), F.col("code").alias(out))
        df = df.withColumn(f"_v_{f}", F.coalesce(F.col(c), F.lit(d))).join(
            codes, f"_v_{f}", "left").withColumn(out, F.coalesce(F.col(out), F.lit(0))).drop(f"_v_{f}")
    return df


def with_category_features(df: DataFrame, history: DataFrame) -> DataFrame:
    """cat_* features from the category's history row, else the global row with count 0."""
    g = history.where(F.col("scope") == "global").first()
    cats = history.where(F.col("scope") == "category").select(
        "category", F.col("breach_rate").alias("_r"), F.col("median_hours").alias("_m"),
        F.col("p75_hours").alias("_p75"), F.col("p90_hours").alias("_p90"), F.col("tickets").alias("_n"))
    df = df.join(F.broadcast(cats), "category", "left")
    found = F.col("_n").isNotNull()

    def pick(col: str, glob) -> Column:
        return F.when(found, F.col(col)).otherwise(F.lit(glob).cast("double"))

    return df.withColumns({
        "cat_breach_rate": pick("_r", g["breach_rate"] if g else None),
        "cat_median_hours": pick("_m", g["median_hours"] if g else None),
        "cat_p75_hours": pick("_p75", g["p75_hours"] if g else None),
        "cat_p90_hours": pick("_p90", g["p90_hours"] if g else None),
        "cat_ticket_count": F.when(found, F.col("_n").cast("double")).otherwise(F.lit(0.0)),
    }).drop("_r", "_m", "_p75", "_p90", "_n")


def feature_table(merged: DataFrame, history: DataFrame, enc: DataFrame) -> DataFrame:
    df = with_category_features(merged, history)
    return apply_encodings(df, enc)


def fill_with_medians(df: DataFrame, known: DataFrame) -> DataFrame:
    """``df`` with null features replaced by the exact median of that feature over ``known``.

    Every feature takes few distinct values (flags, calendar parts, codes, per-category
    statistics), so Spark's exact median keeps a small value-count map."""
    medians = known.agg(*[F.median(c).alias(c) for c in FEATURES]).first().asDict()
    fill = {c: v for c, v in medians.items() if v is not None}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)).cast("double") for c, v in fill.items()})


def training_set(merged_train: DataFrame, history: DataFrame, enc: DataFrame) -> DataFrame:
    """Labelled closed tickets with the twenty features; rows with a null feature are
    dropped; empty when fewer than MIN_TRAINING_ROWS remain."""
    df = feature_table(merged_train, history, enc).withColumn("label", F.col("sla_breached").cast("int"))
    df = df.select(*KEY, "label", *FEATURES).dropna(subset=FEATURES)
    if df.limit(C.MIN_TRAINING_ROWS).count() < C.MIN_TRAINING_ROWS:
        return df.limit(0)
    return df


def stratified_split(train: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """part = 'train' / 'test': ceil(f x n) test rows, each label's test count within 1
    of f x its count. Rows are ordered by a seeded hash inside each label."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    want = math.ceil(test_fraction * n - 1e-9)
    quota = {lbl: math.floor(test_fraction * c) for lbl, c in counts.items()}
    extra = want - sum(quota.values())
    for lbl in sorted(counts, key=lambda x: -(test_fraction * counts[x] - quota[x]))[:max(extra, 0)]:
        quota[lbl] += 1
    labels = sorted(counts)
    offset, before = {}, 0
    for lbl in labels:
        offset[lbl] = before
        before += counts[lbl]
    h = F.xxhash64(F.col("data_year"), F.col("incident_id"), F.lit(seed))
    ranked = global_rank(train.withColumn("_h", h), [F.asc("label"), F.asc("_h"), F.asc_nulls_first("incident_id"),
                                                     F.asc("data_year")], name="_r")
    off = F.create_map(*[x for lbl in labels for x in (F.lit(lbl), F.lit(offset[lbl]))])
    q = F.create_map(*[x for lbl in labels for x in (F.lit(lbl), F.lit(quota[lbl]))])
    pos = F.col("_r") - F.try_element_at(off, F.col("label"))
    return ranked.withColumn("part", F.when(pos <= F.try_element_at(q, F.col("label")), F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_h", "_r")


def class_weight(train: DataFrame) -> float:
    r = train.agg(F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos")).first()
    return (r["neg"] / r["pos"]) if r["pos"] else 1.0


def _row_hash(seed: int) -> Column:
    return F.xxhash64(F.col("data_year"), F.col("incident_id"), F.lit(seed))


def fit_gbt(train: DataFrame, params: C.ModelParams) -> BoostedTrees:
    """Weighted boosted trees; breach rows weigh negatives / positives of ``train``."""
    return fit_boosted(train, FEATURES, [F.lit(True)], _row_hash(params.seed), params)


def gbt_prob(model: BoostedTrees, df: DataFrame, out: str = "raw_prob") -> DataFrame:
    return df.withColumn(out, model.probabilities(FEATURES)[0])


def feature_importance(model: BoostedTrees) -> dict[str, float]:
    """Each feature's share of the loss reduction of all splits."""
    total = float(model.gain[0].sum())
    return {f: float(g) / total if total else 1 / len(FEATURES) for f, g in zip(FEATURES, model.gain[0], strict=True)}


def isotonic_map(cells: list[tuple[float, int, int]]) -> tuple[list[float], list[float]]:
    """Non-decreasing breach rate by score, from (score, rows, breached), as points to join by lines."""
    pooled: list[list[float]] = []  # lowest and highest score, rows, breached
    for score, rows, breached in sorted(cells):
        pooled.append([score, score, rows, breached])
        while len(pooled) > 1 and pooled[-2][3] * pooled[-1][2] >= pooled[-1][3] * pooled[-2][2]:
            _, high, rows, breached = pooled.pop()
            pooled[-1] = [pooled[-1][0], high, pooled[-1][2] + rows, pooled[-1][3] + breached]
    points = [(x, breached / rows) for low, high, rows, breached in pooled for x in sorted({low, high})]
    return [x for x, _ in points] or [0.0], [y for _, y in points] or [0.0]


@dataclass
class CalibratedModel:
    """Fold models: boosted trees and, for each, the isotonic map of its scores to breach rates."""

    trees: BoostedTrees
    maps: list[tuple[list[float], list[float]]]

    def probability(self) -> Column:
        """Mean calibrated breach probability of the fold models."""
        maps = self.maps

        @F.pandas_udf("double")
        def calibrated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for scores in batches:
                table = np.stack(scores.to_list()) if len(scores) else np.zeros((0, len(maps)))
                yield pd.Series(np.mean([np.interp(table[:, k], *m) for k, m in enumerate(maps)], axis=0))

        return calibrated(self.trees.probabilities(FEATURES))

    def predict(self, df: DataFrame, out: str = "prob") -> DataFrame:
        return df.withColumn(out, self.probability())


def fold_column(folds: int, seed: int) -> Column:
    return F.pmod(_row_hash(seed + 1), F.lit(folds))


def fit_together(data: DataFrame, params: C.ModelParams, sets: list[tuple[Column, Column]]
                 ) -> tuple[BoostedTrees, list[tuple[list[float], list[float]]]]:
    """A boosted model per (rows to fit on, rows to calibrate on), all grown at once, and their maps.

    Scores are rounded to four digits for calibration, so each map comes from 10,001 sums at most."""
    trees = fit_boosted(data, FEATURES, [fit for fit, _ in sets], _row_hash(params.seed), params)
    held = F.array(*[F.coalesce(calibrate, F.lit(False)) for _, calibrate in sets])
    scored = data.select("label", F.posexplode(F.arrays_zip(trees.probabilities(FEATURES).alias("score"), held.alias("held"))))
    cells = scored.where("col.held").groupBy(F.col("pos"), F.round("col.score", 4).alias("score")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("breached")).collect()
    found: list[list[tuple[float, int, int]]] = [[] for _ in sets]
    for c in cells:
        found[c["pos"]].append((c["score"], c["rows"], c["breached"]))
    return trees, [isotonic_map(f) for f in found]


def calibration_sets(params: C.ModelParams, within: Column) -> list[tuple[Column, Column]]:
    """Per fold of the rows ``within``: fit on the other folds, calibrate on the fold."""
    fold = fold_column(params.folds, params.seed)
    return [(within & (fold != k), within & (fold == k)) for k in range(params.folds)]


def fit_calibrated(train: DataFrame, params: C.ModelParams) -> CalibratedModel:
    return CalibratedModel(*fit_together(train, params, calibration_sets(params, F.lit(True))))


@dataclass
class BreachModels:
    """The uncalibrated model, the calibrated one and, where evaluated, its refits without each fold."""

    base: BoostedTrees
    calibrated: CalibratedModel
    refits: list[CalibratedModel]


def cross_validation_fold(params: C.ModelParams) -> Column:
    return fold_column(params.folds, params.seed + 100)


def fit_breach_models(split: DataFrame, params: C.ModelParams, evaluate: bool) -> BreachModels:
    """All models of a run, grown together: on the rows of part 'train', and for evaluation
    the calibrated model again on all rows but one cross-validation fold, for each fold."""
    train, n = F.col("part") == "train", params.folds
    sets = [(train, F.lit(False)), *calibration_sets(params, train)]
    if evaluate:
        for c in range(n):
            sets += calibration_sets(params, cross_validation_fold(params) != c)
    trees, maps = fit_together(split, params, sets)
    groups = [CalibratedModel(trees.only(list(range(i, i + n))), maps[i : i + n]) for i in range(1, len(sets), n)]
    return BreachModels(trees.only([0]), groups[0], groups[1:])


def auc(df: DataFrame, score: str) -> float:
    """Area under the ROC curve; 0 where only one label occurs."""
    found = grouped_auc(df, [], score).first()
    return float(found["auc"] or 0.0) if found else 0.0


def cross_validated_auc(data: DataFrame, refits: list[CalibratedModel], params: C.ModelParams) -> tuple[float, float]:
    """Mean and population std of the AUC on each fold by the model that didn't see it."""
    cv = cross_validation_fold(params).alias("_cv")
    scores = F.array(*[m.probability() for m in refits])
    scored = data.select("label", cv, scores.alias("_all")).select("label", "_cv", F.get("_all", F.col("_cv").cast("int")).alias("_prob"))
    found = [r["auc"] or 0.0 for r in grouped_auc(scored, ["_cv"], "_prob").collect()]
    mean = sum(found) / len(found)
    return mean, math.sqrt(sum((s - mean) ** 2 for s in found) / len(found))


def class_report(df: DataFrame, score: str, threshold: float = 0.5) -> dict[str, float]:
    pred = (F.col(score) >= threshold).cast("int")
    r = df.agg(*[F.count_if((pred == p) & (F.col("label") == y)).alias(f"p{p}y{y}") for p in (0, 1) for y in (0, 1)]
               ).first()
    out = {}
    for c in (0, 1):
        tp, fp, fn = r[f"p{c}y{c}"], r[f"p{c}y{1 - c}"], r[f"p{1 - c}y{c}"]
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        out[f"precision_{c}"] = prec
        out[f"recall_{c}"] = rec
        out[f"f1_{c}"] = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return out


def _tree_rows(name: str, trees: BoostedTrees) -> list[tuple]:
    return [(name, m, t, trees.feature[t, m].tolist(), trees.cut[t, m].tolist(), trees.leaf[t, m].tolist())
            for m in range(len(trees.start)) for t in range(len(trees.leaf))]


_TREES = "name string, model int, tree int, feature array<int>, cut array<int>, leaf array<double>"


def save_model(model: CalibratedModel, base: BoostedTrees, path: str, enc: DataFrame,
               history: DataFrame, meta: dict) -> None:
    """Store the fold models, the base model, encodings, category history and metrics together."""
    spark = enc.sparkSession
    rows = _tree_rows("base", base) + _tree_rows("folds", model.trees)
    spark.createDataFrame(rows, _TREES).coalesce(1).write.parquet(f"{path}/trees")
    enc.write.parquet(f"{path}/encodings")
    history.write.parquet(f"{path}/category_history")
    shape = {name: {"start": t.start.tolist(), "gain": t.gain.tolist()} for name, t in (("base", base), ("folds", model.trees))}
    text = json.dumps({**meta, "features": FEATURES, "edges": [e.tolist() for e in base.edges], "maps": model.maps, "models": shape})
    spark.createDataFrame([(text,)], "meta string").write.json(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> tuple[CalibratedModel, BoostedTrees, DataFrame, DataFrame, dict]:
    """The calibrated and the base model, encodings, category history and metrics of a stored model."""
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    edges, maps, shape = meta.pop("edges"), meta.pop("maps"), meta.pop("models")
    stored = spark.read.schema(_TREES).parquet(f"{path}/trees").orderBy("tree", "model").collect()

    def restored(name: str) -> BoostedTrees:
        rows, start = [r for r in stored if r["name"] == name], np.array(shape[name]["start"])
        parts = [np.array([r[c] for r in rows]).reshape(-1, len(start), len(rows[0][c])) for c in ("feature", "cut", "leaf")]
        return BoostedTrees([np.array(e) for e in edges], start, *parts, np.array(shape[name]["gain"]))

    return (CalibratedModel(restored("folds"), [tuple(m) for m in maps]), restored("base"),
            spark.read.parquet(f"{path}/encodings"), spark.read.parquet(f"{path}/category_history"), meta)
