"""Toxicity scores from logistic regression fitted by FTRL-proximal.

A document's features are the distinct words, word pairs and pairs with one word
skipped, hashed into 2^20 slots. FTRL-proximal gives each slot its own learning
rate and, by its L1 term, leaves all but the telling slots at exactly zero. The
few remaining weights travel to the tasks inside the scoring function.

Scale: the fit sees a sample of at most ``max_labelled`` labelled documents,
drawn by hash; their ids, so bounded, are broadcast to the document scan, features
are extracted in parallel and one task runs the updates. Scoring is a map over
all documents, without a shuffle.

Defined cases: null, empty and wordless texts get the score of the intercept,
about the share of toxic labels; repeated labels of a document count once, toxic
if any says so; rows without label or ``doc_id`` teach nothing; without any label
all scores are low (0.1).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.columns import bounded_sample
from deskpulse.llm.hashing import word_hashes

SLOT_BITS = 20
# ASCII letters lower-cased, digits kept, other ASCII turned into blanks.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    epochs: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Intercept and the non-zero weights by slot."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[self.slots] = self.weights
        return table


def feature_slots(text: str | None) -> np.ndarray:
    """Slots of all words, word pairs and skip pairs of a text, with repeats."""
    w = word_hashes((text or "").encode("utf-8", "surrogatepass").translate(_PLAIN))
    turned = w * _MIX
    pairs = (turned[:-1] ^ w[1:]) * _MIX
    skips = ((turned[:-2] + w[2:]) ^ np.uint64(0x5851F42D)) * _MIX
    return (np.concatenate((turned, pairs, skips)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@F.pandas_udf(T.BinaryType())
def _packed_slots(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([np.unique(feature_slots(t)).tobytes() for t in texts])


def fit_ftrl(examples: list[tuple[np.ndarray, int]], settings: FtrlSettings) -> ToxicityModel:
    """One FTRL-proximal pass per epoch over (distinct slots, label) in the given order."""
    positive = sum(y for _, y in examples)
    prior = (positive + 0.1) / (len(examples) + 1.0)
    intercept, squares = float(np.log(prior / (1 - prior))), 0.0
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(i: np.ndarray) -> np.ndarray:
        rate = (settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2
        return np.where(np.abs(z[i]) <= settings.l1, 0.0, (np.sign(z[i]) * settings.l1 - z[i]) / rate)

    for _ in range(settings.epochs):
        for slots, label in examples:
            w = weights(slots)
            error = 1 / (1 + np.exp(-np.clip(intercept + w.sum(), -30, 30))) - label
            step = (np.sqrt(n[slots] + error * error) - np.sqrt(n[slots])) / settings.alpha
            z[slots] += error - step * w
            n[slots] += error * error
            squares += error * error
            intercept -= 0.05 * error / (1 + squares) ** 0.5
    kept = np.flatnonzero(np.abs(z) > settings.l1)
    return ToxicityModel(intercept, kept.astype(np.int32), weights(kept).astype(np.float32))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, settings: FtrlSettings | None = None
) -> ToxicityModel:
    """Fit on ``labels`` (``doc_id``, ``toxic`` 0/1) of ``docs`` (``doc_id``, ``text``)."""
    settings = settings or FtrlSettings()
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
    drawn = bounded_sample(known.agg(F.max("toxic").cast("int").alias("_toxic")), max_labelled, "doc_id")
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        F.xxhash64(F.lit(1), "doc_id", "text").alias("order"), "_toxic", _packed_slots("text").alias("slots")
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(o, t, s) for b in batches for o, t, s in zip(b["order"], b["_toxic"], b["slots"], strict=True)]
        rows.sort(key=lambda r: r[0])
        model = fit_ftrl([(np.frombuffer(s, np.int32), int(t)) for _, t, s in rows], settings)
        yield pd.DataFrame({"slot": np.r_[-1, model.slots], "weight": np.r_[model.intercept, model.weights]})

    fitted = examples.repartition(1).mapInPandas(fit, "slot int, weight double").toPandas()
    if fitted.empty:
        return fit_ftrl([], settings)
    own = fitted["slot"] >= 0
    return ToxicityModel(
        float(fitted["weight"][~own].iloc[0]),
        fitted["slot"][own].to_numpy(np.int32),
        fitted["weight"][own].to_numpy(np.float32),
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic."""

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.dense()
        for texts in batches:
            out = np.empty(len(texts))
            for i, t in enumerate(texts):
                slots = feature_slots(t)
                out[i] = model.intercept + table[np.unique(slots[table[slots] != 0])].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return score(text)
