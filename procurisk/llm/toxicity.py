"""Toxicity scores from a sparse logistic model that is learned online.

The features of a text are its hashed words, word pairs and pairs that skip one
word, each counted once.  FTRL-proximal gives every feature its own learning
rate and keeps a weight at zero until the evidence outgrows the L1 penalty, so
a few thousand weights remain and can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from procurisk.llm.hashing import blocks, joined, word_hashes

DIM = 1 << 20
INTERCEPT = 0
PAIR, SKIP_PAIR = 11, 12


@dataclass(frozen=True)
class Settings:
    """``rate`` and ``smooth`` shape the learning rates, ``l1`` and ``l2`` shrink weights.

    Examples are repeated until ``visits`` were seen, three times at least, so
    a small set is learned as thoroughly as a large one.
    """

    rate: float = 1.0
    smooth: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    visits: int = 60_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights that are not zero, by feature; none if there was nothing to learn from."""

    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(DIM)
        out[self.features] = self.weights
        return out


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts (with repeats) and the number of the text each is from."""
    words, text = word_hashes(texts)
    found, owner = [words], [text]
    for gap, salt in ((1, PAIR), (2, SKIP_PAIR)):
        same = text[gap:] == text[:-gap]
        found.append(joined(words[:-gap], words[gap:], salt)[same])
        owner.append(text[gap:][same])
    feature = (np.concatenate(found) & np.uint64(DIM - 1)).astype(np.int64)
    return np.maximum(feature, INTERCEPT + 1), np.concatenate(owner)


def _weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray, s: Settings) -> np.ndarray:
    shrunk = np.sign(z) * l1 - z
    return np.where(np.abs(z) > l1, shrunk / ((s.smooth + np.sqrt(n)) / s.rate + s.l2), 0.0)


def learn(examples: list[np.ndarray], labels: list[int], settings: Settings = Settings()) -> np.ndarray:
    """Weights after some passes over examples, each an array of distinct features."""
    z, n, l1 = np.zeros(DIM), np.zeros(DIM), np.full(DIM, settings.l1)
    l1[INTERCEPT] = 0
    for _ in range(max(3, -(-settings.visits // max(1, len(examples))))):
        for feature, label in zip(examples, labels):
            weight = _weights(z[feature], n[feature], l1[feature], settings)
            error = 1 / (1 + np.exp(-np.clip(weight.sum(), -35, 35))) - label
            rate_change = (np.sqrt(n[feature] + error**2) - np.sqrt(n[feature])) / settings.rate
            z[feature] += error - rate_change * weight
            n[feature] += error**2
    return _weights(z, n, l1, settings)


def fit(examples: DataFrame, text: str = "text", label: str = "label", order: str = "doc_id",
        settings: Settings = Settings()) -> ToxicityModel:
    """Learn from labelled texts (label 0 or 1), taken in the order of a hash of ``order``.

    One task learns from all of ``examples``, so the caller bounds their number.
    Rows without a label are left out; a null text is an empty one.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            for block in blocks(batch.column("text").to_pylist()):
                feature, owner = text_features(block)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(1, len(block)))
                examples += [np.unique(np.append(f, INTERCEPT)).astype(np.int32)
                             for f in np.split(feature[order], cuts)]
        weights = learn(examples, labels, settings) if examples else np.zeros(DIM)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["feature", "weight"])

    rows = (examples.filter(F.col(label).isNotNull())
            .select(F.xxhash64(order).alias("position"), F.col(label).cast("int").alias("label"),
                    F.col(text).cast("binary").alias("text"))
            .repartition(1).sortWithinPartitions("position", "label", "text"))
    found = rows.mapInArrow(train, "feature long, weight double").toPandas()
    return ToxicityModel(found["feature"].to_numpy(np.int64), found["weight"].to_numpy(float))


def score_texts(texts: list[bytes | None], weights: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic, given the weight of every feature."""
    scores = []
    for block in blocks(texts):
        feature, owner = text_features(block)
        telling = np.flatnonzero(weights[feature])
        once = np.unique(owner[telling] * DIM + feature[telling])
        total = np.bincount(once // DIM, weights[once % DIM], minlength=len(block))
        scores.append(1 / (1 + np.exp(-np.clip(total + weights[INTERCEPT], -35, 35))))
    return np.concatenate(scores) if scores else np.zeros(0)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; a null text scores as an empty one.

    A model that had nothing to learn from gives 0.
    """
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.dense()
        for batch in batches:
            yield pa.array(score_texts(batch.to_pylist(), weights) if len(model.features)
                           else np.zeros(len(batch)))

    return score(text.cast("binary"))
