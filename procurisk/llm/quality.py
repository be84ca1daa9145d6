"""Expected quality grade of a text by ordinal regression.

Graders rate texts on an ordered scale 0, 1, 2, ...  A cumulative-link model
gives every text one position (a weighted sum of hashed features) and puts one
threshold between each pair of neighbouring grades on the same axis:
``P(grade >= k) = sigmoid(position - threshold[k])``.

The features are the hashed words of a text and its runs of four characters with
letters and digits blurred to their kind, which show shouting, stray symbols
and broken tables; a word that repeats the one before is a feature of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from procurisk.llm.hashing import blocks, count_matrix, word_hashes

DIM = 4096
REPEATED_WORD = 1
SHAPE = np.array([ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper()
                  else ord("0") if chr(b).isdigit() else b if b > 32 else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class Settings:
    """Full-gradient steps, their size, and the L2 penalty on the weights."""

    steps: int = 400
    step_size: float = 0.1
    l2: float = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """One weight per feature and the ascending thresholds of grades 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray


def text_matrix(texts: list[bytes]) -> np.ndarray:
    """One row per text: square roots of the features' shares, so rows have length 1."""
    shape = SHAPE[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    runs = shape[:-3] << 24 | shape[1:-2] << 16 | shape[2:-1] << 8 | shape[3:]
    within = owner[:-3] == owner[3:]
    runs = (runs * np.uint32(0x9E3779B1) >> np.uint32(20))[within]
    words, word_owner = word_hashes(texts)
    repeated = (words[1:] == words[:-1]) & (word_owner[1:] == word_owner[:-1])
    words[1:][repeated] = REPEATED_WORD
    counts = (count_matrix(runs, owner[:-3][within], len(texts), DIM)
              + count_matrix(words, word_owner, len(texts), DIM))
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def learn(rows: np.ndarray, grades: np.ndarray, settings: Settings = Settings()) -> QualityModel:
    """Maximum likelihood by gradient steps with per-parameter scaling (Adam).

    The thresholds are the first one plus the running sum of positive gaps.
    """
    top = int(grades.max())
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    x = np.concatenate((np.zeros(rows.shape[1]), start[:1], gaps))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    n_weights = rows.shape[1]

    def thresholds(x: np.ndarray) -> np.ndarray:
        return x[n_weights] + np.concatenate(([0.0], np.cumsum(np.exp(x[n_weights + 1:]))))

    everyone = np.arange(len(grades))
    for step in range(1, settings.steps + 1):
        position = rows @ x[:n_weights].astype(np.float32)
        # reached[:, k] is P(grade >= k): 1 for grade 0, 0 beyond the top grade
        reached = np.column_stack((np.ones(len(rows)), _sigmoid(position[:, None] - thresholds(x)), np.zeros(len(rows))))
        slope = reached * (1 - reached)
        likelihood = np.maximum(reached[everyone, grades] - reached[everyone, grades + 1], 1e-9)
        pull = np.zeros_like(reached)
        pull[everyone, grades] = -slope[everyone, grades] / likelihood
        pull[everyone, grades + 1] += slope[everyone, grades + 1] / likelihood
        pull = pull[:, 1:-1] / len(rows)
        by_threshold = -pull.sum(0)
        gradient = np.concatenate((
            rows.T @ pull.sum(1).astype(np.float32) + settings.l2 * x[:n_weights], [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(x[n_weights + 1:])))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x -= settings.step_size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(x[:n_weights], thresholds(x))


def fit(examples: DataFrame, text: str = "text", grade: str = "grade",
        settings: Settings = Settings()) -> QualityModel | None:
    """Learn from graded texts (grades 0, 1, 2, ...), in one task: the caller bounds their number.

    Rows without a grade are left out; a null text is an empty one.  Without
    two different grades there is nothing to learn and the result is None.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, grades = [], []
        for batch in batches:
            grades += batch.column("grade").to_pylist()
            rows += [text_matrix(block) for block in blocks(batch.column("text").to_pylist())]
        if len(set(grades)) > 1:
            model = learn(np.concatenate(rows), np.array(grades), settings)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights]), pa.array([model.thresholds])],
                                             ["weights", "thresholds"])

    rows = (examples.filter(F.col(grade) >= 0)
            .select(F.col(grade).cast("int").alias("grade"), F.col(text).cast("binary").alias("text"))
            .repartition(1).sortWithinPartitions("grade", "text"))
    found = rows.mapInArrow(train, "weights array<double>, thresholds array<double>").collect()
    return QualityModel(np.array(found[0].weights), np.array(found[0].thresholds)) if found else None


def quality(text: Column, model: QualityModel | None) -> Column:
    """Struct of ``expected`` (mean grade) and ``reach`` (P(grade >= k) for k = 1, 2, ...).

    A null text counts as empty.  Without a model both fields are null.
    """
    @arrow_udf("expected double, reach array<double>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            reach = [_sigmoid((text_matrix(block) @ model.weights)[:, None] - model.thresholds)
                     for block in blocks(batch.to_pylist())] if model else []
            reach = np.concatenate(reach) if reach else np.zeros((0, 1))
            yield pa.StructArray.from_arrays(
                [pa.array(reach.sum(1)), pa.array(list(reach), pa.list_(pa.float64()))],
                ["expected", "reach"]) if model else pa.nulls(len(batch), pa.struct(
                    [("expected", pa.float64()), ("reach", pa.list_(pa.float64()))]))

    return grade(text.cast("binary"))
