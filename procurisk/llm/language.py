"""Language identification by the nearest centroid.

A text becomes a vector of its hashed character trigrams, weighted by how few
texts of the corpus hold them (TF-IDF) and scaled to length 1.  Each language has
several centroids, found by clustering its examples, so dialects and registers
keep apart.  A text gets the language of the centroid with the largest cosine,
and is marked as rejected when even that one lies farther away than nearly all
examples do from theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from procurisk.llm.hashing import WORD_BYTES, blocks, count_matrix

DIM = 4096
EXAMPLES = 1500
"""Examples of each language that its centroids are learned from, at most (about)."""
CENTROIDS = 4
ROUNDS = 10
REJECTED_SHARE = 0.002
SPACE = np.uint32(32)
LETTERS = np.where((WORD_BYTES > 57) | (WORD_BYTES >= 128), WORD_BYTES, 32).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram weights; centroids in rows with their languages and least cosines."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """One row per text; everything but letters counts as a blank, and runs of blanks don't count."""
    letter = LETTERS[np.frombuffer(b" " + b"\n".join(texts) + b"\n ", np.uint8)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    before, this, after = letter[:-2], letter[1:-1], letter[2:]
    inside = this != SPACE
    grams = before << 16 | this << 8 | after
    return count_matrix((grams * np.uint32(0x9E3779B1) >> np.uint32(20))[inside], owner[inside], len(texts), DIM)


def vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(trigram_counts(texts)) * idf
    return (weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def cluster(rows: np.ndarray, n: int = CENTROIDS) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of at most ``n`` clusters by cosine, and each row's cosine with the nearest."""
    centers = [rows.mean(0)]
    while len(centers) < min(n, len(rows)):  # next, the row farthest from all centres so far
        centers.append(rows[np.argmin(np.max(rows @ np.array(centers).T, axis=1))])
    centers = np.array(centers)
    for _ in range(ROUNDS):
        nearest = np.argmax(rows @ centers.T, axis=1)
        centers = np.array([rows[nearest == i].mean(0) for i in range(len(centers)) if (nearest == i).any()])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
    return centers, np.max(rows @ centers.T, axis=1)


def trigram_weights(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequencies over all of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, n = np.zeros(DIM, np.int64), 0
        for batch in batches:
            for block in blocks(batch.column(0).to_pylist()):
                having += (trigram_counts(block) > 0).sum(0)
                n += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIM + 1)), pa.array(np.append(having, n))], ["gram", "texts"])

    counts = (texts.select(F.col(text).cast("binary")).mapInArrow(count, "gram long, texts long")
              .groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas().set_index("gram")["texts"])
    having = counts.reindex(range(DIM + 1), fill_value=0).to_numpy()
    return np.log((1 + having[DIM]) / (1 + having[:DIM])) + 1


def fit(examples: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id") -> LanguageModel:
    """Learn from texts with a known language (rows without one are left out).

    Trigram weights cover all examples; centroids come from about ``EXAMPLES`` of
    each language, chosen by a hash of ``order``.
    """
    known = examples.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(order).alias("id"), F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text"))
    idf = trigram_weights(known)
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.col("size")
    chosen = known.join(F.broadcast(sizes), "lang").filter(share < EXAMPLES * (1 << 20))

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values("id")["text"]
        centers, cosines = cluster(np.concatenate([vectors(block, idf) for block in blocks(texts)]))
        least = float(np.quantile(cosines, REJECTED_SHARE))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "least": least, "centroid": list(centers.astype(float))})

    found = sorted(chosen.select("id", "lang", "text").groupBy("lang").applyInPandas(
        centroids, "lang string, least double, centroid array<double>").collect())
    return LanguageModel(idf, np.array([r.centroid for r in found]).reshape(-1, DIM), [r.lang for r in found],
                         np.array([r.least for r in found]))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, its cosine ``score`` (0 to 1) and whether the text is ``rejected`` as too far away.

    A null text or one without letters, and any text if the model knows no
    language, is ``und`` with score 0 and rejected.
    """
    @arrow_udf("lang string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        for block in blocks(texts.to_pylist()) if model.languages else ():
            cosines = vectors(block, model.idf) @ model.centroids.T
            best = np.argmax(cosines, axis=1)
            score = cosines[np.arange(len(best)), best].clip(0, 1)
            langs += [model.languages[i] for i in best]
            scores.append(score)
            rejected.append(score < model.least[best])
        if not langs:
            langs, scores, rejected = ["und"] * len(texts), [np.zeros(len(texts))], [np.ones(len(texts), bool)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores), pa.float64()),
                                           pa.array(np.concatenate(rejected))], ["lang", "score", "rejected"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(text.rlike(r"\p{L}"), nearest(text.cast("binary"))).otherwise(unknown)
