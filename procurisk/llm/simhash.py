"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most three.  Cut into two halves, such fingerprints agree in one half but for at
most one bit.  So each fingerprint is indexed under both halves with every bit
left out in turn (64 keys); fingerprints that share a key are compared in full.

Documents with equal fingerprints are folded into one first, and what leaves a
task is a chain of links that connects each group it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from procurisk.llm.components import connected_components
from procurisk.llm.storage import materialize

HASH_SEED = 42
MAX_BITS = 3
SHINGLE_WORDS = 3
SHINGLE_BLOCK = 1 << 16
ENUMERATE_ABOVE = 100_000
"""Rows sharing a key beyond which looking up all near values beats comparing pairs."""


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote over the bits of the XXH64 hashes of all word shingles.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words than a shingle has one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)))) \
        if len(words) >= shingle_words else iter([b" ".join(words)])
    votes = np.zeros(64, np.int64)
    for _ in range(0, n, SHINGLE_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, SHINGLE_BLOCK)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed long; a null text counts as empty."""
    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def group_minimum(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value but the least of its group, with that least value."""
    values, index = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = index[:len(a)], index[len(a):]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(len(values)))
            return values[moved], values[label[moved]]
        label = new


class Links:
    """Links found so far, folded into one link per value whenever there are many."""

    def __init__(self, limit: int = 1 << 20) -> None:
        self.limit, self.size, self.parts = limit, 0, []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self.parts.append((a, b))
            self.size += len(a)
        if self.size > self.limit:
            folded = self.folded()
            self.parts, self.size = [folded], 0

    def folded(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return group_minimum(*(np.concatenate(side) for side in zip(*self.parts)))


def link_within_keys(keys: np.ndarray, prints: np.ndarray, links: Links, max_bits: int = MAX_BITS,
                     enumerate_above: int = ENUMERATE_ABOVE) -> None:
    """Add the links between fingerprints under the same key; rows are sorted by key."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    for start, size in zip(starts[sizes > enumerate_above], sizes[sizes > enumerate_above]):
        _link_by_lookup(np.sort(prints[start:start + size]), links, max_bits)
    sizes = np.repeat(np.where(sizes > enumerate_above, 0, sizes), sizes)
    place = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    left, distance = np.flatnonzero(sizes > 1), 1
    while len(left := left[place[left] + distance < sizes[left]]):
        a, b = prints[left], prints[left + distance]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        links.add(a[near], b[near])
        distance += 1


def _link_by_lookup(prints: np.ndarray, links: Links, max_bits: int) -> None:
    """Flip up to ``max_bits`` of the bits that vary and look the results up."""
    varying = [1 << b for b in range(64) if len(np.unique(prints >> np.int64(b) & np.int64(1))) > 1]
    for n in range(1, max_bits + 1):
        for bits in combinations(varying, n):
            other = prints ^ np.uint64(sum(bits)).astype(np.int64)
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            found = prints[at] == other
            links.add(prints[found], other[found])


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) at most three bits apart."""
    half = [F.shiftrightunsigned("print", 32), F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))]
    keys = [F.lit((32 * i + bit) << 32).bitwiseOR(half[i].bitwiseAND(F.lit(0xFFFFFFFF ^ 1 << bit)))
            for i in range(2) for bit in range(32)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, keys, prints = Links(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting = []
        for batch in batches:
            key = batch.column("key").to_numpy()
            waiting.append((key, batch.column("print").to_numpy()))
            if key[-1] != waiting[0][0][0]:  # a key may run over several batches
                keys, prints = (np.concatenate(x) for x in zip(*waiting))
                last = np.searchsorted(keys, keys[-1])
                link_within_keys(keys[:last], prints[:last], links)
                waiting = [(keys[last:], prints[last:])]
        if waiting:
            link_within_keys(*(np.concatenate(x) for x in zip(*waiting)), links)
        a, b = links.folded()
        for i in range(0, len(a), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(a[i:i + (1 << 16)]), pa.array(b[i:i + (1 << 16)])], ["a", "b"])

    return (prints.select("print", F.explode(F.array(*keys)).alias("key"))
            .repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, so a document
    without near copies has its own.  Repeated ids and repeated texts are fine;
    documents without words link with each other; no documents give no rows.
    """
    printed = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                      fingerprint(F.col(text), shingle_words).alias("print")), "fingerprints")
    firsts = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(near_links(firsts)).withColumnRenamed("node", "print")
    grouped = firsts.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(least, "component").select("print", "component_id")
    return printed.join(of_print, "print").select("doc_id", "print", "component_id")
