"""Near-duplicate documents by the Jaccard similarity of their word shingles.

HyperMinHash: the hashes of a document's shingles fall into 128 buckets, and of
the least hash in each only the number of leading zeros and ten bits behind the
first one are kept.  Documents that agree in one of 32 bands of four such registers
are compared by their registers, corrected for registers that agree by chance.  What
passes is confirmed on the full shingle sets, so no link is reported by estimate.

Similar documents share a band but for a chance of about one in ten thousand million
at a similarity of 0.85.  Documents with equal sets are folded into one first.  In
a band, documents are tied to a few leaders, never to each other: where two are
close, both are within reach of a common leader.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.llm.components import connected_components
from procurisk.llm.hashing import blocks, mix, word_hashes
from procurisk.llm.membership import hash_filter, may_hold
from procurisk.llm.simhash import Links
from procurisk.llm.storage import materialize

SIMILAR_PERCENT = 85
SHINGLE_WORDS = 5
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
BAND_REGISTERS = 4
MANTISSA_BITS = 10

LEADER_BELOW, REACH_DOWN_TO = 0.8, 0.45
"""Estimates: a document this unlike all leaders leads itself; one at least this like a leader is tied to it.
What lies between allows for a true similarity of 0.85 that the registers put at 0.65."""

SET_BLOCK = 1 << 21
"""Shingles of a group of candidates that a task compares at once; larger groups are compared block by block."""

WORD_SIGNS = np.arange(256, dtype=np.uint8)
"""Blanks are ASCII white space only; A-Z are lower-cased, which frees the value of A for the zero byte."""
WORD_SIGNS[65:91] += 32
WORD_SIGNS[0] = 65
WORD_SIGNS[[9, 10, 11, 12, 13, 32]] = 0

PROBES = np.argsort(np.random.default_rng(1).random((BUCKETS, BUCKETS)), axis=1)
"""Where each bucket looks for a value if it is empty, in this order."""


def shingle_sets(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; fewer words are one shingle, none are no shingle."""
    words, text = word_hashes(texts, WORD_SIGNS)
    place = mix(np.arange(1, shingle_words + 1, dtype=np.uint64)) | np.uint64(1)
    total = sum((words[i:len(words) - shingle_words + 1 + i] * place[i] for i in range(shingle_words)), np.uint64(0))
    shingles = mix(total) if len(words) >= shingle_words else words[:0]
    ends = np.searchsorted(text, np.arange(len(texts)), side="right")
    for start, end in zip(np.concatenate(([0], ends[:-1])), ends):
        if end - start >= shingle_words:
            yield np.unique(shingles[start:end - shingle_words + 1])
        else:
            own = words[start:end]
            yield mix(np.array([(own * place[:len(own)]).sum() + np.uint64(len(own))], np.uint64))[:len(own)]


def registers(shingles: np.ndarray) -> np.ndarray:
    """128 compressed minima of a sorted, not empty set; empty buckets take the value of another."""
    first = np.searchsorted(shingles, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS))
    least = shingles[np.minimum(first, len(shingles) - 1)]
    filled = np.diff(np.append(first, len(shingles))) > 0
    value = (least & np.uint64((1 << 64 - BUCKET_BITS) - 1)).astype(np.float64)
    fraction, exponent = np.frexp(value)  # value = fraction * 2**exponent with a fraction from 1/2
    zeros = 64 - BUCKET_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64).clip(0)
    packed = (zeros << MANTISSA_BITS | mantissa).astype("<u2")
    if not filled.all():
        source = PROBES[np.arange(BUCKETS), filled[PROBES].argmax(axis=1)]
        packed = np.where(filled, packed, packed[source])
    return packed


def similarity(agreeing: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the share of agreeing registers of sets of these sizes.

    Two different minima keep equal leading zeros and mantissa bits with a chance of
    about 2**-mantissa / (2 ln 2) * n m / (n + m)**2.
    """
    chance = 2.0 ** -MANTISSA_BITS / (2 * np.log(2)) * (size / (size + other)) * (other / (size + other))
    return (agreeing - chance) / (1 - chance)


def sketch(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, node, registers) per row; ``node`` is a hash of the whole set, null for texts without words."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, node, kept = [], [], []
            for texts in blocks(t.as_py() for t in batch.column("text")):
                for own in shingle_sets(texts, shingle_words):
                    n.append(len(own))
                    node.append(int(mix(own * np.uint64(3)).sum().view(np.int64)) if len(own) else None)
                    kept.append(registers(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(node, pa.int64()),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_shingles", "node", "registers"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketches, f"doc_id {kind}, n_shingles long, node long, registers binary")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each key, which follow each other, in slices of the batches."""
    def slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch.column(key).to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    for _, run in groupby(slices(), lambda s: s[0]):
        yield (part for _, part in run)


def folded(links: Links) -> Iterator[pa.RecordBatch]:
    """One link for each value that was linked, which connect the same groups."""
    a, b = links.folded()
    for i in range(0, len(a), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(a[i:i + (1 << 16)]), pa.array(b[i:i + (1 << 16)])], ["a", "b"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``band`` another row has too; rows are sorted by it."""
    held = None  # the last row of the batch before, with whether it was passed on
    for batch in batches:
        if not len(batch):
            continue
        band = batch.column("band").to_numpy()
        same = band[1:] == band[:-1]
        keep = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        if held and held[0].column("band")[0].as_py() == band[0]:
            keep[0] = True
            if not held[1]:
                yield held[0]
        yield batch.filter(pa.array(keep))
        held = batch.slice(len(batch) - 1), keep[-1]


def _tie_to_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the documents of each band with its leaders."""
    links = Links()
    for run in runs(batches, "band"):
        leaders = np.zeros((0, BUCKETS), "<u2")
        names, sizes = np.zeros(0, np.int64), np.zeros(0)
        for part in run:
            node, size = part.column("node").to_numpy(), part.column("n_shingles").to_numpy().astype(float)
            own = np.frombuffer(b"".join(part.column("registers").to_pylist()), "<u2").reshape(-1, BUCKETS)
            free, tested = np.ones(len(node), bool), 0
            while True:
                for i in range(tested, len(names)):
                    like = similarity((own == leaders[i]).mean(axis=1), size, sizes[i])
                    tied = (like >= REACH_DOWN_TO) & (node != names[i])
                    links.add(node[tied], np.full(int(tied.sum()), names[i]))
                    free &= (like < LEADER_BELOW) & (node != names[i])
                tested = len(names)
                if not free.any():
                    break
                new = free.argmax()
                leaders, names, sizes = np.vstack((leaders, own[new])), np.append(names, node[new]), np.append(sizes, size[new])
    yield from folded(links)


def linked_sets(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets with at least this Jaccard similarity.

    Starting anywhere, what a set is linked to is taken off the rest and searched from in turn.
    """
    size = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), np.int64)
    begin = np.concatenate(([0], np.cumsum(size)))
    rest, waiting, a, b = np.arange(len(sets)), [], [], []
    pool, starts = flat, begin[:-1]
    while len(rest) or waiting:
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
            pool, starts = pool[size[waiting[0]]:], starts[1:] - size[waiting[0]]
        if not len(rest):
            break
        one = waiting.pop()
        own = flat[begin[one]:begin[one + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[pool], starts)
        marked[own] = 0
        near = 100 * common >= percent * (size[rest] + size[one] - common)
        if near.any():
            a.append(nodes[rest[near]])
            b.append(np.full(int(near.sum()), nodes[one]))
            waiting.extend(rest[near])
            pool, rest = pool[np.repeat(~near, size[rest])], rest[~near]
            starts = np.concatenate(([0], np.cumsum(size[rest])))[:-1]
    none = [np.zeros(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def confirmed_links(docs: DataFrame, groups: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links (a, b) between the sets of each candidate group that are as similar as asked, found on the full sets.

    ``docs`` has one text for each node.  A group too large for one task is cut into
    blocks, and every two blocks meet in a task of their own.
    """
    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(chosen.value, batch.column("hash").to_numpy())))
            own = [s.tobytes() for texts in blocks(t.as_py() for t in batch.column("text"))
                   for s in shingle_sets(texts, shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = Links()
        for run in runs(batches, "task"):
            parts = list(run)
            nodes = np.concatenate([p.column("node").to_numpy() for p in parts])
            sets = [np.frombuffer(s.as_py(), np.uint64) for p in parts for s in p.column("shingles")]
            links.add(*linked_sets(nodes, sets, percent))
        yield from folded(links)

    size = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SET_BLOCK).alias("n_blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1), lambda other: F.xxhash64(
        "component", F.least(block, other), F.greatest(block, other)))
    dealt = groups.join(size, "component").select("doc_id", "node", meetings.alias("tasks"))
    chosen = docs.sparkSession.sparkContext.broadcast(hash_filter(groups, F.xxhash64("doc_id")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInArrow(
        to_sets, f"doc_id {kind}, shingles binary")
    return (sets.join(dealt, "doc_id").select("node", F.explode("tasks").alias("task"), "shingles")
            .repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over links between documents whose
    sets of shingles have a Jaccard similarity of at least ``percent`` / 100.  Texts
    that are null or without words have no shingles and no links.  Repeated texts are
    fine, ids have to be unique; no documents give no rows.
    """
    sketches = materialize(sketch(docs, doc_id, text, shingle_words), "sketches")
    firsts = materialize(sketches.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")),
        "distinct-sets")
    width = 2 * BAND_REGISTERS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 1 + width * i, width))
                      for i in range(BUCKETS // BAND_REGISTERS)])
    banded = firsts.select("node", F.explode(bands).alias("band")).repartition("band").sortWithinPartitions("band")
    shared = banded.mapInArrow(_repeated, "node long, band long")
    candidates = (shared.join(firsts.drop("doc_id"), "node").repartition("band").sortWithinPartitions("band", "node")
                  .mapInArrow(_tie_to_leaders, "a long, b long"))
    groups = connected_components(candidates).join(firsts, "node").drop("registers")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    links = confirmed_links(texts, materialize(groups, "candidate-groups"), percent, shingle_words)
    linked = connected_components(links).join(firsts.select("node", "doc_id"), "node")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_linked = linked.join(least, "component").select("node", F.col("component_id").alias("linked_id"))
    return (sketches.join(firsts.select("node", F.col("doc_id").alias("first_id")), "node", "left").join(of_linked, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("linked_id", "first_id", "doc_id").alias("component_id")))
