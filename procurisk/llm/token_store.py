"""Token ids of a corpus in compact binary blocks.

Ids are packed with Simple-8b: each 64-bit word starts with a 4-bit selector that
says how many values of which width fill the other 60 bits.  Selector 0 is the
escape: the next word holds one value of more than 60 bits.  The store is a
Parquet table with a row per block of neighbouring documents: the place of the
block in its shard, the ids and token counts of its documents, and the words.
Blocks are decoded on their own, without a loop over words or values.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from procurisk.llm.hashing import blocks, span_hashes

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core

WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
VALUE_BITS = np.uint64((1 << 60) - 1)
BLOCK_TOKENS = 1 << 18
CACHE_BYTES, ENTRY_BYTES, LONGEST_CACHED = 60_000_000, 200, 64
"""What a worker process remembers before it starts afresh; longer pieces are not remembered."""
PIECES_AT_ONCE = 4096
LETTERS, PUNCTUATION = np.zeros((2, 256), bool)
LETTERS[list((string.ascii_letters + string.digits).encode())] = True
PUNCTUATION[list(string.punctuation.replace("'", "").encode())] = True  # an apostrophe may belong to a word
OTHER_SPACE = re.compile(r"[^\S \n]|\0")

BLOCKS = "shard int, start long, doc_id array<long>, n_tokens array<long>, words binary"


def pack(values: np.ndarray) -> bytes:
    """Simple-8b words (little-endian) of unsigned integers."""
    values = values.astype(np.uint64)
    n = len(values)
    width = np.zeros(n + 64, np.uint8)  # zeros behind the end fill up the last word
    top = values.max(initial=0)
    width[:n] = (np.frexp(values.astype(float))[1] if top < 1 << 53 else  # the exponent is the number of bits
                 np.searchsorted(np.uint64(1) << np.arange(61, dtype=np.uint64), values, side="right"))
    # the widest of the next 1, 2, 4, ... 32 values, from each value on
    widest = [width]
    for step in (1, 2, 4, 8, 16):
        widest.append(np.maximum(widest[-1], np.concatenate((widest[-1][step:], np.zeros(step, np.uint8)))))
    selector = np.zeros(n, np.uint8)
    for i in range(len(WIDTHS) - 1, -1, -1):
        level = int(COUNTS[i]).bit_length() - 1
        whole, rest = widest[level], COUNTS[i] - (1 << level)
        fits = np.maximum(whole[:n], whole[rest:rest + n]) <= WIDTHS[i]
        selector[fits] = i + 1
    taken = np.concatenate(([1], COUNTS))[selector].tolist()
    place, places = 0, []
    while place < n:
        places.append(place)
        place += taken[place]
    places = np.array(places, np.int64)
    chosen = selector[places]
    at = np.arange(len(places)) + np.concatenate(([0], np.cumsum(chosen == 0)[:-1])) if n else places
    words = np.zeros(len(places) + int((chosen == 0).sum()), "<u8")
    padded = np.concatenate((values, np.zeros(60, np.uint64)))
    for i, (bits, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist()), 1):
        own = chosen == i
        word = np.full(int(own.sum()), i << 60, np.uint64)
        for j in range(count):
            word |= padded[places[own] + j] << np.uint64(j * bits)
        words[at[own]] = word
    words[at[chosen == 0] + 1] = values[places[chosen == 0]]
    return words.tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    """The first ``n`` values of packed words."""
    words = np.frombuffer(data, "<u8")
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.flatnonzero(selector == 0) + 1  # such values are too large to look like an escape
    head = np.ones(len(words), bool)
    head[raw] = False
    counts = np.where(head, np.concatenate(([1], COUNTS))[np.where(head, selector, 0)], 0)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    out = np.zeros(int(counts.sum()), np.uint64)
    for i, (bits, count) in enumerate(zip(WIDTHS.tolist(), COUNTS.tolist()), 1):
        own = np.flatnonzero(head & (selector == i))
        value, mask = words[own] & VALUE_BITS, np.uint64((1 << bits) - 1)
        for j in range(count):
            out[first[own] + j] = value >> np.uint64(j * bits) & mask
    out[first[raw - 1]] = words[raw]
    return out[:n]


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, looking up the pieces that it has met before.

    Such a tokenizer never joins a word with what stands before the white space in
    front of it, nor a letter or digit with punctuation behind it.  So texts are cut
    there, and each piece is looked up once for many texts.  New pieces that start
    with white space are encoded as one text, and told apart by the bytes of each token.
    Texts with other or longer white space, or with special tokens, are encoded whole.
    """

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # a letter stands for each byte
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def fresh(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, "<u4")

    def look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each of these different pieces."""
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        spaced = [i for i in new if len(pieces[i]) > 1 and pieces[i][0] in b" \n"]
        for first in range(0, len(spaced), PIECES_AT_ONCE):
            some = spaced[first:first + PIECES_AT_ONCE]
            ids = self.fresh(b"".join(pieces[i] for i in some))
            ends = np.cumsum([len(pieces[i]) for i in some])
            ends = 4 * np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="right")
            raw, begin = ids.tobytes(), 0
            for i, end in zip(some, ends.tolist()):
                found[i] = raw[begin:end]
                begin = end
        for i in new:
            if found[i] is None:
                found[i] = self.fresh(pieces[i]).tobytes()
            if len(pieces[i]) <= LONGEST_CACHED:
                self.known[pieces[i]] = found[i]
                self.held += ENTRY_BYTES + len(pieces[i]) + len(found[i])
        return found

    def is_plain(self, text: str) -> bool:
        blanks = text.replace("\n", " ")
        return not ("   " in blanks or blanks.endswith("  ") or any(s in text for s in self.special) or OTHER_SPACE.search(text))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text."""
        if self.held > CACHE_BYTES:
            self.known, self.held = {}, 0
        plain = [self.is_plain(t.decode()) for t in texts]
        data = b"".join(t for t, p in zip(texts, plain) if p)
        letters = np.frombuffer(data, np.uint8)
        sizes = np.array([len(t) * p for t, p in zip(texts, plain)], np.int64)
        cut = (letters == 32) | (letters == 10)
        cut[1:] |= PUNCTUATION[letters[1:]] & LETTERS[letters[:-1]]
        cut[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(letters))[:len(start)]
        _, first, piece = np.unique(span_hashes(letters, start, end), return_index=True, return_inverse=True)
        known = self.look_up([data[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())])
        length = np.array([len(ids) // 4 for ids in known], np.int64)
        count = length[piece]
        place = np.repeat((np.cumsum(length) - length)[piece] - np.cumsum(count) + count, count) + np.arange(count.sum())
        ids = np.frombuffer(b"".join(known), "<u4")[place]
        before = np.append(0, np.cumsum(count))[np.searchsorted(start, np.append(0, np.cumsum(sizes)))]
        return [ids[a:b] if p else self.fresh(t)
                for t, p, a, b in zip(texts, plain, before, before[1:])]


@lru_cache(maxsize=2)
def encoder(spec: str) -> PieceEncoder:
    return PieceEncoder(spec)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Encode whole texts and write their ids, each with ``end_id`` behind it, in ascending order of ``doc_id``.

    ``path`` must not exist.  A null text counts as empty; rows that repeat an id
    stay separate; no documents give an empty store.
    """
    spec = Path(tokenizer_file).read_text()

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard, start = encoder(spec), TaskContext.get().partitionId(), 0
        ids, tokens, held = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(t) for t in tokens]], pa.list_(pa.int64())),
                 pa.array([pack(np.concatenate(tokens))], pa.binary())], ["shard", "start", "doc_id", "n_tokens", "words"])

        for batch in batches:
            encoded = (one for texts in blocks(t.as_py() for t in batch.column(1)) for one in own.encode(texts))
            for doc, value in zip(batch.column(0), encoded):
                ids.append(doc.as_py())
                tokens.append(np.append(value, np.uint32(end_id)))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
                    start += held
                    ids, tokens, held = [], [], 0
        if ids:
            yield block()

    (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(to_blocks, BLOCKS).write.parquet(path))


def read_tokens(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, tokens) of a store: ``start`` counts the ids of all documents before it."""
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))  # a row per shard

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, ids, counts, words = (batch.column(c)[row].as_py() for c in ("start", "doc_id", "n_tokens", "words"))
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(start + ends - counts, pa.int64()),
                     pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32),
                                              unpack(words, int(ends[-1])).astype(np.int64))], ["doc_id", "start", "tokens"])

    located = blocks.join(F.broadcast(offsets), "shard").withColumn("start", F.col("start") + F.col("offset"))
    return located.select("start", "doc_id", "n_tokens", "words").mapInArrow(
        to_documents, "doc_id long, start long, tokens array<long>")


def crc32(tokens: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(tokens.astype("<u4").tobytes())
