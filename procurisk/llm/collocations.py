"""Word sequences that occur together more often than their parts suggest.

A sequence can only be frequent if all shorter ones in it are.  So words and pairs are
counted over the whole corpus first, then the threes made of frequent pairs, then what
is longer and made of frequent threes.  Tasks send one count for each sequence in their
texts, so that what is sent grows in proportion to the corpus.

Sequences are told apart by 64-bit hashes while they are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurisk.llm.hashing import BASE, BLOCK_BYTES, mix
from procurisk.llm.membership import hash_filter, may_hold
from procurisk.llm.storage import materialize

SUPPORT = 100
LONGEST = 5
BEST = 2000
SHARD_BYTES = 20 << 20
"""Text that a task mines at once; the last shard of a task may be half as large again."""
ROWS = 1 << 16
"""Counts that a task sends at once."""

BREAK, BLANK = 0, 1
SIGNS = np.arange(256, dtype=np.uint8)
"""Lower-cased letters; tab becomes a blank, and what ends a piece of text a break."""
SIGNS[65:91] += 32
SIGNS[[0, 1]] = 65, 66  # two values that lower-casing has freed
SIGNS[[9, 32]] = BLANK
SIGNS[[10, 11, 12, 13, *b".,;:!?"]] = BREAK


class Words:
    """The words of many texts in order, as hashes and as places in the text."""

    def __init__(self, texts: list[bytes]) -> None:
        parts, offset = [], 0
        self.bytes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        signs = SIGNS[self.bytes]
        while offset < len(signs):  # block by block, each up to the end of a word
            end = min(offset + BLOCK_BYTES, len(signs))
            while end < len(signs) and signs[end - 1] > BLANK:
                end += 1
            parts.append(self._block(signs[offset:end], offset))
            offset = end
        self.hash, self.start, self.end = (np.concatenate(p) for p in zip(*parts))
        piece = np.searchsorted(np.flatnonzero(signs == BREAK), self.start)
        self.joined = np.append(piece[1:] == piece[:-1], False) if len(piece) else np.zeros(0, bool)
        """Whether the next word belongs to the same piece."""

    @staticmethod
    def _block(signs: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edge = np.diff(np.concatenate(([False], signs > BLANK, [False])).view(np.int8))
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if not len(start):
            return np.zeros(0, np.uint64), start, end
        latest = np.zeros(len(signs), np.int64)
        latest[start] = start
        place = np.arange(len(signs)) - np.maximum.accumulate(latest)  # in its word
        powers = np.full(int((end - start).max()), BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        letters = np.where(signs > BLANK, signs, 0) * powers[np.minimum(place, len(powers) - 1)]
        return mix(np.add.reduceat(letters, start)), start + offset, end + offset

    def __len__(self) -> int:
        return len(self.hash)

    def sequences(self, keep: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Call ``keep(n, places, hashes)`` with all sequences of 1, 2, ... words within a piece.

        It returns the mask of those worth extending: a longer sequence is passed on
        only if both its beginning and its end, one word shorter, are.
        """
        places, hashes, alive = np.arange(len(self)), self.hash, np.ones(len(self), bool)
        for n in range(1, LONGEST + 1):
            if n > 1:
                follows = np.zeros(len(self) + 1, bool)
                follows[places[alive]] = True
                chosen = alive & follows[places + 1] & self.joined[places + n - 2]
                places, hashes = places[chosen], mix(hashes[chosen] * np.uint64(3) + self.hash[places[chosen] + n - 1])
            if not len(places):
                return
            alive = keep(n, places, hashes)

    def phrases(self, places: np.ndarray, n: int) -> pa.Array:
        """The text of the sequences of ``n`` words at these places, with single blanks."""
        lengths = [self.end[places + i] - self.start[places + i] for i in range(n)]
        total = sum(lengths) + n - 1
        begin = np.concatenate(([0], np.cumsum(total)))
        out = np.full(int(begin[-1]), ord(" "), np.uint8)
        at = begin[:-1]
        for i, length in enumerate(lengths):
            within = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
            letters = self.bytes[np.repeat(self.start[places + i], length) + within]
            out[np.repeat(at, length) + within] = np.where((letters >= 65) & (letters < 91), letters + 32, letters)
            at = at + length + 1
        return pa.Array.from_buffers(pa.string(), len(places), [None, pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(out)])


def counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.sort(hashes)
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return hashes[first], np.diff(np.append(first, len(hashes)))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language, in lists that fit a task's memory unless one text alone doesn't.

    A small rest is joined to the list before it, which saves counts.
    """
    whole: dict[str, list[bytes]] = {}
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held.setdefault(lang, []).append(text.as_py())
            size += len(text.as_py())
            if size >= SHARD_BYTES:
                yield from whole.items()
                whole, held, size = held, {}, 0
    if 2 * size >= SHARD_BYTES:
        yield from whole.items()
        whole = {}
    for lang, own in held.items():
        whole.setdefault(lang, []).extend(own)
    yield from whole.items()


def frequent_sequences(texts: DataFrame, support: int, shortest: int, longest: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """A filter of all sequences of ``shortest`` to ``longest`` words with ``support`` occurrences in all languages together.

    With a filter of frequent ``shorter`` ones, only sequences made of these are counted.
    """
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in shards(batches):
            found = []

            def keep(n: int, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                if n < shortest:
                    return may_hold(known.value, hashes)
                if n <= longest:
                    found.append(counted(hashes))
                return np.full(len(places), n < longest)

            Words(own).sequences(keep)
            for values, counts in found:
                for i in range(0, len(values), ROWS):
                    yield pa.RecordBatch.from_arrays([pa.array(values[i:i + ROWS].view(np.int64)), pa.array(counts[i:i + ROWS], pa.int64())], ["hash", "n"])

    counts = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return hash_filter(counts.filter(F.col("n") >= support), F.col("hash"))


def count_sequences(texts: DataFrame, candidates: np.ndarray) -> DataFrame:
    """(lang, hash, phrase, n): occurrences in each language of the sequences that a filter lets through.

    ``hash`` is null for the number of all words.
    """
    bits = texts.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str, hashes: pa.Array, phrases: pa.Array, n: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), hashes, phrases, n], ["lang", "hash", "phrase", "n"])

        for lang, own in shards(batches):
            words, found = Words(own), []

            def keep(n: int, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                possible = may_hold(bits.value, hashes)
                values, counts = counted(hashes[possible])
                example = np.zeros(len(values), np.int64)
                example[np.searchsorted(values, hashes[possible])] = places[possible]
                found.append((n, values, counts, example))
                return possible

            words.sequences(keep)
            yield rows(lang, pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.array([len(words)], pa.int64()))
            for n, values, counts, example in found:
                for i in range(0, len(values), ROWS):
                    part = slice(i, i + ROWS)
                    yield rows(lang, pa.array(values[part].view(np.int64)), words.phrases(example[part], n), pa.array(counts[part], pa.int64()))

    return texts.mapInArrow(count, "lang string, hash long, phrase string, n long").groupBy("lang", "hash").agg(
        F.min("phrase").alias("phrase"), F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, f) of all sequences of up to five words with ``support`` occurrences, and (lang, n) with all words.

    A-Z are lower-cased.  Words are separated by blanks and tabs; sequences don't run
    over punctuation or line ends.  A null language is named "und", a null text is empty.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    pairs = frequent_sequences(texts, support, 1, 2)
    threes = pairs | frequent_sequences(texts, support, 3, 3, pairs)
    candidates = threes | frequent_sequences(texts, support, 4, LONGEST, threes)
    counts = materialize(count_sequences(texts, candidates).filter(
        (F.col("n") >= support) | F.col("hash").isNull()), "frequent-phrases")
    return (counts.filter("hash is not null").select("lang", "phrase", F.col("n").alias("f")),
            counts.filter("hash is null").select("lang", "n"))


def part_of(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, support: int = SUPPORT, best: int = BEST, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of two to five words in each language.

    ``score`` is 1000 a n / (l r), rounded down, where a phrase that occurs ``a`` times
    is cut in two parts with ``l`` and ``r`` occurrences among ``n`` words; the cut with the
    lowest score counts, the first of several.  A phrase that always occurs inside the
    same longer one is left out.  Ties go to the more frequent phrase, then by its bytes.
    """
    phrases, words = frequent_phrases(docs, support, text, lang)
    split = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).filter("size > 1")
    cuts = split.select("lang", "phrase", F.col("f").alias("a"), "words", "size",
                        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part_of(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                       part_of(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(words, "lang")
              .withColumn("numerator", F.lit(1000).cast("decimal(4,0)") * (whole["a"] * whole["n"]))
              .withColumn("denominator", whole["l"] * whole["r"])
              .withColumn("score", F.expr("numerator div denominator")))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    # a phrase within a longer one is also within one that is longer by a word and at least as frequent
    shorter = F.explode(F.array(*[part_of(F.col("words"), F.lit(i), F.col("size") - 1) for i in (1, 2)]))
    covered = split.filter("size > 2").select("lang", shorter.alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("covering"))
    own = lowest.join(covered, ["lang", "phrase"], "left").filter("covering is null or covering < cut.a")
    by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return own.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
