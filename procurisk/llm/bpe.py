"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A word starts as a linked list of its characters.  A priority queue holds the
merge rank of every neighbouring pair; the lowest rank is merged first and the
pairs that this breaks up are skipped when they surface.  Decoding looks up the
string of each id and puts the strings together.

The file is the JSON of the ``tokenizers`` library, whose normaliser and word
splitter are used as they are.  It is read where the job is started and sent
along with the tasks.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

CACHE_BYTES, ENTRY_BYTES, LONGEST_CACHED = 100_000_000, 200, 64
"""What a worker process remembers before it starts afresh; longer words are not remembered."""


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies, with its byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BpeCodec:
    """Encodes texts to ids and back, as the tokenizer file says."""

    def __init__(self, spec: str) -> None:
        parts = json.loads(spec)
        model = parts["model"]
        self.vocabulary = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {self.vocabulary[a] << 32 | self.vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocabulary["".join(pair)] for pair in pairs]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        ids = self.vocabulary | self.special
        self.strings = np.full(max(ids.values()) + 1, "", object)
        self.strings[list(ids.values())] = list(ids)
        self.bytes = byte_letters() if (parts["decoder"] or {}).get("type") == "ByteLevel" else None
        tokenizer = Tokenizer.from_str(spec)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.drops_space = not self.splitter.pre_tokenize_str(" \n")
        self.ascii_words = self.ascii_splitter(parts) if self.drops_space else None
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    @staticmethod
    def ascii_splitter(parts: dict) -> regex.Pattern | None:
        """The word pattern, if the file lower-cases texts and takes the matches of one pattern as words.

        ASCII texts can then be split without the library, to the same effect.
        """
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        first, *rest = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        plain = ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"}
                 and first.get("type") == "Split" and first["invert"] and first["behavior"] == "Removed"
                 and [(s["type"], s.get("use_regex"), s.get("add_prefix_space")) for s in rest] == [("ByteLevel", False, False)])
        return regex.compile(first["pattern"]["Regex"]) if plain and "Regex" in first["pattern"] else None

    def merge(self, word: str) -> bytes:
        """Ids (32-bit integers) of one word after all merges that its characters allow."""
        known = self.vocabulary
        symbols = [known[s] for s in (*word[:-1], word[-1] + self.word_end) if s in known]
        end = len(symbols)
        following, preceding = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = self.ranks
        # the rank of each symbol's pair with the next one; an entry of the queue is rank * end + place
        current = [ranks.get(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
        queue = [rank * end + i for i, rank in enumerate(current) if rank >= 0]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), end)
            if current[i] != rank:
                continue  # one of the two was merged with another neighbour
            j = following[i]
            symbols[i], symbols[j], current[j] = self.merged[rank], -1, -1
            following[i] = k = following[j]
            if k < end:
                preceding[k] = i
                current[i] = rank = ranks.get(symbols[i] << 32 | symbols[k], -1)
                if rank >= 0:
                    heapq.heappush(queue, rank * end + i)
            else:
                current[i] = -1
            if (h := preceding[i]) >= 0:
                current[h] = rank = ranks.get(symbols[h] << 32 | symbols[i], -1)
                if rank >= 0:
                    heapq.heappush(queue, rank * end + h)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def split_words(self, text: str) -> list[str]:
        if self.ascii_words and text.isascii() and text.isprintable():
            return self.ascii_words.findall(text.lower())
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [word for word, _ in self.splitter.pre_tokenize_str(text)] if text else []

    def encode_piece(self, text: str) -> bytes:
        ids = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
                continue
            for word in self.split_words(part):
                known = self.words.get(word)
                if known is None:
                    known = self.merge(word)
                    self.remember(self.words, word, known)
                ids.append(known)
        return b"".join(ids)

    def remember(self, cache: dict[str, bytes], text: str, ids: bytes) -> None:
        if len(text) <= LONGEST_CACHED:
            cache[text] = ids
            self.held += ENTRY_BYTES + 2 * len(text) + len(ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text.  Where white space is dropped anyway, what lies between it is looked up first."""
        pieces = text.replace("\n", " ").split(" ") if self.drops_space else [text]
        if self.held > CACHE_BYTES:
            self.words, self.pieces, self.held = {}, {}, 0
        new = {piece: self.encode_piece(piece) for piece in set(pieces).difference(self.pieces)}
        found = [self.pieces.get(piece) or new.get(piece, b"") for piece in pieces]
        if self.drops_space:
            for piece, ids in new.items():
                self.remember(self.pieces, piece, ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; ids outside the vocabulary give nothing."""
        strings = self.strings[ids[(ids >= 0) & (ids < len(self.strings))]]
        if self.bytes is None:
            return " ".join(strings)
        return b"".join(bytes([self.bytes[c]]) if c in self.bytes else c.encode() for c in "".join(strings)).decode(
            errors="replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> BpeCodec:
    """One codec per worker process, so what it has learned of a corpus serves the next task."""
    return BpeCodec(spec)


def int_lists(values: Iterable[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    values = list(values)
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids (array of int) of each whole text; a null text counts as empty."""
    spec = Path(tokenizer_file).read_text()

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own = codec(spec)
        return int_lists((own.encode(t.as_py() or "") for t in texts), pa.int32())

    return ids(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of each array of ids; a null array counts as empty."""
    spec = Path(tokenizer_file).read_text()

    @arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        own = codec(spec)
        return pa.array([own.decode(np.array(x.values if x.is_valid else [], np.int64)) for x in lists], pa.string())

    return texts(ids)
