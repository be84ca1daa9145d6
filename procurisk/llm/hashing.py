"""Vectorised hashing of the words of many texts at once.

Texts are UTF-8 bytes.  A word's hash is a polynomial in its bytes modulo
2**64, read off running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x100000001B3
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 512

WORD_BYTES = np.zeros(256, np.uint8)
"""Lower-cased letters and digits keep their value, other ASCII bytes separate words."""
for _b in range(256):
    _c = bytes([_b]).lower()
    if _b >= 128 or _c.isalnum():
        WORD_BYTES[_b] = _c[0]

def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if base not in _tables or len(_tables[base]) < n:
        _tables[base] = _powers(base, max(n, 2 * BLOCK_BYTES))
    return _tables[base][:n]


def blocks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about one megabyte at most; None counts as empty."""
    out, size = [], 0
    for text in texts:
        out.append(text or b"")
        size += len(out[-1]) + 1
        if size >= BLOCK_BYTES or len(out) == BLOCK_TEXTS:
            yield out
            out, size = [], 0
    if out:
        yield out


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of bytes from each start to each end."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(BASE, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * _power_table(BASE_INVERSE, len(values) + 1)[start])


def word_hashes(texts: list[bytes], alphabet: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of the text each is from."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    value = alphabet[raw]
    value[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
    inside = np.concatenate(([0], (value > 0).view(np.int8), [0]))
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    hashes = span_hashes(value, start, end)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(ends, start, side="right")


def joined(first: np.ndarray, second: np.ndarray, salt: int) -> np.ndarray:
    """Hash of each ordered pair; ``salt`` keeps kinds of pairs apart."""
    return mix(first * np.uint64(3) + mix(second + np.uint64(salt)))


def count_matrix(features: np.ndarray, text: np.ndarray, n_texts: int, dim: int) -> np.ndarray:
    """Occurrences of each hashed feature (a power of two of them) per text."""
    cell = text * dim + (features & features.dtype.type(dim - 1)).astype(np.int64)
    return np.bincount(cell, minlength=n_texts * dim).reshape(n_texts, dim)
