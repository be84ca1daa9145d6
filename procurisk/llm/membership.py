"""A filter of fixed size that tells which hashes can't be in a table, for use inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26
BITMAP_BITS = 1 << 15
"""Bits in each of the bitmaps that Spark builds; the filter consists of these."""


def hash_filter(rows: DataFrame, hashed: Column) -> np.ndarray:
    """A bit for every value that the last 26 bits of the 64-bit hashes can take: 8 MB, however many rows there are."""
    slot = hashed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    maps = rows.groupBy(F.bitmap_bucket_number(slot).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in maps.toLocalIterator():
        at = (row.number - 1) * BITMAP_BITS // 8
        bits[at:at + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that were not among the rows of the filter; few others are let through."""
    slot = hashes.astype(np.int64) & (1 << FILTER_BITS) - 1
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
