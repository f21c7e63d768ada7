"""A size-limited Bloom filter that lets tasks drop non-matching hashes before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 64 << 20

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096
_BYTES_PER_HASH = 8


@dataclass(frozen=True)
class BloomFilter:
    """A filter with no false negatives, whose false positive rate is the fraction of bits set."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, max_bytes: int = MAX_BYTES) -> BloomFilter:
        """Set one bit per ``hash``. Only the bitmap is collected, regardless of the input size."""
        n_pages = max(
            min(hashes.count() * _BYTES_PER_HASH, max_bytes) // _PAGE_BYTES, 1
        )
        page_bits = 8 * _PAGE_BYTES
        bit_idx = F.pmod("hash", F.lit(n_pages * page_bits))
        by_page = hashes.groupBy(F.floor(bit_idx / page_bits))
        bits = np.zeros((n_pages, _PAGE_BYTES), np.uint8)
        for page, bitmap in by_page.agg(
            F.bitmap_construct_agg(bit_idx % page_bits)
        ).collect():
            bits[page] = np.frombuffer(bitmap, np.uint8)
        return cls(bits.ravel())

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_idx = hashes.view(np.int64) % (8 * len(self.bits))
        return (self.bits[bit_idx >> 3] >> (bit_idx & 7) & 1).astype(bool)
