"""Batches of texts stored as flat byte arrays, with word tokenization and hashing."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetcast.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

# Lookup tables that flag which bytes belong to words. Both include all non-ASCII bytes.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: slice) -> Texts:
        bounds = self.bounds[rows.start : rows.stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Texts:
        """Return the texts with A-Z lowercased, preserving byte offsets."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return copies of the given spans of ``data``."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def words(self, word_bytes: bytes) -> Words:
        """Tokenize each text into maximal runs of the bytes flagged in ``word_bytes``."""
        in_word = np.frombuffer(
            b"\0" + self.data.tobytes().translate(word_bytes) + b"\0", bool
        )
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``: text ``i`` has the words at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary column."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = Texts(self.data, boundaries).to_arrow()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bytes = np.maximum(starts + 8 - ends, 0).view(np.uint64)
            return mix64(uint64_windows[starts] << (excess_bytes * np.uint64(8)))

        lengths = self.ends - self.starts
        hashes = (
            hash_chunks(self.starts, self.ends)
            + lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offset = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            hash_chunks(self.starts[word_idx] + offset, self.ends[word_idx])
            + offset.view(np.uint64)
        )
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes
