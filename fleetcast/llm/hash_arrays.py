"""Read-only lookup tables from hashes to integer rows, stored as sorted, memory-mapped arrays.

A table has one Arrow file per shard. The upper 32 bits of a hash select the shard and a bucket of
about eight entries, so only the lower 32 bits are stored unless ``whole_keys`` is set. Truncated
keys give a false positive rate of about 1 in 500 million lookups, regardless of table size. Values
repeat heavily, so they are dictionary-encoded: each entry stores the index of a distinct row.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from fleetcast.llm.arrays import (
    lengths_to_offsets,
    downcast_unsigned,
    row_hashes,
    find_runs,
)

_BUCKET_SHIFT = np.uint64(32)


class Shard(NamedTuple):
    bucket_bounds: np.ndarray
    keys: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's row (zeros if missing) by vectorized binary search of its bucket."""
        values = np.zeros((len(hashes), self.rows.shape[1]), np.int64)
        if not len(self.keys):
            return values
        bucket = _bucket_index(hashes, len(self.bucket_bounds) - 1)
        keys = hashes.astype(self.keys.dtype)
        pos = self.bucket_bounds[bucket].astype(np.int64)
        size = self.bucket_bounds[bucket + 1] - pos
        for _ in range(int(size.max()).bit_length()):
            half = size >> 1
            pos += half * (self.keys.take(pos + half, mode="clip") <= keys)
            size -= half
        match_idx = np.flatnonzero(
            (size > 0) & (self.keys.take(pos, mode="clip") == keys)
        )
        values[match_idx] = self.rows.take(self.row_numbers[pos[match_idx]], axis=0)
        return values


@dataclass(frozen=True)
class ShardedHashTable:
    """Handle holding a table's location and shard layout, cheap to serialize with every task."""

    folder: str
    name: str
    shards: int
    columns: int
    whole_keys: bool = False
    local_copies: bool = False
    """Memory-map copies on each executor's local disk, even if ``folder`` is mounted there."""
    _mapped: dict[int, Shard] = field(default_factory=dict, repr=False, compare=False)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard index of each hash. Shards are range-partitioned by hash value."""
        shards = (hashes >> _BUCKET_SHIFT) * np.uint64(self.shards) >> _BUCKET_SHIFT
        return shards.astype(np.min_scalar_type(self.shards))

    def write(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's distinct ``hashes`` and their ``values``, of shape (columns, hashes).

        The write is atomic, so it is safe under task failures, retries and speculative execution.
        """
        num_buckets = 1 << (len(hashes) // 12).bit_length()
        bucket = _bucket_index(hashes, num_buckets)
        keys = hashes if self.whole_keys else hashes.astype(np.uint32)
        order = (
            np.lexsort((keys, bucket))
            if self.whole_keys
            else np.argsort(bucket << 32 | keys)
        )
        encoded = pa.array(row_hashes(values)).dictionary_encode()
        row_numbers = encoded.indices.to_numpy()
        distinct_idx = np.empty(len(encoded.dictionary), np.int64)
        distinct_idx[row_numbers] = np.arange(len(hashes))
        shard_data = Shard(
            downcast_unsigned(
                lengths_to_offsets(np.bincount(bucket, minlength=num_buckets))
            ),
            keys[order],
            downcast_unsigned(row_numbers)[order],
            downcast_unsigned(values[:, distinct_idx].T.ravel()),
        )
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array)
            for array in shard_data
        ]
        batch = pa.record_batch(list_arrays, names=Shard._fields)

        filesystem, folder = self._storage()
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, f"{folder}/{self._file(shard)}")

    def distribute(self, spark: SparkSession) -> None:
        """Distribute the shard files to executors, unless they are memory-mapped in place."""
        if self._copied():
            for shard in range(self.shards):
                spark.sparkContext.addFile(f"{self.folder}/{self._file(shard)}")

    def open(self, shard: int) -> Shard:
        """Open a shard from shared storage: memory-map it if mounted, otherwise read it."""
        filesystem, folder = self._storage()
        return self._contents(
            filesystem.open_input_file(f"{folder}/{self._file(shard)}")
        )

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values as an array of shape (columns, hashes), with zeros for missing hashes.

        Memory-maps every shard that the hashes belong to. Call :meth:`distribute` first.
        """
        values = np.zeros((len(hashes), self.columns), np.int64)
        shards = self.shard_of(hashes)
        shard_order = np.argsort(shards, kind="stable")
        for start, count in zip(*find_runs(shards[shard_order])):
            query_idx = shard_order[start : start + count]
            values[query_idx] = self._map(int(shards[query_idx[0]])).lookup(
                hashes[query_idx]
            )
        return values.T

    def _map(self, shard: int) -> Shard:
        """Memory-map a shard and cache it for the task. Workers on one host share its pages."""
        if shard not in self._mapped:
            folder = SparkFiles.getRootDirectory() if self._copied() else self._mount()
            self._mapped[shard] = self._contents(
                pa.memory_map(f"{folder}/{self._file(shard)}")
            )
        return self._mapped[shard]

    def _contents(self, file: pa.NativeFile) -> Shard:
        with file:
            batch = pa.ipc.open_file(file).get_batch(0)
        *index, rows = (column.values.to_numpy() for column in batch.columns)
        return Shard(*index, rows.reshape(-1, self.columns))

    def _storage(self) -> tuple[fs.FileSystem, str]:
        if mount := self._mount():
            return fs.LocalFileSystem(use_mmap=True), mount
        # Convert Hadoop's s3a and s3n URI schemes to the s3 scheme that Arrow expects.
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.folder))

    def _file(self, shard: int) -> str:
        return f"{self.name}-{shard:05}.arrow"

    def _copied(self) -> bool:
        return self.local_copies or not self._mount()

    def _mount(self) -> str | None:
        uri = urlparse(self.folder)
        return uri.path if uri.scheme == "file" else None


def _bucket_index(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes >> _BUCKET_SHIFT).view(np.int64) & (num_buckets - 1)
