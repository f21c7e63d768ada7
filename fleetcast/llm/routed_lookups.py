"""Lookups in hash tables too large for one machine, shuffling the requests instead of the tables.

Texts are stored in blocks. Each block routes its distinct hashes to the shards that own them, tasks
open one shard at a time, and the responses are shuffled back to the requesting block. Requests are
range-partitioned by shard and block, so a shard with a hot key is served by as many tasks as
needed. A task holds at most one shard, or one block with its lookup results, in memory.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetcast.llm.arrays import find_runs
from fleetcast.llm.batches import Columns, add_text_columns, map_batches, map_groups
from fleetcast.llm.hash_arrays import ShardedHashTable
from fleetcast.llm.tables import store
from fleetcast.llm.texts import Texts

_REQUEST_SCHEMA = "table int, shard int, block long, hashes binary"
_RESPONSE_SCHEMA = "table int, block long, hashes binary, values binary"


class LookupResult(NamedTuple):
    """The sorted hashes a block requested from a table, with one row of values per hash."""

    hashes: np.ndarray
    values: np.ndarray

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the same values as the full table. Only valid for hashes that were requested."""
        return self.values[np.searchsorted(self.hashes, hashes)].T


class Block(NamedTuple):
    rows: pa.RecordBatch
    texts: Texts
    excerpts: list[LookupResult]
    """One lookup result per queried table, in query order."""


@dataclass(frozen=True)
class TextBlocks:
    """Materialized texts keyed by ``block``, with the lookup responses received so far."""

    rows: DataFrame
    folder: str
    tables: tuple[ShardedHashTable, ...] = ()

    @classmethod
    def of(cls, texts: DataFrame, folder: str) -> TextBlocks:
        """Materialize a table with a ``text`` column. Random ids keep identical blocks separate."""

        def assign_block_id(block: Texts) -> Columns:
            return [np.full(len(block), secrets.randbits(63))]

        return cls(
            store(
                add_text_columns(texts, ["text"], "block long", assign_block_id), folder
            ),
            folder,
        )

    def consult(
        self,
        tables: Sequence[ShardedHashTable],
        get_hashes: Callable[[Block], Iterable[np.ndarray]],
    ) -> TextBlocks:
        """Look up each block's ``get_hashes`` output in ``tables``, adding one result per table."""
        table_offset = len(self.tables)
        all_tables = (*self.tables, *tables)

        def build_requests(block: Block) -> Iterator[Columns]:
            for table_id, hashes in enumerate(
                map(np.unique, get_hashes(block)), table_offset
            ):
                shard_ids = all_tables[table_id].shard_of(hashes)
                starts, _ = find_runs(shard_ids)
                block_ids = pa.repeat(block.rows["block"][0], len(starts))
                packed_hashes = _pack_rows(hashes, np.append(starts, len(hashes)))
                yield np.full(len(starts), table_id), shard_ids[
                    starts
                ], block_ids, packed_hashes

        sort_cols = ["table", "shard", "block"]
        requests = store(self.map(_REQUEST_SCHEMA, build_requests), self.folder)
        partitioned = requests.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        responses = store(
            map_batches(
                partitioned, _RESPONSE_SCHEMA, partial(_serve_lookups, all_tables)
            ),
            self.folder,
        )
        rows = self.rows.unionByName(responses, allowMissingColumns=True)
        return TextBlocks(rows, self.folder, all_tables)

    def map(
        self, schema: str, compute: Callable[[Block], Iterable[Columns]]
    ) -> DataFrame:
        """Apply ``compute`` to each block, with its lookup results attached."""
        tables = self.tables
        if not tables:
            return map_batches(
                self.rows, schema, partial(_map_without_shuffle, compute)
            )
        return map_groups(
            self.rows,
            ["block"],
            schema,
            lambda batch: compute(_build_block(tables, batch)),
        )


def _map_without_shuffle(
    compute: Callable[[Block], Iterable[Columns]], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Map blocks that have no lookup results and so need no shuffle. Blocks may arrive in parts."""
    for batch in batches:
        for start, count in zip(*find_runs(batch["block"].to_numpy())):
            rows = batch.slice(start, count)
            yield from compute(Block(rows, Texts.of(rows["text"]), []))


def _serve_lookups(
    tables: Sequence[ShardedHashTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    open_shard = lru_cache(1)(
        lambda table_id, shard_id: tables[table_id].open(shard_id)
    )
    for batch in batches:
        table_ids, shard_ids = (batch[name].to_numpy() for name in ("table", "shard"))
        for start, count in zip(*find_runs(table_ids, shard_ids)):
            requests = batch.slice(start, count)
            hashes = requests["hashes"]
            values = open_shard(table_ids[start], shard_ids[start]).lookup(
                _unpack_rows(hashes, np.uint64)
            )
            packed_values = _pack_rows(values, Texts.of(hashes).bounds // 8)
            yield requests["table"], requests["block"], hashes, packed_values


def _build_block(tables: Sequence[ShardedHashTable], batch: pa.RecordBatch) -> Block:
    lookup_results = []
    for table_id, table in enumerate(tables):
        responses = batch.filter(pc.equal(batch["table"], table_id))
        hashes = _unpack_rows(responses["hashes"], np.uint64)
        values = _unpack_rows(responses["values"], np.int64).reshape(-1, table.columns)
        order = np.argsort(hashes)
        lookup_results.append(LookupResult(hashes[order], values[order]))
    text_rows = batch.filter(batch["table"].is_null())
    return Block(text_rows, Texts.of(text_rows["text"]), lookup_results)


def _pack_rows(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the rows between each pair of consecutive ``bounds`` into one binary value."""
    row_bytes = rows.itemsize * int(np.prod(rows.shape[1:]))
    return Texts(rows.ravel().view(np.uint8), bounds * row_bytes).to_arrow()


def _unpack_rows(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(Texts.of(column).data.tobytes(), dtype)
