"""Skew-safe window operations and joins on groups that may be too large for one task.

A window over ``device_id`` sends a device's entire history to one task, and the factory default
id, shared by all unconfigured controllers, can account for a third of the table.
:class:`ChunkPlan` splits such a group into consecutive ranges of its sort order. Windows and joins
then run per group and chunk. Results stay exact across chunk boundaries by copying overlapping
rows or joining aggregates of the other chunks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetcast.operators.selection import get_latest_rows
from fleetcast.session import get_shuffle_partitions, get_wide_row_partitions

CHUNK_COL = "_piece"
IS_CONTEXT_COL = "_is_context"
MIN_CHUNK_ROWS_SETTING = "spark.fleetcast.minPieceRows"

# Chunks are hash-partitioned; many small chunks per shuffle partition balance the load.
_CHUNKS_PER_PARTITION = 32
# Bounds the size of the boundary list and of any table with one row per chunk of a split group.
_MAX_CHUNKS = 50_000
_SAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class ChunkPlan:
    """Chunk boundaries for a table's large groups. Without a ``key``, the table is one group."""

    key: str | None
    order: tuple[str, ...]
    cuts: tuple[Row, ...] = ()
    cut_type: StructType | None = None
    row_count: int = 0

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key: str | None,
        order_by: Sequence[str],
        context_rows: int = 0,
        row_count: int | None = None,
    ) -> ChunkPlan:
        """Choose chunk boundaries by sampling the sort keys.

        Boundaries affect load balance, never results. Every nth sampled row of a group becomes a
        boundary, so small groups are not split, and every chunk except a group's last has at least
        ``context_rows`` rows. Pass ``row_count``, if known, to avoid a scan.
        """
        samples_per_chunk = max(_SAMPLES_PER_CHUNK, context_rows)
        total_rows = df.count() if row_count is None else row_count
        chunk_rows = max(
            _get_target_chunk_rows(df.sparkSession, total_rows), samples_per_chunk
        )
        if total_rows <= chunk_rows:
            return cls(key, tuple(order_by))

        columns = [key, *order_by] if key else list(order_by)
        row_number = F.row_number().over(
            Window.partitionBy(key or []).orderBy(*order_by)
        )
        boundaries_df = (
            df.select(*columns)
            .sample(samples_per_chunk / chunk_rows, seed=0)
            .dropna()
            .withColumn("_place", row_number)
            .filter(F.col("_place") % samples_per_chunk == 0)
            .select(_sort_key(df, columns).alias("cut"))
        )
        boundaries = tuple(sorted(row.cut for row in boundaries_df.collect()))
        return cls(
            key,
            tuple(order_by),
            boundaries,
            boundaries_df.schema["cut"].dataType,
            total_rows,
        )

    @property
    def partition(self) -> list[str]:
        """Partition columns that identify a group and chunk."""
        return [self.key, CHUNK_COL] if self.key else [CHUNK_COL]

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.partition)

    @property
    def forward(self) -> WindowSpec:
        return self.whole.orderBy(*self.order)

    @property
    def backward(self) -> WindowSpec:
        return self.whole.orderBy(*map(F.desc, self.order))

    @property
    def earlier(self) -> WindowSpec:
        """Window over the group's preceding chunks, for :meth:`carry`."""
        return self._other_pieces(F.asc(CHUNK_COL))

    @property
    def later(self) -> WindowSpec:
        """Window over the group's following chunks in descending order, for :meth:`carry`."""
        return self._other_pieces(F.desc(CHUNK_COL))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's chunk id. Within a group, ids increase with the sort order."""
        if not self.cuts:
            return df.withColumn(CHUNK_COL, F.lit(0))
        sort_key = _sort_key(df, [*self.partition[:-1], *self.order])
        # ``transform`` evaluates the sort key once instead of at every binary search step.
        chunk_id = F.transform(
            F.array(sort_key),
            lambda key: self._count_cuts(lambda boundary: boundary < key),
        )[0]
        return df.withColumn(CHUNK_COL, F.when(self._is_cut, chunk_id).otherwise(0))

    def with_context(self, df: DataFrame, context_rows: int) -> DataFrame:
        """Copy the ``context_rows`` rows before each boundary to the next chunk, marked as context.

        A window whose lookback is at most that long then sees the same rows as in the unsplit
        group. The start of each overlap is computed from the sort keys alone, one row per chunk.
        """
        if not self.cuts:
            return df.withColumn(IS_CONTEXT_COL, F.lit(False))
        sort_key = F.struct(*self.order)
        tail_rows = get_latest_rows(
            df.filter(self._is_cut), self.partition, self.order, context_rows
        )
        tail_starts = tail_rows.groupBy(*self.partition).agg(
            F.min(sort_key).alias("_tail_start")
        )
        in_tail = sort_key >= F.col("_tail_start")
        context_flags = F.when(in_tail, F.lit([False, True])).otherwise(F.lit([False]))
        return (
            df.join(F.broadcast(tail_starts), self.partition, "left")
            .select(*df.columns, F.explode_outer(context_flags).alias(IS_CONTEXT_COL))
            .withColumn(CHUNK_COL, F.col(CHUNK_COL) + F.col(IS_CONTEXT_COL).cast("int"))
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Increase the partition count if the session's shuffle partitions would spill."""
        num_partitions = get_wide_row_partitions(df.sparkSession, self.row_count)
        if num_partitions <= get_shuffle_partitions(df.sparkSession):
            return df
        return df.repartition(
            num_partitions, *(self.partition if self.cuts else self.partition[:1])
        )

    def carry(
        self,
        df: DataFrame,
        chunk_aggs: Mapping[str, Column],
        window_exprs: Mapping[str, Column],
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add aggregates over the other chunks of each row's group, or null if there are none.

        ``chunk_aggs`` aggregate each chunk, and ``window_exprs`` combine the results over
        :attr:`earlier` or :attr:`later`. The broadcast table has at most two rows per boundary.
        Pass ``source_df`` to aggregate a cheaper source of the same rows instead of ``df``.
        """
        chunk_stats = (
            (df if source_df is None else source_df)
            .filter(self._is_cut)
            .groupBy(*self.partition)
            .agg(*(agg.alias(name) for name, agg in chunk_aggs.items()))
            .select(
                *self.partition,
                *(expr.alias(name) for name, expr in window_exprs.items()),
            )
        )
        return df.join(F.broadcast(chunk_stats), self.partition, "left")

    def with_position(
        self, df: DataFrame, output_col: str, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Add a 1-based row number across each whole group. See :meth:`carry` for ``source_df``."""
        with_offsets = self.carry(
            df,
            {"rows": F.count("*")},
            {"_before": F.sum("rows").over(self.earlier)},
            source_df,
        )
        row_number = F.coalesce("_before", F.lit(0)) + F.row_number().over(self.forward)
        return with_offsets.withColumn(output_col, row_number).drop("_before")

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a lookup with one row per group, replicated for each chunk of a split group."""
        if not self.cuts:
            return df.join(lookup, self.key, "left")
        join_key = F.col(self.key)
        first_chunk = self._count_cuts(lambda boundary: boundary[self.key] < join_key)
        last_chunk = self._count_cuts(lambda boundary: boundary[self.key] <= join_key)
        chunk_ids = F.when(self._is_cut, F.sequence(first_chunk, last_chunk)).otherwise(
            F.array(F.lit(0))
        )
        return df.join(
            lookup.withColumn(CHUNK_COL, F.explode(chunk_ids)), self.partition, "left"
        )

    @cached_property
    def _is_cut(self) -> Column:
        if self.key and self.cuts:
            return F.col(self.key).isin(
                sorted({boundary[self.key] for boundary in self.cuts})
            )
        return F.lit(bool(self.cuts))

    @cached_property
    def _cut_list(self) -> Column:
        """Chunk boundaries as a constant array, serialized as JSON to need only one JVM call."""
        boundaries_json = json.dumps([boundary.asDict() for boundary in self.cuts])
        return F.from_json(F.lit(boundaries_json), ArrayType(self.cut_type))

    def _other_pieces(self, chunk_order: Column) -> WindowSpec:
        window = Window.partitionBy(self.key or []).orderBy(chunk_order)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _count_cuts(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading boundaries that satisfy ``predicate`` using binary search."""
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )

        def search_step(count: Column, stride: Column) -> Column:
            boundary = F.get(self._cut_list, count + stride - 1)
            return F.when(predicate(boundary), count + stride).otherwise(count)

        return F.aggregate(strides, F.lit(0), search_step)


def add_row_numbers(
    df: DataFrame, key: str | None, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group without sorting any large group in a single task."""
    chunk_plan = ChunkPlan.plan(df, key, order_by)
    return chunk_plan.with_position(chunk_plan.assign(df), output_col).select(
        *df.columns, output_col
    )


def estimate_chunk_counts(df: DataFrame, key: str) -> DataFrame:
    """Find skewed keys by sampling and estimate the number of chunks (``_pieces``) each needs.

    The result has at most about ``_MAX_CHUNKS`` rows, regardless of table size.
    """
    chunk_rows = max(
        _get_target_chunk_rows(df.sparkSession, df.count()), _SAMPLES_PER_CHUNK
    )
    sampled = df.select(key).sample(_SAMPLES_PER_CHUNK / chunk_rows, seed=0)
    chunk_count = F.ceil(F.count("*") / _SAMPLES_PER_CHUNK).alias("_pieces")
    return sampled.groupBy(key).agg(chunk_count).filter("_pieces > 1")


def _get_target_chunk_rows(spark: SparkSession, total_rows: int) -> int:
    chunk_count = min(
        get_shuffle_partitions(spark) * _CHUNKS_PER_PARTITION, _MAX_CHUNKS
    )
    return max(
        int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, "50000")),
        math.ceil(total_rows / chunk_count),
    )


def _sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a sortable struct, with timestamps as epoch microseconds to keep precision in JSON."""
    dtypes = dict(df.dtypes)
    return F.struct(
        *(
            F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
            for name in columns
        )
    )
