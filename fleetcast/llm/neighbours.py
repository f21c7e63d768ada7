"""Approximate nearest neighbour search by Euclidean distance, with one search graph per shard.

Rows are hash-partitioned by ID, so clusters and heavily duplicated vectors do not cause skew. Each
block of queries is run against every shard, and the top hits are merged.

Rows with a null ID are ignored, as are vectors that are null, empty, all zero, or contain a null or
non-finite component. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.arrays import mix64, concat_ranges
from fleetcast.llm.batches import (
    Columns,
    matrix_to_list_array,
    map_groups,
    list_array_to_matrix,
    build_list_array,
)
from fleetcast.llm.proximity_graph import (
    INSERT_BATCH_SIZE,
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
)
from fleetcast.llm.tables import count_by_category, store

QUERY_BLOCK_SIZE = 8192

_NODE_SCHEMA = "size int, shard int, node int, vector array<double>, ids array<long>, edges array<int>"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Maps (shard vectors, shard edges, query vectors) to candidate nodes per query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """A stored table with one row per distinct vector in each shard, with its IDs and edges."""

    nodes: DataFrame
    shards: dict[int, int]
    """Number of shards per vector dimension."""

    def write(self, path: str) -> None:
        """Save the index as Parquet for later applications. ``path`` must not already exist."""
        self.nodes.write.parquet(path, compression="zstd")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> VectorIndex:
        nodes = spark.read.schema(_NODE_SCHEMA).parquet(path)
        return cls(nodes, dict(nodes.groupBy("size").agg(F.max("shard") + 1).collect()))


def build_index(
    rows: DataFrame,
    settings: GraphSettings = GraphSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid rows. Rows are deduplicated, and input order does not affect the result."""
    valid_rows = _select_valid_vectors(rows, id_col, vector_col)
    shard_counts = _partition_counts_by_dim(valid_rows, settings.shard_vectors)
    sharded = valid_rows.withColumn("shard", _partition_id(shard_counts))
    nodes = map_groups(
        sharded, ["size", "shard"], _NODE_SCHEMA, partial(_build_shard, settings)
    )
    return VectorIndex(store(nodes), shard_counts)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 96,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours, excluding the query's own ID.

    Returns query_id, a 1-based rank, vec_id and score, the double-precision distance between the
    original vectors. Ties go to the smaller ID. With fewer than ``k`` candidates, all are returned.
    """

    def get_candidates(
        vectors: np.ndarray, edges: np.ndarray, query_batch: np.ndarray
    ) -> np.ndarray:
        points, query_points = (
            _normalize_to_float32(matrix, vectors) for matrix in (vectors, query_batch)
        )
        return beam_search(points, edges, query_points, max(beam_width, k + 1))[0]

    return _search_top_k(
        index, _select_valid_vectors(queries, id_col, vector_col), k, get_candidates
    )


def exact_search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the exact nearest neighbours by brute force, as ground truth for :func:`search`."""

    def get_candidates(
        vectors: np.ndarray, edges: np.ndarray, query_batch: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(vectors)), (len(query_batch), len(vectors))
        )

    return _search_top_k(
        index, _select_valid_vectors(queries, id_col, vector_col), k, get_candidates
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        retrieved.select(*join_keys, "rank"), join_keys, "left"
    )
    n_hits, n_expected = joined.agg(F.count("rank"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.col(id_col).isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    return rows.filter(is_valid).select(
        F.col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        F.size(vector).alias("size"),
    )


def _partition_counts_by_dim(
    valid_rows: DataFrame, rows_per_partition: int
) -> dict[int, int]:
    row_counts = count_by_category(valid_rows, "size")
    return {
        dim: math.ceil(n_rows / rows_per_partition)
        for dim, n_rows in row_counts.items()
    }


def _partition_count(counts_by_dim: dict[int, int]) -> Column:
    """Return the partition count for a row's vector dimension, or null for an unknown dimension."""
    dims, counts = (
        F.lit(list(items)).cast("array<int>")
        for items in (counts_by_dim, counts_by_dim.values())
    )
    return F.map_from_arrays(dims, counts)[F.col("size")]


def _partition_id(counts_by_dim: dict[int, int]) -> Column:
    return F.pmod(F.xxhash64("id"), _partition_count(counts_by_dim)).cast("int")


def _explode_partition_ids(counts_by_dim: dict[int, int]) -> Column:
    return F.explode(F.sequence(F.lit(0), _partition_count(counts_by_dim) - 1))


def _search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, get_candidates: CandidateGenerator
) -> DataFrame:
    block_counts = _partition_counts_by_dim(queries, QUERY_BLOCK_SIZE)
    query_blocks = queries.withColumn("block", _partition_id(block_counts))
    query_blocks = query_blocks.withColumn(
        "shard", _explode_partition_ids(index.shards)
    )
    nodes = index.nodes.withColumn("block", _explode_partition_ids(block_counts))
    group_keys = ["size", "shard", "block"]
    hits = (
        nodes.groupBy(group_keys)
        .cogroup(query_blocks.groupBy(group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, get_candidates),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_shard(settings: GraphSettings, rows: pa.RecordBatch) -> Iterator[Columns]:
    ids = rows["id"].to_numpy()
    vectors = list_array_to_matrix(rows["vector"])
    vectors, row_to_node = np.unique(vectors, axis=0, return_inverse=True)
    row_to_node, ids = np.unique(np.column_stack([row_to_node.ravel(), ids]), axis=0).T
    n_nodes = len(vectors)
    permutation = np.argsort(mix64(np.arange(n_nodes)))
    vectors = vectors[permutation]
    edges = build_graph(_normalize_to_float32(vectors, vectors), settings)
    ids_by_node = build_list_array(row_to_node, n_nodes, pa.array(ids)).take(
        permutation
    )
    node_keys = rows["size"][:n_nodes], rows["shard"][:n_nodes], np.arange(n_nodes)
    yield *node_keys, matrix_to_list_array(vectors), ids_by_node, matrix_to_list_array(
        edges
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, get_candidates: CandidateGenerator
) -> pa.Table:
    if not len(shard) or not len(block):
        return _HIT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    vectors, edges = (
        list_array_to_matrix(shard[name].combine_chunks())
        for name in ("vector", "edges")
    )
    ids_by_node = shard["ids"].combine_chunks()
    ids = ids_by_node.values.to_numpy()
    offsets = ids_by_node.offsets.to_numpy()
    # IDs are sorted, so only a vector's first k can rank. Keep one extra in case of a self-match.
    id_counts = np.minimum(np.diff(offsets), k + 1)
    query_ids, first_rows = np.unique(block["id"].to_numpy(), return_index=True)
    queries = list_array_to_matrix(block["vector"].combine_chunks())[first_rows]

    hits = []
    for start in range(0, len(queries), INSERT_BATCH_SIZE):
        query_batch = queries[start : start + INSERT_BATCH_SIZE]
        for query_id, query, nodes in zip(
            query_ids[start:], query_batch, get_candidates(vectors, edges, query_batch)
        ):
            nodes = nodes[nodes != NO_NODE]
            scores = np.repeat(
                np.linalg.norm(vectors[nodes] - query, axis=1), id_counts[nodes]
            )
            candidate_ids = ids[concat_ranges(offsets[nodes], id_counts[nodes])]
            ranked = np.lexsort((candidate_ids, scores))
            top_k = ranked[candidate_ids[ranked] != query_id][:k]
            hits.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
    return pa.table(list(map(np.concatenate, zip(*hits))), schema=_HIT_SCHEMA)


def _normalize_to_float32(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Centre and scale vectors using a sample of the shard, so squares do not overflow float32."""
    median = np.median(shard_vectors[:101], axis=0)
    scale = np.median(np.abs(shard_vectors[:101] - median).max(axis=1)) or 1.0
    return np.clip((vectors - median) / scale, -1e15, 1e15).astype(np.float32)
