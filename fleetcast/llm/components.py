"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import Columns, map_batches
from fleetcast.llm.tables import store

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, work_dir: str, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (a, b) to ``root``, its component's representative node.

    Each iteration merges nodes into their lowest-ranked neighbour under a new random ordering,
    which shrinks even a path graph by a constant factor. A single task finishes once at most
    ``task_edges`` edges remain. Tables are materialized in ``work_dir``; only counts are collected.
    """
    edges_df = store(edges_df, work_dir)
    mapping_dfs = []
    while edges_df.count() > task_edges:
        mapping_df = store(_min_neighbours(edges_df, len(mapping_dfs)), work_dir)
        src_mapped_df = store(
            edges_df.join(mapping_df.toDF("a", "new_a"), "a"), work_dir
        )
        contracted_df = src_mapped_df.join(mapping_df.toDF("b", "new_b"), "b").filter(
            "new_a != new_b"
        )
        canonical_df = contracted_df.select(
            F.least("new_a", "new_b"), F.greatest("new_a", "new_b")
        )
        edges_df = store(canonical_df.toDF("a", "b").distinct(), work_dir)
        mapping_dfs.append(mapping_df)

    roots_df = store(
        map_batches(
            edges_df.repartition(1), "node long, root long", _resolve_local_components
        ),
        work_dir,
    )
    for mapping_df in reversed(mapping_dfs):
        joined_df = mapping_df.join(roots_df.toDF("into", "root"), "into", "left")
        roots_df = store(
            joined_df.select("node", F.coalesce("root", "into").alias("root")), work_dir
        )
    return roots_df


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory graph and the minimum node ID in each node's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoint_indices[: len(src)], endpoint_indices[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def _min_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours for this iteration."""
    src, dst = (
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("place"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(src, dst).alias("first")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("first.node", "first.place").alias("into")
    )


def _resolve_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        yield local_connected_components(edges["a"].to_numpy(), edges["b"].to_numpy())
