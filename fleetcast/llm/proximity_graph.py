"""A search graph with robust pruning for one shard of vectors (Subramanya et al., 2019).

The graph is a matrix with one row of out-neighbours per point, padded with ``NO_NODE``. Search and
pruning process points in batches so that the work is vectorised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fleetcast.llm.arrays import concat_ranges, find_runs

NO_NODE = -1
# Searches start from the first points. Points are in random order, so these span the whole shard.
NUM_ENTRY_POINTS = 16
INSERT_BATCH_SIZE = 256

# A beam entry packs distance, point ID and an expanded flag, so a single sort ranks the beam.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Shard size and graph construction parameters."""

    shard_vectors: int = 8192
    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2
    """An edge is pruned only if a selected neighbour is closer to its target by this factor."""


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Insert distinct points in batches: search, prune the expanded nodes and add reverse edges."""
    degree = settings.degree
    # Extra columns buffer reverse edges, which avoids re-pruning a point each time one is added.
    edges = np.full((len(points), degree + degree // 2 + 1), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted,
            min(len(points), n_inserted + min(n_inserted, INSERT_BATCH_SIZE)),
        )
        _, expanded = beam_search(
            points[:n_inserted], edges, points[batch], settings.build_beam
        )
        edges[batch, :degree] = robust_prune(points, batch, expanded, settings)
        _add_reverse_edges(points, edges, batch, settings)
        n_inserted += len(batch)
    overfull = np.flatnonzero(edges[:, degree] != NO_NODE)
    edges[overfull, :degree] = robust_prune(points, overfull, edges[overfull], settings)
    edges[:, degree:] = NO_NODE
    return _connect_unreachable(points, edges[:, : degree + 1].copy())


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest points found and all expanded points for each query."""
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    active = np.arange(len(queries))
    expanded_by_step = []
    candidates = np.tile(
        np.arange(min(NUM_ENTRY_POINTS, len(points))), (len(queries), 1)
    )
    while len(active):
        row, column = np.nonzero(~seen[active[:, None], candidates])
        query_idx = active[row]
        point_idx = candidates[row, column]
        seen[query_idx, point_idx] = True
        diffs = points.take(point_idx, axis=0)
        diffs -= queries.take(query_idx, axis=0)
        entries = np.full(candidates.shape, _EMPTY_SLOT)
        entries[row, column] = (
            _squared_norms(diffs).view(np.int32).astype(np.int64) << 32 | point_idx << 1
        )
        ranked = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :beam_width]

        nearest_unexpanded = np.arange(len(active)), (ranked & 1).argmin(axis=1)
        selected = ranked[nearest_unexpanded]
        ranked[nearest_unexpanded] |= 1
        beams[active] = ranked
        active = active[selected & 1 == 0]
        expanded = _decode_point_ids(selected[selected & 1 == 0])
        candidates = edges[expanded]
        expanded_by_step.append(np.full(len(queries), NO_NODE, np.int32))
        expanded_by_step[-1][active] = expanded
    return _decode_point_ids(beams), np.column_stack(expanded_by_step)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates occluded by a selected one.

    A strict pass runs first, then a relaxed pass fills the remaining slots. Otherwise, points in a
    dense cluster would link only to each other, and a search could never leave the cluster.
    """
    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), INSERT_BATCH_SIZE):
        batch = slice(start, start + INSERT_BATCH_SIZE)
        node_ids = nodes[batch]
        candidate_ids = candidates[batch]
        edges = selected[batch]
        diffs = points[candidate_ids] - points[node_ids, None]
        sq_dists = _squared_norms(diffs)
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        sq_dists_to_selected = np.where(
            (candidate_ids == NO_NODE) | (candidate_ids == node_ids[:, None]),
            -1,
            np.float32("inf"),
        )
        degrees = np.zeros(len(node_ids), int)
        for factor in (1.0, settings.relaxation**2):
            row = np.arange(len(node_ids))
            while len(row):
                eligible = sq_dists_to_selected[row] * factor > sq_dists[row]
                nearest = np.where(eligible, sq_dists[row], np.inf).argmin(axis=1)
                is_active = eligible.any(axis=1) & (degrees[row] < settings.degree)
                row, nearest = row[is_active], nearest[is_active]
                edges[row, degrees[row]] = candidate_ids[row, nearest]
                degrees[row] += 1
                sq_dists_to_nearest = (
                    sq_dists[row]
                    + sq_dists[row, nearest, None]
                    - 2 * dot_products[row, nearest]
                )
                sq_dists_to_selected[row] = np.minimum(
                    sq_dists_to_selected[row], sq_dists_to_nearest
                )
                sq_dists_to_selected[row, nearest] = -1
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    """Add the reverse of each new edge, and prune nodes whose adjacency lists overflow."""
    row, column = np.nonzero(edges[batch] != NO_NODE)
    targets = edges[batch[row], column]
    order = np.argsort(targets, kind="stable")
    starts, counts = find_runs(targets[order])
    nodes = targets[order[starts]]
    capacity = edges.shape[1]
    degrees = (edges[nodes] != NO_NODE).sum(axis=1)
    merged = np.full(
        (len(nodes), max(capacity, (degrees + counts).max())), NO_NODE, np.int32
    )
    merged[:, :capacity] = edges[nodes]
    merged[np.repeat(np.arange(len(nodes)), counts), concat_ranges(degrees, counts)] = (
        batch[row[order]]
    )

    overfull = degrees + counts > capacity
    merged[overfull, : settings.degree] = robust_prune(
        points, nodes[overfull], merged[overfull], settings
    )
    merged[overfull, settings.degree :] = NO_NODE
    edges[nodes] = merged[:, :capacity]


def _connect_unreachable(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add an edge to each unreachable point from a nearby reachable one, using the last column."""
    reached = np.zeros(len(points), bool)
    frontier = np.arange(min(NUM_ENTRY_POINTS, len(points)))
    while True:
        while len(frontier):
            reached[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[(neighbours != NO_NODE) & ~reached[neighbours]]
        if reached.all():
            return edges
        frontier = np.flatnonzero(~reached)[:1]
        sources = np.flatnonzero(reached & (edges[:, -1] == NO_NODE))
        edges[
            sources[_squared_norms(points[sources] - points[frontier]).argmin()], -1
        ] = frontier[0]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _decode_point_ids(entries: np.ndarray) -> np.ndarray:
    """Extract point IDs from beam entries. Empty slots (low 32 bits all set) give ``NO_NODE``."""
    return entries.astype(np.int32) >> 1
