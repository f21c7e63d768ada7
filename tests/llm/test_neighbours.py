"""Tests for graph-based approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from fleetcast.llm.neighbours import (
    VectorIndex,
    build_index,
    recall,
    search,
    exact_search,
)
from fleetcast.llm.proximity_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from tests.helpers import rows
from tests.llm.corpus import add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count):
    """Generate Gaussian vectors, with half of them concentrated in three tight clusters."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, 24))
    points[::2] = points[rng.integers(3, size=count // 2)] + points[::2] / 100
    return points


def test_recall_is_high_and_exact_search_matches_brute_force(spark):
    points = generate_clustered_vectors(3000)
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), VECTOR_SCHEMA)
    queries = vectors_df.filter("vec_id % 25 = 0")
    index = build_index(vectors_df, GraphSettings(shard_vectors=1600))
    assert index.shards == {24: 2}
    assert index.nodes.count() == 3000

    expected = []
    for query_id in range(0, 3000, 25):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        for rank, vec_id in enumerate(np.argsort(distances)[1:11], 1):
            expected.append(
                (query_id, rank, vec_id, pytest.approx(distances[vec_id], rel=1e-14))
            )
    exact_df = exact_search(index, queries)
    assert rows(exact_df) == expected
    assert recall(search(index, queries), exact_df) > 0.97
    assert recall(exact_df.filter("rank <= 4"), exact_df) == 0.4


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    vectors_df = spark.createDataFrame(
        list(enumerate(generate_clustered_vectors(300).tolist())), VECTOR_SCHEMA
    )
    index = build_index(vectors_df, GraphSettings(shard_vectors=100))
    index.write(str(tmp_path / "index"))
    reloaded = VectorIndex.read(spark, str(tmp_path / "index"))
    queries = vectors_df.filter("vec_id < 9")
    assert reloaded.shards == {24: 3}
    assert rows(search(reloaded, queries)) == rows(search(index, queries))


def test_beam_search_visits_few_nodes_but_all_are_reachable():
    points = generate_clustered_vectors(2000).astype(np.float32)
    edges = build_graph(points, GraphSettings(degree=6, build_beam=12))
    assert edges.shape == (2000, 7)
    assert (beam_search(points, edges, points[:1], 12)[1] != NO_NODE).sum() < 100
    assert set(beam_search(points, edges, points[:1], 2000)[0][0]) == set(range(2000))


@pytest.mark.parametrize(("relaxation", "kept"), [(1.0, [1, 4]), (1.2, [1, 4, 3])])
def test_relaxed_pruning_keeps_long_range_edges(relaxation, kept):
    points_1d = np.array([[0], [1], [2], [10], [-3]], np.float32)
    settings = GraphSettings(degree=4, relaxation=relaxation)
    (edges,) = robust_prune(
        points_1d, np.array([0]), np.array([[3, 2, 0, NO_NODE, 4, 1]]), settings
    )
    assert list(edges[edges != NO_NODE]) == kept


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    records = [*enumerate(invalid_vectors), (None, [1.0, 1.0]), (10, [1.0, 2.0, 3.0])]
    records += [(20, [1.0]), (21, [2.0]), (21, [2.0]), (22, [3.0]), (23, [1e30])]
    records += [(vec_id, [1.0, 1.0]) for vec_id in range(100, 400)]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(records, VECTOR_SCHEMA), "id", "size", "score"
    )
    neighbours = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id <= 10 OR vec_id IN (21, 101)"),
        k=4,
    )
    assert rows(neighbours) == [
        *((21, 1, 20, 1.0), (21, 2, 22, 1.0), (21, 3, 23, 1e30)),
        *(
            (101, rank, vec_id, 0.0)
            for rank, vec_id in enumerate((100, 102, 103, 104), 1)
        ),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []
