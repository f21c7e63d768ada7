"""Tests for SimHash fingerprints, edges and clusters against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from fleetcast.llm.components import connected_components
from fleetcast.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    build_near_duplicate_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    table,
    add_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_cluster_ids(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1),
        labels,
    ):
        labels = next_labels
    return labels.tolist()


def test_groups_match_all_pairs_reference(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "two\x0b words", "a a a a a", generate_text(rng, 50_000)]
    for _ in range(12):
        words = generate_text(rng, 400, "de").split()
        for _ in range(8):
            texts += [" ".join(words), "\n".join(words).replace("s", "S")]
            words[rng.randrange(400)] = generate_text(rng, 1)
    rng.shuffle(texts)
    docs = add_conflicting_columns(
        table(spark, texts), "fingerprint", "id", "component_id"
    )
    groups = collect_sorted(group_near_duplicates(docs))
    fingerprints = list(map(fingerprint, texts))
    assert [row.fingerprint % 2**64 for row in groups] == fingerprints
    assert [row.component_id for row in groups] == compute_reference_cluster_ids(
        fingerprints, 3
    )
    assert len({row.component_id for row in groups}) < len(set(fingerprints)) - 20


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(3, 1024), (3, 40), (1, 8), (6, 1024)]
)
def test_splitting_buckets_preserves_connected_components(
    spark, tmp_path, max_distance, cell_rows
):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(1, 9)) for _ in range(1200)]
    fingerprints = sorted(
        {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long")
    edges = build_near_duplicate_edges(
        fingerprints_df, max_distance, str(tmp_path), cell_rows
    )
    root_by_node = dict(connected_components(edges, str(tmp_path)).collect())
    roots = [root_by_node.get(value, value) for value in signed]
    assert list(map(roots.index, roots)) == compute_reference_cluster_ids(
        fingerprints, max_distance
    )


def test_connected_components_of_path_and_star_graphs(spark, tmp_path):
    path = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = spark.createDataFrame([*path, *star, (-5, -6)], "a long, b long")
    roots = dict(connected_components(edges, str(tmp_path), task_edges=25).collect())
    components = {
        frozenset(node for node in roots if roots[node] == root)
        for root in roots.values()
    }
    assert components == {
        frozenset(range(151)),
        frozenset(range(1000, 1200)),
        frozenset({-5, -6}),
    }


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rng = random.Random(3)
    a, b, c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (3, b),
        (3, b),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "component_id"
    )
    expected = [(2, a.upper()), (3, b), (7, None), (None, c)]
    assert collect_sorted(drop_near_duplicates(docs)) == [
        (*row, "mine", "mine") for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
