"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d share at least 8 - d of their eight bytes. The index keeps a
posting list of fingerprints for each (position, byte), and the exact distance is computed only for
pairs that co-occur in at least 8 - d lists.

Corpus-wide posting lists would be far too long, so the index is partitioned into cells. With the
bits split into d + 1 blocks, a matching pair agrees on at least one block and shares the cell for
that block's value. Oversized cells are split the same way on their remaining bits, which bounds
cell size without losing matches. Each cell emits spanning trees rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.arrays import concat_ranges, find_runs
from fleetcast.llm.batches import (
    Columns,
    add_text_columns,
    map_batches,
    map_groups,
    temp_column_name,
)
from fleetcast.llm.components import connected_components, local_connected_components
from fleetcast.llm.tables import row_key, store
from fleetcast.llm.texts import NOT_SPACE, Texts
from fleetcast.workspace import temporary_folder

SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in over half of a text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return add_text_columns(docs, [text_col], "fingerprint long", compute)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, where edges link fingerprints
    within Hamming distance ``max_distance``. Texts without words form a regular component. Rows
    with null ids still connect other rows; a component with only null ids has a null id itself.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fingerprints = store(add_fingerprints(texts, shingle_words).drop("text"))
    with temporary_folder(docs.sparkSession, "simhash") as folder:
        distinct = store(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first")), folder
        )
        edges = build_near_duplicate_edges(distinct, max_distance, folder)
        roots = connected_components(edges, folder).toDF("fingerprint", "root")
        members = store(distinct.join(roots, "fingerprint"), folder)
        min_ids = store(
            members.groupBy("root").agg(F.min("first").alias("least")), folder
        )
        labelled = distinct.join(
            members.drop("first").join(min_ids, "root"), "fingerprint", "left"
        )
        components = store(
            labelled.selectExpr("fingerprint", "coalesce(least, first) AS component_id")
        )
    return fingerprints.join(components, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each group of near duplicates.

    A row with a null id is kept only if its group has no non-null id. Exact duplicate rows are
    reduced to one.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    keyed = docs.withColumn(key_col, row_key(docs, id_col, text_col))
    groups = group_near_duplicates(
        keyed, shingle_words, max_distance, id_col=key_col, text_col=text_col
    )
    canonical_keys = groups.filter(F.col(key_col) == F.col("component_id")).select(
        key_col
    )
    window = Window.partitionBy(key_col).orderBy(key_col)
    deduped = keyed.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return deduped.join(canonical_keys, key_col, "left_semi").drop(key_col, rank_col)


def build_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, folder: str, max_cell_rows: int = 1024
) -> DataFrame:
    """Return edges (a, b) over distinct fingerprints, with the connectivity of all near pairs."""
    if not 0 <= max_distance < 8:
        raise ValueError(
            "fingerprints that differ in 8 bits or more need not share a byte"
        )
    cell_key = ["mask", "value"]
    split = partial(_split_cells, max_distance + 1)
    pending = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    completed = []
    while True:
        subcells = map_batches(
            pending, "mask long, value long, fingerprint long", split
        )
        cells = store(subcells, folder)
        oversized = store(
            cells.groupBy(cell_key).count().filter(F.col("count") > max_cell_rows),
            folder,
        )
        if oversized.isEmpty():
            break
        completed.append(cells.join(oversized, cell_key, "left_anti"))
        pending = (
            cells.join(oversized, cell_key, "left_semi")
            .select("mask", "fingerprint")
            .distinct()
        )
    members = reduce(DataFrame.unionByName, completed, cells)
    link = partial(_link_cells, max_distance)
    return map_groups(
        members, cell_key, "a long, b long", link, max_cell_rows // 2
    ).distinct()


def _compute_fingerprints(texts: Texts, shingle_words: int) -> Columns:
    words = texts.lower().words(NOT_SPACE)
    space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
    delimited = Texts.of(pc.binary_join_element_wise(words.strings(), empty, space))
    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(width > 0, words.counts - width + 1, 0)
    word_idx = concat_ranges(words.bounds[:-1], n_shingles)
    starts = delimited.bounds[word_idx]
    ends = delimited.bounds[word_idx + np.repeat(width, n_shingles)] - 1

    data = delimited.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[a:b], SEED) for a, b in zip(memoryview(starts), memoryview(ends))
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(word_idx)).view(np.uint8).reshape(-1, 8)

    offsets = 256 * np.repeat(np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for values in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _split_cells(blocks: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Assign each fingerprint to one subcell per block of the bits not yet in its mask."""
    bits = np.int64(1) << np.arange(64)
    for batch in batches:
        masks, mask_idx = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        subcell_masks = [
            [
                mask | block.sum()
                for block in np.array_split(bits[bits & mask == 0], blocks)
            ]
            for mask in masks
        ]
        fingerprints = batch["fingerprint"].to_numpy()
        for mask in np.array(subcell_masks).T[:, mask_idx]:
            yield mask, fingerprints & mask, fingerprints


def _link_cells(max_distance: int, cells: pa.RecordBatch) -> Iterator[Columns]:
    """Yield spanning trees of the near-duplicate pairs within each cell. Cells must be complete."""
    masks, values, fingerprints = (
        cells[name].to_numpy() for name in ("mask", "value", "fingerprint")
    )
    min_matches = 8 - max_distance
    # Bytes shared by a whole cell count as matches without being indexed, but at least one match
    # must come from the index for a pair to be generated.
    is_shared = masks.view(np.uint8).reshape(-1, 8) == 255
    is_shared &= is_shared.cumsum(axis=1) < min_matches

    row, position = np.nonzero(~is_shared)
    cell_ids = np.repeat(*find_runs(masks, values))
    index_keys = (cell_ids[row] * 8 + position) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, 8)[row, position]
    order = np.argsort(index_keys, kind="stable")
    row, (starts, sizes) = row[order], find_runs(index_keys[order])
    next_idx = np.arange(len(row)) + 1
    n_pairs = np.repeat(starts + sizes, sizes) - next_idx
    pair_keys = (
        np.repeat(row * len(fingerprints), n_pairs)
        + row[concat_ranges(next_idx, n_pairs)]
    )
    pair_keys.sort()

    starts, match_counts = find_runs(pair_keys)
    a, b = np.divmod(pair_keys[starts], len(fingerprints))
    is_candidate = match_counts + is_shared.sum(axis=1)[a] >= min_matches
    a = fingerprints[a[is_candidate]]
    b = fingerprints[b[is_candidate]]
    is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    nodes, roots = local_connected_components(a[is_match], b[is_match])
    yield roots[nodes != roots], nodes[nodes != roots]
