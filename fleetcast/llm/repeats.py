"""Exact substring deduplication using a sharded suffix array.

A window is the ``length`` bytes starting at a position, and its anchor is the minimum rolling hash
within it (its minimizer). Identical windows have identical anchors, so sharding suffixes by anchor
never splits duplicates across shards. Adjacent windows usually share an anchor and are shuffled
together as one piece of text. Suffixes with a unique anchor skip the shuffle, and identical pieces
are shuffled once, with a count. Each shard's input is therefore highly repetitive, which suits
prefix-free parsing. Identical windows are adjacent in the resulting suffix array.

Pieces with a hot anchor (too frequent for one shard) are split again using longer anchors. The
longest anchor is the whole window, which leaves one distinct piece per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm import arrays
from fleetcast.llm.batches import (
    Columns,
    add_text_columns,
    map_batches,
    map_groups,
    build_list_array,
    temp_column_name,
    flatten_spans,
)
from fleetcast.llm.prefix_free import suffix_array
from fleetcast.llm.tables import row_key, store
from fleetcast.llm.texts import Texts
from fleetcast.workspace import temporary_folder

_STRIDE = 1 << 16
_PIECE_SCHEMA = "start int, end int, anchor long, digest binary, copies long"
_REMOVAL_SCHEMA = "kept binary, removed array<struct<start:int,end:int>>"


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    *,
    whole_characters: bool = False,
    shard_pieces: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``kept`` (the remaining bytes) and ``removed`` (the merged byte spans). All occurrences
    are removed, even if they overlap or are in the same text. Matches never cross text boundaries.
    With ``whole_characters``, spans expand to character boundaries so ``kept`` is valid UTF-8.

    Null text is treated as empty. Ids may be null or duplicated: each row is a document, so
    duplicate rows count as repeats. A task sorts at most ``2 * shard_pieces`` pieces at a time.
    """
    text = F.col(text_col).cast("binary")
    doc_key = row_key(docs, id_col, text_col)
    texts = docs.filter(F.octet_length(text_col) >= length).select(
        doc_key.alias("key"), text.alias("text"), F.lit(1).cast("long").alias("copies")
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    with temporary_folder(docs.sparkSession, "repeats") as folder:
        slack = length - _min_anchor_length(length)
        repeated_spans = _find_repeated_spans(
            texts, length, slack, shard_pieces, folder
        )
        spans_by_doc = repeated_spans.groupBy("key").agg(
            F.collect_set(F.struct("start", "end"))
        )
        spans_by_doc = store(spans_by_doc.toDF(key_col, spans_col))
    joined = docs.withColumn(key_col, doc_key).join(spans_by_doc, key_col, "left")
    remove = partial(_remove_spans, whole_characters=whole_characters)
    return add_text_columns(joined, [text, spans_col], _REMOVAL_SCHEMA, remove).drop(
        key_col, spans_col
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, slack: int, shard_pieces: int, folder: str
) -> DataFrame:
    """Return spans (key, start, end) covering repeated windows in ``texts`` (key, text, copies).

    Anchors are ``slack`` bytes shorter than windows.
    """
    pieces = _find_candidate_pieces(texts, length, slack, folder)
    distinct = store(_deduplicate_pieces(pieces, texts), folder)
    anchor_counts = distinct.groupBy("anchor").count()
    hot_anchors = store(anchor_counts.filter(F.col("count") > shard_pieces), folder)

    def scan_shards(df: DataFrame) -> DataFrame:
        schema = "key binary, start int, end int"
        return map_groups(
            df, ["anchor"], schema, partial(_scan_shard, length), shard_pieces
        )

    if slack == 0 or hot_anchors.isEmpty():
        spans = scan_shards(distinct)
    else:
        hot_pieces = store(
            distinct.join(hot_anchors, "anchor", "left_semi").drop("anchor"), folder
        )
        spans = scan_shards(
            distinct.join(hot_anchors, "anchor", "left_anti")
        ).unionByName(
            _find_repeated_spans(hot_pieces, length, slack // 13, shard_pieces, folder)
        )
    relative_spans = store(spans.toDF("digest", "first", "last"), folder)
    return pieces.join(relative_spans, "digest").select(
        "key",
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last")).alias("end"),
    )


def _find_candidate_pieces(
    texts: DataFrame, length: int, slack: int, folder: str
) -> DataFrame:
    """Return the location and digest of each piece whose anchor occurs more than once."""
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_PIECE_SCHEMA}, recurs boolean"
    with temporary_folder(texts.sparkSession, "pieces") as scratch:
        pieces = store(
            map_batches(texts, schema, partial(_split_into_pieces, length, slack)),
            scratch,
        )
        counts = pieces.groupBy("anchor").agg(
            F.sum(pieces.copies + pieces.recurs.cast("int"))
        )
        repeated = store(
            counts.toDF("anchor", "uses").filter("uses > 1").select("anchor"), scratch
        )
        return store(
            pieces.drop("recurs").join(repeated, "anchor", "left_semi"), folder
        )


def _split_into_pieces(
    length: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        texts = Texts.of(batch["text"])
        stride_offsets = range(0, len(texts.data) - length + 1, _STRIDE)
        parts = [
            _pieces_in_stride(texts, offset, length, slack) for offset in stride_offsets
        ]
        text_idx, starts, ends, anchors, recurs = map(np.concatenate, zip(*parts))
        data, spans = texts.data.tobytes(), zip(starts.tolist(), ends.tolist())
        digests = [xxhash.xxh3_128_digest(data[start:end]) for start, end in spans]
        offsets = texts.bounds[text_idx]
        copies = batch["copies"].take(text_idx)
        key = batch["key"].take(text_idx)
        yield key, starts - offsets, ends - offsets, anchors.view(
            np.int64
        ), digests, copies, recurs


def _pieces_in_stride(
    texts: Texts, offset: int, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor of each piece in one stride of windows.

    The last array flags pieces whose anchor recurs, which is always the case when a piece
    contains two identical windows.
    """
    data = texts.data[offset : offset + _STRIDE + length - 1]
    stop = offset + len(data) - length + 1
    changes, anchors = _find_anchors(data, length, slack)
    run_starts, run_lengths = arrays.find_runs(anchors)
    changes, anchors = offset + changes[run_starts], anchors[run_starts]

    starts = np.union1d(
        changes, texts.bounds[slice(*np.searchsorted(texts.bounds, [offset, stop]))]
    )
    # Periodic text keeps the same anchor indefinitely, so split it at the normal maximum piece size.
    counts = -(-np.diff(starts, append=stop) // (slack + 1))
    starts = np.repeat(starts, counts) + (slack + 1) * arrays.concat_ranges(0, counts)

    text_idx = arrays.find_range_indices(texts.bounds, starts)
    run = arrays.find_range_indices(changes, starts)
    ends = np.minimum(
        np.append(starts[1:], stop) + length - 1, texts.bounds[text_idx + 1]
    )
    valid = ends - starts >= length
    return tuple(
        part[valid]
        for part in (text_idx, starts, ends, anchors[run], run_lengths[run] > 1)
    )


def _find_anchors(
    data: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and each new anchor's hash.

    A longer anchor starts at a multiple of ``slack + 1`` bytes from the window's minimum short
    hash (mod-sampling; Groot Koerkamp and Pibiri, 2024). Using the minimum long hash instead would
    produce twice as many pieces.
    """
    symbols = arrays.BYTE_HASHES[data]
    min_length = _min_anchor_length(length)
    step = slack + 1
    hashes = arrays.rolling_hashes(symbols, min_length)
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = arrays.sliding_extreme(np.minimum, sort_keys, length - min_length + 1)

    starts, run_lengths = arrays.find_runs(minimizers)
    offsets = ((minimizers[starts] & position_mask).view(np.int64) - starts) % step
    counts = (run_lengths - 1 - offsets + slack) // step + 1
    positions = np.repeat(starts + offsets, counts) + step * arrays.concat_ranges(
        0, counts
    )
    if length - slack > min_length:
        hashes = arrays.rolling_hashes(symbols, length - slack)
    return np.maximum(np.repeat(starts, counts), positions - slack), hashes[positions]


def _min_anchor_length(length: int) -> int:
    return (length + 3) // 4


def _deduplicate_pieces(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct piece, keyed by digest, with its anchor, copy count and text."""
    location = F.min(F.struct("key", "start", "end")).alias("place")
    distinct = pieces.groupBy("digest", "anchor").agg(
        F.sum("copies").alias("copies"), location
    )
    piece_list = F.collect_list(
        F.struct("digest", "anchor", "copies", "place.start", "place.end")
    )
    pieces_by_text = distinct.groupBy("place.key").agg(piece_list.alias("wanted"))

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            source_texts, metadata = Texts.of(batch["text"]), batch["wanted"].flatten()
            text_idx, starts, ends = flatten_spans(batch["wanted"])
            starts = source_texts.bounds[text_idx] + starts
            ends = source_texts.bounds[text_idx] + ends
            for chunk in arrays.iter_chunks(
                arrays.lengths_to_offsets(ends - starts), 1 << 19
            ):
                fields = (
                    metadata[chunk].field(name)
                    for name in ("digest", "anchor", "copies")
                )
                yield *fields, source_texts.cut(starts[chunk], ends[chunk]).to_arrow()

    sources = (
        texts.join(pieces_by_text, "key")
        .dropDuplicates(["key"])
        .select("text", "wanted")
    )
    return map_batches(
        sources, "key binary, anchor long, copies long, text binary", extract_pieces
    )


def _scan_shard(length: int, shard: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the spans of repeated windows in a shard of complete anchor groups."""
    pieces = Texts.of(shard["text"])
    suffixes = suffix_array(
        pieces, arrays.concat_ranges(pieces.bounds[:-1], pieces.lengths - length + 1)
    )
    piece_idx = np.repeat(np.arange(len(pieces)), pieces.lengths)[suffixes]
    is_repeated = shard["copies"].to_numpy()[piece_idx] > 1

    windows = sliding_window_view(pieces.data, length)
    for offset in range(0, len(suffixes) - 1, 4096):
        chunk = windows[suffixes[offset : offset + 4097]]
        match_idx = offset + np.flatnonzero((chunk[1:] == chunk[:-1]).all(axis=1))
        is_repeated[match_idx] = is_repeated[match_idx + 1] = True

    piece_idx = piece_idx[is_repeated]
    starts = suffixes[is_repeated] - pieces.bounds[piece_idx]
    piece_idx, starts, ends = arrays.merge_spans(piece_idx, starts, starts + length)
    yield shard["key"].take(piece_idx), starts, ends


def _remove_spans(texts: Texts, spans: pa.Array, whole_characters: bool) -> Columns:
    text_idx, starts, ends = flatten_spans(spans)
    starts = texts.bounds[text_idx] + starts
    ends = texts.bounds[text_idx] + ends
    if whole_characters:
        is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
        is_continuation[texts.bounds] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    text_idx, starts, ends = arrays.merge_spans(text_idx, starts, ends)

    boundaries = np.column_stack([starts, ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
    cleaned_texts = Texts(
        texts.data[keep_mask], arrays.lengths_to_offsets(texts.lengths - n_removed)
    )
    removed_spans = {
        "start": starts - texts.bounds[text_idx],
        "end": ends - texts.bounds[text_idx],
    }
    return cleaned_texts.to_arrow(), build_list_array(
        text_idx, len(texts), removed_spans
    )
