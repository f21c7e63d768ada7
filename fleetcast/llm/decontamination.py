"""Detect benchmark contamination in training texts using winnowing (Schleimer et al., 2003).

The corpus and the benchmark are hashed into word k-grams, and the minimum hash of every w
consecutive k-grams is a fingerprint. Any common sequence of k + w - 1 words therefore shares a
fingerprint. The two sides are joined on fingerprint, and each candidate is extended in both
directions to verify that a full window matches. Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm import arrays
from fleetcast.llm.batches import (
    Columns,
    add_text_columns,
    map_batches,
    build_list_array,
    temp_column_name,
    iter_text_blocks,
    flatten_spans,
)
from fleetcast.llm.sieve import BloomFilter
from fleetcast.llm.tables import store
from fleetcast.llm.texts import ALPHANUMERIC, Texts, Words
from fleetcast.workspace import temporary_folder

_OVERLAP_SCHEMA = "n_words long, n_hit long, hits array<struct<start:int,end:int>>, items array<string>"
_WINDOW_SCHEMA = "item_id string, length int, fingerprint long, content long"
_CANDIDATE_SCHEMA = "digest binary, start int, end int, fingerprint long, content long"


def add_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    *,
    index_bytes: int = 8 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words from ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than ``window`` counts as one window, and an item with no words is ignored. Adds ``n_words``,
    ``hits`` (merged spans of word indices), ``n_hit`` (the number of matched words), ``items`` (the
    sorted distinct ids of matched items) and ``contaminated`` (whether at least ``min_percent``
    percent of the words matched).

    A null text has no words, and a text without hits is never contaminated. An item with a null id
    can match but is omitted from ``items``. Duplicate rows in either table do not affect results.

    If the benchmark is at most ``index_bytes`` in size, its fingerprint index is sent to every task
    to avoid shuffling the corpus. Larger benchmarks use a shuffle join on fingerprint. Both
    strategies give the same results and read the corpus at most twice.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    items = items.distinct()
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + 16
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= index_bytes:
        index = BenchmarkIndex.of(items.toArrow(), window)
        overlap_df = add_text_columns(docs, [text_col], _OVERLAP_SCHEMA, index.search)
    else:
        overlap_df = _overlap_by_fingerprint_join(docs, items, window, text_col)
    meets_threshold = F.col("n_hit") * 100 >= F.col("n_words") * min_percent
    return overlap_df.withColumns(
        {
            "items": F.sort_array(F.array_distinct(F.array_compact("items"))),
            "contaminated": (F.col("n_hit") > 0) & meets_threshold,
        }
    )


def winnow(kgrams: np.ndarray, width: int) -> np.ndarray:
    """Return positions of k-grams with the minimum hash in any ``width`` consecutive k-grams."""
    if len(kgrams) < width:
        return np.empty(0, np.int64)
    min_hashes = np.pad(arrays.sliding_extreme(np.minimum, kgrams, width), width - 1)
    return np.flatnonzero(
        kgrams == arrays.sliding_extreme(np.maximum, min_hashes, width)
    )


@dataclass(frozen=True)
class WindowIndex:
    """Index of distinct benchmark windows of at least ``shortest`` words, sorted by fingerprint."""

    shortest: int
    fingerprints: np.ndarray
    offsets: np.ndarray
    """Word offset of each fingerprint within its window."""
    starts: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    item_counts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls,
        word_hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
    ) -> WindowIndex:
        """Index the given spans of ``word_hashes`` by a fingerprint of their leading words."""
        content_hashes = np.zeros(len(starts), np.uint64)
        for length in np.unique(lengths).tolist():
            mask = lengths == length
            content_hashes[mask] = arrays.rolling_hashes(word_hashes, length)[
                starts[mask]
            ]
        order = np.lexsort((items, content_hashes))
        order = order[arrays.find_runs(content_hashes[order], items[order])[0]]
        first_item, item_counts = arrays.find_runs(content_hashes[order])
        starts = starts[order[first_item]]
        lengths = lengths[order[first_item]]

        min_length = int(lengths.min())
        kgrams, width = _hash_kgrams(word_hashes, min_length)
        offsets = np.lib.stride_tricks.sliding_window_view(kgrams, width)[
            starts
        ].argmin(axis=1)
        columns = (
            kgrams[starts + offsets],
            offsets,
            starts,
            lengths,
            first_item,
            item_counts,
        )
        fingerprint_order = np.argsort(columns[0])
        return cls(
            min_length, *(column[fingerprint_order] for column in columns), items[order]
        )

    def matches(
        self, item_hashes: np.ndarray, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, start position and window index of matches in bounded chunks."""
        kgrams, width = _hash_kgrams(word_hashes, self.shortest)
        positions = winnow(kgrams, width)
        first = np.searchsorted(self.fingerprints, kgrams[positions])
        in_index = self.fingerprints.take(first, mode="clip") == kgrams[positions]
        positions = positions[in_index]
        first = first[in_index]
        counts = (
            np.searchsorted(self.fingerprints, kgrams[positions], side="right") - first
        )

        for rows in arrays.iter_chunks(arrays.lengths_to_offsets(counts), 1 << 18):
            window_idx = arrays.concat_ranges(first[rows], counts[rows])
            pos = np.repeat(positions[rows], counts[rows])
            text_idx = arrays.find_range_indices(bounds, pos)
            start = pos - self.offsets[window_idx]
            length = self.lengths[window_idx]
            is_match = (start >= bounds[text_idx]) & (
                start + length <= bounds[text_idx + 1]
            )
            for offset in range(length.max()):
                expected = item_hashes.take(
                    self.starts[window_idx] + offset, mode="clip"
                )
                is_match &= (offset >= length) | (
                    word_hashes.take(start + offset, mode="clip") == expected
                )
            yield text_idx[is_match], start[is_match], window_idx[is_match]


@dataclass(frozen=True)
class BenchmarkIndex:
    """In-memory index of a benchmark's word hashes and windows, bucketed by window length."""

    item_ids: pa.Array
    words: np.ndarray
    classes: list[WindowIndex]

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> BenchmarkIndex:
        words = _tokenize(Texts.of(benchmark["text"].combine_chunks()))
        hashes, (items, starts, lengths) = words.hashes(), _enumerate_windows(
            words, window
        )
        # Short items need denser fingerprints. Each power-of-two bucket shares one winnowing pass.
        size_class = np.where(lengths == window, 0, np.frexp(lengths)[1])
        masks = [size_class == value for value in np.unique(size_class)]
        classes = [
            WindowIndex.of(hashes, starts[mask], lengths[mask], items[mask])
            for mask in masks
        ]
        return cls(benchmark["item_id"].combine_chunks(), hashes, classes)

    def search(self, texts: Texts) -> Columns:
        words = _tokenize(texts)
        hashes = words.hashes()
        empty = np.empty(0, np.int64)
        spans = [(empty, empty, empty)]
        text_item_pairs = [empty]
        for index in self.classes:
            for text_idx, start, window_idx in index.matches(
                self.words, hashes, words.bounds
            ):
                start = start - words.bounds[text_idx]
                spans.append(
                    arrays.merge_spans(
                        text_idx, start, start + index.lengths[window_idx]
                    )
                )
                text_idx, window_idx = np.divmod(
                    np.unique(text_idx << 32 | window_idx), 1 << 32
                )
                counts = index.item_counts[window_idx]
                items = index.items[
                    arrays.concat_ranges(index.first_item[window_idx], counts)
                ]
                text_item_pairs.append(np.repeat(text_idx, counts) << 32 | items)
        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        matched_ids = build_list_array(
            text_idx, len(texts), self.item_ids.take(item_idx)
        )
        return *_overlap_columns(words, *map(np.concatenate, zip(*spans))), matched_ids


def _tokenize(texts: Texts) -> Words:
    return texts.lower().words(ALPHANUMERIC)


def _enumerate_windows(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start position and length of every window in the tokenized items."""
    length = np.minimum(words.counts, window)
    counts = np.where(length > 0, words.counts - length + 1, 0)
    items = np.repeat(np.arange(len(counts)), counts)
    return items, arrays.concat_ranges(words.bounds[:-1], counts), length[items]


def _hash_kgrams(
    word_hashes: np.ndarray, min_match_length: int
) -> tuple[np.ndarray, int]:
    """Return k-gram hashes and the winnowing width w, where k + w - 1 is ``min_match_length``."""
    k = min_match_length // 2 + 1
    return arrays.rolling_hashes(word_hashes, k), min_match_length - k + 1


def _overlap_columns(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    text_idx, starts, ends = arrays.merge_spans(text_idx, starts, ends)
    n_hit = np.bincount(text_idx, ends - starts, len(words.counts)).astype(np.int64)
    return (
        words.counts,
        n_hit,
        build_list_array(text_idx, len(words.counts), {"start": starts, "end": ends}),
    )


def _overlap_by_fingerprint_join(
    docs: DataFrame, items: DataFrame, window: int, text_col: str
) -> DataFrame:
    """Compute overlap with a benchmark of any size, deduplicating candidates before the join."""
    join_key = temp_column_name()
    hits_col = temp_column_name()
    items_col = temp_column_name()
    digest = F.unhex(F.sha2(text_col, 256))
    texts = docs.select(digest.alias("digest"), F.col(text_col).alias("text"))
    with temporary_folder(docs.sparkSession, "overlap") as folder:
        windows = map_batches(items, _WINDOW_SCHEMA, partial(_item_windows, window))
        windows = store(windows.distinct(), folder)
        lengths = [row.length for row in windows.select("length").distinct().collect()]
        bloom_filter = BloomFilter.of(
            windows.selectExpr("explode(array(fingerprint, content)) AS hash")
        )
        candidates = map_batches(
            texts, _CANDIDATE_SCHEMA, partial(_candidate_windows, bloom_filter, lengths)
        )
        matches = store(candidates.distinct(), folder).join(
            windows, ["fingerprint", "content"]
        )
        matches_by_text = matches.groupBy("digest").agg(
            F.collect_set(F.struct("start", "end")), F.collect_set("item_id")
        )
        matches_by_text = store(matches_by_text.toDF(join_key, hits_col, items_col))

    def compute_overlap(
        texts: Texts, spans: pa.Array, matched_ids: pa.Array
    ) -> Columns:
        return *_overlap_columns(
            _tokenize(texts), *flatten_spans(spans)
        ), matched_ids.fill_null([])

    joined_df = docs.withColumn(join_key, digest).join(
        matches_by_text, join_key, "left"
    )
    overlap_df = add_text_columns(
        joined_df, [text_col, hits_col, items_col], _OVERLAP_SCHEMA, compute_overlap
    )
    return overlap_df.drop(join_key, hits_col, items_col)


def _item_windows(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each item's windows with their fingerprint (minimum k-gram hash) and content hash."""
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"]):
            words = _tokenize(texts)
            hashes, (items, starts, lengths) = words.hashes(), _enumerate_windows(
                words, window
            )
            for length in np.unique(lengths).tolist():
                mask = lengths == length
                fingerprints = arrays.sliding_extreme(
                    np.minimum, *_hash_kgrams(hashes, length)
                )[starts[mask]]
                ids = batch["item_id"][rows].take(items[mask])
                yield ids, lengths[mask], fingerprints.view(
                    np.int64
                ), _hash_window_content(hashes, starts[mask], length)


def _candidate_windows(
    sieve: BloomFilter, lengths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield corpus windows whose fingerprint and content hash both pass the Bloom filter."""
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"]):
            words = _tokenize(texts)
            hashes, bounds = words.hashes(), words.bounds
            for length in lengths:
                kgrams, width = _hash_kgrams(hashes, length)
                positions = winnow(kgrams, width)
                pos = np.repeat(positions[sieve.passes(kgrams[positions])], width)
                text_idx, start = (
                    arrays.find_range_indices(bounds, pos),
                    pos - np.arange(len(pos)) % width,
                )
                in_bounds = (start >= bounds[text_idx]) & (
                    start + length <= bounds[text_idx + 1]
                )
                content_hashes = _hash_window_content(hashes, start[in_bounds], length)
                is_candidate = sieve.passes(content_hashes)
                text_idx, start, pos = (
                    column[in_bounds][is_candidate] for column in (text_idx, start, pos)
                )
                digests, start = (
                    batch["digest"][rows].take(text_idx),
                    start - bounds[text_idx],
                )
                yield digests, start, start + length, kgrams[pos].view(
                    np.int64
                ), content_hashes[is_candidate]


def _hash_window_content(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return arrays.row_hashes(
        [word_hashes[starts + offset] for offset in range(length)]
    ).view(np.int64)
