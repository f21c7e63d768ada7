"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetcast.llm.decontamination import add_benchmark_overlap, winnow
from fleetcast.llm.sieve import BloomFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    table,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(texts, items):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, bool(words))):
            windows.setdefault(words[start : start + 13], set()).add(item_id)
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, windows)):
            for start in range(len(words) - size + 1):
                if ids := windows.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield len(words), len(hit_positions), sorted_ids, 20 * len(
            hit_positions
        ) >= len(words) > 0


def collect_results(df):
    return [
        (row.n_words, row.n_hit, row["items"], row.contaminated)
        for row in collect_sorted(df)
    ]


@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 8))
def test_winnow_selects_minimum_hash_in_each_window(hashes, width):
    windows = [range(start, start + width) for start in range(len(hashes) - width + 1)]
    expected = {
        pos
        for span in windows
        for pos in span
        if hashes[pos] == min(hashes[i] for i in span)
    }
    assert set(winnow(np.array(hashes, np.uint64), width)) == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 2500])
def test_overlap_matches_brute_force_with_broadcast_or_shuffle(spark, index_bytes):
    rng = random.Random(1)
    items = [(n, generate_text(rng, n, "fr")) for n in range(30)]
    items += [
        (100, items[20][1]),
        items[21],
        (None, generate_text(rng, 15)),
        (101, None),
        (102, "a " * 40),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A, " * 500,
        items[-3][1],
        f"{generate_text(rng, 60_000)} {items[29][1]}",
    ]
    for _, text in items[:30]:
        words = text.split()
        texts += [
            " ".join(words[:6]),
            " ".join(words[6:]),
            "-".join(words).replace("e", "E"),
        ]
        texts += [
            f"{generate_text(rng, 9)} {' '.join(words[1:n])} {generate_text(rng, 9)}"
            for n in (13, 14, 20)
        ]
    texts += [f"{items[13][1]} {generate_text(rng, n)}" for n in (247, 248)]
    texts += [f"{items[20][1]} {items[9][1]} {items[20][1]}"] * 2

    docs = add_conflicting_columns(
        table(spark, texts), "hits", "items", "item_id", "n_hit"
    )
    overlap_df = add_benchmark_overlap(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA), index_bytes=index_bytes
    )
    assert collect_results(overlap_df) == list(brute_force(texts, items))


@pytest.mark.parametrize("index_bytes", [1 << 20, -1])
@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a b")]), (EDGE_CASE_TEXTS, []), ([None], [(1, "a b")])],
)
def test_no_overlap_when_either_input_is_empty(spark, texts, items, index_bytes):
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    overlap_df = add_benchmark_overlap(
        table(spark, texts), benchmark, index_bytes=index_bytes
    )
    assert collect_results(overlap_df) == list(brute_force(texts, items))


@pytest.mark.parametrize(("max_bytes", "others_passed"), [(1 << 20, 0.02), (4096, 0.5)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, max_bytes, others_passed
):
    hashes = spark.range(20_000).selectExpr("xxhash64(id) AS hash")
    bloom_filter = BloomFilter.of(hashes, max_bytes)
    inserted = hashes.toArrow()["hash"].to_numpy()
    assert bloom_filter.bits.nbytes <= max_bytes
    assert bloom_filter.passes(inserted).all()
    assert bloom_filter.passes(inserted * 31 + 7).mean() < others_passed
