"""Tests for repeated substring removal and suffix array construction against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetcast.llm.prefix_free import find_phrases, suffix_array
from fleetcast.llm.repeats import remove_repeated_substrings
from fleetcast.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    table,
    add_conflicting_columns,
)


def brute_force(texts, length):
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data))
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if substring_counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        runs = groupby(range(len(data)), repeat_mask.__getitem__)
        repeated_runs = [list(offsets) for is_repeated, offsets in runs if is_repeated]
        retained = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield retained, [(run[0], run[-1] + 1) for run in repeated_runs]


def collect_results(df):
    return [
        (bytes(row.kept), list(map(tuple, row.removed))) for row in collect_sorted(df)
    ]


def build_repetitive_corpus():
    rng = random.Random(1)
    passage = generate_text(rng, 70, "de")
    duplicate = generate_text(rng, 300)
    at_limit, too_short = (
        "".join(rng.choices("0123456789", k=size)) for size in (200, 199)
    )
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 40)} {passage[rng.randrange(60):]} {generate_text(rng, 40)}"
            for _ in range(40)
        ),
        *[duplicate] * 5,
        duplicate[:900] + "!" + duplicate[901:],
        *(
            f"<{at_limit}>",
            f"[{at_limit}]",
            f"<{too_short}>",
            f"[{too_short}]",
            at_limit[:100],
            at_limit[100:],
        ),
        *("a" * 200, "b" * 201, "c" * 3000, "xyz" * 67, "uvw" * 68),
        *(
            f"{generate_text(rng, 30)}{(generate_text(rng, 40)[:n] * 200)[: 200 + n]}#"
            for n in range(2, 160, 7)
        ),
        f"{generate_text(rng, 15_000)} {duplicate[300:700]} {generate_text(rng, 15_000)}",
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.binary(max_size=60), min_size=1, max_size=4),
    st.lists(st.lists(st.integers(0, 3), max_size=12), min_size=1, max_size=5),
)
def test_suffix_array_sorts_all_suffixes(blocks, block_indices):
    texts = [
        b"\xff",
        *(
            b"".join(blocks[i % len(blocks)] for i in indices)
            for indices in block_indices
        ),
    ]
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    order = suffix_array(Texts.of(pa.array(texts)), np.arange(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_duplicate_texts_do_not_grow_phrase_dictionary():
    texts = Texts.of(pa.array([generate_text(random.Random(2), 500)] * 50))
    dictionary = set(texts.cut(*find_phrases(texts)).to_arrow().to_pylist())
    assert len(dictionary) > 20
    assert sum(map(len, dictionary)) < len(texts.data) / 30


@pytest.mark.parametrize(("length", "shard_pieces"), [(200, 1000), (200, 3), (20, 50)])
def test_removal_matches_brute_force_across_shard_sizes(spark, length, shard_pieces):
    texts = build_repetitive_corpus()
    result_df = remove_repeated_substrings(
        table(spark, texts), length, shard_pieces=shard_pieces
    )
    assert collect_results(result_df) == list(brute_force(texts, length))


def test_handles_null_or_duplicate_ids_column_conflicts_and_split_characters(spark):
    rng = random.Random(3)
    duplicate, unique, shared = (generate_text(rng, 60) for _ in range(3))
    rows = [
        (1, duplicate),
        (1, duplicate),
        (2, f"é{shared}ä"),
        (3, f"©{shared}ö"),
        (None, unique),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = add_conflicting_columns(docs, "key", "kept", "start", "copies")
    results = collect_sorted(remove_repeated_substrings(docs, whole_characters=True))
    assert [row.kept.decode() for row in results] == ["", "", "", "", unique]
    assert {
        row[name] for row in results for name in ("key", "start", "copies", "a.b")
    } == {"mine"}


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_handles_empty_input_and_short_texts(spark, texts):
    assert collect_results(remove_repeated_substrings(table(spark, texts))) == list(
        brute_force(texts, 200)
    )
