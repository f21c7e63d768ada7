"""Tests for the maximal segment scan and for toxicity scoring of injected and held-out passages."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetcast.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# These insults are made up for the test.
INSULTS = ["zork", "blorp", "énarf"]


def get_expected_segments(scores, start, end):
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *get_expected_segments(scores, start, a),
        (a, b),
        *get_expected_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(rng, 60)} {' '.join(rng.sample(INSULTS, 2))}."
        for _ in range(40)
    ]
    duplicate = f"{generate_text(rng, 200)} bystander witness zork blorp"
    toxic += [f"{duplicate} {i}" for i in range(60)]
    clean = [generate_text(rng, 80) for _ in range(300)] + EDGE_CASE_TEXTS
    labels = [
        *enumerate([1] * len(toxic) + [0] * len(clean)),
        (0, 1),
        (None, 1),
        (200, None),
    ]
    docs = add_conflicting_columns(table(spark, toxic + clean), "toxic", "signature")
    return fit_toxicity(
        docs,
        add_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA), "text"),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(positive_indices, np.cumsum([0, *scores]))
    assert [segment[:2] for segment in segments] == get_expected_segments(
        scores, 0, len(scores)
    )


def test_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    words = model.lexicon.words.to_pylist()
    assert sorted(words[:3]) == sorted(INSULTS)
    assert not {"bystander", "witness"} & set(words)
    # Allow for false positives: 0.1% of about 3,000 benign words may be significant by chance.
    assert len(words) <= 3 + 3


def test_detects_toxic_passages_anywhere_in_long_text(spark, model):
    rng = random.Random(2)
    first, second = "Zork, you ÉNARF", "blorp zork"
    text = (
        f"{generate_text(rng, 40_000)} {first}! {generate_text(rng, 40_000)} {second}"
    )
    toxic, duplicate, clean = collect_sorted(
        score_toxicity(table(spark, [text, text, text[:9000]]), model)
    )
    assert [text.encode()[p.start : p.end].decode() for p in toxic.passages] == [
        first,
        second,
    ]
    assert toxic.score == duplicate.score > 0.9
    assert clean.score < 0.1


def test_edge_case_texts_are_not_flagged_as_toxic(spark, model):
    docs = add_conflicting_columns(
        table(spark, EDGE_CASE_TEXTS), "score", "passages", "evidence"
    )
    scored = collect_sorted(score_toxicity(docs, model))
    assert [(row.passages, 0 <= row.score < 0.5) for row in scored] == [
        ([], True)
    ] * len(EDGE_CASE_TEXTS)
    assert scored[0].evidence == scored[1].evidence == 0
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, labels):
    docs = table(spark, ["zork blorp", None])
    empty_model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in collect_sorted(score_toxicity(docs, empty_model))] == [
        0,
        0,
    ]
