"""Test the byte-level language classifier's gradients and its predictions on unseen text."""

import random
from dataclasses import astuple

import numpy as np
import pytest

from fleetcast.llm.language_id import (
    ByteNetwork,
    NetworkSettings,
    add_language,
    fit_language_classifier,
    compute_gradients,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def network(spark):
    """Train on imbalanced data, where a uniform sample of this size would be almost all English."""
    rng = random.Random(1)
    languages = ["en"] * 3000 + ["de", "fr"] * 20
    records = [
        (n, generate_text(rng, 60, lang), lang) for n, lang in enumerate(languages)
    ]
    records += [
        (None, "the", "en"),
        (-1, None, "en"),
        (-2, "unlabelled", None),
        (-3, "1 2", "xx"),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(records, LABELLED_SCHEMA), "windows"
    )
    return fit_language_classifier(docs, NetworkSettings(max_windows=300, steps=120))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [(256, 3), (2, 3, 4), (4,), (4, 2), (2,)]
    model = ByteNetwork(("a", "b"), 8, *(rng.normal(size=shape) for shape in shapes))
    windows = rng.integers(97, 102, (6, 8))
    labels = rng.integers(2, size=6)

    def compute_loss(index, delta):
        weights = list(astuple(model)[2:])
        weights[index] = weights[index] + delta
        perturbed = ByteNetwork(model.languages, 8, *weights)
        probabilities = perturbed.classify(perturbed.respond(windows)[1].max(axis=0))[1]
        return -np.log(probabilities[np.arange(6), labels]).mean()

    for index, gradient in enumerate(compute_gradients(model, windows, labels)):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(index, delta) - compute_loss(index, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def test_classifies_unseen_texts_in_rare_languages(spark, network):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 30
    texts = [generate_text(rng, rng.randint(8, 200), lang) for lang in languages]
    predictions = collect_sorted(add_language(table(spark, texts), network))
    assert [row.lang_pred for row in predictions] == languages
    assert all(0.8 < row.score <= 1 for row in predictions)


def test_trains_on_documents_with_null_ids(spark):
    rng = random.Random(4)
    records = [
        (None, generate_text(rng, 60, lang), lang) for lang in list(SYLLABLES) * 1000
    ]
    null_id_docs = spark.createDataFrame(records, LABELLED_SCHEMA)
    network = fit_language_classifier(
        null_id_docs, NetworkSettings(max_windows=300, steps=120)
    )
    predictions = add_language(
        table(spark, [generate_text(rng, 80, lang) for lang in SYLLABLES]), network
    )
    assert [row.lang_pred for row in collect_sorted(predictions)] == list(SYLLABLES)


def test_long_text_is_scored_without_truncation(spark, network):
    rng = random.Random(3)
    text = f"{generate_text(rng, 20_000)} {generate_text(rng, 60_000, 'de')}"
    (prediction,) = collect_sorted(add_language(table(spark, [text]), network))
    assert (prediction.lang_pred, prediction.score) == (
        "de",
        pytest.approx(0.79, abs=0.04),
    )


def test_texts_without_letters_are_undetermined(spark, network):
    texts = [None, "", " 12 !", "€ 🙂", "漢", "a"]
    predictions = collect_sorted(
        add_language(add_conflicting_columns(table(spark, texts), "score"), network)
    )
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0)] * 4
    assert all(row.lang_pred in SYLLABLES for row in predictions[4:])
    assert add_language(table(spark, []), network).collect() == []


@pytest.mark.parametrize("records", [[], [(1, "text", None)], [(1, "123", "en")]])
def test_predicts_undetermined_without_usable_training_data(spark, records):
    empty_model = fit_language_classifier(
        spark.createDataFrame(records, LABELLED_SCHEMA)
    )
    assert collect_sorted(add_language(table(spark, ["text"]), empty_model)) == [
        (0, "text", "und", 0)
    ]
