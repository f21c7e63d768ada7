"""Tests that fitted sampling rates meet feasible targets and minimize the error otherwise."""

import random

import numpy as np
import pandas as pd
import pytest

from fleetcast.llm.domains import fit_domain_classifier
from fleetcast.llm.mixing import (
    MixTargets,
    add_rates,
    equal_source_weights,
    fit_mixture,
    resample,
)
from tests.llm.corpus import generate_text, add_conflicting_columns

WEIGHTS = {"de": 0.5, "en": 0.2, "fr": 0.3}


@pytest.fixture(scope="module")
def docs(spark):
    """A corpus skewed toward English and one source, ending with bilingual and edge-case texts."""
    rng = random.Random(1)
    labelled = [
        (generate_text(rng, rng.randint(20, 90), lang), lang)
        for lang in ["en", *WEIGHTS] * 150
    ]
    bilingual = [
        f"{generate_text(rng, 30, 'de')} {generate_text(rng, 30, 'fr')}"
        for _ in range(60)
    ]
    texts = labelled + [
        (text, None) for text in [*bilingual, bilingual[0], None, "", " " * 400_000]
    ]
    sources = ["big", "big", "small", None]
    records = [
        (doc_id, *text, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        records, "doc_id long, text string, domain string, source string"
    )
    return add_conflicting_columns(df.coalesce(2), "rate", "copy", "posteriors")


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(docs, docs, max_labelled=200)


def compute_posteriors(docs, mixture):
    rates = add_rates(docs, mixture).toPandas().fillna({"source": "unknown"})
    return rates, pd.DataFrame(list(map(dict, rates.posteriors))).sort_index(axis=1)


def test_expected_tokens_meet_domain_and_source_targets(docs, classifier):
    targets = MixTargets(
        {**WEIGHTS, "absent": 9}, equal_source_weights(docs), tokens=30_000
    )
    mixture = fit_mixture(docs, classifier, targets)
    rates, posteriors = compute_posteriors(docs, mixture)
    assert list(rates.domain[:600]) == ["en", *WEIGHTS] * 150
    assert posteriors.de[600:660].between(0.1, 0.9).mean() > 0.8
    assert list(rates.rate[-3:]) == [0, 0, 0]
    assert rates.rate.between(0, 4).all()

    token_shares = rates.rate * rates.n_tokens / 30_000
    assert dict(token_shares @ posteriors) == pytest.approx(WEIGHTS, abs=0.004)
    assert list(token_shares.groupby(rates.source).sum()) == pytest.approx(
        [1 / 3] * 3, abs=0.004
    )
    assert list(token_shares @ posteriors * 30_000) == pytest.approx(
        mixture.expected[:3]
    )

    sampled = resample(add_rates(docs, mixture)).toPandas()
    assert (abs(rates.copies - rates.rate) < 1).all()
    assert (
        len(sampled.drop_duplicates(["doc_id", "copy"]))
        == len(sampled)
        == rates.copies.sum()
    )
    assert sampled.n_tokens.sum() == pytest.approx(30_000, rel=0.06)


def test_documents_with_null_ids_are_sampled_independently(docs, classifier):
    null_id_docs = docs.selectExpr("bigint(null) AS doc_id", "text")
    mixture = fit_mixture(null_id_docs, classifier, MixTargets({}, tokens=15_000))
    sampled = resample(add_rates(null_id_docs, mixture)).toPandas()
    assert sampled.n_tokens.sum() == pytest.approx(15_000, rel=0.15)


def test_infeasible_targets_yield_least_squares_rates(docs, classifier, caplog):
    mixture = fit_mixture(
        docs, classifier, MixTargets({"de": 0.9, "en": 0.1}, max_rate=2)
    )
    assert "misses its targets" in caplog.text
    rates, posteriors = compute_posteriors(docs, mixture)
    domain_tokens = posteriors.to_numpy() * rates.n_tokens.to_numpy()[:, None]
    target = mixture.target[:3]
    available = domain_tokens.sum(axis=0)

    optimal = np.zeros(len(domain_tokens))
    for _ in range(5000):
        optimal = np.clip(
            optimal
            + posteriors.to_numpy() @ ((target - optimal @ domain_tokens) / available),
            0,
            2,
        )
    loss, min_loss = (
        ((r @ domain_tokens - target) ** 2 / available).sum()
        for r in (rates.rate, optimal)
    )
    assert loss == pytest.approx(min_loss, rel=0.002)


def test_mixing_is_noop_without_labels_or_rows(docs):
    untrained = fit_domain_classifier(docs, docs.limit(0))
    rates, _ = compute_posteriors(
        docs.limit(5), fit_mixture(docs, untrained, MixTargets(WEIGHTS))
    )
    assert set(zip(rates.domain, rates.rate, rates.copies)) == {("unknown", 1, 1)}
    empty_df = docs.limit(0)
    assert (
        add_rates(
            empty_df, fit_mixture(empty_df, untrained, MixTargets(WEIGHTS))
        ).collect()
        == []
    )
