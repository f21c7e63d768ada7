"""Fit sampling rates so that a corpus meets target token shares by domain and by source.

A document's domain membership is the classifier's posterior, and its source membership is one-hot.
At sampling rate r, its expected contribution to a group is r x tokens x membership. The rates
minimise the squared error against each group's target, relative to the group's available tokens,
subject to 0 <= r <= max_rate.

The solver is accelerated projected gradient descent. A document's gradient is its membership times
a short vector shared by all documents, so its rate can be recomputed from the history of those
vectors. Each step is therefore one scan of the stored memberships that returns a sum per group: no
rates are written or shuffled, and no state is lost when an executor fails.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import (
    Columns,
    add_text_columns,
    matrix_to_list_array,
    map_batches,
    list_array_to_matrix,
)
from fleetcast.llm.domains import UNKNOWN, DomainClassifier
from fleetcast.llm.tables import (
    count_by_category,
    deterministic_uniform,
    sampling_key,
    store,
)
from fleetcast.llm.texts import NOT_SPACE, Texts
from fleetcast.workspace import temporary_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixTargets:
    """Target composition of the mixed corpus. Tokens are whitespace-delimited words.

    Domain and source weights are each normalised to sum to 1 over the groups present in the corpus.
    Unlisted groups have weight 0. If no listed group is present, the existing shares are kept.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | None = None
    """Weights by ``source`` column, with null treated as ``unknown``. Unconstrained by default."""
    tokens: float | None = None
    """Token budget. Defaults to the token count of the corpus."""
    max_rate: float = 4.0
    tolerance: float = 0.002
    """Fraction of all tokens that may be allocated to the wrong groups."""
    max_steps: int = 100


@dataclass(frozen=True)
class DescentState:
    """Gradient descent history, which can be replayed to compute any document's rate."""

    start: float
    max_rate: float
    pulls: tuple[np.ndarray, ...] = ()
    """Per-step rate updates for a membership of 1 in each domain, then in each source."""

    @staticmethod
    def momentum(step: int) -> float:
        return max(step - 1, 0) / (step + 2)

    def rates(self, posteriors: np.ndarray, source_idx: np.ndarray) -> np.ndarray:
        n_domains = posteriors.shape[1]
        rates = previous = np.full(len(source_idx), self.start)
        for step, update in enumerate(self.pulls):
            lookahead = rates + self.momentum(step) * (rates - previous)
            unclipped = (
                lookahead
                + posteriors @ update[:n_domains]
                + update[n_domains + source_idx]
            )
            previous = rates
            rates = np.clip(unclipped, 0, self.max_rate)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted rates. Arrays hold token counts per domain, per listed source, then for all others."""

    classifier: DomainClassifier
    sources: tuple[str, ...]
    descent: DescentState
    supply: np.ndarray
    target: np.ndarray
    expected: np.ndarray


def equal_source_weights(docs: DataFrame) -> dict[str, float]:
    """Return an equal weight for each source in ``docs``. Supports up to 1,000 sources."""
    return dict.fromkeys(count_by_category(docs, _source_or_unknown()), 1.0)


def fit_mixture(
    docs: DataFrame, classifier: DomainClassifier, targets: MixTargets
) -> Mixture:
    """Fit sampling rates on ``docs``, which needs ``text``, plus ``source`` for source targets.

    If the targets are infeasible under ``max_rate``, return the closest fit and log a warning.
    Duplicate rows are all counted. A corpus with no tokens skips fitting and keeps a rate of 1.
    """
    if min([*targets.domains.values(), *(targets.sources or {}).values(), 0]) < 0:
        raise ValueError("a target weight must not be negative")
    sources = tuple(sorted(targets.sources or ()))
    n_domains = len(classifier.domains)
    n_groups = len(classifier.domains) + len(sources) + 1

    def extract_features(texts: Texts) -> Columns:
        return texts.words(NOT_SPACE).counts, matrix_to_list_array(
            classifier.posteriors(texts)
        )

    rows = docs.select("text", _source_index(sources).alias("source"))
    rows = add_text_columns(
        rows, ["text"], "n_tokens long, posteriors array<double>", extract_features
    )
    with temporary_folder(docs.sparkSession, "mixing") as folder:
        memberships = store(rows.drop("text"), folder)
        descent = DescentState(1.0, targets.max_rate)
        supply = _expected_tokens(memberships, descent, n_groups)
        total_tokens = supply[n_domains:].sum()
        if not total_tokens:
            return Mixture(classifier, sources, descent, supply, supply, supply)

        budget = total_tokens if targets.tokens is None else targets.tokens
        target = budget * np.append(
            _target_shares(targets.domains, classifier.domains, supply[:n_domains]),
            _target_shares(targets.sources or {}, (*sources, None), supply[n_domains:]),
        )
        descent = replace(descent, start=min(budget / total_tokens, targets.max_rate))
        has_target = (supply > 0) & ((np.arange(n_groups) < n_domains) | bool(sources))
        # A document's total membership in the groups with targets bounds the curvature.
        step_size = np.divide(
            0.5 if sources else 1.0, supply, out=np.zeros(n_groups), where=has_target
        )
        max_error = targets.tolerance * budget
        expected = previous = supply * descent.start
        for step in range(targets.max_steps):
            if np.abs(expected - target) @ has_target / 2 <= max_error:
                break
            lookahead = expected + descent.momentum(step) * (expected - previous)
            descent = replace(
                descent, pulls=(*descent.pulls, step_size * (target - lookahead))
            )
            previous, expected = expected, _expected_tokens(
                memberships, descent, n_groups
            )
            if (
                np.abs(expected - previous).sum() + np.abs(expected - lookahead).sum()
                < max_error / 10
            ):
                break

    if (error := np.abs(expected - target) @ has_target / 2) > max_error:
        log.warning(
            "the mixture misses its targets by %.0f of %.0f tokens", error, budget
        )
    return Mixture(classifier, sources, descent, supply, target, expected)


def add_rates(docs: DataFrame, mixture: Mixture, seed: int = 42) -> DataFrame:
    """Add ``n_tokens``, the predicted ``domain``, ``posteriors``, ``rate`` and ``copies``.

    ``copies`` is the stochastically rounded rate, so its expected value equals the rate. Rounding
    uses a hash of ``doc_id``, or of the text if that is null. Null and empty texts have no tokens
    and get a rate of 0. Ties between domains are broken alphabetically.
    """
    classifier = mixture.classifier
    descent = mixture.descent

    def compute_rates(texts: Texts, source_idx: pa.Array) -> Columns:
        n_tokens = texts.words(NOT_SPACE).counts
        posteriors = classifier.posteriors(texts)
        predicted_domains = pa.array(classifier.domains).take(posteriors.argmax(axis=1))
        rates = descent.rates(posteriors, source_idx.to_numpy()) * (n_tokens > 0)
        return n_tokens, predicted_domains, matrix_to_list_array(posteriors), rates

    schema = "n_tokens long, domain string, posteriors array<double>, rate double"
    with_rates = add_text_columns(
        docs, ["text", _source_index(mixture.sources)], schema, compute_rates
    )
    return with_rates.withColumns(
        {
            "posteriors": F.map_from_arrays(
                F.lit(list(classifier.domains)), "posteriors"
            ),
            "copies": F.floor(
                with_rates.rate
                + deterministic_uniform(f"copies {seed}", *sampling_key())
            ).cast("int"),
        }
    )


def resample(docs: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, with ``copy`` from 1."""
    return docs.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _source_or_unknown() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(UNKNOWN))


def _source_index(sources: tuple[str, ...]) -> Column:
    """Return the index of a row's source in ``sources``, or ``len(sources)`` if it is unlisted."""
    if not sources:
        return F.lit(0)
    return F.pmod(
        F.array_position(F.lit(list(sources)), _source_or_unknown()) - 1,
        len(sources) + 1,
    )


def _target_shares(
    weights: Mapping[str, float], names: tuple, supply: np.ndarray
) -> np.ndarray:
    active_weights = np.array([weights.get(name, 0.0) for name in names]) * (supply > 0)
    return (
        active_weights / active_weights.sum()
        if active_weights.any()
        else supply / supply.sum()
    )


def _expected_tokens(
    memberships: DataFrame, descent: DescentState, n_groups: int
) -> np.ndarray:
    """Compute each group's expected token count at the current rates in a single pass."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(n_groups)
        for batch in batches:
            posteriors = list_array_to_matrix(batch["posteriors"])
            source_idx = batch["source"].to_numpy()
            tokens = (
                descent.rates(posteriors, source_idx) * batch["n_tokens"].to_numpy()
            )
            by_source = np.bincount(source_idx, tokens, n_groups - posteriors.shape[1])
            sums += np.append(tokens @ posteriors, by_source)
        yield np.arange(n_groups), sums

    grouped = map_batches(
        memberships, "place int, tokens double", compute_partial_sums
    ).groupBy("place")
    totals = dict(grouped.sum("tokens").collect())
    return np.array([totals.get(group_idx, 0.0) for group_idx in range(n_groups)])
