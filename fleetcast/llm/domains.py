"""Domain classification using softmax regression on hashed byte bigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.arrays import mix64, softmax
from fleetcast.llm.batches import Columns, add_text_columns
from fleetcast.llm.tables import bounded_sample
from fleetcast.llm.texts import Texts

NUM_FEATURES = 512
UNKNOWN = "unknown"

_BIGRAM_FEATURE_INDEX = (mix64(np.arange(1 << 16)) % np.uint64(NUM_FEATURES)).astype(
    np.int32
)


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: Texts) -> np.ndarray:
        """Return posterior probabilities, with one row per text and one column per domain."""
        return softmax(_extract_features(texts) @ self.weights + self.bias)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 6000,
    l2_penalty: float = 1e-4,
) -> DomainClassifier:
    """Train on the ``text`` of at most ``max_labelled`` documents in ``labels`` (doc_id, domain).

    Rows with a null id, domain or text are ignored. If no rows remain, the classifier assigns
    every text to the ``unknown`` domain. ``l2_penalty`` is the L2 regularization strength.
    """
    valid_labels = labels.select("doc_id", F.col("domain").cast("string")).dropna()
    sample = bounded_sample(
        valid_labels, max_labelled, ["doc_id"], valid_labels.count()
    ).distinct()
    labelled_df = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id")
    )

    def encode_features(texts: Texts) -> Columns:
        return [[row.tobytes() for row in _extract_features(texts).astype(np.float32)]]

    features_df = add_text_columns(
        labelled_df, ["text"], "features binary", encode_features
    )
    distinct_df = features_df.select("domain", "features").distinct()
    examples = sorted(distinct_df.limit(max_labelled).collect())
    if not examples:
        return DomainClassifier((UNKNOWN,), np.zeros((NUM_FEATURES, 1)), np.zeros(1))
    domains, domain_idx = np.unique(
        [row.domain for row in examples], return_inverse=True
    )
    features = np.stack([np.frombuffer(row.features, np.float32) for row in examples])
    targets = np.eye(len(domains), dtype=np.float32)[domain_idx]
    return DomainClassifier(
        tuple(domains.tolist()), *_fit_softmax_regression(features, targets, l2_penalty)
    )


def _extract_features(texts: Texts) -> np.ndarray:
    """Return square roots of hashed byte bigram frequencies, pairing a text's last byte with 0."""
    next_bytes = np.append(texts.data[1:], np.uint8(0))
    next_bytes[texts.bounds[1:] - 1] = 0
    flat_idx = np.repeat(np.arange(len(texts)) * NUM_FEATURES, texts.lengths)
    flat_idx += _BIGRAM_FEATURE_INDEX.take(
        texts.data.astype(np.uint16) << 8 | next_bytes[: len(flat_idx)]
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * NUM_FEATURES).reshape(
        -1, NUM_FEATURES
    )
    return np.sqrt(counts / np.maximum(texts.lengths, 1)[:, None])


def _fit_softmax_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float, steps: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias using Newton steps with a fixed Hessian bound (Böhning, 1992)."""
    design = np.column_stack([features, np.ones(len(features), np.float32)])
    hessian_bound = design.T @ design / (2 * len(design)) + l2_penalty * np.eye(
        design.shape[1]
    )
    inverse_bound = np.linalg.inv(hessian_bound)
    weights = np.zeros((design.shape[1], targets.shape[1]))
    for _ in range(steps):
        errors = softmax(design @ weights.astype(np.float32)) - targets
        weights -= inverse_bound @ (
            design.T @ errors / len(design) + l2_penalty * weights
        )
    return weights[:-1], weights[-1]
