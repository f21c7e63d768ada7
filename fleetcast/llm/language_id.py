"""Language identification using a small byte-level convolutional network.

The network consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax output layer. Each text is split into fixed-length windows, and their predicted
probabilities are averaged, weighted by the number of letter bytes in each window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.arrays import concat_ranges, softmax
from fleetcast.llm.batches import Columns, add_text_columns, build_list_array
from fleetcast.llm.tables import bounded_sample, count_by_category, sampling_key
from fleetcast.llm.texts import Texts

UNDETERMINED = "und"

_PADDING = ord(" ")
_LETTER_BYTES = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
# Small enough for a batch's activations to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 24


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    max_windows: int = 40_000
    """Maximum number of labelled training windows. Only these are collected to the driver."""
    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_windows: int = 96
    learning_rate: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class ByteNetwork:
    """Weights of the byte-level CNN. All filters are zero-padded to the maximum filter width."""

    languages: tuple[str, ...]
    window_bytes: int
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the convolution's input patches and activations, by position and window."""
        width, _, num_filters = self.filters.shape
        padded = np.full((self.window_bytes + width, len(windows)), _PADDING, np.intp)
        padded[1 : self.window_bytes + 1] = windows.T
        patches = np.stack(
            [padded[i : i + self.window_bytes + 1] for i in range(width)], axis=2
        )
        weights = self.filters.reshape(-1, num_filters)
        activations = (
            self.embedding.take(patches, axis=0).reshape(-1, len(weights)) @ weights
        )
        return patches, activations.reshape(-1, len(windows), num_filters)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ReLU features and language probabilities from max-pooled activations."""
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, softmax(features @ self.output + self.output_bias)

    def predict(self, texts: Texts) -> Columns:
        """Return the most likely language and its probability for each text."""
        text_idx, windows = split_into_windows(texts, self.window_bytes)
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            rows = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[rows] = self.respond(windows[rows])[1].max(axis=0)
        scores = np.zeros((len(texts), len(self.languages)))
        letter_counts = _LETTER_BYTES[windows].sum(axis=1, keepdims=True)
        np.add.at(scores, text_idx, self.classify(pooled)[1] * letter_counts)
        probabilities = scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9)
        return pa.array(self.languages).take(scores.argmax(axis=1)), probabilities


def split_into_windows(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every window's text index and bytes, padding each text's last window with spaces."""
    counts = -(-texts.lengths // size)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = texts.bounds[text_idx] + size * concat_ranges(0, counts)
    windows = sliding_window_view(np.pad(texts.lower().data, (0, size)), size)[starts]
    windows[np.arange(size) >= (texts.bounds[text_idx + 1] - starts)[:, None]] = (
        _PADDING
    )
    return text_idx, windows


def fit_language_classifier(
    docs: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> ByteNetwork | None:
    """Train on ``docs`` (doc_id, text, lang), or return ``None`` if no labelled text has a letter.

    The sample is roughly balanced across languages, with windows spread evenly over each text.
    ``doc_id`` is used only as the sampling key, falling back to the text when it is null. The
    result does not depend on row order.
    """
    labelled_df = docs.select("doc_id", "text", "lang").dropna(subset="lang")
    lang_counts = count_by_category(labelled_df, "lang")
    if not lang_counts:
        return None
    count_map = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )
    sample_size = min(sum(lang_counts.values()), math.ceil(settings.max_windows / 4))
    windows_per_text = settings.max_windows // sample_size

    def sample_windows(texts: Texts) -> Columns:
        text_idx, windows = split_into_windows(texts, settings.window_bytes)
        counts = np.bincount(text_idx, minlength=len(texts))
        is_sampled = (
            concat_ranges(0, counts) * windows_per_text % counts[text_idx]
            < windows_per_text
        )
        values = pa.array(
            [window.tobytes() for window in windows[is_sampled]], pa.binary()
        )
        return [build_list_array(text_idx[is_sampled], len(texts), values)]

    population = (
        count_map[F.col("lang")] * len(lang_counts)
        if sample_size < sum(lang_counts.values())
        else 0
    )
    sample = bounded_sample(
        labelled_df.filter(has_letter("text")),
        sample_size,
        sampling_key(),
        population,
        lambda df: add_text_columns(
            df, ["text"], "windows array<binary>", sample_windows
        ),
    )
    rows = sample.select("lang", "windows").collect()
    examples = sorted(
        (lang, bytes(window)) for lang, windows in rows for window in windows
    )
    if not examples:
        return None
    languages, labels = np.unique([lang for lang, _ in examples], return_inverse=True)
    windows = np.frombuffer(b"".join(window for _, window in examples), np.uint8)
    return train_network(
        windows.reshape(len(labels), -1), labels, tuple(languages.tolist()), settings
    )


def add_language(
    docs: DataFrame, network: ByteNetwork | None, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using the full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts when
    ``network`` is ``None``. Ties between languages are broken alphabetically.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    valid_text = F.when(has_letter(text_col), F.col(text_col))
    scored_df = add_text_columns(
        docs, [valid_text], "lang_pred string, score double", network.predict
    )
    language = F.when(scored_df.score > 0, scored_df.lang_pred).otherwise(UNDETERMINED)
    return scored_df.withColumn("lang_pred", language)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    languages: tuple[str, ...],
    settings: NetworkSettings,
) -> ByteNetwork:
    """Minimize cross-entropy with Adam, randomly truncating windows to simulate short texts."""
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.filter_widths, settings.filters_per_width)
    filter_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]

    def init_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    weights = [
        init_normal(0.5, 256, settings.embedding_size),
        init_normal(0.2, widths.max(), settings.embedding_size, len(widths))
        * filter_mask,
        init_normal(0.0, len(widths)),
        init_normal(0.1, len(widths), len(languages)),
        init_normal(0.0, len(languages)),
    ]
    network = ByteNetwork(languages, settings.window_bytes, *weights)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, settings.steps + 1):
        rows = rng.integers(len(windows), size=settings.batch_windows)
        lengths = 8 * settings.window_bytes ** rng.random((len(rows), 1))
        batch = np.where(
            np.arange(settings.window_bytes) < lengths, windows[rows], _PADDING
        )
        grads = compute_gradients(network, batch, labels[rows])
        grads[1] *= filter_mask
        lr = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for weight, grad, (mean, mean_sq) in zip(weights, grads, moments):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            weight -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network


def compute_gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the five weight arrays."""
    patches, activations = network.respond(windows)
    features, errors = network.classify(activations.max(axis=0))
    errors[np.arange(len(labels)), labels] -= 1
    errors /= len(labels)
    grad_pooled = (errors @ network.output.T) * (features > 0)

    # Max pooling propagates gradients only to the patch with each filter's highest activation.
    max_patches = patches[activations.argmax(axis=0), np.arange(len(windows))[:, None]]
    grad_filters = np.einsum(
        "nfwe,nf->wef", network.embedding[max_patches], grad_pooled
    )
    grad_patches = np.einsum("wef,nf->enfw", network.filters, grad_pooled)
    grad_embedding = np.column_stack(
        [np.bincount(max_patches.ravel(), x.ravel(), 256) for x in grad_patches]
    )
    return [
        grad_embedding,
        grad_filters,
        grad_pooled.sum(axis=0),
        features.T @ errors,
        errors.sum(axis=0),
    ]


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a Unicode letter, or null if the text is null."""
    return F.col(text_col).rlike(r"\p{L}")
