"""Detect toxic passages as the maximal scoring segments of per-word log-odds.

Words that indicate toxicity score their log-odds under a Dirichlet prior; all others get a small
negative background score. The Ruzzo-Tompa (1999) algorithm finds all maximal segments in linear
time. Significance follows Karlin and Altschul (1990): a clean text of n words has about K n exp(-S)
segments that score S. A text's evidence is the summed excess over chance of its significant
segments, and a Gumbel distribution fitted to labelled texts converts it to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.arrays import (
    lengths_to_offsets,
    find_range_indices,
    rolling_hashes,
    find_runs,
)
from fleetcast.llm.batches import (
    Columns,
    add_text_columns,
    map_batches,
    iter_text_blocks,
)
from fleetcast.llm.tables import bounded_sample, store
from fleetcast.llm.texts import ALPHANUMERIC, Texts, Words
from fleetcast.workspace import temporary_folder

# Scores are integer thousandths of a nat, so sums are exact regardless of batching.
_SCORE_SCALE = 1000
_PASSAGE_TYPE = "struct<start:int,end:int,log_odds:double,expect:double>"
_EVIDENCE_SCHEMA = f"evidence double, passages array<{_PASSAGE_TYPE}>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training size limits and thresholds for toxic words and significant passages."""

    max_labelled: int = 200_000
    """Maximum number of labelled training documents. Their ids are broadcast."""
    max_words: int = 50_000
    """Maximum lexicon size; the most significant words are kept."""
    prior: float = 1.0
    """Dirichlet pseudo-count per word, split between the classes in proportion to their size."""
    min_log_odds: float = 2.0
    min_significance: float = 10.83
    """Minimum likelihood-ratio statistic for a lexicon word; the default means p < 0.001."""
    max_expect: float = 0.05
    """Maximum E-value of a significant passage: its expected count in equally long clean text."""


class Segment(NamedTuple):
    start: int
    end: int
    total_before: int
    total_after: int
    lower: int
    """Index of the nearest earlier segment that starts at a lower cumulative score, or -1."""


def maximal_segments(
    positive_indices: list[int], prefix_sums: np.ndarray
) -> list[Segment]:
    """Find all maximal scoring segments, given prefix sums and the indices of positive scores."""
    segments: list[Segment] = []
    for i in positive_indices:
        start = i
        total_before = prefix_sums[i]
        total_after = prefix_sums[i + 1]
        prev_idx = len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.total_before < total_before:
                if prev.total_after >= total_after:
                    break
                start = prev.start
                total_before = prev.total_before
                del segments[prev_idx:]
            prev_idx = prev.lower
        segments.append(Segment(start, i + 1, total_before, total_after, prev_idx))
    return segments


@dataclass(frozen=True)
class Lexicon:
    """Toxic words and their scores; the last score applies to all out-of-vocabulary words."""

    words: pa.Array
    scores: np.ndarray
    max_expect: float

    def search(self, texts: Texts) -> Columns:
        """Return the evidence and significant passages for each text."""
        words = texts.words(ALPHANUMERIC)
        word_ids = (
            pc.index_in(_lowercase_words(words), self.words).fill_null(-1).to_numpy()
        )
        prefix_sums = lengths_to_offsets(self.scores[word_ids])
        # When positive scores are rare, K = |background score|; the +1 corrects for short texts.
        baseline = np.log1p(words.counts * -self.scores[-1] / _SCORE_SCALE)
        evidence = -baseline
        passages = [[] for _ in range(len(texts))]

        matches = np.flatnonzero(word_ids >= 0)
        text_indices = find_range_indices(words.bounds, matches)
        for offset, count in zip(*find_runs(text_indices)):
            text_idx = text_indices[offset]
            max_excess = -math.inf
            total_excess = 0.0
            for segment in maximal_segments(
                matches[offset : offset + count].tolist(), prefix_sums
            ):
                log_odds = (segment.total_after - segment.total_before) / _SCORE_SCALE
                excess = log_odds - baseline[text_idx]
                max_excess = max(max_excess, excess)
                if (e_value := math.exp(-excess)) <= self.max_expect:
                    total_excess += excess
                    start = words.starts[segment.start] - texts.bounds[text_idx]
                    end = words.ends[segment.end - 1] - texts.bounds[text_idx]
                    passages[text_idx].append((start, end, log_odds, e_value))
            evidence[text_idx] = total_excess if passages[text_idx] else max_excess
        return evidence, passages


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the Gumbel parameters that map evidence to a toxicity probability."""

    lexicon: Lexicon
    location: float
    scale: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Rows with a null id, label or text are dropped. Exact and near duplicates count once, so that
    harmless words in a heavily duplicated toxic text are not learned as toxic; on conflicting
    labels, toxic takes precedence. Without toxic examples, every text will score 0.
    """
    valid = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sample = bounded_sample(
        valid, settings.max_labelled, ["doc_id"], valid.count()
    ).distinct()
    labelled = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id")
    )
    hashed = add_text_columns(labelled, ["text"], "signature long", _min_shingle_hash)
    with temporary_folder(docs.sparkSession, "toxicity") as tmp_dir:
        deduplicated = hashed.groupBy("signature").agg(
            F.make_valid_utf8(F.min("text")).alias("text"),
            F.max("toxic").alias("toxic"),
        )
        examples = store(deduplicated, tmp_dir)
        partial_counts = map_batches(
            examples, "word string, toxic long, clean long", _count_words
        )
        sum_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
        counts = store(partial_counts.groupBy("word").agg(*sum_exprs), tmp_dir)
        class_sizes = tuple(size or 1 for size in counts.agg(*sum_exprs).first())

        # Score examples with leave-one-out counts, so that they behave like unseen texts.
        scored = []
        for label, in_class in (("toxic", F.col("toxic")), ("clean", ~F.col("toxic"))):
            loo_counts = counts.withColumn(
                label, F.greatest(F.col(label) - 1, F.lit(0))
            )
            search = _build_lexicon(loo_counts, class_sizes, settings).search
            scored.append(
                add_text_columns(
                    examples.filter(in_class), ["text"], _EVIDENCE_SCHEMA, search
                )
            )
        gumbel_params = _fit_gumbel(scored[0].unionByName(scored[1]))
        return ToxicityModel(
            _build_lexicon(counts, class_sizes, settings), *gumbel_params
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``evidence``, the significant ``passages`` as byte spans, and a ``score`` from 0 to 1.

    Texts are scanned without truncation. Null and empty texts have no passages and evidence 0.
    Ties between segments go to the shorter one. Identical texts get identical scores.
    """
    scored = add_text_columns(
        docs, [F.make_valid_utf8(text_col)], _EVIDENCE_SCHEMA, model.lexicon.search
    )
    standardized = (F.col("evidence") - model.location) / model.scale
    return scored.withColumn("score", F.exp(-F.exp(-standardized)))


def _lowercase_words(words: Words) -> pa.Array:
    return pc.utf8_lower(words.strings().view(pa.large_string()))


def _min_shingle_hash(texts: Texts) -> Columns:
    """Compute a MinHash over five-word shingles, which near duplicates are likely to share."""
    words = texts.lower().words(ALPHANUMERIC)
    min_hashes = [
        rolling_hashes(hashes, min(len(hashes), 5)).min() if len(hashes) else 0
        for hashes in np.split(words.hashes(), words.bounds[1:-1])
    ]
    return [np.array(min_hashes, np.uint64).view(np.int64)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's document frequency in toxic and in clean texts, per block."""
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"], 4 << 20):
            words = texts.words(ALPHANUMERIC)
            encoded = _lowercase_words(words).dictionary_encode()
            text_indices = np.repeat(np.arange(len(texts)), words.counts)
            pairs = np.sort(text_indices << 32 | encoded.indices.to_numpy())
            text_indices, word_ids = np.divmod(pairs[find_runs(pairs)[0]], 1 << 32)
            toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[text_indices]
            vocab = encoded.dictionary
            yield vocab, *(
                np.bincount(word_ids[mask], minlength=len(vocab))
                for mask in (toxic, ~toxic)
            )


def _build_lexicon(
    counts: DataFrame, sizes: tuple[int, int], settings: ToxicitySettings
) -> Lexicon:
    classes = [
        (F.col(name), size / sum(sizes))
        for name, size in zip(("toxic", "clean"), sizes)
    ]
    doc_freq = F.col("toxic") + F.col("clean")
    log_toxic, log_clean = (
        F.log1p(count / (settings.prior * frac)) for count, frac in classes
    )
    significance = sum(
        F.when(
            count > 0, 2 * count * F.log(F.try_divide(count, doc_freq * frac))
        ).otherwise(0.0)
        for count, frac in classes
    )
    top_words = (
        counts.withColumns(
            {"log_odds": log_toxic - log_clean, "significance": significance}
        )
        .filter(F.col("log_odds") >= settings.min_log_odds)
        .filter(F.col("significance") >= settings.min_significance)
        .orderBy(F.desc("significance"), "word")
        .limit(settings.max_words)
        .collect()
    )
    oov_toxic, oov_clean = (
        1 - sum(row[name] for row in top_words) / (size + 1)
        for name, size in zip(("toxic", "clean"), sizes)
    )
    background = min(round(_SCORE_SCALE * math.log(oov_toxic / oov_clean)), -1)
    return Lexicon(
        pa.array([row.word for row in top_words], pa.large_string()),
        np.array(
            [*(math.ceil(_SCORE_SCALE * row.log_odds) for row in top_words), background]
        ),
        settings.max_expect,
    )


def _fit_gumbel(scored: DataFrame) -> tuple[float, float]:
    """Grid-search the maximum-likelihood location and scale, using a histogram of evidence."""
    bucket = F.round(F.least("evidence", F.lit(100.0)) * 4) / 4
    histogram = np.array(
        scored.groupBy(bucket, "toxic").count().collect(), float
    ).reshape(-1, 3)
    evidence, toxic, counts = histogram[np.lexsort(histogram.T)].T
    if not toxic.any():
        return math.inf, 1.0

    def log_likelihood(params: tuple[float, float]) -> float:
        probability = np.exp(-np.exp((params[0] - evidence) / params[1]))
        # The probability floor keeps a few mislabelled examples from dominating the fit.
        return counts @ np.log(np.where(toxic, probability, 1 - probability) + 0.01)

    grid = [
        (location / 4, 2 ** (step / 2))
        for location in range(-40, 240)
        for step in range(9)
    ]
    return max(grid, key=log_likelihood)
