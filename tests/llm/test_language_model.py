"""Test the n-gram model against a dictionary-based reference implementation."""

import math
import random
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetcast.llm.hash_arrays import ShardedHashTable
from fleetcast.llm.language_model import (
    add_text_probability,
    fit_language_model,
    read_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    table,
    add_conflicting_columns,
)


def extract_ngrams(text, order):
    tokens = ["<s>"] * (order - 1) + (text or "").encode().lower().split() + ["</s>"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.counts = {
            order: Counter(
                ngram for text in texts for ngram in extract_ngrams(text, order)
            )
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.spared = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[n] = [0, *estimates]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.spared[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + self.spared[ngram[:-1]] * lower_order_prob) / self.totals[
            ngram[:-1]
        ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    train = [generate_text(rng, rng.randrange(80)) for _ in range(150)] + [
        generate_text(rng, 45_000),
        *EDGE_CASE_TEXTS,
    ]
    train += train[:20] + train[:8] + train[:3] + ["the the " * 400]
    texts = train + [
        generate_text(rng, 50),
        generate_text(rng, 50, "fr"),
        "TWO words unheard-of",
    ]
    model = fit_language_model(table(spark, train), order, shard_grams=4000)
    scored = collect_sorted(
        add_text_probability(
            add_conflicting_columns(table(spark, texts), "score"), model
        )
    )

    reference = ReferenceLanguageModel(train, order)
    token_counts = Counter(
        token for text in train for (token,) in extract_ngrams(text, 1)
    )
    smoothed_total = token_counts.total() + 0.5 * (len(token_counts) + 1)
    assert model.tokens == token_counts.total()
    for row, text in zip(scored, texts, strict=True):
        ngrams = extract_ngrams(text, order)
        counts = [token_counts[ngram[-1]] for ngram in ngrams]
        assert (row.n_tokens, row.n_known) == (len(ngrams), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(
            np.log10(np.add(counts, 0.5) / smoothed_total).sum()
        )
        assert row.score == pytest.approx(
            sum(math.log10(reference.probability(g)) for g in ngrams)
        )

    context = extract_ngrams(train[1], order)[5][:-1]
    assert sum(
        reference.probability((*context, w)) for w in [*token_counts, "?"]
    ) == pytest.approx(1)


def test_distributed_scoring_matches_memory_mapped_scoring(spark, tmp_path, as_if_huge):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randrange(300)) for _ in range(600)] + [
        generate_text(rng, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(
        table(spark, texts + texts[:1] * 300), "key", "block", "table", "score"
    )
    train_df = docs.filter("doc_id % 4 > 0")
    model_dir = str(tmp_path / "model")
    files_before = spark.sparkContext.listFiles
    routed_model = fit_language_model(
        train_df,
        folder=model_dir,
        local_copies=True,
        max_mapped_bytes=0,
        shard_grams=4000,
    )
    mapped_model = fit_language_model(train_df)
    assert routed_model.routed and not mapped_model.routed
    assert read_language_model(spark, model_dir, max_mapped_bytes=1000).routed
    routed_rows, mapped_rows = (
        collect_sorted(add_text_probability(docs, model))
        for model in (routed_model, mapped_model)
    )
    assert routed_rows == mapped_rows
    assert spark.sparkContext.listFiles == files_before


@pytest.mark.parametrize("max_mapped_bytes", [0, 1 << 30])
def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, max_mapped_bytes):
    model = fit_language_model(table(spark, []), max_mapped_bytes=max_mapped_bytes)
    scored = collect_sorted(add_text_probability(table(spark, [None, "a b"]), model))
    assert [row[2:6] for row in scored] == [(1, 0, 0.0, 0.0), (3, 0, 0.0, 0.0)]
    assert add_text_probability(table(spark, []), model).collect() == []


def test_saved_model_scores_match_from_shared_storage_and_executor_copies(
    spark, tmp_path
):
    rng = random.Random(5)
    docs = table(
        spark, [*(generate_text(rng, 60) for _ in range(40)), *EDGE_CASE_TEXTS]
    )
    model_dir = str(tmp_path / "model")
    local_model = fit_language_model(
        docs.filter("doc_id > 9"), 2, folder=model_dir, local_copies=True
    )
    shared_model = read_language_model(
        spark, shutil.copytree(model_dir, str(tmp_path / "elsewhere"))
    )
    local_rows, shared_rows = (
        collect_sorted(add_text_probability(docs, model))
        for model in (local_model, shared_model)
    )
    assert local_rows == shared_rows
    with pytest.raises(FileExistsError):
        fit_language_model(docs, folder=model_dir)


@pytest.mark.parametrize("whole_keys", [False, True])
def test_sharded_hash_table_round_trip(tmp_path, whole_keys):
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**63, size=6000, dtype=np.uint64)
    values = rng.choice([1, 2, 300, 2**40], (2, 5000))
    hash_table = ShardedHashTable(tmp_path.as_uri(), "table", 4, 2, whole_keys)
    for shard in [0, 1, 2, 3, 0]:
        shard_mask = hash_table.shard_of(hashes[:5000]) == shard
        hash_table.write(shard, hashes[:5000][shard_mask], values[:, shard_mask])
    assert (hash_table.lookup(hashes[:5000]) == values).all()
    assert not hash_table.lookup(np.append(hashes[5000:], ~hashes)).any()
