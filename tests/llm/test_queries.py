"""Tests for the corpus queries on the sample tables: output columns and held-out performance."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

from fleetcast.llm import __main__ as command_line
from fleetcast.llm import queries
from tests.helpers import run_duckdb, side_by_side
from tests.llm import test_decontamination, test_repeats, test_simhash

QUERIES = (
    queries.toxicity_scores,
    queries.predicted_languages,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.mixing_rates,
    queries.nearest_neighbours,
)


@pytest.fixture(scope="module")
def result_of(spark, sample_dir):
    with side_by_side(spark, sample_dir, QUERIES) as get_result:
        yield lambda query, key="doc_id": get_result(query).sort_by(key).to_pandas()


@pytest.fixture(scope="module")
def given(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def docs(given):
    df = given("documents").sort_values("doc_id", ignore_index=True)
    return df.assign(fold=[zlib.crc32(b"%d" % doc_id) % 5 for doc_id in df.doc_id])


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_toxicity_predictions_on_held_out_labels(result_of, docs, given):
    scores = result_of(queries.toxicity_scores)
    assert list(scores.held_out) == list(docs.fold == 0)
    held_out = scores[scores.held_out].merge(given("labels"))
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.6


def test_language_prediction_accuracy_on_held_out_texts(result_of, docs):
    predictions = result_of(queries.predicted_languages)
    assert list(predictions.held_out) == list(docs.fold == 0)
    assert (predictions.lang_pred == docs.lang)[predictions.held_out].mean() > 0.98


def test_language_model_beats_unigram_baseline_on_held_out_texts(result_of, docs):
    scores = result_of(queries.language_model_scores)
    assert list(scores.held_out) == list(docs.fold == 1)
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.base_score[scores.held_out].sum()
        < scores.score[scores.held_out].sum()
        < 0
    )


def test_repeated_passages(result_of, docs):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            sha256(retained),
        )
        for text, (retained, spans) in zip(
            docs.text, test_repeats.brute_force(docs.text, 200)
        )
    ]
    assert [
        row[2:] for row in result_of(queries.repeated_passages).itertuples()
    ] == expected


def test_near_duplicate_groups(result_of, docs):
    groups = result_of(queries.near_duplicate_groups)
    fingerprints = list(map(test_simhash.fingerprint, docs.text))
    assert list(groups.fingerprint) == [f"{value:016x}" for value in fingerprints]
    assert list(groups.component_id) == list(
        docs.doc_id[test_simhash.compute_reference_cluster_ids(fingerprints, 3)]
    )


def test_benchmark_overlap(result_of, docs, given):
    overlaps = test_decontamination.brute_force(docs.text, given("benchmark").values)
    expected = [
        (n_words, n_matched, len(items), sha256(",".join(items).encode()), contaminated)
        for n_words, n_matched, items, contaminated in overlaps
    ]
    assert [
        row[2:] for row in result_of(queries.benchmark_overlap).itertuples()
    ] == expected


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.benchmark_overlap]
)
def test_results_match_reference_sql(result_of, sample_dir, query):
    expected = run_duckdb(sample_dir, getattr(queries, f"{query.__name__.upper()}_SQL"))
    pd.testing.assert_frame_equal(
        result_of(query), expected.sort_by("doc_id").to_pandas()
    )


def test_cli_writes_output_and_refuses_to_overwrite(
    spark, sample_dir, given, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "create_session", lambda master: spark)
    args = ["url_verdicts", sample_dir, str(tmp_path / "verdicts")]
    command_line.main(args)
    with pytest.raises(FileExistsError):
        command_line.main(args)
    assert sorted(pd.read_parquet(args[-1]).page_id) == sorted(given("pages").page_id)


def test_mixing_rates(result_of):
    rates = result_of(queries.mixing_rates)
    token_shares = rates.rate * rates.n_tokens / rates.n_tokens.sum()
    actual_weights = {
        domain: token_shares @ rates[f"p_{domain}"] for domain in queries.DOMAIN_WEIGHTS
    }
    assert actual_weights == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.004)
    assert np.ptp(token_shares.groupby(rates.source).sum()) < 0.002


def test_nearest_neighbours(result_of, given):
    neighbours = result_of(queries.nearest_neighbours, "rank")
    embeddings = given("embeddings")
    vectors = np.stack(embeddings.embedding).astype(float)
    query_indices = np.flatnonzero(embeddings.vec_id % 100 == 0)
    assert len(neighbours) == 10 * len(query_indices)
    for query_index in query_indices:
        nearest = np.argsort(np.linalg.norm(vectors - vectors[query_index], axis=1))[
            1:11
        ]
        actual_ids = neighbours.vec_id[
            neighbours.query_id == embeddings.vec_id[query_index]
        ]
        assert len(set(actual_ids) & set(embeddings.vec_id[nearest])) >= 9
