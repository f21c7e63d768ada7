"""Tests that each corpus pipeline stage affects only the documents injected for that stage."""

import random
import shutil

import pytest

import corpus_pipeline
from fleetcast.llm.tables import store
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_sorted,
    generate_text,
    add_conflicting_columns,
)

RNG = random.Random(1)
CLEAN_DOCS = [(generate_text(RNG, 120, lang), lang) for lang in list(SYLLABLES) * 20]
PASSAGE = generate_text(RNG, 60)
ITEM = generate_text(RNG, 20)
OPENING = generate_text(RNG, 150)
INJECTED_DOCS = {
    100: None,
    101: "",
    102: "12345 !!!",
    110: CLEAN_DOCS[0][0],
    111: CLEAN_DOCS[3][0].upper(),
    120: f"{OPENING}.{PASSAGE}",
    121: PASSAGE,
    130: f"{generate_text(RNG, 100)} {ITEM}",
    140: generate_text(RNG, 50_000),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    records = [
        (n, text, lang, "ab"[n % 4 == 0], len(text))
        for n, (text, lang) in enumerate(CLEAN_DOCS)
    ]
    records += [(n, text, None, None, None) for n, text in INJECTED_DOCS.items()]
    records += [records[5], (None, generate_text(RNG, 80), "en", "a", 1)]
    docs = spark.createDataFrame(records, DOCUMENT_SCHEMA)
    labels = [(n, 1) for n in range(len(CLEAN_DOCS))]
    tables = {
        "documents": add_conflicting_columns(
            docs, "score", "original", "row", "kept", "contaminated"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = [
        ([100, 101, 102], []),
        ([5, 110, 111], []),
        ([120, 121], [120]),
        ([130], []),
    ]
    for (_, stage), (removed_ids, modified_ids) in zip(
        corpus_pipeline.STAGES, expected
    ):
        input_rows, output_df = collect_sorted(docs), store(
            stage(spark, docs, data_dir)
        )
        assert output_df.schema == docs.schema
        modified_rows = []
        for row in collect_sorted(output_df):
            (input_rows.remove if row in input_rows else modified_rows.append)(row)
        assert [row.doc_id for row in input_rows] == removed_ids
        trimmed = (f"{OPENING}.", len(OPENING) + 1)
        assert [(row.doc_id, row.text, row.n_chars) for row in modified_rows] == [
            (doc_id, *trimmed) for doc_id in modified_ids
        ]
        docs = output_df


def test_full_pipeline_resamples_filtered_documents(spark, data_dir):
    sampled = corpus_pipeline.run(spark, data_dir).toPandas()
    assert set(sampled.doc_id.dropna()) <= {*range(len(CLEAN_DOCS)), 120, 140}
    assert not sampled.duplicated(["doc_id", "copy"]).any()
    assert sampled[sampled.source == "b"].doc_id.value_counts().min() > 1


def test_all_stages_handle_empty_corpus(spark, data_dir):
    docs = spark.createDataFrame([], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir))
        assert docs.isEmpty()


def test_language_filter_keeps_texts_when_corpus_has_no_language_labels(
    spark, data_dir
):
    records = [
        (n, text, None, "a", 0) for n, text in enumerate([OPENING, "12 !", None, "é"])
    ]
    docs = spark.createDataFrame(records, DOCUMENT_SCHEMA)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert collect_sorted(filtered_df) == [records[0], records[3]]


def test_failed_job_resumes_from_checkpoint_unless_input_changed(
    spark, data_dir, tmp_path, monkeypatch
):
    input_dir = shutil.copytree(data_dir, str(tmp_path / "data"))
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id < 3")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.where(
            "raise_error('stopped') IS NULL" if len(calls) == 2 else "doc_id > 0"
        )

    def run_job(output):
        corpus_pipeline.main(
            [input_dir, f"{tmp_path}/{output}", "--work-dir", f"{tmp_path}/work"]
        )
        return [
            row.doc_id
            for row in collect_sorted(spark.read.parquet(f"{tmp_path}/{output}"))
        ]

    monkeypatch.setattr(corpus_pipeline, "create_session", lambda master: spark)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        run_job("mix")
    assert run_job("mix") == [1, 2]
    assert calls == ["first", "second", "second"]
    with pytest.raises(FileExistsError):
        run_job("mix")

    new_items = spark.createDataFrame([(2, PASSAGE)], "item_id long, text string")
    new_items.write.parquet(f"{input_dir}/benchmark.parquet", mode="append")
    assert run_job("again") == [1, 2]
    assert calls[3:] == ["first", "second"]
