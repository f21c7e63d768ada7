"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the ``benchmark`` and ``labels`` tables. All stages but
the last preserve their input columns, regardless of name. Every stage accepts an empty DataFrame.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT --work-dir FOLDER``.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import create_session
from fleetcast.llm import mixing
from fleetcast.llm.decontamination import add_benchmark_overlap
from fleetcast.llm.language_id import add_language, fit_language_classifier, has_letter
from fleetcast.llm.queries import fit_balanced_mixture, read_table
from fleetcast.llm.repeats import remove_repeated_substrings
from fleetcast.llm.simhash import drop_near_duplicates
from fleetcast.llm.tables import (
    file_metadata_digest,
    require_new_output,
    load_or_compute,
)
from fleetcast.workspace import create_temp_dir

INPUTS = ("documents", "benchmark", "labels")
# Set below 0.5 so that a document split evenly between two known languages is kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has a low language score.

    The classifier is trained on documents with a ``lang`` label and applied to all documents.
    If none are labelled, it cannot be trained and every document containing a letter is kept.
    """
    classifier = fit_language_classifier(docs)
    if classifier is None:
        return docs.filter(has_letter("text"))
    scored_df = add_language(_with_original_row(docs), classifier)
    return scored_df.filter(scored_df.score >= MIN_LANGUAGE_SCORE).select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Documents without repeats are unchanged.
    """
    deduped_df = remove_repeated_substrings(
        _with_original_row(docs), 200, whole_characters=True
    )
    is_unchanged = F.size("removed") == 0
    text = F.col("kept").cast("string")
    n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
    updated_row = deduped_df.original.withField("text", text).withField(
        "n_chars", n_chars
    )
    row = F.when(is_unchanged, deduped_df.original).otherwise(updated_row)
    return (
        deduped_df.filter(is_unchanged | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, measured using word 13-grams."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    scored_df = add_benchmark_overlap(
        _with_original_row(docs), benchmark_df, window=13, min_percent=5
    )
    return scored_df.filter(~scored_df.contaminated).select("original.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target token shares by source and domain.

    Returns one row per ``copy`` of a document, with its ``domain``, ``n_tokens`` and ``rate``.
    """
    mixture = fit_balanced_mixture(docs, read_table(spark, sf_dir, "labels"))
    return mixing.resample(mixing.add_rates(docs, mixture)).drop("posteriors", "copies")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next.

    With ``work_dir``, outputs persist across applications and a rerun on the same input files
    resumes after the last completed stage. Use a new directory after changing a stage.
    """
    if work_dir:
        input_digests = (
            file_metadata_digest(read_table(spark, sf_dir, name)) for name in INPUTS
        )
        checkpoint_dir = f"{work_dir}/{'-'.join(input_digests)}"
    else:
        checkpoint_dir = create_temp_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build the training mixture from a data directory and write it to a new Parquet table."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data_dir", help=f"the folder with the tables {', '.join(INPUTS)}"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--work-dir", help="keeps finished stages, so that a stopped run can go on"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    spark = create_session(args.master)
    require_new_output(spark, args.output)
    run(spark, args.data_dir, work_dir=args.work_dir).write.parquet(args.output)


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and copy the row to a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


if __name__ == "__main__":
    main()
