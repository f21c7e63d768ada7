"""Jobs that run each corpus operator with its production settings on a data directory.

The directory contains the tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import mixing, neighbours
from fleetcast.llm.decontamination import add_benchmark_overlap
from fleetcast.llm.domains import fit_domain_classifier
from fleetcast.llm.language_id import add_language, fit_language_classifier
from fleetcast.llm.language_model import add_text_probability, fit_language_model
from fleetcast.llm.repeats import remove_repeated_substrings
from fleetcast.llm.simhash import group_near_duplicates
from fleetcast.llm.tables import in_fold
from fleetcast.llm.token_counts import Vocabulary, length_histogram
from fleetcast.llm.toxicity import fit_toxicity, score_toxicity
from fleetcast.llm.url_filter import Rule, classify_urls

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Target token proportions: high-quality text by language, plus a small share of low-quality text.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.19, "fr": 0.19, "es": 0.14, "low_quality": 0.03}
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_balanced_mixture(docs: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Fit sampling rates for equal token shares per source and ``DOMAIN_WEIGHTS`` per domain.

    A labelled document's domain is its language if it is high quality, otherwise ``low_quality``.
    """
    quality = F.col("quality")
    domain = F.when(quality == 1, F.col("lang")).when(quality == 0, "low_quality")
    labelled = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    classifier = fit_domain_classifier(docs, labelled.withColumn("domain", domain))
    targets = mixing.MixTargets(DOMAIN_WEIGHTS, mixing.equal_source_weights(docs))
    return mixing.fit_mixture(docs, classifier, targets)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count its toxic passages, holding out 20% of labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
        F.size("passages").alias("n_passages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the host link graph."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated 200-byte substrings."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), 200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS bytes
    FROM documents
),
places AS (
    SELECT row_no, unnest(
        [{'place': i, 'ahead': bytes[i : i + 199]} FOR i IN range(1, octet_length(bytes) + 1)],
        recursive := true)
    FROM texts
),
starts AS (
    SELECT row_no, place, hex(ahead[1:1]) AS byte,
        octet_length(ahead) = 200 AND count(*) OVER (PARTITION BY md5_number(ahead)) > 1 AS repeats
    FROM places
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 199 PRECEDING) AS gone
    FROM starts
),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens
    FROM covered
),
totals AS (
    SELECT row_no, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT gone) AS kept
    FROM runs GROUP BY row_no
)
SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a source- and domain-balanced mix."""
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_balanced_mixture(docs, read_table(spark, data_dir, "labels"))
    posteriors = [
        F.coalesce(F.col("posteriors")[domain], F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    ]
    rates = mixing.add_rates(docs, mixture)
    return rates.select(
        "doc_id", "source", "n_tokens", "domain", *posteriors, "rate", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return add_benchmark_overlap(docs, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([words[i : i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM items WHERE len(words) > 0
),
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT row_no, place, unnest((SELECT list(DISTINCT width) FROM windows)) AS width, next_words
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS next_words
        FROM places
    )
),
hits AS (
    SELECT row_no, item_id, unnest(range(place, place + windows.width)) AS hit
    FROM ahead JOIN windows ON passage = next_words[1 : ahead.width]
),
totals AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
"""


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and retention per context limit."""
    docs = read_table(spark, data_dir, "documents")
    histogram = length_histogram(docs, Vocabulary.read(VOCABULARY_FILE))
    n_longer_docs = histogram.documents_from - histogram.documents
    return histogram.withColumn(
        "quantile", 1 - n_longer_docs / histogram.total_documents
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 1)
    model = fit_language_model(docs.filter(~held_out), order=3)
    return add_text_probability(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each id divisible by 100."""
    df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(df), df.filter(df.vec_id % 100 == 0), k=10
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural classifier trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 0)
    predictions = add_language(docs, fit_language_classifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id (Hamming distance <= 3)."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


JOBS = (
    toxicity_scores,
    url_verdicts,
    repeated_passages,
    mixing_rates,
    benchmark_overlap,
    token_length_histogram,
    language_model_scores,
    nearest_neighbours,
    predicted_languages,
    near_duplicate_groups,
)
