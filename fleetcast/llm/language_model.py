"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Training first counts words and assigns token IDs by frequency. One shuffle per order, from highest
to lowest, then aggregates five values per n-gram: its count and, as a context, the total count of
its successors and how many of them have a count of 1, 2 and 3+. Each distinct n-gram adds one to
the count of its suffix, which gives the Kneser-Ney continuation counts, and adds its own count to
the context statistics of its prefix. Map-side aggregation and partitioning by n-gram hash prevent
skew from frequent words or contexts. Each reduce task writes its shard as sorted hash arrays.

For scoring, every machine memory-maps those arrays, which avoids a shuffle. The arrays grow with
the corpus, so their size is checked first. If they do not fit on one machine, lookups are routed by
shard and each shard is mapped only by the tasks that serve it. Both paths give the same scores.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.arrays import (
    lengths_to_offsets,
    downcast_unsigned,
    concat_ranges,
    row_hashes,
    find_runs,
)
from fleetcast.llm.batches import (
    BATCH_BYTES,
    Columns,
    add_text_columns,
    map_batches,
    map_groups,
    temp_column_name,
    iter_text_blocks,
)
from fleetcast.llm.hash_arrays import ShardedHashTable
from fleetcast.llm.routed_lookups import Block, LookupResult, TextBlocks
from fleetcast.llm.tables import require_new_output, store
from fleetcast.llm.texts import NOT_SPACE, Texts
from fleetcast.sources.storage import StoragePath
from fleetcast.workspace import create_temp_dir, temporary_folder

# Special token IDs. UNKNOWN is the value returned by a lookup miss.
UNKNOWN, START, END, FIRST_WORD = range(4)
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Page cache budget per machine, shared by all of its workers.
MAX_MAPPED_BYTES = 64 << 30

_MANIFEST_FILE = "model.json"
_BLOCK_BYTES = BATCH_BYTES * 5 // 4
_PACKET_SCHEMA = "shard int, size int, planes array<array<binary>>"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model's stored lookup tables and global statistics."""

    vocabulary: ShardedHashTable | LookupResult
    """Token ID and count of each word."""
    grams: tuple[ShardedHashTable | LookupResult, ...]
    """One n-gram table per order, starting with unigrams."""
    discounts: np.ndarray
    """Per-order discounts for counts of 0, 1, 2 and 3+."""
    empty_context: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int
    routed: bool
    """Whether lookups are shuffled because the tables are too large to map on every machine."""

    def score(self, texts: Texts) -> Columns:
        """Return each text's total and known token counts, and baseline and model log10 scores."""
        order = len(self.grams)
        tokens, counts, lengths = _encode_tokens(texts, self.vocabulary, order)
        counts[tokens == END] = self.texts
        positions = np.flatnonzero(tokens != START)

        probability = np.full(len(positions), 1 / (self.distinct_tokens + 1))
        total = self.empty_context[0]
        backoff_mass = self.discounts[0, 1:] @ self.empty_context[1:]
        for length, (table, discounts) in enumerate(zip(self.grams, self.discounts), 1):
            count, *context = table.lookup(_ngram_hashes(tokens, length))
            discounted = count[positions] - discounts[np.minimum(count[positions], 3)]
            interpolated = (discounted + backoff_mass * probability) / np.maximum(
                total, 1
            )
            probability = np.where(total > 0, interpolated, probability)
            if context:
                total = context[0][positions - 1]
                backoff_mass = sum(
                    map(np.multiply, self.discounts[length, 1:], context[1:])
                )[positions - 1]

        baseline = (counts[positions] + 0.5) / (
            self.tokens + 0.5 * (self.distinct_tokens + 1)
        )
        per_token = (
            (counts[positions] > 0).astype(np.int64),
            np.log10(baseline),
            np.log10(probability),
        )
        return lengths, *(
            np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for values in per_token
        )


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    *,
    folder: str | None = None,
    local_copies: bool = False,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
    shard_grams: int = 800_000,
    text_col: str = "text",
) -> LanguageModel:
    """Fit an n-gram model on all texts and write it to shared storage.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each.
    Null texts are treated as empty, and duplicate rows are all counted. Empty input gives a model
    with no vocabulary that assigns probability 1 to every text. Each task holds about
    ``shard_grams`` n-grams at a time.

    If given, ``folder`` must not already contain a model, and the result is persisted there for
    :func:`read_language_model`; otherwise it lasts until the application ends. Executors memory-map
    files on a mounted folder in place unless ``local_copies`` is set, which helps when the mount
    has slow random reads. No machine maps or copies more than ``max_mapped_bytes``; lookups in
    larger tables go through a shuffle.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    folder = StoragePath(
        spark, folder or create_temp_dir(spark, "language-model")
    ).uri()
    require_new_output(spark, f"{folder}/{_MANIFEST_FILE}")
    StoragePath(spark, folder).make_folder()

    def create_table(
        n_entries: int, n_columns: int, whole_keys: bool = False
    ) -> ShardedHashTable:
        n_shards = max(
            math.ceil(n_entries / shard_grams), spark.sparkContext.defaultParallelism
        )
        return ShardedHashTable(
            folder, uuid.uuid4().hex, n_shards, n_columns, whole_keys, local_copies
        )

    with temporary_folder(spark, "counts") as temp_dir:
        partial_counts = map_batches(texts, "hash long, uses long", _count_words)
        word_counts = store(
            partial_counts.groupBy("hash").agg(F.sum("uses").alias("uses")), temp_dir
        )
        vocab_size, n_words = word_counts.agg(
            F.count("*"), F.coalesce(F.sum("uses"), F.lit(0))
        ).first()
        n_texts = texts.count()
        vocabulary = create_table(vocab_size, 2, whole_keys=True)
        _write_vocabulary(word_counts, vocabulary, temp_dir)

        sizes = [vocab_size, *[n_words + n_texts] * (order - 1)]
        grams = [
            create_table(size, 5 if n < order else 1) for n, size in enumerate(sizes, 1)
        ]
        if _distribute_if_small(spark, [vocabulary], max_mapped_bytes):
            packets = map_batches(
                texts, _PACKET_SCHEMA, partial(_count_ngrams_mapped, vocabulary, grams)
            )
        else:
            blocks = _lookup_vocabulary(texts, vocabulary, temp_dir)
            packets = blocks.map(
                _PACKET_SCHEMA, lambda b: [_count_ngrams(b.texts, *b.excerpts, grams)]
            )
        for length in range(order, 0, -1):
            padded = _pad_shards(packets, grams[length - 1])
            packets = map_groups(
                padded,
                ["shard"],
                _PACKET_SCHEMA,
                partial(_aggregate_shard, grams[:length]),
            )
        store(packets, temp_dir)

    count_stats = _counts_of_counts(spark, grams)
    total, n1, n2, *n3_plus = count_stats[0]
    model = LanguageModel(
        vocabulary,
        tuple(grams),
        discounts=np.array([estimate_discounts(*stats[1:5]) for stats in count_stats]),
        empty_context=np.array([total, n1, n2, sum(n3_plus)]),
        texts=n_texts,
        tokens=n_words + n_texts,
        distinct_tokens=vocab_size + bool(n_texts),
        routed=not _distribute_if_small(spark, grams, max_mapped_bytes),
    )
    # Write the manifest last so that an interrupted fit is not mistaken for a complete model.
    StoragePath(spark, f"{folder}/{_MANIFEST_FILE}").write_text(
        _serialize_manifest(model)
    )
    return model


def read_language_model(
    spark: SparkSession,
    folder: str,
    local_copies: bool = False,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> LanguageModel:
    """Load a model saved by :func:`fit_language_model`, even if its folder has since moved."""
    path = StoragePath(spark, folder)
    manifest = json.loads((path / _MANIFEST_FILE).read_text())
    vocabulary, *grams = (
        ShardedHashTable(path.uri(), *table, local_copies)
        for table in manifest["tables"]
    )
    routed = not _distribute_if_small(spark, [vocabulary, *grams], max_mapped_bytes)
    discounts, empty_context = (
        np.array(manifest[name]) for name in ("discounts", "empty_context")
    )
    return LanguageModel(
        vocabulary, tuple(grams), discounts, empty_context, *manifest["totals"], routed
    )


def add_text_probability(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add each text's total log10 probability as ``score``, and its ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (a unigram
    baseline with add-one-half smoothing). All out-of-vocabulary words map to the same token. A null
    or empty text contains only the end token.
    """
    if model.routed:
        scored = _score_routed(docs, model, text_col)
    else:
        scored = add_text_columns(
            docs, [text_col], _SCORE_SCHEMA, model.score, _BLOCK_BYTES
        )
    return scored.withColumn("perplexity", F.pow(10.0, -scored.score / scored.n_tokens))


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate Chen-Goodman discounts from the numbers of n-grams with counts 1, 2, 3 and 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimates = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return (0.0, *estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _distribute_if_small(
    spark: SparkSession, tables: list[ShardedHashTable], max_bytes: int
) -> bool:
    """Distribute ``tables`` if their whole folder fits in ``max_bytes``; return whether it does."""
    if fits := StoragePath(spark, tables[0].folder).size() <= max_bytes:
        for table in tables:
            table.distribute(spark)
    return fits


def _lookup_vocabulary(
    texts: DataFrame, vocabulary: ShardedHashTable, folder: str
) -> TextBlocks:
    blocks = TextBlocks.of(texts, folder)
    return blocks.consult([vocabulary], lambda block: [_word_hashes(block.texts)[0]])


def _score_routed(docs: DataFrame, model: LanguageModel, text_col: str) -> DataFrame:
    """Score texts using routed lookups, fetching only the model entries each block needs."""
    order = len(model.grams)

    def get_ngram_keys(block: Block) -> list[np.ndarray]:
        tokens = _encode_tokens(block.texts, block.excerpts[0], order)[0]
        return [_ngram_hashes(tokens, length) for length in range(1, order + 1)]

    def score_block(block: Block) -> Iterator[Columns]:
        vocabulary, *grams = block.excerpts
        yield block.rows["key"], *replace(
            model, vocabulary=vocabulary, grams=grams
        ).score(block.texts)

    join_key = temp_column_name()
    struct_col = temp_column_name()
    digest = F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))
    texts = docs.select(digest.alias("key"), F.col(text_col).alias("text"))
    with temporary_folder(docs.sparkSession, "lookups") as folder:
        blocks = _lookup_vocabulary(texts, model.vocabulary, folder).consult(
            model.grams, get_ngram_keys
        )
        scores = blocks.map(f"key binary, {_SCORE_SCHEMA}", score_block).dropDuplicates(
            ["key"]
        )
        score_cols = scores.columns[1:]
        scores = store(
            scores.select("key", F.struct(*score_cols)).toDF(join_key, struct_col)
        )
    joined = docs.withColumn(join_key, digest).join(scores, join_key)
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in score_cols}
    ).drop(join_key, struct_col)


def _serialize_manifest(model: LanguageModel) -> str:
    tables = (model.vocabulary, *model.grams)
    return json.dumps(
        {
            "tables": [(t.name, t.shards, t.columns, t.whole_keys) for t in tables],
            "discounts": model.discounts.tolist(),
            "empty_context": model.empty_context.tolist(),
            "totals": (model.texts, model.tokens, model.distinct_tokens),
        }
    )


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the number of words in each text."""
    blocks = (
        block.lower().words(NOT_SPACE)
        for _, block in iter_text_blocks(texts.to_arrow())
    )
    hashes, counts = zip(*((words.hashes(), words.counts) for words in blocks))
    return np.concatenate(hashes), np.concatenate(counts)


def _encode_tokens(
    texts: Texts, vocabulary: ShardedHashTable | LookupResult, order: int
) -> tuple[np.ndarray, ...]:
    """Return START-padded token IDs, their vocabulary counts, and the token count of each text."""
    hashes, n_words = _word_hashes(texts)
    offsets = lengths_to_offsets(n_words + order)
    tokens = np.full(offsets[-1], START)
    counts = np.zeros(offsets[-1], np.int64)
    tokens[offsets[1:] - 1] = END
    positions = concat_ranges(offsets[:-1] + order - 1, n_words)
    tokens[positions], counts[positions] = vocabulary.lookup(hashes)
    return tokens, counts, n_words + 1


def _ngram_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token."""
    return row_hashes([np.roll(tokens, lag) for lag in reversed(range(length))])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for _, texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            yield np.unique(_word_hashes(texts)[0].view(np.int64), return_counts=True)


def _write_vocabulary(
    word_counts: DataFrame, vocabulary: ShardedHashTable, temp_dir: str
) -> None:
    def write_shard(group: pa.RecordBatch) -> list[Columns]:
        shard = group["shard"][0].as_py()
        group = group.drop_null()
        group = group.sort_by([("uses", "descending"), ("hash", "ascending")])
        # Give frequent words small IDs so that the n-gram shuffles compress well.
        token_ids = FIRST_WORD + shard + vocabulary.shards * np.arange(len(group))
        values = np.stack([token_ids, group["uses"].to_numpy()])
        vocabulary.write(shard, group["hash"].to_numpy().view(np.uint64), values)
        return []

    shard = F.shiftright(F.shiftrightunsigned("hash", 32) * vocabulary.shards, 32)
    padded = _pad_shards(word_counts.withColumn("shard", shard.cast("int")), vocabulary)
    store(map_groups(padded, ["shard"], "shard int", write_shard), temp_dir)


def _pad_shards(rows: DataFrame, table: ShardedHashTable) -> DataFrame:
    """Add a null placeholder row per shard so that files are written for empty shards too."""
    shards = rows.sparkSession.range(table.shards, numPartitions=1)
    return rows.unionByName(shards.select(shards.id.cast("int").alias("shard")), True)


def _count_ngrams_mapped(
    vocabulary: ShardedHashTable,
    grams: list[ShardedHashTable],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        for _, texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            yield _count_ngrams(texts, vocabulary, grams)


def _count_ngrams(
    texts: Texts,
    vocabulary: ShardedHashTable | LookupResult,
    grams: list[ShardedHashTable],
) -> Columns:
    tokens = _encode_tokens(texts, vocabulary, len(grams))[0]
    positions = np.flatnonzero(tokens != START)
    columns = [tokens[positions - lag] for lag in reversed(range(len(grams)))]
    return _encode_packets(grams[-1], columns, [np.ones(len(positions), np.uint8)])


def _aggregate_shard(
    grams: list[ShardedHashTable], group: pa.RecordBatch
) -> Iterator[Columns]:
    """Aggregate and write a shard of ``grams[-1]``, then yield counts for the next lower order."""
    length, table = len(grams), grams[-1]
    columns = _decode_packets(group.drop_null(), length + table.columns)
    hashes = row_hashes(columns[:length])
    order = np.argsort(hashes)
    hashes, tokens, values = _sum_by_hash(
        hashes, order, columns[:length], columns[length:]
    )
    table.write(group["shard"][0].as_py(), hashes, np.stack(values))
    if length > 1:
        count = values[0]
        zeros = np.zeros(len(hashes), np.uint8)
        yield _encode_packets(
            grams[-2], tokens[1:], [count > 0, zeros, zeros, zeros, zeros]
        )
        yield _encode_packets(
            grams[-2], tokens[:-1], [zeros, count, count == 1, count == 2, count >= 3]
        )


def _sum_by_hash(
    hashes: np.ndarray,
    order: np.ndarray,
    tokens: list[np.ndarray],
    values: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Reorder n-grams by ``order`` and sum the values of consecutive rows with the same hash."""
    starts, sizes = find_runs(hashes[order])
    first_rows = order[starts]
    run_ends = starts + sizes - 1

    def sum_runs(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(starts), np.uint8)
        return downcast_unsigned(
            np.diff(np.cumsum(column[order], dtype=np.int64)[run_ends], prepend=0)
        )

    return (
        hashes[first_rows],
        [downcast_unsigned(column)[first_rows] for column in tokens],
        list(map(sum_runs, values)),
    )


def _encode_packets(
    table: ShardedHashTable, tokens: list[np.ndarray], values: list[np.ndarray]
) -> Columns:
    """Pre-aggregate n-grams into one row per shard, encoding columns as compressed byte planes.

    N-grams are sorted by their first token, which is delta-encoded. One row per n-gram would make
    the shuffle several times larger.
    """
    hashes = row_hashes(tokens)
    first_token = tokens[0].astype(np.int64)
    sort_prefix = (
        table.shard_of(hashes) * (first_token.max(initial=0) + 1) + first_token
    )
    hash_bits = 62 - int(sort_prefix.max(initial=0)).bit_length()
    order = np.argsort(
        sort_prefix << hash_bits | hashes.view(np.int64) & (1 << hash_bits) - 1
    )
    hashes, (first_token, *other_tokens), values = _sum_by_hash(
        hashes, order, tokens, values
    )

    shards = table.shard_of(hashes)
    starts, sizes = find_runs(shards)
    deltas = np.diff(first_token, prepend=first_token[:1])
    deltas[starts] = first_token[starts]
    codec = pa.Codec("zstd")
    byte_planes = [
        c.view(np.uint8).reshape(-1, c.itemsize).T.copy()
        for c in (deltas, *other_tokens, *values)
    ]
    payloads = [
        [
            [codec.compress(plane[start:end], asbytes=True) for plane in column]
            for column in byte_planes
        ]
        for start, end in zip(starts, starts + sizes)
    ]
    return shards[starts], sizes, payloads


def _decode_packets(packets: pa.RecordBatch, n_columns: int) -> list[np.ndarray]:
    codec = pa.Codec("zstd")
    sizes = packets["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    payloads = packets["planes"].to_pylist()
    columns = []
    for col_idx in range(n_columns):
        itemsize = max((len(payload[col_idx]) for payload in payloads), default=1)
        buffer = np.zeros((offsets[-1], itemsize), np.uint8)
        for payload, start, end in zip(payloads, offsets, offsets[1:]):
            for byte_idx, plane in enumerate(payload[col_idx]):
                buffer[start:end, byte_idx] = np.frombuffer(
                    codec.decompress(plane, end - start), np.uint8
                )
        columns.append(buffer.view(f"u{itemsize}").ravel())
    prefix_sums = lengths_to_offsets(columns[0])
    return [prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes), *columns[1:]]


def _counts_of_counts(
    spark: SparkSession, grams: list[ShardedHashTable]
) -> list[tuple[int, ...]]:
    """Return each order's total count and its numbers of n-grams with counts 1, 2, 3, 4 and 5+."""

    def compute_shard_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for length, table in enumerate(grams, 1):
                if shard_id < table.shards:
                    shard = table.open(shard_id)
                    counts = shard.rows[:, 0].astype(np.int64)[shard.row_numbers]
                    histogram = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
                    yield np.array([[length, counts.sum(), *histogram]]).T

    sum_cols = ["total", "n1", "n2", "n3", "n4", "more"]
    schema = ", ".join(f"{name} long" for name in ["length", *sum_cols])
    shard_stats = map_batches(
        spark.range(max(table.shards for table in grams)), schema, compute_shard_stats
    )
    return [
        row[1:]
        for row in sorted(shard_stats.groupBy("length").sum(*sum_cols).collect())
    ]
