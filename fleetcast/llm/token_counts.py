"""Exact corpus token statistics, computed from a single histogram of token counts.

The corpus is tokenized once. Totals, quantiles and truncation statistics for any context limit come
from suffix sums over the histogram. A corpus of T tokens has under sqrt(2 T) + 1 distinct lengths.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.batches import Columns, map_batches
from fleetcast.llm.tables import store

# Pre-tokenization pattern used by GPT-2 style byte-level BPE tokenizers.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Match a long whitespace run up to its last character, where SPLIT_PATTERN would split anyway.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE}){_WHITESPACE}{{1000,}}(?={_WHITESPACE})"
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized to the executors with the job."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Read a ``.tiktoken``, ``.json`` or ``.model`` file, by default from ``TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.suffix not in _COUNTER_FACTORIES:
            raise ValueError(f"{path} is not one of {', '.join(_COUNTER_FACTORIES)}")
        return cls(path.suffix, path.read_bytes())

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function that treats special tokens as ordinary text."""
        return _COUNTER_FACTORIES[self.suffix](self.content)


def length_histogram(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Build and materialize a histogram with one row per distinct token count ``n_tokens``.

    ``documents`` counts texts of exactly that length; ``documents_from`` and ``tokens_from`` count
    texts of at least that length and their tokens. ``truncated_tokens`` is the corpus size after
    truncating each text to ``n_tokens``, and ``shorter`` is the next lower length.
    ``total_documents`` and ``total_tokens`` are the same in every row.

    Texts are tokenized in full. Null and empty texts have length 0, duplicate rows are all counted,
    and an empty input produces an empty histogram.
    """

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        count = vocabulary.counter()
        for batch in batches:
            yield np.unique(
                [count(text.as_py() or "") for text in batch[0]], return_counts=True
            )

    texts = docs.select(F.make_valid_utf8(text_col).alias("text"))
    partial_counts = map_batches(texts, "n_tokens long, documents long", count_lengths)
    histogram = partial_counts.groupBy("n_tokens").agg(
        F.sum("documents").alias("documents")
    )

    length = F.col("n_tokens")
    doc_count = F.col("documents")
    desc_window = Window.orderBy(length.desc())
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = histogram.withColumns(
        {
            "shorter": F.lead(length).over(desc_window),
            "documents_from": F.sum(doc_count).over(desc_window),
            "tokens_from": F.sum(doc_count * length).over(desc_window),
            "total_documents": F.sum(doc_count).over(full_window),
            "total_tokens": F.sum(doc_count * length).over(full_window),
        }
    )
    retained_tokens = (
        sums.total_tokens - sums.tokens_from + length * sums.documents_from
    )
    return store(sums.withColumn("truncated_tokens", retained_tokens))


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile in [0, 1], return the smallest length covering that fraction of texts."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([float(q) for q in quantiles]))
    )
    # Use decimal arithmetic, since 0.07 * 100 exceeds 7 in floating point.
    rank = F.ceil(exploded.share.cast("decimal(13,12)") * exploded.total_documents)
    n_shorter = exploded.total_documents - exploded.documents_from
    in_bucket = F.greatest(rank, F.lit(1)).between(
        n_shorter + 1, n_shorter + exploded.documents
    )
    return exploded.filter(in_bucket).select("share", "n_tokens")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``tokens_kept``, ``tokens_lost`` and ``documents_cut`` for each context ``limit``."""
    df = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    limit = F.col("limit")
    is_longest = df.documents_from == df.documents
    is_cutoff = (F.coalesce("shorter", F.lit(0)) <= limit) & (
        (limit < df.n_tokens) | is_longest
    )
    n_truncated = F.when(limit < df.n_tokens, df.documents_from).otherwise(0)
    tokens_lost = F.when(
        limit < df.n_tokens, df.tokens_from - limit * n_truncated
    ).otherwise(0)
    return df.filter(is_cutoff).select(
        limit,
        (df.total_tokens - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        n_truncated.alias("documents_cut"),
    )


def _rank_file_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        # tiktoken's regex engine overflows the stack on a million spaces, unless they are trailing.
        runs = _LONG_WHITESPACE_RUN.finditer(text) if len(text) > 100_000 else ()
        offsets = [
            0,
            *(run.end() for run in runs if run.end() + 1 < len(text)),
            len(text),
        ]
        return sum(
            len(encoding.encode_ordinary(text[a:b]))
            for a, b in zip(offsets, offsets[1:])
        )

    return count_tokens


def _json_counter(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Each file format needs its own library, which is imported lazily.
_COUNTER_FACTORIES = {
    ".tiktoken": _rank_file_counter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}
