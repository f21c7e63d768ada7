"""Tests for the token length histogram and derived statistics against per-document counts."""

import base64
import itertools
import random

import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetcast.llm.token_counts import (
    Vocabulary,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

# The published pre-tokenization regex, which backtracks where the library's version does not.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Synthetic vocabulary: all single bytes plus a few BPE merges.
TOKENS = [
    *(bytes([byte]) for byte in range(256)),
    b"  ",
    b"th",
    b" th",
    b"er",
    b"in",
    b" x",
]
RANKS = {token: rank for rank, token in enumerate(TOKENS)}
ENCODING = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@pytest.fixture
def vocabulary(tmp_path):
    lines = [
        b"%s %d\n" % (base64.b64encode(token), rank) for token, rank in RANKS.items()
    ]
    (tmp_path / "small.tiktoken").write_bytes(b"".join(lines))
    return Vocabulary.read("small.tiktoken", str(tmp_path))


def test_totals_quantiles_and_truncation_are_exact(spark, vocabulary):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 50_000), "it's <|endoftext|>  \n"]
    texts += [generate_text(rng, rng.randrange(12)) for _ in range(45)] * 2
    lengths = sorted(len(ENCODING.encode_ordinary(text or "")) for text in texts)
    histogram = length_histogram(
        add_conflicting_columns(table(spark, texts), "n_tokens"), vocabulary
    )

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    assert rows(
        histogram, "n_tokens", "documents", "truncated_tokens", "total_tokens"
    ) == [
        (length, len(list(group)), count_retained(length), sum(lengths))
        for length, group in itertools.groupby(lengths)
    ]
    limits = [*range(70), lengths[-1], 10**12]
    assert rows(truncated_totals(histogram, limits)) == [
        (
            limit,
            count_retained(limit),
            sum(lengths) - count_retained(limit),
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    expected = [(percent / 100, lengths[max(percent - 1, 0)]) for percent in range(101)]
    assert (
        rows(length_quantiles(histogram, [quantile for quantile, _ in expected]))
        == expected
    )


def test_empty_input_returns_empty_histogram(spark, vocabulary):
    assert length_histogram(table(spark, []), vocabulary).collect() == []


def test_long_whitespace_runs_are_counted_exactly(vocabulary):
    count_tokens = vocabulary.counter()
    for text in ("th" + " " * 150_001 + "x" + " " * 5000, " \n" * 70_000 + "\x1c th"):
        assert count_tokens(text) == len(ENCODING.encode_ordinary(text))
    assert count_tokens(" " * 3_000_001 + "x") == 1_500_001


def test_tokenizer_file_truncation_setting_is_ignored(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "words.json"))
    assert Vocabulary.read(str(tmp_path / "words.json")).counter()("a b c d e") == 5
    with pytest.raises(ValueError, match="words.txt"):
        Vocabulary.read("words.txt")
