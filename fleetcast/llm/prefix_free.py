"""Suffix array construction for repetitive texts by prefix-free parsing (Boucher et al., 2019).

Texts are split into phrases wherever the rolling hash of a short byte window marks a trigger, and
adjacent phrases both include the trigger bytes. Phrase suffixes longer than a trigger are then
prefix-free: none is a proper prefix of another. Text suffixes can therefore be ordered by the rest
of their current phrase, with ties broken by the phrases that follow. Only the dictionary (distinct
phrases) and the parse (the sequence of phrase ranks) are suffix-sorted, and both are small for
repetitive texts.
"""

from __future__ import annotations

import numpy as np

from fleetcast.llm.arrays import (
    BYTE_HASHES,
    find_range_indices,
    rolling_hashes,
    find_runs,
)
from fleetcast.llm.texts import Texts

TRIGGER_BYTES = 4
MEAN_PHRASE_BYTES = 24


def suffix_array(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Sort ``positions`` by the suffix starting at each. Suffixes stop at text boundaries."""
    starts, ends = find_phrases(texts)
    parse_bounds = np.searchsorted(starts, texts.bounds)
    encoded = texts.cut(starts, ends).to_arrow().dictionary_encode()
    dictionary = Texts.of(encoded.dictionary)
    dict_offsets = dictionary.bounds[encoded.indices.to_numpy()]

    dict_ranks = suffix_ranks(dictionary.data, dictionary.bounds)
    parse_ranks = suffix_ranks(dict_ranks[dict_offsets], parse_bounds)
    next_parse_ranks = np.append(parse_ranks[1:], 0)
    next_parse_ranks[parse_bounds[1:] - 1] = 0

    phrase_idx = find_range_indices(starts, positions)
    phrase_suffix_ranks = dict_ranks[
        dict_offsets[phrase_idx] + positions - starts[phrase_idx]
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks[phrase_idx])
    ]


def find_phrases(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase start and end offsets. Adjacent phrases in a text overlap by one trigger."""
    hashes = rolling_hashes(BYTE_HASHES[texts.data], TRIGGER_BYTES)
    triggers = np.flatnonzero(hashes < np.uint64(2**64 // MEAN_PHRASE_BYTES))
    text_ends = texts.bounds[1:]
    triggers = triggers[
        triggers + TRIGGER_BYTES
        <= text_ends[find_range_indices(texts.bounds, triggers)]
    ]
    boundaries = np.union1d(triggers, texts.bounds)
    starts = boundaries[:-1]
    return starts, np.minimum(
        boundaries[1:] + TRIGGER_BYTES,
        text_ends[find_range_indices(texts.bounds, starts)],
    )


def suffix_ranks(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the 1-based inverse suffix array of several strings. Equal suffixes share a rank.

    Uses prefix doubling: each pass compares twice as many symbols and re-sorts only tied suffixes.
    """
    size = len(symbols)
    tied = sorted_positions = np.arange(size)
    suffix_lengths = np.repeat(bounds[1:], np.diff(bounds)) - tied

    def take_at_offset(values: np.ndarray, offset: int) -> np.ndarray:
        return values.take(tied + offset, mode="clip") * (suffix_lengths[tied] > offset)

    # Use the packed prefix itself as the sort key for as long as it fits in 64 bits.
    keys = symbols.astype(np.uint64) + np.uint64(1)
    prefix_len = 1
    symbol_bits = int(keys.max(initial=1)).bit_length()
    while 2 * prefix_len * symbol_bits <= 64:
        keys = keys << np.uint64(prefix_len * symbol_bits) | take_at_offset(
            keys, prefix_len
        )
        prefix_len *= 2

    ranks = np.zeros(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        starts, sizes = find_runs(keys[order])
        ranks[tied] = np.repeat(sorted_positions[starts] + 1, sizes)
        still_tied = np.repeat(
            (sizes > 1) & (suffix_lengths[tied[starts]] >= prefix_len), sizes
        )
        tied, sorted_positions = tied[still_tied], sorted_positions[still_tied]
        keys = ranks[tied] << 32 | take_at_offset(ranks, prefix_len)
        prefix_len *= 2
    return ranks
