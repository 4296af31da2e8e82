"""Suffix array search for long substrings shared by multiple token streams."""

from __future__ import annotations

import numpy as np

from chronomart.llm.arrays import lengths_to_segment_ids, runs


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and a mask of the suffixes that share their first `depth` tokens with the previous one.

    Uses prefix doubling (Manber and Myers, 1993) and stops once the suffixes are sorted by their first `depth`
    tokens, so those with the same prefix are adjacent but in arbitrary order. Tokens must be below 2**31.
    """
    keys, prefix_length = tokens.astype(np.int64), 1
    ranks = keys + 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        # Rank zero is reserved for the end of the stream.
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        prefix_length += step
        suffix_array = np.argsort(keys)
        is_new_prefix = np.diff(keys[suffix_array], prepend=-1) != 0
        if prefix_length >= depth:
            return suffix_array, ~is_new_prefix
        ranks[suffix_array] = np.cumsum(is_new_prefix)


def count_substring_streams(
    tokens: np.ndarray, lengths: np.ndarray, min_length: int
) -> np.ndarray:
    """Count the streams containing the `min_length`-token substring at each position of the concatenated streams.

    Each stream counts at most once. Positions with fewer than `min_length` tokens left in their stream get 1.
    """
    ends = np.cumsum(lengths)
    # A unique separator after each stream prevents matches from crossing stream boundaries.
    delimited_tokens = np.insert(
        tokens.astype(np.int64),
        ends,
        tokens.max(initial=0) + 1 + np.arange(len(lengths)),
    )
    suffix_array, matches_previous = build_suffix_array(delimited_tokens, min_length)

    # Suffixes with the same `min_length`-token prefix form a contiguous interval of the suffix array.
    interval_ids = np.cumsum(~matches_previous) - 1
    is_shared = matches_previous | np.roll(matches_previous, -1)
    interval_ids = interval_ids[is_shared]
    starts = suffix_array[is_shared]
    interval_stream_keys = np.sort(
        interval_ids << 32 | lengths_to_segment_ids(lengths + 1)[starts]
    )
    counts = np.ones(len(delimited_tokens), np.int32)
    counts[starts] = np.bincount(
        interval_stream_keys[runs(interval_stream_keys)[0]] >> 32
    )[interval_ids]
    return np.delete(counts, ends + np.arange(len(lengths)))


def max_over_covering_substrings(
    values_by_start: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each token, the maximum value over all `length`-token substrings that cover it."""
    rolling_max = values_by_start.copy()
    for shift in range(1, length):
        np.maximum(
            rolling_max[shift:], values_by_start[:-shift], out=rolling_max[shift:]
        )
    return rolling_max
