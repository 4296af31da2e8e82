"""Tokenisation of texts into hashed terms. A term is a lowercased run of letters, digits and combining marks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chronomart.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    runs,
)

# A term's hash and its text's row index within the chunk are packed into one 64-bit sort key.
TERM_BITS = 48

_HASH_BASE = 0x9E3779B97F4A7C15


def _build_case_fold_table(code_points: Iterable[int]) -> np.ndarray:
    """Map each code point to its lowercase form, or to zero if it is a term separator."""
    folded = [
        ord(char.lower()[0]) * (unicodedata.category(char)[0] in "LNM")
        for char in map(chr, code_points)
    ]
    return np.array(folded, np.uint32)


# This table is shipped with every task, so it only covers the BMP; rare higher code points are folded on demand.
_CASE_FOLD_TABLE = _build_case_fold_table(range(2**16))


class DocumentTerms(NamedTuple):
    """Term counts with one entry per distinct (text, term) pair, sorted by text and then by term hash."""

    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def distinct_terms(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> DocumentTerms:
    """Tokenise and hash a chunk of texts at once. Word prefixes with lengths in `stem_lengths` also count as terms."""
    encoded = [f"{text} ".encode("utf-32-le") for text in texts.to_pylist()]
    code_points = _fold_case(np.frombuffer(b"".join(encoded), np.uint32))
    boundaries = np.flatnonzero(np.diff(code_points != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    row_ids = lengths_to_segment_ids(
        np.diff(
            np.searchsorted(
                starts, lengths_to_offsets([len(text) // 4 for text in encoded])
            )
        )
    )

    spans = [(row_ids, starts, ends)]
    for length in stem_lengths:
        longer_words = np.flatnonzero(ends - starts > length)
        spans.append(
            (row_ids[longer_words], starts[longer_words], starts[longer_words] + length)
        )
    row_ids, starts, ends = map(np.concatenate, zip(*spans))

    keys = np.sort(
        row_ids.astype(np.uint64) << TERM_BITS
        | _hash_spans(code_points, starts, ends) >> (64 - TERM_BITS)
    )
    run_starts, counts = runs(keys)
    keys = keys[run_starts]
    return DocumentTerms(
        (keys >> TERM_BITS).astype(np.int64), keys & (2**TERM_BITS - 1), counts
    )


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    folded = _CASE_FOLD_TABLE.take(code_points, mode="clip")
    non_bmp_indices = np.flatnonzero(code_points >= len(_CASE_FOLD_TABLE))
    unique_non_bmp, inverse = np.unique(
        code_points[non_bmp_indices], return_inverse=True
    )
    folded[non_bmp_indices] = _build_case_fold_table(unique_non_bmp.tolist())[inverse]
    return folded


def _hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial hash modulo 2**64 as a difference of prefix sums, rescaled to offset zero."""
    size = len(code_points)
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), size))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(code_points * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - 1 - starts]
        * pow(_HASH_BASE, -size, 2**64)
    )
