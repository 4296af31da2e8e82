"""Vectorized byte-pair encoding (BPE) merges over batches of words."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from chronomart.llm.arrays import lengths_to_offsets, ranges

# A word needs one round per merge, so its cost is quadratic in its length. Unsplittable sequences longer than
# this, such as a row of dashes, use a heap-based algorithm that produces the same merges.
LONGEST_WORD_IN_ROUNDS = 256

_NO_PAIR = -1
_NO_RANK = 2**30


class MergeTable:
    """Lookup table of symbol pairs that merge into a piece. Higher-scoring pieces merge first, ties left to right."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        pairs = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(np.fromiter(pairs, np.int64))
        self._joined = np.fromiter(pairs.values(), np.int32)
        ranks = np.unique(-scores[self._joined], return_inverse=True)[1]
        # Append a sentinel so that indexing with `_NO_PAIR` (-1) selects `_NO_RANK`.
        self._ranks = np.append(ranks, _NO_RANK).astype(np.int64) << 32
        bigrams = {
            ids[a] << 32 | ids[b]
            for piece in ids
            for a, b in pairwise(piece)
            if a in ids and b in ids
        }
        self._neighbours = pd.Index(np.fromiter(bigrams, np.int64))

    def merge(
        self, characters: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated non-empty words until none remain. Return the pieces and per-word lengths.

        Characters that are not adjacent in any piece can never merge, so words are first split between them.
        This reduces the number of rounds for text without spaces, such as Chinese, numbers and encoded data.
        """
        word_offsets = lengths_to_offsets(lengths)
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(
                characters[:-1].astype(np.int64) << 32 | characters[1:]
            )
            < 0
        )
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces, piece_counts = self._merge_words(characters, np.diff(boundaries))
        return pieces, np.diff(
            lengths_to_offsets(piece_counts)[np.searchsorted(boundaries, word_offsets)]
        )

    def _merge_words(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > LONGEST_WORD_IN_ROUNDS
        short_indices = np.flatnonzero(~is_long)
        finished = self._merge_in_rounds(
            short_indices, lengths[short_indices], symbols[np.repeat(~is_long, lengths)]
        )
        for word_index in np.flatnonzero(is_long):
            pieces = self._merge_from_heap(
                symbols[offsets[word_index] : offsets[word_index + 1]]
            )
            finished.append(([word_index], [len(pieces)], pieces))

        word_indices, piece_counts, pieces = map(np.concatenate, zip(*finished))
        order = np.argsort(word_indices)
        return (
            pieces[
                ranges(lengths_to_offsets(piece_counts)[order], piece_counts[order])
            ],
            piece_counts[order],
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_rounds(
        self, word_indices: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
    ) -> list[tuple]:
        """Merge each word's leftmost best-ranked pair per round, marking words with no mergeable pair as finished."""
        offsets = lengths_to_offsets(lengths)
        pairs = self._find(symbols, np.roll(symbols, -1))
        pairs[offsets[1:] - 1] = _NO_PAIR
        finished = [(word_indices[:0], lengths[:0], symbols[:0])]
        while len(word_indices):
            # The rank is packed in the high bits and the position in the low bits, so one segmented minimum finds both.
            best = np.minimum.reduceat(
                self._ranks[pairs] | np.arange(len(pairs)), offsets[:-1]
            )
            is_active = best >> 32 != _NO_RANK
            keep_mask = np.repeat(is_active, lengths)
            finished.append(
                (word_indices[~is_active], lengths[~is_active], symbols[~keep_mask])
            )

            merge_pos = best[is_active] & 0xFFFFFFFF
            symbols[merge_pos] = self._joined[pairs[merge_pos]]
            keep_mask[merge_pos + 1] = False
            pos_in_word = merge_pos - offsets[:-1][is_active]
            word_indices = word_indices[is_active]
            lengths = lengths[is_active] - 1
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]

            offsets = lengths_to_offsets(lengths)
            merge_pos = offsets[:-1] + pos_in_word
            pairs[merge_pos] = _NO_PAIR
            changed = np.concatenate(
                [merge_pos[pos_in_word > 0] - 1, merge_pos[pos_in_word < lengths - 1]]
            )
            pairs[changed] = self._find(symbols[changed], symbols[changed + 1])
        return finished

    def _merge_from_heap(self, word: np.ndarray) -> np.ndarray:
        symbols, size = word.tolist(), len(word)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        pairs = [*self._find(word[:-1], word[1:]).tolist(), _NO_PAIR]
        heap = [
            (self._ranks.item(pair), pos, pair)
            for pos, pair in enumerate(pairs)
            if pair != _NO_PAIR
        ]
        heapq.heapify(heap)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            if pairs[pos] != pair:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = self._joined.item(pair), None
            pairs[pos] = pairs[removed_pos] = _NO_PAIR
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    key = symbols[left] << 32 | symbols[next_pos[left]]
                    pairs[left] = (
                        self._pairs.get_loc(key) if key in self._pairs else _NO_PAIR
                    )
                    if pairs[left] != _NO_PAIR:
                        heapq.heappush(
                            heap, (self._ranks.item(pairs[left]), left, pairs[left])
                        )
        return np.array([symbol for symbol in symbols if symbol is not None], np.int32)
