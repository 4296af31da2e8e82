"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2014).

The anchors are the codewords of a covering code, so every word has a *home* anchor within the covering radius r.
Each word is replicated to all anchors within r + t, which include the home anchor of every word within t of it.
Only words that share an anchor are compared.

No 64-bit code has both many anchors and a low replication factor, so the bits are split into blocks, each with
its own code. If the sum of (threshold + 1) over the blocks exceeds the distance, then any two matching
fingerprints are within the threshold in at least one block, so there are no false negatives.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import ranges, runs, slice_by_size
from chronomart.operators.joins import null_safe_join
from chronomart.sources.scratch import materialize

# At distance 4, these widths replicate each fingerprint 36 times and compare 1 in 14,000 unrelated pairs.
# Beyond a few billion distinct fingerprints, (31, 31) is cheaper: 172 replicas, and 1 in 390,000 pairs.
BLOCK_BITS = (23, 23, 18)

_PAIRS_PER_BATCH = 2**19
_CELL_KEYS = ["anchor", "home_stripe", "guest_stripe"]


@dataclass(frozen=True)
class HammingBlock:
    """A range of `bits` bits starting at `first`, covered by a Hamming code with radius 1.

    A word's syndrome is the XOR of the syndromes of its set bits, and anchors have syndrome zero. If the
    threshold is zero, every word is an anchor and the radius is also zero.
    """

    first: int
    bits: int
    threshold: int

    def steps_to_anchors(self) -> list[list[int]]:
        """Return, for each syndrome, the XOR masks to all anchors within radius + threshold, home anchor first."""
        if not self.threshold:
            return [[0]]
        bit_syndromes = self._checks()
        masks: list[list[int]] = [[] for _ in range(max(bit_syndromes) + 1)]
        for weight in range(1 + self.threshold + 1):
            for positions in combinations(range(self.bits), weight):
                syndrome = reduce(
                    operator.xor, (bit_syndromes[position] for position in positions), 0
                )
                masks[syndrome].append(sum(1 << position for position in positions))
        return masks

    def anchors(self, fingerprint: Column) -> Column:
        """Return the anchors a fingerprint is replicated to, home anchor first. Anchors never collide across blocks."""
        word = F.shiftrightunsigned(fingerprint, self.first).bitwiseAND(
            2**self.bits - 1
        )
        masks = self.steps_to_anchors()
        syndrome = F.lit(0)
        for bit in range(len(masks).bit_length() - 1):
            parity_mask = sum(
                1 << position
                for position, bit_syndrome in enumerate(self._checks())
                if bit_syndrome >> bit & 1
            )
            syndrome = syndrome + F.shiftleft(
                F.bit_count(word.bitwiseAND(parity_mask)) % 2, bit
            )
        mask_lookup = F.array(
            *(
                F.expr(f"array({', '.join(f'{mask}L' for mask in row)})")
                for row in masks
            )
        )
        tagged_word = word.bitwiseOR(self.first << 56)
        return F.transform(
            mask_lookup[syndrome], lambda mask: tagged_word.bitwiseXOR(mask)
        )

    def _checks(self) -> list[int]:
        """Return the syndrome of each bit. Bits beyond the longest Hamming code that fits reuse its syndromes."""
        code_length = 2 ** ((self.bits + 1).bit_length() - 1) - 1
        return [position % code_length + 1 for position in range(self.bits)]


def build_hamming_blocks(
    distance: int, block_bits: Sequence[int] = BLOCK_BITS
) -> list[HammingBlock]:
    """Build blocks of the given widths, with the smallest thresholds that guarantee no false negatives."""
    if (
        distance < 0
        or sum(block_bits) > 64
        or not all(0 < bits <= 56 for bits in block_bits)
    ):
        raise ValueError(
            "The distance must not be negative, and blocks of 1 to 56 bits must fit into 64"
        )
    budgets = (
        len(range(i, distance + 1, len(block_bits))) for i in range(len(block_bits))
    )
    offsets = accumulate(block_bits, initial=0)
    return [
        HammingBlock(offset, bits, budget - 1)
        for offset, bits, budget in zip(offsets, block_bits, budgets)
        if budget
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame,
    distance: int,
    block_bits: Sequence[int] = BLOCK_BITS,
    stripe_size: int = 2048,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that span the match graph's connected components.

    Each task reduces its matches to a spanning forest, so the edge count is linear in the size of a near-duplicate
    cluster. To handle skew, an anchor with more than `stripe_size` fingerprints is split into a grid. Each cell
    compares one stripe of its hosts (fingerprints whose home it is) with one stripe of its guests (all its fingerprints).
    """
    fingerprint = F.col("fingerprint")
    anchors_by_block = F.array(
        *(
            block.anchors(fingerprint)
            for block in build_hamming_blocks(distance, block_bits)
        )
    )
    replicas_df = (
        fingerprints_df.select(
            fingerprint, F.explode(anchors_by_block).alias("anchors")
        )
        .select(fingerprint, F.posexplode("anchors").alias("step", "anchor"))
        .selectExpr("fingerprint", "anchor", "step = 0 AS is_home")
    )
    skewed_anchors_df = materialize(
        replicas_df.groupBy("anchor")
        .agg(
            F.ceil(F.count_if("is_home") / stripe_size).alias("home_stripes"),
            F.ceil(F.count("*") / stripe_size).alias("guest_stripes"),
        )
        .where("guest_stripes > 1")
    )
    cells_df = (
        null_safe_join(replicas_df, skewed_anchors_df, ["anchor"], "left")
        .withColumns(
            {
                name: F.greatest(name, F.lit(1)).cast("int")
                for name in ("home_stripes", "guest_stripes")
            }
        )
        .withColumn("own_home", F.expr("pmod(hash(fingerprint), home_stripes)"))
        .withColumn("own_guest", F.expr("pmod(hash(fingerprint), guest_stripes)"))
        .selectExpr(
            "anchor",
            "fingerprint",
            """inline(concat(
                transform(sequence(0, home_stripes - 1), n -> named_struct('h', n, 'g', own_guest, 'host', false)),
                if(is_home,
                   transform(sequence(0, guest_stripes - 1), n -> named_struct('h', own_home, 'g', n, 'host', true)),
                   array())
            )) AS (home_stripe, guest_stripe, is_host)""",
        )
    )
    partitioned_df = cells_df.repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS)
    return partitioned_df.mapInArrow(
        partial(_compare_cells, distance=distance), "a long, b long"
    ).distinct()


def _compare_cells(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each cell's hosts with its guests, and emit one edge per matched fingerprint to its union-find root."""
    for cells in _rebatch_by_cell(batches):
        fingerprints = cells["fingerprint"].to_numpy().view(np.uint64)
        is_host = cells["is_host"].to_numpy()
        cell_starts, cell_sizes = runs(*(cells[name].to_numpy() for name in _CELL_KEYS))
        host_rows = np.flatnonzero(is_host)
        guest_rows = np.flatnonzero(~is_host)
        cell_ids = np.searchsorted(cell_starts, host_rows, "right") - 1
        guest_starts = np.searchsorted(guest_rows, cell_starts[cell_ids])
        n_guests = (
            np.searchsorted(guest_rows, (cell_starts + cell_sizes)[cell_ids])
            - guest_starts
        )

        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for chunk in slice_by_size(n_guests, _PAIRS_PER_BATCH):
            left = np.repeat(host_rows[chunk], n_guests[chunk])
            right = guest_rows[ranges(guest_starts[chunk], n_guests[chunk])]
            matches = np.flatnonzero(
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
            )
            roots = _union_roots(
                roots, node_ids[left[matches]], node_ids[right[matches]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "a": nodes[roots[non_roots]].view(np.int64),
                "b": nodes[non_roots].view(np.int64),
            }
        )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no cell spans a batch boundary."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        cell_starts, _ = runs(*(batch[name].to_numpy() for name in _CELL_KEYS))
        if len(cell_starts) > 1:
            yield pa.Table.from_batches([*buffered, batch[: cell_starts[-1]]])
            buffered, batch = [], batch[cell_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's union-find root after adding the given edges, attaching larger roots to smaller ones."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
