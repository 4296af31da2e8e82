"""Validate SimHash fingerprints, anchors and near-duplicate groups against brute-force implementations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chronomart.llm import simhash
from chronomart.llm.covering import (
    HammingBlock,
    build_hamming_blocks,
    find_spanning_edges,
)
from tests.llm.support import EDGE_CASE_ROWS, prose, table, add_conflicting_columns
from tests.support import to_multiset, get_physical_plan, settings


def reference_simhash(text: str | None, width: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [
            b" ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def classes(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def find_connected_components(fingerprints, distance: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return classes(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance),
    )


def compute_expected_groups(rows) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and the smallest ID in its connected component."""
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_connected_components(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def flipped(rng: random.Random, value: int, n_bits: int, among: int = 64) -> int:
    unsigned = value % 2**64 ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))
    return unsigned - (unsigned >> 63 << 64)


@pytest.mark.parametrize("bits, threshold", [(7, 1), (9, 1), (10, 2), (6, 0)])
def test_anchors_are_exactly_the_codewords_within_radius_plus_threshold(
    spark, bits, threshold
):
    radius = min(threshold, 1)
    anchors_by_word = dict(
        spark.range(2**bits)
        .select("id", HammingBlock(0, bits, threshold).anchors(F.col("id")))
        .collect()
    )
    codewords = {anchors[0] for anchors in anchors_by_word.values()}
    for word, anchors in anchors_by_word.items():
        assert (word ^ anchors[0]).bit_count() <= radius
        assert sorted(anchors) == sorted(
            a for a in codewords if (a ^ word).bit_count() <= radius + threshold
        )


@pytest.mark.parametrize(
    "distance, block_bits",
    [(4, (23, 23, 18)), (4, (31, 31)), (1, (23, 23, 18)), (6, (16,) * 4)],
)
def test_spanning_edges_match_brute_force_components(spark, distance, block_bits):
    rng = random.Random(distance)
    base_fingerprints = [flipped(rng, rng.getrandbits(64), 0) for _ in range(500)]
    fingerprints = {
        0,
        -1,
        *base_fingerprints,
        *(
            flipped(rng, base, distance + extra_bits)
            for base in base_fingerprints
            for extra_bits in (0, 1)
        ),
    }
    edges = find_spanning_edges(
        table(spark, zip(fingerprints), "fingerprint long"), distance, block_bits
    ).collect()
    assert classes(fingerprints, edges) == find_connected_components(
        fingerprints, distance
    )


def test_skewed_anchor_is_striped_and_edge_count_is_bounded(spark):
    rng = random.Random(3)
    fingerprints = {
        flipped(rng, 0, rng.choice([2, 2, 3, 7]), among=30) for _ in range(1200)
    }
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        assert classes(
            fingerprints,
            find_spanning_edges(fingerprints_df, 4, stripe_size=100).collect(),
        ) == find_connected_components(fingerprints)
    assert find_spanning_edges(fingerprints_df, 4).count() < 5 * len(fingerprints)


def test_rejects_blocks_exceeding_fingerprint_width():
    with pytest.raises(ValueError):
        build_hamming_blocks(4, (40, 40))


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference_implementation(spark, width):
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(1, 300_000)),
        (2, "One\x0bTWO\x1cÉ three\xa0four"),
        (3, "a tie of five words"),
    ]
    actual = simhash.compute_simhashes(table(spark, rows), width).collect()
    assert to_multiset(
        (i, fingerprint % 2**64) for i, fingerprint in actual
    ) == to_multiset((i, reference_simhash(text, width)) for i, text in rows)


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case rows, many exact duplicates, and a chain of near-duplicates with dissimilar endpoints."""
    words = prose(5, 2400).split()
    chain = [
        (200 - step, " ".join(words[step * 6 : step * 6 + 2000])) for step in range(60)
    ]
    return [
        *EDGE_CASE_ROWS,
        *chain,
        *((300 + n, prose(6, 50)) for n in range(100)),
        (None, prose(6, 50).upper()),
    ]


def test_groups_match_all_pairs_comparison(spark, corpus):
    docs = add_conflicting_columns(
        table(spark, corpus), "fingerprint", "component_id", "text_hash"
    )
    actual = simhash.find_near_duplicate_groups(docs).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(compute_expected_groups(corpus))


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    docs = add_conflicting_columns(
        table(spark, corpus), "identity", "row", "copy", "rest", "text_hash"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    groups = compute_expected_groups(corpus)
    components = find_connected_components(
        [fingerprint for _, fingerprint, _ in groups]
    )
    assert deduplicated_df.columns == docs.columns
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Exchange"
            not in get_physical_plan(deduplicated_df).partition("Window [")[0]
        )
    actual = [
        (min(components[reference_simhash(row.text)]), row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        {
            (min(components[fingerprint]), component_id)
            for _, fingerprint, component_id in groups
        }
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []
