"""Tests for score-at-a-time search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chronomart.llm.impact_search import ImpactIndex, quantise, top_k
from tests.llm.support import table, add_conflicting_columns
from tests.support import to_multiset

RNG = np.random.default_rng(1)
SHARDS = {
    "dense": np.floor(RNG.normal(0, 8, (3000, 64))),
    "sparse": np.floor(RNG.pareto(1.5, (2000, 200))) * (RNG.random((2000, 200)) < 0.05),
    "ties": RNG.integers(-1, 2, (1500, 3)),
    "copies": np.repeat(RNG.integers(-50, 50, (3, 16)), 500, axis=0),
    "huge": RNG.integers(-(2**28), 2**28, (300, 8)),
    "zeros": np.zeros((50, 4)),
    "no dimensions": np.zeros((50, 0)),
    "few": RNG.integers(-9, 9, (4, 5)),
}


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        candidates = [
            (neg_score, vec_id)
            for neg_score, vec_id in candidates
            if -(2**63) <= -neg_score < 2**63
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return results


@pytest.mark.parametrize("k", [1, 20])
@pytest.mark.parametrize("name", SHARDS)
def test_shard_search_returns_exact_top_k(name, k):
    vectors = SHARDS[name].astype(np.int64)
    ids = np.arange(len(vectors))
    query_indices, rows, scores = ImpactIndex(ids, vectors).search(
        ids[::37], vectors[::37], k
    )
    for query_index, query_id in enumerate(ids[::37]):
        exact_scores = vectors @ vectors[query_id]
        expected_rows = [
            row for row in np.argsort(-exact_scores, kind="stable") if row != query_id
        ][:k]
        assert (
            rows[query_indices == query_index].tolist() == expected_rows
            and scores[query_indices == query_index].tolist()
            == exact_scores[expected_rows].tolist()
        )


def test_search_terminates_early_when_score_bounds_allow():
    vectors = RNG.integers(1, 3, (4000, 50)) + RNG.integers(0, 1000, (4000, 50)) * (
        RNG.random((4000, 50)) < 0.1
    )
    index = ImpactIndex(np.arange(4000), vectors)
    index.search(np.arange(10), vectors[:10], 10)
    assert index.postings_read < 0.15 * vectors.size


def test_finds_top_result_with_only_low_impact_postings():
    vectors = np.zeros((2000, 400), np.int64)
    vectors[:-1, 0], vectors[-1] = np.arange(1999) // 6, 1
    _, rows, scores = ImpactIndex(np.arange(2000), vectors).search(
        np.array([-1]), np.ones((1, 400), np.int64), 1
    )
    assert (rows.tolist(), scores.tolist()) == ([1999], [400])


@pytest.mark.parametrize("shard_rows, block_queries", [(2, 1), (100, 10)])
def test_results_are_independent_of_shard_and_block_size(
    spark, shard_rows, block_queries
):
    rows = list(enumerate(SHARDS["ties"][: 3 * shard_rows + 30].tolist()))
    vectors_df = table(spark, rows, "vec_id long, vector array<long>")
    result_df = top_k(
        vectors_df.where("vec_id % 7 = 0"), vectors_df, 5, shard_rows, block_queries
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::7], rows, 5))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, []),
        (3, [-1.0]),
        (-4, [0.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows.append((9, [1e300]))
    vectors_df = quantise(
        add_conflicting_columns(
            table(spark, valid_rows + invalid_rows, "embeddings"),
            "vector",
            "score",
            "shard",
        )
    )
    quantised_rows = [
        (i, tuple(math.floor(64 * x) for x in vector)) for i, vector in valid_rows
    ]
    assert quantised_rows[0] == (0, (32, -1))
    assert to_multiset(top_k(vectors_df, vectors_df)) == to_multiset(
        brute_force_top_k(set(quantised_rows), quantised_rows, 20)
    )


@pytest.mark.parametrize("k, shard_rows", [(1, 100), (20, 2)])
def test_large_magnitude_vectors_are_ranked_when_scores_fit_in_int64(
    spark, k, shard_rows
):
    embeddings = [
        [1.0, 1.0],
        [0.5, 0.25],
        [3e7, 0.02],
        [1e9, 1e9],
        [1e30, -1e30],
        [-(2.0**57)],
        [2.0**57],
        [1 / 64],
    ]
    vectors_df = quantise(table(spark, enumerate(embeddings), "embeddings"))
    quantised_rows = [
        (i, [math.floor(64 * x) for x in vector]) for i, vector in enumerate(embeddings)
    ]
    expected = brute_force_top_k(quantised_rows, quantised_rows, k)
    assert (0, 1, 3, 2 * 64 * 64 * 10**9) in expected
    assert to_multiset(top_k(vectors_df, vectors_df, k, shard_rows)) == to_multiset(
        expected
    )


def test_returns_no_results_without_queries_or_candidates(spark):
    single_df, empty_df = (
        quantise(table(spark, rows, "embeddings")) for rows in ([(0, [1.0])], [])
    )
    assert [
        top_k(*inputs).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
            (empty_df, empty_df),
        )
    ] == [0] * 4
