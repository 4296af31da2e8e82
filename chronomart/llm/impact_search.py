"""Exact top-k inner-product search over integer vectors, using score-at-a-time evaluation (Anh and Moffat, 2006).

The index groups each dimension's postings into segments of equal value, their *impact*, and orders all
segments by descending magnitude. A search adds whole segments to score accumulators in that order. The
remaining change in a vector's score is bounded by the norm of its unprocessed part times the query norm. Once
these bounds leave only a few top-k candidates, the scan terminates early and those are rescored exactly.

Vectors are hash-partitioned into shards and queries into blocks. Each task indexes one shard and searches it
for one block, and the per-shard top k are merged for each query. Vectors whose norm could overflow 64-bit
accumulators are scored outside the index with arbitrary-precision integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.llm.arrays import lengths_to_segment_ids, ranges, runs
from chronomart.sources.scratch import materialize_with_metrics

_HITS_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
_QUERY_BATCH_SIZE = 128
_RESCORE_BATCH_SIZE = 2**14
# The scan terminates early once the bounds leave at most this many candidates per requested result.
_MAX_CANDIDATES_PER_RESULT = 24
# Scores and their bounds fit in 64 bits as long as squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**61


def quantise(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Convert `vec_id` and `embedding` to `vec_id` and a `vector` of floor(`scale` * x).

    Drops rows with a null id, a null embedding, or a component that is null or non-finite after scaling. The
    integer values are stored as doubles, which represent the floor of any double exactly.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Spark orders NaN above all numbers.
    valid_df = embeddings.where(
        F.col("vec_id").isNotNull() & F.forall(scaled, lambda x: F.abs(x) < math.inf)
    )
    floored = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x),
    )
    return valid_df.select(F.col("vec_id").cast("long"), floored.alias("vector"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    shard_rows: int = 2**15,
    block_queries: int = 2**14,
) -> DataFrame:
    """Return the `k` vectors with the highest inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs must come from `quantise`. Ties go to the smaller id, and rows with the query's own id are
    excluded. A query with fewer than `k` candidates returns all of them, or no rows if it has none. Shorter
    vectors are zero-padded. Each duplicate of a vector row gets its own rank. Duplicate queries are deduplicated,
    and distinct queries that share an id are ranked separately. Pairs whose score overflows 64 bits are omitted.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vector_counts = vectors.groupBy("vec_id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).alias("copies")
    )
    vectors_df, n_vectors = _stored(vector_counts)
    queries_df, n_queries = _stored(queries.select("vec_id", "vector").distinct())
    n_shards = max(1, math.ceil(n_vectors / shard_rows))
    # All vectors are replicated to every block, so use only enough blocks to fit in memory or occupy idle cores.
    cores_per_shard = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    n_blocks = max(
        1,
        math.ceil(n_queries / block_queries),
        min(cores_per_shard, n_queries // _QUERY_BATCH_SIZE),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(block, shard, k)

    grouped_queries = queries_df.withColumns(
        {"shard": _explode_groups(n_shards), "block": _assign_group(n_blocks)}
    ).groupBy("shard", "block")
    grouped_vectors = vectors_df.withColumns(
        {"shard": _assign_group(n_shards), "block": _explode_groups(n_blocks)}
    ).groupBy("shard", "block")
    hits = grouped_queries.cogroup(grouped_vectors).applyInArrow(search, _HITS_SCHEMA)
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


class ImpactIndex:
    """Impact-ordered inverted index for one shard. `ids` must be ascending; `vectors` are retained for rescoring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.postings_read = 0
        dimensions, rows = np.nonzero(vectors.T)
        impacts = vectors[rows, dimensions]
        # Postings are ordered by dimension, and a stable sort by impact preserves that order within each impact.
        sort_key = 2 * (np.abs(impacts).max(initial=0) - np.abs(impacts)) + (
            impacts < 0
        )
        order = np.argsort(
            sort_key.astype(np.min_scalar_type(sort_key.max(initial=0))), kind="stable"
        )
        dimensions = dimensions[order]
        rows = rows[order]
        impacts = impacts[order]
        starts, lengths = runs(impacts, dimensions)
        segments = list(
            zip(
                dimensions[starts].tolist(),
                impacts[starts].tolist(),
                np.split(rows, starts[1:]),
            )
        )

        # Early termination is checked each time the impacts halve. Each check needs every vector's residual norm.
        tier_ceilings = 2 ** np.ceil(np.log2(np.abs(impacts[starts])))
        tier_boundaries = [*runs(tier_ceilings)[0], len(segments)]
        squared_impacts = impacts.astype(np.float64) ** 2
        self._tiers = []
        for start, end in pairwise(tier_boundaries):
            residual_start = starts[end - 1] + lengths[end - 1]
            self._tiers.append(
                (
                    segments[start:end],
                    np.sqrt(
                        np.bincount(
                            rows[residual_start:],
                            squared_impacts[residual_start:],
                            len(ids),
                        )
                    ),
                )
            )
        self._longest = math.sqrt(np.bincount(rows, squared_impacts, 1).max())

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and scores of each query's top `k`, highest score first."""
        query_indices, rows = self._possible_members(query_ids, queries, k)
        scores = self._exact(queries, query_indices, rows)
        order = np.lexsort((rows, -scores, query_indices))
        top_indices = order[ranges(0, runs(query_indices[order])[1]) < k]
        return query_indices[top_indices], rows[top_indices], scores[top_indices]

    def _possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        query_norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        # Partial scores are bounded by the product of the two norms, so use the smallest dtype that fits it.
        score_dtype = np.min_scalar_type(
            -math.ceil((query_norms.max() + 1) * (self._longest + 1))
        )
        weights = np.ascontiguousarray(queries.T, score_dtype)
        accumulators = np.zeros((len(self.ids), len(queries)), score_dtype)
        is_candidate = is_eligible = query_ids[:, None] != self.ids
        if is_eligible.sum(axis=1).max() <= k:
            return np.nonzero(is_eligible)

        for segments, residual_norms in self._tiers:
            for dimension, impact, rows in segments:
                accumulators[rows] += impact * weights[dimension]
                self.postings_read += len(rows)
            # Bounds wider than a quarter of the full range are too loose to prune anything, so skip computing them.
            if 4 * np.median(residual_norms) > self._longest:
                continue
            partial_scores = np.where(
                is_eligible, accumulators.T, np.iinfo(score_dtype).min
            )
            # The tolerance is far larger than the floating-point rounding error.
            slack = np.multiply.outer(
                query_norms, residual_norms + 1e-9 * self._longest
            )
            is_candidate = is_eligible & (
                partial_scores + slack
                >= self._threshold(queries, partial_scores, is_eligible, k)[:, None]
            )
            if np.count_nonzero(is_candidate) <= _MAX_CANDIDATES_PER_RESULT * k * len(
                queries
            ):
                break
        return np.nonzero(is_candidate)

    def _threshold(
        self,
        queries: np.ndarray,
        partial_scores: np.ndarray,
        is_eligible: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum exact score among its current top k."""
        top_rows = np.argpartition(partial_scores.astype(np.float32), -k, axis=1)[
            :, -k:
        ]
        query_indices = np.repeat(np.arange(len(queries)), k)
        exact_scores = self._exact(queries, query_indices, top_rows.ravel()).reshape(
            -1, k
        )
        return np.where(
            np.take_along_axis(is_eligible, top_rows, axis=1), exact_scores, -np.inf
        ).min(axis=1)

    def _exact(
        self, queries: np.ndarray, query_indices: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _RESCORE_BATCH_SIZE):
            batch = slice(start, start + _RESCORE_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_indices[batch]], self.vectors[rows[batch]]
            )
        return scores


def _stored(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` with an added row hash column, `draw`, and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(
        df.withColumn("draw", F.xxhash64("vec_id", "vector")), size=F.count("*")
    )
    return materialized_df, metrics["size"]


def _assign_group(n_groups: int) -> Column:
    return F.pmod("draw", F.lit(n_groups)).cast("int")


def _explode_groups(n_groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.take(lengths_to_segment_ids(shard["copies"].to_numpy())).sort_by(
        "vec_id"
    )
    queries, vectors = np.split(
        _to_padded_matrix([*block["vector"].chunks, *shard["vector"].chunks]),
        [len(block)],
    )
    query_ids = block["vec_id"].to_numpy()
    query_hashes = block["draw"].to_numpy()
    ids = shard["vec_id"].to_numpy()

    hits = [np.empty((4, 0), np.int64)]
    for query_indices, rows, scores in _candidates(query_ids, queries, ids, vectors, k):
        hits.append(
            [query_ids[query_indices], query_hashes[query_indices], ids[rows], scores]
        )
    return pa.table(
        list(np.hstack(hits)), ["query_id", "query_hash", "vec_id", "score"]
    )


def _candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, rows and scores for each query's top `k` from the index and from the brute-force fallback."""
    (low_norm_queries, high_norm_queries), (low_norm_rows, high_norm_rows) = (
        _split_by_norm(queries),
        _split_by_norm(vectors),
    )
    index = ImpactIndex(ids[low_norm_rows], vectors[low_norm_rows].astype(np.int64))
    for start in range(0, len(low_norm_queries), _QUERY_BATCH_SIZE):
        batch = low_norm_queries[start : start + _QUERY_BATCH_SIZE]
        query_indices, rows, scores = index.search(
            query_ids[batch], queries[batch].astype(np.int64), k
        )
        yield batch[query_indices], low_norm_rows[rows], scores

    to_bigint = np.frompyfunc(int, 1, 1)
    for query_indices, rows in (
        (low_norm_queries, high_norm_rows),
        (high_norm_queries, np.arange(len(ids))),
    ):
        if not (len(query_indices) and len(rows)):
            continue
        bigint_vectors = to_bigint(vectors[rows])
        for query_index in query_indices:
            scores = bigint_vectors.dot(to_bigint(queries[query_index]))
            valid_indices = np.flatnonzero(
                (scores >= -(2**63))
                & (scores < 2**63)
                & (ids[rows] != query_ids[query_index])
            )
            top_indices = valid_indices[
                np.argsort(-scores[valid_indices], kind="stable")[:k]
            ]
            yield np.full(len(top_indices), query_index), rows[top_indices], scores[
                top_indices
            ].astype(np.int64)


def _split_by_norm(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows whose norm is small enough for the index, and those of the remaining rows."""
    with np.errstate(over="ignore"):
        is_low_norm = (
            np.square(vectors, dtype=np.float64).sum(axis=1) < _MAX_SQUARED_NORM
        )
    return np.flatnonzero(is_low_norm), np.flatnonzero(~is_low_norm)


def _to_padded_matrix(chunks: list[pa.ListArray]) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the maximum length."""
    lengths = np.concatenate([chunk.value_lengths().to_numpy() for chunk in chunks])
    components = np.concatenate([chunk.flatten() for chunk in chunks])
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix
