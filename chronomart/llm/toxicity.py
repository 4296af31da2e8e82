"""Toxicity scoring with a factorization machine over hashed term features.

Each term has a weight and a latent vector, and each pair of terms in a text contributes the dot product of
their vectors. This lets the model learn that an insult combined with a group name is toxic even when
neither term is toxic alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import lengths_to_offsets
from chronomart.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from chronomart.llm.terms import distinct_terms
from chronomart.llm.texts import map_texts, text_hash

THRESHOLD = 0.3

# Word prefixes also count as terms, so that inflected forms of an insult share parameters.
STEM_LENGTHS = (5, 7)

_PARAMETERS_SCHEMA = (
    "bias double, buckets array<int>, weights array<float>, factors array<float>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with one feature per term bucket it was trained on, out of 2**`hash_bits`."""

    hash_bits: int
    buckets: pd.Index
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probabilities(
            _select_buckets(_hash_term_features(texts, self.hash_bits), self.buckets)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 2**24,
    hash_bits: int = 24,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the full text of labelled documents. `labels` has `doc_id` and `toxic` (0 or 1).

    A single task fits the model on at most `max_rows` labelled documents, sampled by id hash. The sample is
    truncated so that the per-document distinct term counts sum to at most `max_terms`. Null ids, null labels
    and labels without a document are ignored. An id or text with several labels is toxic if any label is,
    and identical texts are deduplicated. With no labels, every text scores 0.1.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("int(max(int(toxic)) > 0) AS toxic"))
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(training.seed)), "doc_id")
        .limit(max_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text_hash", text_hash())
    )

    def hash_terms(texts: pa.Array) -> list[pa.Array]:
        rows = _hash_term_features(texts, hash_bits)
        offsets = lengths_to_offsets(rows.lengths).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (rows.features, rows.values)
        ]

    # Keep one text per id so that `max_rows` holds even with duplicate ids.
    sample = (
        map_texts(
            examples,
            hash_terms,
            "buckets array<int>, values array<float>",
            ["doc_id", "text_hash", "toxic"],
        )
        .groupBy("doc_id")
        .agg(
            F.min_by(
                F.struct("text_hash", "toxic", "buckets", "values"), "text_hash"
            ).alias("example")
        )
        .select("example.*")
        .repartition(1)
        .sortWithinPartitions("text_hash", F.desc("toxic"))
    )
    params = sample.mapInArrow(
        partial(_fit_partition, max_terms=max_terms, training=training),
        _PARAMETERS_SCHEMA,
    ).toArrow()
    if not params:
        params = pa.table(next(_fit_partition([], max_terms, training)))
    buckets, weights, factors = (
        params[name][0].values.to_numpy() for name in ("buckets", "weights", "factors")
    )
    machine = FactorizationMachine(
        params["bias"][0].as_py(), weights, factors.reshape(training.rank, len(weights))
    )
    return ToxicityModel(hash_bits, pd.Index(buckets), machine)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep_cols: Sequence[str] = ("doc_id",),
    score_col: str = "score",
) -> DataFrame:
    """Return each row's `keep_cols` and the probability that its full text is toxic, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score and ids may be null. Texts with
    no known terms, including null and empty ones, are scored from the model's bias alone.
    """
    return map_texts(
        docs, lambda texts: [model.scores(texts)], f"`{score_col}` double", keep_cols
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    score_col = f"score_{uuid4().hex}"
    return (
        score_toxicity(docs, model, docs.columns, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _fit_partition(
    batches: Iterable[pa.RecordBatch], max_terms: int, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield one `_PARAMETERS_SCHEMA` row. Input is sorted by text hash, so its order is random."""
    parts = [
        [np.empty(0, dtype) for dtype in (np.int32, np.int32, np.float32, np.int32)]
    ]
    last_hash, remaining_terms = None, max_terms
    for batch in batches:
        hashes = batch["text_hash"].to_numpy()
        lengths = batch["buckets"].value_lengths().to_numpy()
        is_new = np.append(hashes[0] != last_hash, hashes[1:] != hashes[:-1])
        cumulative_terms = np.cumsum(lengths * is_new)
        selected = batch.filter(is_new & (cumulative_terms <= remaining_terms))
        entries = (
            selected["buckets"].value_lengths(),
            selected["buckets"].flatten(),
            selected["values"].flatten(),
        )
        parts.append([column.to_numpy() for column in (*entries, selected["toxic"])])
        last_hash = hashes[-1]
        remaining_terms = remaining_terms - cumulative_terms[-1]
    *entries, labels = map(np.concatenate, zip(*parts))
    rows = SparseRows(*entries)

    # Drop terms that occur in only one text, since they can only cause overfitting.
    seen_buckets, doc_freqs = np.unique(rows.features, return_counts=True)
    buckets = seen_buckets[doc_freqs > 1]
    machine = fit_factorization_machine(
        _select_buckets(rows, pd.Index(buckets)), labels, len(buckets), training
    )
    params = {
        "bias": machine.bias,
        "buckets": buckets,
        "weights": machine.weights,
        "factors": machine.factors.ravel(),
    }
    yield pa.record_batch({name: [value] for name, value in params.items()})


def _hash_term_features(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Return a sparse row per text, with each distinct term's hash bucket and sublinear term frequency."""
    terms = distinct_terms(texts, STEM_LENGTHS)
    buckets = (terms.hashes & (2**hash_bits - 1)).astype(np.int32)
    values = (2 - 1 / terms.counts).astype(np.float32)
    return SparseRows(np.bincount(terms.rows, minlength=len(texts)), buckets, values)


def _select_buckets(rows: SparseRows, buckets: pd.Index) -> SparseRows:
    """Keep the entries whose bucket is in `buckets`, and reindex them by their position in it."""
    features = buckets.get_indexer(rows.features).astype(np.int32)
    is_selected = features >= 0
    return SparseRows(
        rows.sums(is_selected.astype(np.int32)),
        features[is_selected],
        rows.values[is_selected],
    )
