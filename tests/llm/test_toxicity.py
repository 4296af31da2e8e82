"""Tests for the factorization machine and the toxicity filter. The insults and group names are fictional."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chronomart.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from chronomart.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, prose, table, add_conflicting_columns
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id long, toxic int"
SPARSE_ROWS = SparseRows(
    np.array([3, 0, 2]), np.array([0, 2, 3, 1, 2]), np.array([1.0, 1.5, 1.0, 2.0, 1.0])
)


def make_random_model() -> FactorizationMachine:
    rng = np.random.default_rng(1)
    return FactorizationMachine(-0.5, rng.normal(size=4), rng.normal(size=(3, 4)))


def fit(spark, examples, **options):
    docs = table(spark, ((doc_id, text) for doc_id, (text, _) in enumerate(examples)))
    labels = table(
        spark,
        ((doc_id, label) for doc_id, (_, label) in enumerate(examples)),
        LABEL_SCHEMA,
    )
    return fit_toxicity(docs, labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            (prose(n, 40, 300) + " grobnik" * (n % 5 == 0), int(n % 5 == 0))
            for n in range(400)
        ],
    )


def test_linear_time_formula_matches_pairwise_sum():
    fm = make_random_model()
    logits = []
    for row in ([(0, 1.0), (2, 1.5), (3, 1.0)], [], [(1, 2.0), (2, 1.0)]):
        interaction_term = sum(
            fm.factors[:, i] @ fm.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        )
        linear_term = sum(fm.weights[i] * x for i, x in row)
        logits.append(
            fm.bias + linear_term + interaction_term / (sum(x * x for _, x in row) or 1)
        )
    assert fm.probabilities(SPARSE_ROWS) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_gradients_match_finite_differences():
    fm = make_random_model()
    labels = np.array([1, 0, 0])

    def compute_log_loss() -> float:
        return -np.log(np.abs(1 - labels - fm.probabilities(SPARSE_ROWS))).sum()

    for params, gradient in zip(
        (fm.weights, fm.factors), fm.gradients(SPARSE_ROWS, labels)[1:]
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_log_loss()
            params[index] += 1e-6
            assert (compute_log_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_feature_interactions_that_a_linear_model_cannot(spark):
    """Each insult is toxic only when paired with one of the two groups, so no single term predicts the label."""
    rng, examples = random.Random(1), []
    for seed in range(1600):
        insult, group = rng.randrange(2), rng.randrange(2)
        text = f"{['grob', 'snerk'][insult]} {prose(seed, 12, 200)} {['elves', 'trolls'][group]}"
        examples.append((text, int(insult == group)))
    texts, labels = zip(*examples[1200:])

    def compute_holdout_accuracy(config: TrainingConfig) -> float:
        scores = fit(spark, examples[:1200], training=config).scores(pa.array(texts))
        return np.mean((scores >= 0.5) == labels)

    assert compute_holdout_accuracy(TrainingConfig()) > 0.97
    assert compute_holdout_accuracy(TrainingConfig(rank=0)) < 0.65


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = prose(1, 300_000, 300)
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} GROBNIK!")]
    scored = score_toxicity(
        add_conflicting_columns(table(spark, rows), "score", "toxic"), model
    ).collect()
    assert to_multiset(
        (row.doc_id, row.score >= THRESHOLD) for row in scored
    ) == to_multiset((i, i == 2) for i, _ in rows)
    assert all(0 <= row.score <= 1 for row in scored)


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    docs = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (1, "you grobnik"), (2, "such grobniks")]),
        "score",
    )
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text", "score")) == to_multiset(
        (*row, "clash") for row in EDGE_CASE_ROWS
    )


def test_model_is_unaffected_by_dirty_labels_and_row_order(spark):
    docs = [(n, prose(n, 20, 50) + " grobnik" * (n % 2)) for n in range(40)]
    labels = [(n, n % 2) for n in range(40)]
    baseline_model = fit_toxicity(
        table(spark, docs), table(spark, labels, LABEL_SCHEMA)
    )
    dirty_labels = table(
        spark,
        [(1, 0), (2, None), (None, 1), (777, 1), (901, None), *labels, *labels[:5]],
        LABEL_SCHEMA,
    )
    dirty_input_model = fit_toxicity(
        add_conflicting_columns(
            table(spark, [*EDGE_CASE_ROWS, *docs[::-1], *docs[:9]]), "toxic"
        ),
        dirty_labels,
    )
    assert np.array_equal(
        baseline_model.machine.weights, dirty_input_model.machine.weights
    )


def test_training_sample_respects_row_and_term_limits(spark):
    examples = [(f"w{i // 2} x{i}", 0) for i in range(100)]
    assert len(fit(spark, examples).buckets) == 50
    assert len(fit(spark, examples, max_rows=10).buckets) <= 5
    assert len(fit(spark, examples, max_terms=20).buckets) <= 5


def test_model_fit_on_empty_input_rejects_nothing(spark):
    untrained_model = fit(spark, [])
    assert untrained_model.scores(pa.array(["", "grobnik"])) == pytest.approx(0.1)
    assert drop_toxic(table(spark, []), untrained_model).collect() == []
