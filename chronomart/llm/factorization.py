"""A second-order factorization machine for binary classification of sparse rows (Rendle, 2010).

    logit = bias + sum of w[i] x[i] + sum over pairs of <v[i], v[j]> x[i] x[j] / |x|**2

The interaction term is normalized by the row's squared L2 norm. Otherwise, the number of pairs in a long row
would let it dominate the linear terms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chronomart.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges


class SparseRows(NamedTuple):
    """A CSR-like sparse matrix: the entry count of each row, and the feature index and value of each entry."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` by row along its last axis, which must have one element per stored entry."""
        non_empty_rows = np.flatnonzero(self.lengths)
        sums = np.zeros((*entries.shape[:-1], len(self.lengths)), entries.dtype)
        sums[..., non_empty_rows] = np.add.reduceat(
            entries, lengths_to_offsets(self.lengths)[non_empty_rows], axis=-1
        )
        return sums

    def unit_values(self) -> np.ndarray:
        return self.values / np.repeat(np.sqrt(self.sums(self.values**2)), self.lengths)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for mini-batch AdaGrad on logistic loss, run for `steps` batches or `epochs` passes, whichever ends first.

    Only a few words make a text toxic, so the weights are kept sparse: each weight's learning rate is proportional
    to its feature's absolute log-odds ratio minus `doubt` standard errors. All factors share one learning rate,
    since an interaction can be predictive even when neither feature is. The predicted probability for a row with no
    known features is capped at `max_prior`, regardless of class balance.
    """

    rank: int = 4
    steps: int = 600
    epochs: int = 60
    batch_rows: int = 128
    weight_rate: float = 0.5
    factor_rate: float = 0.1
    factor_penalty: float = 0.002
    doubt: float = 2.0
    max_prior: float = 0.1
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model parameters: a bias, one weight per feature, and one row of `factors` per latent dimension."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing interactions in linear time as (square of sum - sum of squares) / 2."""
        scaled_factors = self.factors.take(rows.features, axis=1) * rows.unit_values()
        factor_sums = rows.sums(scaled_factors)
        interactions = (factor_sums**2 - rows.sums(scaled_factors**2)).sum(axis=0) / 2
        logits = (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )
        return (
            (1 + np.tanh(logits.astype(np.float64) / 2)) / 2,
            scaled_factors,
            factor_sums,
        )

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the summed loss with respect to the bias, weights and factors."""
        probabilities, scaled_factors, factor_sums = self._forward(rows)
        errors = (probabilities - labels).astype(np.float32)
        entry_errors = np.repeat(errors, rows.lengths)
        n_features = len(self.weights)
        entry_grads = (
            np.repeat(factor_sums, rows.lengths, axis=1) - scaled_factors
        ) * (entry_errors * rows.unit_values())
        factor_grad = np.array(
            [
                np.bincount(rows.features, dim_grads, n_features)
                for dim_grads in entry_grads
            ]
        ).reshape(self.factors.shape)
        return (
            float(errors.sum()),
            np.bincount(rows.features, entry_errors * rows.values, n_features),
            factor_grad,
        )


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model to rows with 0/1 labels. Training is deterministic given the same rows in the same order."""
    rng = np.random.default_rng(training.seed)
    factors = rng.normal(0, 0.05, (training.rank, n_features)).astype(np.float32)
    bias = max_bias = math.log(training.max_prior / (1 - training.max_prior))
    weights = np.zeros(n_features, np.float32)
    weight_rates = training.weight_rate * _shrunk_log_odds(
        rows, labels, n_features, training.doubt
    )
    bias_accumulator = 1.0
    weight_accumulator = np.ones_like(weights)
    factor_accumulator = np.full_like(factors, 0.1)

    offsets = lengths_to_offsets(rows.lengths)
    for _ in range(
        min(
            training.steps,
            training.epochs * math.ceil(len(labels) / training.batch_rows),
        )
    ):
        row_indices = rng.choice(
            len(labels), min(len(labels), training.batch_rows), replace=False
        )
        entry_indices = ranges(offsets[row_indices], rows.lengths[row_indices])
        active_features, local_features, feature_counts = np.unique(
            rows.features[entry_indices], return_inverse=True, return_counts=True
        )
        batch_model = FactorizationMachine(
            bias, weights[active_features], factors.take(active_features, axis=1)
        )
        batch = SparseRows(
            rows.lengths[row_indices], local_features, rows.values[entry_indices]
        )
        bias_grad, weight_grad, factor_grad = batch_model.gradients(
            batch, labels[row_indices]
        )
        factor_grad = (
            factor_grad + training.factor_penalty * feature_counts * batch_model.factors
        )

        bias_accumulator += bias_grad**2
        weight_accumulator[active_features] += weight_grad**2
        factor_accumulator[:, active_features] += factor_grad**2
        bias = min(bias - bias_grad / math.sqrt(bias_accumulator), max_bias)
        weights[active_features] -= (
            weight_rates[active_features]
            * weight_grad
            / np.sqrt(weight_accumulator[active_features])
        )
        factors[:, active_features] -= (
            training.factor_rate
            * factor_grad
            / np.sqrt(factor_accumulator[:, active_features])
        )
    return FactorizationMachine(bias, weights, factors)


def _shrunk_log_odds(
    rows: SparseRows, labels: np.ndarray, n_features: int, z_score: float
) -> np.ndarray:
    """Return each feature's absolute log-odds ratio with the label, soft-thresholded by `z_score` standard errors."""
    positive_counts = np.bincount(
        rows.features[labels[lengths_to_segment_ids(rows.lengths)] == 1],
        minlength=n_features,
    )
    negative_counts = np.bincount(rows.features, minlength=n_features) - positive_counts
    contingency = (
        np.array(
            [
                positive_counts,
                len(labels) - labels.sum() - negative_counts,
                negative_counts,
                labels.sum() - positive_counts,
            ]
        )
        + 0.5
    )
    log_odds_ratio = np.log(
        contingency[0] * contingency[1] / (contingency[2] * contingency[3])
    )
    return np.maximum(
        np.abs(log_odds_ratio) - z_score * np.sqrt((1 / contingency).sum(axis=0)), 0
    )
