"""Sparse logistic regression over hashed binary features, for datasets that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 24
# Maximum number of features a model may use, ranked by association with the label.
MAX_SELECTED_FEATURES = 1000
# As in the adaptive lasso, a feature's L1 penalty is L1_PENALTY divided by its log-likelihood ratio. A strongly
# predictive word gets enough weight to decide the prediction alone, while a possibly spurious one gets zero.
L1_PENALTY, L2_PENALTY = 5.0, 0.001
DENSE_L1_PENALTY = 1.0
_PASSES, _PASSES_PER_FULL_PASS = 60, 10


@dataclass(frozen=True)
class SparseFeatures:
    """Binary features of `count` examples in COO format: example `rows[i]` has feature `ids[i]`. Pairs are unique."""

    count: int
    rows: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights for sparse `features` (sorted ascending) and dense inputs.

    All weights, including dense ones, are non-negative, so padding a text cannot cancel out its existing features.
    """

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: SparseFeatures, dense: np.ndarray, labels: np.ndarray
    ) -> LogisticModel:
        """Fit a model to the examples labeled 0 or 1, using coordinate descent with an elastic-net penalty."""
        labeled_rows = np.flatnonzero(~np.isnan(labels))
        if not labels[labeled_rows].any():
            return cls(np.empty(0, int), np.empty(0), np.zeros(dense.shape[1]), -20.0)
        selected_ids, gains = select_top_features(features, labels)
        train_mask = (
            np.isin(features.ids, selected_ids) & ~np.isnan(labels)[features.rows]
        )
        order = np.lexsort((features.rows[train_mask], features.ids[train_mask]))
        ids = features.ids[train_mask][order]
        rows = features.rows[train_mask][order]
        spans = zip(
            np.searchsorted(ids, selected_ids),
            np.searchsorted(ids, selected_ids, "right"),
        )
        penalized = [(labeled_rows, values) for values in dense[labeled_rows].T]
        penalized += [
            (rows[start:stop], np.ones(stop - start)) for start, stop in spans
        ]
        penalties = np.concatenate(
            (np.full(dense.shape[1], DENSE_L1_PENALTY), L1_PENALTY / gains)
        )
        weights = _run_coordinate_descent(
            [(labeled_rows, np.ones(len(labeled_rows)))], penalized, penalties, labels
        )
        (bias,), dense_weights, sparse_weights = np.split(
            weights, [1, 1 + dense.shape[1]]
        )
        nonzero_indices = np.flatnonzero(sparse_weights)[
            np.argsort(selected_ids[sparse_weights != 0])
        ]
        return cls(
            selected_ids[nonzero_indices],
            sparse_weights[nonzero_indices],
            dense_weights,
            bias,
        )

    def predict(self, features: SparseFeatures, dense: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each example."""
        in_model = np.isin(features.ids, self.features)
        weights = self.weights[np.searchsorted(self.features, features.ids[in_model])]
        sparse_margins = np.bincount(features.rows[in_model], weights, features.count)
        return _sigmoid(self.bias + dense @ self.dense_weights + sparse_margins)


def select_top_features(
    features: SparseFeatures, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to MAX_SELECTED_FEATURES features that predict label 1 and their log-likelihood ratios, best first."""
    ids, inverse = np.unique(features.ids, return_inverse=True)
    negatives, positives = (
        np.bincount(inverse[(labels == label)[features.rows]], minlength=len(ids))
        for label in (0, 1)
    )
    base_rate = np.clip(
        (labels == 1).sum() / max((labels >= 0).sum(), 1), 1e-9, 1 - 1e-9
    )
    positive_rate = np.clip(
        positives / np.maximum(positives + negatives, 1), 1e-9, 1 - 1e-9
    )
    gain = positives * np.log(positive_rate / base_rate) + negatives * np.log(
        (1 - positive_rate) / (1 - base_rate)
    )
    candidates = np.flatnonzero(
        (positive_rate > base_rate) & (positives > 1) & (gain > 1)
    )
    top_indices = candidates[
        np.argsort(-gain[candidates], kind="stable")[:MAX_SELECTED_FEATURES]
    ]
    return ids[top_indices], gain[top_indices]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _run_coordinate_descent(
    unpenalized: list[tuple],
    penalized: list[tuple],
    penalties: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Apply Newton steps to one weight at a time. Columns are (rows, values); L1-penalized weights stay non-negative."""
    columns = unpenalized + penalized
    weights = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    for iteration in range(_PASSES):
        is_full_pass = iteration % _PASSES_PER_FULL_PASS == 2
        for column in np.flatnonzero(
            is_full_pass | (weights != 0) | (np.arange(len(columns)) < len(unpenalized))
        ):
            rows, values = columns[column]
            predicted = _sigmoid(margins[rows])
            gradient = (predicted - labels[rows]) @ values + L2_PENALTY * weights[
                column
            ]
            hessian = (predicted * (1 - predicted)) @ values**2 + L2_PENALTY
            if column < len(unpenalized):
                step = -gradient / hessian
            else:
                step = max(
                    -(gradient + penalties[column - len(unpenalized)]) / hessian,
                    -weights[column],
                )
            step = min(max(step, -1.0), 1.0)
            weights[column] += step
            margins[rows] += step * values
    return weights
