"""A factorisation machine for binary classification on sparse features (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. Pairwise interactions are
the dot products of these vectors. Their sum equals half of "square of the sum minus sum of the
squares", so scoring and training are linear in the number of non-zero features per row.
"""

from typing import NamedTuple, Self

import numpy as np

from pricetide.llm.arrays import lengths_to_offsets, concat_ranges, runs

_BATCH_ROWS = 32
_LEARNING_RATE = 0.05
_INIT_SCALE = 0.01
_WEIGHT_DECAY = 0.02
_MIN_GRADIENT_ACCUMULATOR = 0.1


class SparseRows(NamedTuple):
    """Sparse rows in CSR format. Row ``i`` starts at ``bounds[i]`` and must not be empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )


class FactorisationMachine(NamedTuple):
    """A model with one ``parameters`` row per feature: its weight, then its latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int,
        seed: int,
    ) -> Self:
        """Minimise the logistic loss with Adagrad. Parameters of unseen features stay zero."""
        rng = np.random.default_rng(seed)
        model = cls(np.zeros((n_features, 1 + rank), np.float32))
        seen_features = np.unique(rows.features)
        model.parameters[seen_features, 1:] = rng.normal(
            0, _INIT_SCALE, (len(seen_features), rank)
        )
        grad_sq_sum = np.full_like(model.parameters, _MIN_GRADIENT_ACCUMULATOR)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), _BATCH_ROWS):
                batch = order[start : start + _BATCH_ROWS]
                feature_ids, gradients = model._gradients(
                    rows.take(batch), labels[batch]
                )
                grad_sq_sum[feature_ids] += gradients**2
                model.parameters[feature_ids] -= (
                    _LEARNING_RATE * gradients / grad_sq_sum[feature_ids] ** 0.5
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = np.add.reduceat(terms, rows.bounds[:-1])
        sums_of_squares = np.add.reduceat(terms**2, rows.bounds[:-1])
        logits = (
            sums[:, 0] + (sums**2 - sums_of_squares)[:, 1:].sum(axis=1, dtype=float) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probabilities, terms, sums = self._forward(rows)
        lengths = np.diff(rows.bounds)
        entry_gradients = sums.repeat(lengths, axis=0) - terms
        entry_gradients[:, 0] = 1
        errors = (probabilities - labels).astype(np.float32)
        entry_gradients *= (errors.repeat(lengths) * rows.values)[:, None]
        order = np.argsort(rows.features, kind="stable")
        run_starts, _ = runs(rows.features[order])
        feature_ids = rows.features[order[run_starts]]
        gradients = np.add.reduceat(entry_gradients.take(order, axis=0), run_starts)
        return feature_ids, gradients + _WEIGHT_DECAY * self.parameters[feature_ids]
