"""Gradient descent utilities for small models trained on a bounded sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clipyard.llm.texts import (
    make_list_array,
    counts_to_offsets,
    counts_to_row_indices,
    make_struct_array,
)

SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, *parameters: np.ndarray):
        self.parameters = parameters
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.n_steps = 0

    def step(self, lr: float, *grads: np.ndarray) -> None:
        self.n_steps += 1
        bias_corrected_lr = (
            lr * (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        for param, mean, mean_sq, grad in zip(
            self.parameters, self.means, self.squares, grads
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad * grad - mean_sq)
            param -= bias_corrected_lr * mean / (np.sqrt(mean_sq) + 1e-8)


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def to_arrow(self) -> pa.StructArray:
        """Convert each row to a ``SPARSE_ROW_SCHEMA`` struct, summing duplicate features."""
        keys, inverse = np.unique(
            (self.rows << 32) + self.features, return_inverse=True
        )
        offsets = counts_to_offsets(np.bincount(keys >> 32, minlength=self.n_rows))
        values = np.bincount(inverse, self.values).astype(np.float32)
        features = make_list_array(keys.astype(np.int32), offsets)
        return make_struct_array(
            features=features, values=make_list_array(values, offsets)
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SparseRows":
        features = table["features"].combine_chunks()
        values = table["values"].combine_chunks()
        rows = counts_to_row_indices(features.value_lengths().to_numpy())
        return cls(
            len(table), rows, features.flatten().to_numpy(), values.flatten().to_numpy()
        )


@dataclass(frozen=True)
class LinearScorer:
    """Logistic regression over hashed features."""

    weights: np.ndarray
    intercept: np.ndarray

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        terms = self.weights[examples.features] * examples.values
        logits = np.bincount(examples.rows, terms, examples.n_rows) + self.intercept
        return 0.5 + 0.5 * np.tanh(logits / 2)

    @classmethod
    def fit(
        cls,
        examples: SparseRows,
        targets: np.ndarray,
        n_features: int,
        l2_penalty: float,
    ) -> "LinearScorer":
        """Minimise mean cross-entropy plus an L2 penalty. Targets may be probabilities.

        With no training examples, the model always predicts 0.5.
        """
        active_ids, features = np.unique(examples.features, return_inverse=True)
        compact = SparseRows(examples.n_rows, examples.rows, features, examples.values)
        model = cls(np.zeros(len(active_ids)), np.zeros(1))
        optimizer = Adam(model.weights, model.intercept)
        for lr in np.linspace(0.3, 0.02, 100):
            errors = (model.probabilities(compact) - targets) / max(compact.n_rows, 1)
            grads = np.bincount(
                features, errors[compact.rows] * compact.values, len(active_ids)
            )
            optimizer.step(
                lr, grads + l2_penalty * model.weights, errors.sum(keepdims=True)
            )

        weights = np.zeros(n_features, np.float32)
        weights[active_ids] = model.weights
        return cls(weights, model.intercept)
