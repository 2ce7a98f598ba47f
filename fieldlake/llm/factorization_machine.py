"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from fieldlake.llm.arrays import counts_to_offsets, segment_sums, sigmoid


@dataclass(frozen=True)
class SparseRows:
    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def compacted(self, n_columns: int) -> tuple[np.ndarray, SparseRows]:
        """Return the columns in use, and the rows with those columns reindexed from zero."""
        is_active = np.zeros(n_columns, bool)
        new_indices = np.empty(n_columns, np.int64)
        is_active[self.columns] = True
        active_columns = np.flatnonzero(is_active)
        new_indices[active_columns] = np.arange(len(active_columns))
        return active_columns, SparseRows(
            self.offsets, new_indices.take(self.columns), self.values
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.offsets), axis=0)

    def unit_values(self) -> np.ndarray:
        """Return the values with each row scaled to unit L2 norm."""
        return self.values / self.per_entry(
            np.sqrt(segment_sums(self.values**2, self.offsets))
        )


class DiskBackedRows:
    """Sparse rows stored in a file and indexed in key order, so only one batch is held in memory.

    Each element of ``rows`` is a key, the 32-bit column indices as bytes and the 32-bit values as bytes.
    """

    def __init__(self, file: BinaryIO, rows: Iterable[tuple[int, bytes, bytes]]):
        self._file, self._places = file, []
        for key, columns, values in rows:
            self._places.append((key, file.tell(), len(columns)))
            file.write(columns + values)
        self._places.sort()

    def __len__(self) -> int:
        return len(self._places)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        columns, values = [], []
        for row_index in row_indices:
            _, start, n_bytes = self._places[row_index]
            self._file.seek(start)
            columns.append(np.frombuffer(self._file.read(n_bytes), np.int32))
            values.append(np.frombuffer(self._file.read(n_bytes), np.float32))
        offsets = counts_to_offsets(list(map(len, columns)))
        return SparseRows(offsets, np.concatenate(columns), np.concatenate(values))


@dataclass
class FactorizationMachine:
    """A classifier with logit ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> u[i] u[j] for i < j)``.

    ``u`` is ``x`` scaled to unit L2 norm, so the many pairwise terms of a long row do not dominate.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(self._forward(rows)[0])

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the summed log loss gradients for the bias and the column-stacked weights and factors."""
        logits, factor_grads = self._forward(rows)
        errors = sigmoid(logits) - labels
        entry_errors = rows.per_entry(errors)
        n_columns = len(self.weights)
        grads = [
            np.bincount(rows.columns, grad * entry_errors, n_columns)
            for grad in (rows.values, *factor_grads)
        ]
        return errors.sum(), np.array(grads).T

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute the logits and their gradients with respect to each entry's factors in linear time."""
        unit_values, factor_grads = rows.unit_values(), []
        contributions = 2 * self.weights.take(rows.columns) * rows.values
        for factor in self.factors.T:
            terms = factor.take(rows.columns)
            terms *= unit_values
            other_terms_sum = rows.per_entry(segment_sums(terms, rows.offsets))
            other_terms_sum -= terms
            terms *= other_terms_sum
            contributions += terms
            other_terms_sum *= unit_values
            factor_grads.append(other_terms_sum)
        return self.bias + segment_sums(contributions, rows.offsets) / 2, factor_grads


def train(
    rows: DiskBackedRows,
    labels: np.ndarray,
    n_columns: int,
    rank: int = 4,
    steps: int = 1500,
    batch_size: int = 128,
    learning_rate: float = 0.5,
    l1_penalty: float = 0.2,
    l2_penalty: float = 0.2,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise the log loss with proximal AdaGrad on random mini-batches.

    The loss is summed over all rows. ``l1_penalty`` scales the L1 norm of the weights, which drives
    those of uninformative columns to zero, and ``l2_penalty`` scales half the squared L2 norm of
    the factors. Regularisation is lazy: a step updates only the columns in its batch, and the
    penalties for other columns are deferred until their next use.
    """
    rng = np.random.default_rng(seed)
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    parameters = [np.zeros(n_columns), *rng.normal(0, 0.1, (n_columns, rank)).T.copy()]
    bias_grad_sq_sum = 1.0
    grad_sq_sums = np.full((rank + 1, n_columns), 1e-2)
    batch_size = min(batch_size, len(rows))
    steps = steps if len(rows) else 0
    penalty_scale = learning_rate * batch_size / max(len(rows), 1)
    last_update_step = np.zeros(n_columns)

    def get_regularised_params(columns: np.ndarray, step: int) -> np.ndarray:
        """Return the weights and factors of ``columns`` with all penalties before ``step`` applied."""
        pending_steps = step - last_update_step.take(columns)
        regularised = np.array([values.take(columns) for values in parameters])
        threshold = (
            l1_penalty
            * penalty_scale
            * pending_steps
            / np.sqrt(grad_sq_sums[0].take(columns))
        )
        regularised[0] -= np.clip(regularised[0], -threshold, threshold)
        for factor, sq_sums in zip(regularised[1:], grad_sq_sums[1:]):
            factor *= (
                1 + l2_penalty * penalty_scale / np.sqrt(sq_sums.take(columns))
            ) ** -pending_steps
        return regularised

    is_trained = np.zeros(n_columns, bool)
    for step, batch_indices in zip(
        range(steps), _iter_batches(len(rows), batch_size, rng)
    ):
        active_columns, examples = rows.take(batch_indices).compacted(n_columns)
        regularised = get_regularised_params(active_columns, step)
        model = FactorizationMachine(bias, regularised[0], regularised[1:].T)
        bias_grad, grads = model.gradients(examples, labels[batch_indices])
        bias_grad_sq_sum += bias_grad**2
        bias -= learning_rate * bias_grad / np.sqrt(bias_grad_sq_sum)
        for values, sq_sums, current, grad in zip(
            parameters, grad_sq_sums, regularised, grads.T
        ):
            sq_sums[active_columns] = new_sq_sums = (
                sq_sums.take(active_columns) + grad**2
            )
            values[active_columns] = current - learning_rate * grad / np.sqrt(
                new_sq_sums
            )
        last_update_step[active_columns], is_trained[active_columns] = step, True
    # Zero out columns never seen in a batch; their random initial factors would only add noise.
    regularised = get_regularised_params(np.arange(n_columns), steps) * is_trained
    return FactorizationMachine(bias, regularised[0], regularised[1:].T)


def _iter_batches(
    n_rows: int, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield index batches in shuffled epochs, so rare columns recur before the L1 penalty zeroes them."""
    pending_indices = np.zeros(0, np.int64)
    while True:
        if len(pending_indices) < batch_size:
            pending_indices = np.append(pending_indices, rng.permutation(n_rows))
        yield pending_indices[:batch_size]
        pending_indices = pending_indices[batch_size:]
