"""Factorization machine for binary classification of sparse rows in Spark (Rendle, ICDM 2010).

Each feature has a linear weight and a short vector of latent factors. The interaction weight of two
features is the dot product of their factors, so all pairwise interactions are scored in time linear
in the number of features in a row.

Training uses full-batch L-BFGS on the logistic loss. Each step is one pass in which tasks sum the
loss and gradient over their rows, so partitioning affects only floating-point rounding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from repcadence.llm.logistic import minimise, probability

# Limits the number of partial gradients collected to the driver in each pass.
_MAX_TASKS = 128


class SparseRows(NamedTuple):
    """COO sparse matrix of ``count`` rows: (``row``, ``feature``, ``value``), sorted by row."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    count: int

    @classmethod
    def from_lists(cls, features: pa.Array, values: pa.Array) -> "SparseRows":
        row = np.repeat(np.arange(len(features)), pc.list_value_length(features))
        return cls(
            row,
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
            len(features),
        )

    def to_lists(self) -> list[pa.Array]:
        offsets = self.row.searchsorted(np.arange(self.count + 1)).astype(np.int32)
        columns = self.feature.astype(np.int32), self.value.astype(np.float32)
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, entry_values, self.count)


@dataclass(frozen=True, eq=False)
class FactorizationMachine:
    """Model with a ``bias``, linear ``weights`` and latent ``factors`` (one column per feature)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the linear term (including bias) and interaction term of each row's logit."""
        interactions = np.zeros(rows.count)
        for factor in self.factors:
            terms = factor[rows.feature] * rows.value
            interactions += (rows.totals(terms) ** 2 - rows.totals(terms**2)) / 2
        return (
            self.bias + rows.totals(self.weights[rows.feature] * rows.value),
            interactions,
        )

    def loss_and_gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the summed logistic loss followed by its gradient, in ``flat`` parameter order."""
        logits = np.add(*self.logits(rows))
        errors = probability(logits) - labels
        entry_gradients = errors[rows.row] * rows.value

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.feature, entry_values, len(self.weights))

        def compute_factor_gradient(factor: np.ndarray) -> np.ndarray:
            terms = factor[rows.feature] * rows.value
            return sum_by_feature(
                entry_gradients * (rows.totals(terms)[rows.row] - terms)
            )

        loss = (np.logaddexp(0, logits) - labels * logits).sum()
        gradients = (
            [errors.sum()],
            sum_by_feature(entry_gradients),
            *map(compute_factor_gradient, self.factors),
        )
        return np.concatenate([[loss], *gradients])

    def flat(self) -> np.ndarray:
        return np.concatenate([[self.bias], self.weights, self.factors.ravel()])

    def with_flat(self, params: np.ndarray) -> "FactorizationMachine":
        weights, factors = np.split(params[1:], [len(self.weights)])
        return FactorizationMachine(
            params[0], weights, factors.reshape(self.factors.shape)
        )

    def fitted(
        self,
        examples: DataFrame,
        spreads: np.ndarray,
        curvatures: np.ndarray,
        passes: int,
    ) -> "FactorizationMachine":
        """Return a model trained on rows of ``features``, ``values`` and a 0/1 ``label``.

        Training starts from the current parameters. Each parameter in ``flat`` has a zero-mean
        Gaussian prior with its standard deviation in ``spreads``. ``curvatures`` estimates the
        Hessian diagonal of the loss and is used for preconditioning, so that rare and common
        features converge at the same rate.
        """
        parallelism = examples.sparkSession.sparkContext.defaultParallelism
        examples = examples.coalesce(min(parallelism, _MAX_TASKS))
        scale = (curvatures + spreads**-2) ** -0.5

        def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = scaled_params * scale
            totals = self.with_flat(params)._totalled(examples)
            penalty_gradient = params / spreads**2
            return (
                totals[0] + params @ penalty_gradient / 2,
                (totals[1:] + penalty_gradient) * scale,
            )

        return self.with_flat(minimise(objective, self.flat() / scale, passes) * scale)

    def _totalled(self, examples: DataFrame) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(1 + len(self.flat()))
            for batch in batches:
                rows = SparseRows.from_lists(batch["features"], batch["values"])
                totals += self.loss_and_gradient(rows, batch["label"].to_numpy())
            yield pa.record_batch({"totals": [totals.tobytes()]})

        partition_totals = examples.mapInArrow(
            aggregate_partition, "totals binary"
        ).collect()
        return sum(np.frombuffer(row.totals) for row in partition_totals)
