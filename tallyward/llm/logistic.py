"""Logistic regression on a sample that fits in memory."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_TOLERANCE = 1e-7
# Maximum number of rows held in double precision at a time.
_BATCH_SIZE = 1024


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        return features @ self.weights + self.bias

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        penalty: float,
        min_std: float = 0.1,
    ) -> Self:
        """Fit by Newton's method with an L2 `penalty` on standardized features. Targets may be soft labels in [0, 1].

        Standard deviations are floored at `min_std` so that scaling does not amplify near-constant features.
        """
        batches = [
            slice(start, start + _BATCH_SIZE)
            for start in range(0, len(targets), _BATCH_SIZE)
        ]
        mean = features.mean(axis=0, dtype=float)
        variance = sum(
            ((features[batch] - mean) ** 2).sum(axis=0) for batch in batches
        ) / len(targets)
        std = np.maximum(np.sqrt(variance), min_std)
        ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

        def compute_loss_and_step(params: np.ndarray) -> tuple[float, np.ndarray]:
            """Return the loss and the Newton step at `params`."""
            loss = 0.5 * ridge @ params**2
            gradient = ridge * params
            hessian = np.diag(ridge)
            for batch in batches:
                design = np.column_stack(
                    [(features[batch] - mean) / std, np.ones_like(targets[batch])]
                )
                margins = design @ params
                probabilities = sigmoid(margins)
                loss += np.sum(np.logaddexp(0, margins) - targets[batch] * margins)
                gradient += design.T @ (probabilities - targets[batch])
                design *= np.sqrt(probabilities * (1 - probabilities))[:, None]
                hessian += design.T @ design
            return loss, np.linalg.solve(hessian, gradient)

        params = np.zeros(len(ridge))
        loss, step = compute_loss_and_step(params)
        while True:
            next_loss, next_step = compute_loss_and_step(params - step)
            if abs(loss - next_loss) <= _TOLERANCE * len(targets):
                break
            if next_loss < loss:
                params, loss, step = params - step, next_loss, next_step
            else:
                step /= 2
        weights = params[:-1] / std
        return cls(weights, float(params[-1] - weights @ mean))
