"""The AdaGrad optimizer used to train the classifiers."""

import numpy as np


class AdaGrad:
    """Updates parameters in place, with step sizes that decay as squared gradients accumulate."""

    def __init__(self, params: np.ndarray, rate: float, damping: float = 1e-6):
        self._values, self._rate = params, rate
        self._squares = np.full_like(params, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply a gradient update to `rows`, which must be distinct. Defaults to all rows."""
        self._squares[rows] += gradient**2
        self._values[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])

    def sparse_step(self, gradients: np.ndarray, rows: np.ndarray) -> None:
        """Apply a sparse update to a matrix, summing the gradients of duplicate row indices."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        sums = [
            np.bincount(inverse, column, len(unique_rows)) for column in gradients.T
        ]
        self.step(np.stack(sums, axis=1), unique_rows)
