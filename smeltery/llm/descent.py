"""Shared training utilities for the package's small models."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self.rate = rate
        self._parameters = parameters
        self._steps = 0
        self._means, self._squares = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )

    def step(
        self, gradients: Sequence[np.ndarray], lasso: Sequence[float] = ()
    ) -> None:
        """Take a gradient step, then soft-threshold each parameter array using its L1 penalty in ``lasso``."""
        self._steps += 1
        for param, gradient, first_moment, second_moment, penalty in zip(
            self._parameters, gradients, self._means, self._squares, lasso or repeat(0)
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            step_size = self.rate / (
                np.sqrt(second_moment / (1 - 0.95**self._steps)) + 1e-6
            )
            param -= step_size * first_moment / (1 - 0.9**self._steps)
            if penalty:
                param -= np.clip(param, -step_size * penalty, step_size * penalty)
