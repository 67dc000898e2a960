"""Shared training utilities for the small models: the logistic function and gradient descent."""

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    floor=-np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015) and linear learning rate decay, clipping weights to at least ``floor``."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - (step - 1) / num_steps) * direction, floor
        )
    return weights
