"""Gradient descent for the two small networks: the quality classifier and the partition router."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999


def init_weight_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return LeCun normal initial weights, which preserve the variance of their inputs."""
    return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimise_with_adam(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    learning_rate: float,
    decay: float = 0.0,
) -> None:
    """Update ``weights`` in place using Adam with weight decay and linear learning rate decay."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = learning_rate * (1 - (step - 1) / steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += (1 - _MOMENTUM) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SCALE_MEMORY) * (
                gradient**2 - second_moments[name]
            )
            scale = np.sqrt(second_moments[name] / (1 - _SCALE_MEMORY**step)) + 1e-8
            direction = first_moments[name] / (1 - _MOMENTUM**step) / scale
            weights[name] -= step_size * (direction + decay * weights[name])
