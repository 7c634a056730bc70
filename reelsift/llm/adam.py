"""The Adam optimizer (Kingma and Ba, 2015) for the small models in this subpackage."""

from collections.abc import Callable, Sequence

import numpy as np


def adam_minimize(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
):
    """Update ``weights`` in place, decaying the learning rate linearly from ``rate`` to zero.

    ``gradient_fn()`` samples a mini-batch and returns its gradients.
    """
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            weights, first_moments, second_moments, gradient_fn(), strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
