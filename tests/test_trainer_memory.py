import tracemalloc

import numpy as np

from reelsift.operators.gradients import NoiseDistribution, train_cell
from reelsift.operators.models import RANKER_OBJECTIVE


def test_wide_cell_training_peak_memory_is_under_twice_gradient_size():
    rng = np.random.default_rng(0)
    num_columns = 200_000
    vectors = tuple(rng.random((count, 30), np.float32) for count in (100, num_columns))
    pairs = (
        np.arange(5000) // 50,
        rng.integers(num_columns, size=5000),
        np.ones(5000, np.float32),
    )
    noise = NoiseDistribution(
        np.full(num_columns, 1 / num_columns), np.ones(num_columns)
    )
    tracemalloc.start()
    try:
        train_cell(RANKER_OBJECTIVE, vectors, pairs, noise, 2, 0.1, True, rng)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * vectors[1].nbytes
