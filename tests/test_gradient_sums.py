import numpy as np
import pytest

from reelsift.operators.gradients import AdaGradVectors
from reelsift.operators.models import RANKER_OBJECTIVE


@pytest.mark.parametrize(
    "width, count", [(50_000, 4000), (50_000, 1), (20, 4000), (20, 0)]
)
def test_sparse_gradient_accumulation_is_vectorized_and_exactly_matches_scatter_add(
    monkeypatch, width, count
):
    rng = np.random.default_rng(0)
    vectors = AdaGradVectors(np.zeros((width, 30)), np.ones(width), RANKER_OBJECTIVE)
    scatter_sizes = []
    add_entries = vectors._add_entries
    monkeypatch.setattr(
        vectors,
        "_add_entries",
        lambda *args: scatter_sizes.append(len(args[0])) or add_entries(*args),
    )
    expected = np.zeros((width, 30), np.float32)
    for _ in range(3):
        indices = (rng.random((2, count)) ** 3 * width).astype(int)
        gradients = rng.random((2, count, 30), np.float32)
        vectors.add_gradient(indices, gradients)
        np.add.at(expected, indices, gradients)
        assert scatter_sizes.pop() == indices.size - (
            len(np.unique(indices)) if width > count else 0
        )
    assert np.array_equal(vectors._gradient, expected)
