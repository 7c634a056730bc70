import numpy as np
import pyarrow as pa
import pytest

from reelsift.operators import tiles
from reelsift.operators.arrays import from_matrix


@pytest.mark.parametrize("title_spread", [0, 1e-6, 0.1, 10])
def test_genre_group_counts_are_exact_without_scoring_every_movie(
    monkeypatch, title_spread
):
    rng = np.random.default_rng(0)
    score_chunks = tiles._score_chunks
    scored_counts = []
    monkeypatch.setattr(
        tiles,
        "_score_chunks",
        lambda *args: scored_counts.append(len(args[1])) or score_chunks(*args),
    )
    movies = np.column_stack(
        [rng.normal(0, title_spread, (1500, 4)), rng.integers(2, size=(1500, 2))]
    )
    movies[:10, -1], movies[100:400] = 2, movies[99]
    users = np.vstack([np.zeros(6), rng.normal(size=(299, 6))])
    seen_ids = np.array([rng.choice(len(movies), 5, replace=False) for _ in users])
    scores = users @ movies.T
    probe_scores = np.take_along_axis(scores, seen_ids[:, :3], axis=1)
    list_columns = {
        "vector": users,
        "seen": seen_ids,
        "probe_ids": seen_ids[:, :3],
        "probe_scores": probe_scores,
    }
    queries = pa.table(
        {"query_id": np.arange(len(users))}
        | {name: from_matrix(list_columns[name]) for name in list_columns}
    )
    items = pa.table(
        {"item_id": np.arange(len(movies)), "item_vector": from_matrix(movies)}
    )
    (actual,) = tiles._count_in_tile(queries, items)

    np.put_along_axis(scores, seen_ids, -np.inf, axis=1)
    margins = scores[:, None, :] - probe_scores[:, :, None]
    expected = (margins > 1e-11).sum(axis=2) + (np.abs(margins) <= 1e-11).sum(
        axis=2
    ) / 2
    assert actual["ahead"].tolist() == expected.ravel().tolist()
    assert scored_counts == [10]
