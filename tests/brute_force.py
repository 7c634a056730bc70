"""Single-machine reference implementations of the model metrics, used to validate the distributed jobs."""

import numpy as np


def squared_distances(vectors, centers):
    return np.column_stack(
        [np.square(vectors - center).sum(axis=1) for center in centers]
    )


def run_lloyd_kmeans(vectors, centers):
    """Run Lloyd's algorithm until the assignments converge; return the centers and cluster labels."""
    centers, labels = np.array(centers), None
    for _ in range(300):
        previous_labels = labels
        labels = squared_distances(vectors, centers).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for cluster in np.unique(labels):
            centers[cluster] = vectors[labels == cluster].mean(axis=0)
    return centers, labels


def best_kmeans_cost(vectors, k):
    """Return the lowest cost across ten converged k-means++ runs."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        centers = [rng.choice(vectors)]
        while len(centers) < k:
            weights = squared_distances(vectors, centers).min(axis=1)
            centers.append(rng.choice(vectors, p=weights / weights.sum()))
        costs.append(
            squared_distances(vectors, run_lloyd_kmeans(vectors, centers)[0])
            .min(axis=1)
            .sum()
        )
    return min(costs)


def assert_nearest_centers(rows, vectors):
    """Assert that each row is assigned to the nearest of the centers in ``rows``, and return the total cost.

    ``rows`` must be in the same order as ``vectors``.
    """
    centers = {(row.cluster, tuple(row.center)) for row in rows}
    assert len(centers) == len({cluster for cluster, _ in centers})
    actual = np.array([row.squared_distance for row in rows])
    np.testing.assert_allclose(
        actual, np.square(vectors - [row.center for row in rows]).sum(axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        actual,
        squared_distances(vectors, [c for _, c in centers]).min(axis=1),
        atol=1e-9,
    )
    return actual.sum()


def pairwise_auc(positive_scores, negative_scores):
    """Return the fraction of positive-negative pairs in which the positive scores higher, counting ties as half."""
    return (
        np.sign(
            np.round(np.subtract.outer(positive_scores, negative_scores), 10)
        ).mean()
        + 1
    ) / 2


def mean_auc(scores, positive_mask):
    """Return the mean AUC over the rows of a score matrix that have both positives and negatives."""
    valid = positive_mask.any(axis=1) & ~positive_mask.all(axis=1)
    return np.mean(
        [
            pairwise_auc(row[mask], row[~mask])
            for row, mask in zip(scores[valid], positive_mask[valid])
        ]
    )


def pair_mask(pairs, user_ids, movie_ids):
    """Return a boolean user-by-movie matrix marking the given pairs. Pairs with unknown ids are ignored."""
    user_index, movie_index = (
        {key: i for i, key in enumerate(ids.tolist())} for ids in (user_ids, movie_ids)
    )
    mask = np.zeros((len(user_index), len(movie_index)), dtype=bool)
    for user, movie, *_ in pairs:
        if user in user_index and movie in movie_index:
            mask[user_index[user], movie_index[movie]] = True
    return mask


def best_unseen(scores, seen_mask, user_ids, movie_ids, k):
    """Return each user's top ``k`` unseen movies as (user, rank, movie, score) tuples.

    Movies are ordered by id, so the stable sort breaks ties by movie id.
    """
    return [
        (user, rank, movie_ids[column].item(), row[column].item())
        for user, row, user_seen in zip(user_ids.tolist(), scores, seen_mask)
        for order in [np.argsort(-row.round(6), kind="stable")]
        for rank, column in enumerate(order[~user_seen[order]][:k], 1)
    ]
