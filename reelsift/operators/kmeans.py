"""Euclidean k-means that updates any number of clusterings in a single pass over the data.

MLlib's ``KMeans`` runs one initialisation per fit and does not accept initial centres. Taste clustering needs the
best of ten restarts, a sweep over ``k``, and warm starts from existing assignments or the previous micro-batch.

Initialisation follows k-means|| (Bahmani et al., 2012): sample a few hundred candidates, aggregate all vectors by
nearest candidate, and run the restarts on that weighted summary. The best result is then refined on the full data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsift.operators.arrays import from_matrix, to_matrix
from reelsift.operators.points import Points
from reelsift.session import create_small_df, sql

DEFAULT_NUM_CLUSTERS = 8
NUM_RESTARTS = 10
MAX_ITERATIONS = 300

# A fit has converged once updating the centres would reduce its cost by less than this fraction.
TOLERANCE = 1e-3

CANDIDATES_PER_SAMPLE = 256

# Number of distances computed per chunk inside a task.
_CHUNK_ENTRIES = 1 << 18


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with the size, vector sum and sum of squared distances of each cluster."""

    centers: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    costs: np.ndarray

    def recentered(self) -> "Clustering":
        """Return the clustering with each centre moved to its cluster mean. Empty clusters keep their centres."""
        sizes = self.sizes[:, None]
        means = np.where(sizes > 0, self.sums / np.maximum(sizes, 1), self.centers)
        cost_reduction = self.sizes * np.square(means - self.centers).sum(axis=1)
        return Clustering(
            means, self.sizes, self.sums, np.maximum(self.costs - cost_reduction, 0.0)
        )

    def mean_cost(self) -> float:
        """Return the mean squared distance from a vector to its centre."""
        return float(self.costs.sum() / max(1, self.sizes.sum()))


EMPTY_CLUSTERING = Clustering(
    np.empty((0, 0)), np.empty(0, np.int64), np.empty((0, 0)), np.empty(0)
)


def find_nearest_centers(
    vectors: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre index and squared distance. Ties within rounding go to the lowest index."""
    squared_norms = np.square(centers).sum(axis=1)[:, None]
    chunk_labels = []
    for chunk in np.array_split(
        vectors, len(vectors) * len(centers) // _CHUNK_ENTRIES + 1
    ):
        partial_distances = squared_norms - 2 * centers @ chunk.T
        min_distances = partial_distances.min(axis=0)
        chunk_labels.append(
            (
                partial_distances <= min_distances + 1e-13 * (1 + np.abs(min_distances))
            ).argmax(axis=0)
        )
    labels = np.concatenate(chunk_labels)
    offsets = vectors - centers[labels]
    return labels, np.einsum("nd,nd->n", offsets, offsets)


def _compute_cluster_stats(
    vectors: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return one row per centre with the cluster's size, cost and vector sum."""
    labels, distances = find_nearest_centers(vectors, centers)
    columns = [np.ones(len(vectors)), distances, *vectors.T]
    return np.column_stack(
        [np.bincount(labels, weights * column, len(centers)) for column in columns]
    )


def _clustering_from_stats(centers: np.ndarray, tally: np.ndarray) -> Clustering:
    return Clustering(centers, tally[:, 0].astype(np.int64), tally[:, 2:], tally[:, 1])


def evaluate_centers(points: Points, center_sets: list[np.ndarray]) -> list[Clustering]:
    """Compute cluster statistics for several sets of centres in a single pass over the data."""
    flat_stats = points.total(
        lambda vectors: np.vstack(
            [_compute_cluster_stats(vectors, centers) for centers in center_sets]
        ).ravel()
    )
    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    return list(
        map(
            _clustering_from_stats,
            center_sets,
            np.split(flat_stats.reshape(end_offsets[-1], -1), end_offsets[:-1]),
        )
    )


def update_clustering(
    previous: Clustering, removed_df: DataFrame, added_df: DataFrame, vector_col: str
) -> Clustering:
    """Incrementally update a clustering, applying each removed or added vector to its nearest cluster."""
    stats = np.column_stack([previous.sizes, previous.costs, previous.sums])
    for df, sign in [(removed_df, -1), (added_df, 1)]:
        with Points(df, vector_col) as points:
            stats.flat[:] += sign * points.total(
                lambda vectors: _compute_cluster_stats(
                    vectors, previous.centers
                ).ravel()
            )
    return _clustering_from_stats(previous.centers, stats).recentered()


def _sample_distant_centers(
    points: Points, centers: np.ndarray, sample_size: int
) -> np.ndarray:
    """Extend ``centers`` with up to ``sample_size`` vectors, sampled by squared distance to the nearest centre."""
    return np.vstack(
        [
            centers,
            *points.draw(
                sample_size,
                lambda vectors: find_nearest_centers(vectors, centers)[1].round(9),
            ),
        ]
    )


def _has_converged(clustering: Clustering) -> bool:
    return (
        clustering.recentered().costs.sum()
        >= (1 - TOLERANCE) * clustering.costs.sum() - 1e-12
    )


def refine_centers(
    points: Points, initial_centers: dict[int, np.ndarray]
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm from the initial centres for each ``k``. Empty and missing clusters are reseeded."""
    results, pending = {}, dict(initial_centers)
    for _ in range(MAX_ITERATIONS):
        clusterings = dict(
            zip(pending, evaluate_centers(points, list(pending.values())))
        )
        results.update(clusterings)
        pending = {}
        for k, clustering in clusterings.items():
            nonempty_centers = clustering.recentered().centers[clustering.sizes > 0]
            centers = (
                _sample_distant_centers(
                    points, nonempty_centers, k - len(nonempty_centers)
                )
                if len(nonempty_centers) < k
                else nonempty_centers
            )
            if not (
                _has_converged(clustering)
                and len(nonempty_centers) == len(centers) == len(clustering.centers)
            ):
                pending[k] = centers
        if not pending:
            break
    return results


def _fit_weighted_kmeans(
    means: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> Clustering:
    """Run weighted k-means++ initialisation and Lloyd's algorithm on the candidate summary."""
    centers = means[[rng.choice(len(means), p=sizes / sizes.sum())]]
    while (
        len(centers) < k
        and (weights := sizes * find_nearest_centers(means, centers)[1]).any()
    ):
        centers = np.vstack(
            [centers, means[rng.choice(len(means), p=weights / weights.sum())]]
        )
    for _ in range(MAX_ITERATIONS):
        clustering = _clustering_from_stats(
            centers, _compute_cluster_stats(means, centers, sizes)
        )
        if _has_converged(clustering):
            break
        centers = clustering.recentered().centers
    return clustering.recentered()


def fit(
    points: Points, k_values: Sequence[int] = (DEFAULT_NUM_CLUSTERS,), seed: int = 0
) -> dict[int, Clustering]:
    """Fit a clustering for each ``k``. It has fewer than ``k`` centres only if there are fewer distinct vectors."""
    if not points.count:
        return {}
    (summary,) = evaluate_centers(
        points,
        [
            _sample_distant_centers(
                points, points.draw(CANDIDATES_PER_SAMPLE), CANDIDATES_PER_SAMPLE
            )
        ],
    )
    is_nonempty = summary.sizes > 0
    means = summary.recentered().centers[is_nonempty]
    sizes = summary.sizes[is_nonempty]

    def select_initial_centers(k: int) -> np.ndarray:
        runs = (
            _fit_weighted_kmeans(
                means, sizes, k, np.random.default_rng([seed, k, restart])
            )
            for restart in range(NUM_RESTARTS)
        )
        return min(runs, key=lambda clustering: clustering.costs.sum()).centers

    return refine_centers(points, {k: select_initial_centers(k) for k in k_values})


def sweep_cluster_counts(
    df: DataFrame, vector_col: str, k_values: Sequence[int], seed: int = 0
) -> DataFrame:
    """Return the cost, flattened centres and cluster sizes per ``k``, skipping any with too few distinct vectors."""
    with Points(df, vector_col, seed) as points:
        clusterings = fit(points, [1, *k_values], seed)
    results = [
        (
            k,
            points.count,
            clusterings[1].recentered().costs.sum(),
            clustering.costs.sum(),
            clustering.centers.ravel(),
            clustering.sizes,
        )
        for k, clustering in clusterings.items()
        if k in k_values and len(clustering.centers) == k
    ]
    schema = "k int, user_count bigint, base_cost double, cost double, centers array<double>, sizes array<bigint>"
    return create_small_df(df.sparkSession, schema, results)


def refine_assignments(df: DataFrame, vector_col: str) -> DataFrame:
    """Run Lloyd's algorithm from the ``cluster`` assignments until they are stable. Return one row per cluster.

    Ties go to the lower cluster ID, and a cluster that becomes empty keeps its centre.
    """
    means = sql(
        f"""
        SELECT cluster, place, avg(entry) AS mean
        FROM $rows LATERAL VIEW posexplode({vector_col}) AS place, entry GROUP BY cluster, place
        """,
        rows=df,
    ).collect()
    cluster_ids = sorted({row.cluster for row in means})
    results = []
    if cluster_ids:
        centers = np.array([row.mean for row in sorted(means)]).reshape(
            len(cluster_ids), -1
        )
        with Points(df, vector_col) as points:
            for _ in range(MAX_ITERATIONS):
                clustering = evaluate_centers(points, [centers])[0].recentered()
                if np.allclose(clustering.centers, centers, rtol=1e-13, atol=1e-13):
                    break
                centers = clustering.centers
        results = zip(
            cluster_ids, clustering.sizes, clustering.centers, clustering.costs
        )
    return create_small_df(
        df.sparkSession,
        "cluster int, user_count bigint, center array<double>, cost double",
        results,
    )


def assign_clusters(df: DataFrame, vector_col: str, centers: np.ndarray) -> DataFrame:
    """Add the ``cluster`` nearest to each row's vector, its ``center`` and the ``squared_distance`` to it."""

    def add_cluster_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, distances = find_nearest_centers(
                to_matrix(batch[vector_col]), centers
            )
            new_columns = [
                pa.array(labels, pa.int32()),
                from_matrix(centers[labels]),
                pa.array(distances),
            ]
            yield pa.record_batch(
                batch.columns + new_columns,
                batch.schema.names + ["cluster", "center", "squared_distance"],
            )

    schema = f"{df.schema.toDDL()}, cluster int, center array<double>, squared_distance double"
    return (df if len(centers) else df.filter("false")).mapInArrow(
        add_cluster_columns, schema
    )
