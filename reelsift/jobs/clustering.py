"""Jobs that build user genre profiles, cluster them, and add per-cluster mean ratings to the ratings index."""

import numpy as np
from pyspark.sql import DataFrame

from reelsift.jobs import metrics
from reelsift.operators import cohorts, kmeans, profiles
from reelsift.operators.merges import prefilter_by_keys
from reelsift.operators.points import Points
from reelsift.operators.ratings import mark_last_held_out, filter_rated_rows
from reelsift.session import materialize
from reelsift.sources.store import Store

# Incrementally updated centres are refitted on all profiles when the relative increase in mean cost exceeds
# REFIT_DRIFT_THRESHOLD or the fraction of changed profiles exceeds REFIT_CHANGE_RATIO.
REFIT_DRIFT_THRESHOLD = 0.05
REFIT_CHANGE_RATIO = 0.5


def save_genre_labels(store: Store, catalog: DataFrame) -> list[str]:
    """Write the label of each vector position to ``genre_labels`` and return the labels in that order."""
    labels = profiles.collect_genre_labels(catalog)
    store["genre_labels"].replace_with(enumerate(labels))
    return labels


def load_genre_labels(store: Store) -> list[str]:
    """Load the labels written by ``save_genre_labels``."""
    return [label for _, label in sorted(store["genre_labels"].read().collect())]


def save_profiles(
    store: Store, ratings: DataFrame, catalog: DataFrame, labels: list[str]
) -> DataFrame:
    """Write the user-by-genre matrix of current ratings to ``profiles`` and return the stored table."""
    return store["profiles"].replace(
        profiles.build_profile_vectors(
            profiles.compute_genre_means(ratings, catalog), labels
        )
    )


def save_centers(
    store: Store, centers: np.ndarray, labels: list[str], tag: str = ""
) -> None:
    """Write each cluster centre and the labels of its dimensions to ``centers``."""
    store["centers"].replace_with(
        ((cluster, center, labels) for cluster, center in enumerate(centers.tolist())),
        tag,
    )


def load_centers(store: Store) -> tuple[np.ndarray, list[str]]:
    """Load the centres and labels written by ``save_centers``."""
    rows = sorted(store["centers"].read().collect())
    return np.array([row.center for row in rows]), rows[0].labels if rows else []


def _fit_kmeans(
    profiles_df: DataFrame, k: int, seed: int, initial_centers: np.ndarray | None
) -> kmeans.Clustering:
    with Points(profiles_df, "profile", seed) as points:
        if not points.count:
            return kmeans.EMPTY_CLUSTERING
        models_by_k = (
            kmeans.refine_centers(points, {k: initial_centers})
            if initial_centers is not None and len(initial_centers)
            else kmeans.fit(points, [k], seed)
        )
    return models_by_k[k]


def fit_centers(
    profiles_df: DataFrame, k: int, seed: int, initial_centers: np.ndarray | None = None
) -> np.ndarray:
    """Fit ``k`` centres to the profiles, warm-starting from ``initial_centers`` if given."""
    return _fit_kmeans(profiles_df, k, seed, initial_centers).centers


def _save_center_stats(
    store: Store,
    model: kmeans.Clustering,
    labels: list[str],
    fitted_cost: float,
    num_changes: int,
    tag: str,
) -> None:
    save_centers(store, model.centers, labels, tag)
    cluster_stats = zip(
        model.centers.tolist(), model.sizes.tolist(), model.costs.tolist()
    )
    rows = (
        (cluster, *stats, fitted_cost, num_changes)
        for cluster, stats in enumerate(cluster_stats)
    )
    store["center_tallies"].replace_with(rows, tag)


def init_incremental_clustering(
    store: Store,
    profiles_df: DataFrame,
    labels: list[str],
    k: int,
    seed: int,
    initial_centers: np.ndarray | None = None,
    tag: str = "",
) -> None:
    """Fit all profiles and write ``centers`` and the ``center_tallies`` state for ``update_centers_incrementally``."""
    model = _fit_kmeans(profiles_df, k, seed, initial_centers).recentered()
    _save_center_stats(store, model, labels, model.mean_cost(), 0, tag)


def update_centers_incrementally(
    store: Store,
    users: DataFrame,
    updated_profiles: DataFrame,
    labels: list[str],
    k: int,
    seed: int,
    tag: str,
) -> None:
    """Update the centres to reflect replacing the stored profiles of ``users`` with ``updated_profiles``.

    Only those profiles are read: old ones are subtracted from their cluster sums and new ones are added. A full
    refit runs only once the cost has drifted or enough profiles have changed since the last full fit.
    """
    if store["center_tallies"].has(tag):
        return
    stats_rows = sorted(store["center_tallies"].read().collect())
    centers, sizes, costs = (
        np.array([row[name] for row in stats_rows])
        for name in ("center", "size", "cost")
    )
    num_changes = users.count() + (stats_rows[0].changes if stats_rows else 0)
    if len(stats_rows) == k and num_changes <= REFIT_CHANGE_RATIO * sizes.sum():
        old_profiles = prefilter_by_keys(
            store["profiles"].read(users), users, ["user_id"]
        ).join(users, "user_id", "left_semi")
        old_model = kmeans.Clustering(centers, sizes, centers * sizes[:, None], costs)
        new_model = kmeans.update_clustering(
            old_model, materialize(old_profiles), updated_profiles, "profile"
        )
        if (
            new_model.sizes.min() > 0
            and new_model.mean_cost()
            <= (1 + REFIT_DRIFT_THRESHOLD) * stats_rows[0].fitted_cost
        ):
            _save_center_stats(
                store, new_model, labels, stats_rows[0].fitted_cost, num_changes, tag
            )
            return
    current_profiles = (
        store["profiles"]
        .read()
        .join(users, "user_id", "left_anti")
        .unionByName(updated_profiles)
    )
    init_incremental_clustering(store, current_profiles, labels, k, seed, centers, tag)


def fit_clusters(
    store: Store,
    ratings: DataFrame,
    catalog: DataFrame,
    k: int = kmeans.DEFAULT_NUM_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Write ``profiles``, ``centers`` and ``assignments``; return each user's cluster, centre and distance."""
    labels = profiles.collect_genre_labels(catalog)
    profiles_df = save_profiles(store, ratings, catalog, labels)
    centers = fit_centers(profiles_df, k, seed)
    save_centers(store, centers, labels)
    return store["assignments"].replace(
        kmeans.assign_clusters(
            profiles_df.drop("genre_count"), "profile", centers
        ).drop("profile")
    )


def assign_users_to_clusters(
    store: Store, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build profiles for the users in ``ratings`` and assign them to the saved clusters without updating centres."""
    centers, labels = load_centers(store)
    profiles_df = profiles.build_profile_vectors(
        profiles.compute_genre_means(ratings, catalog), labels
    )
    return kmeans.assign_clusters(profiles_df.drop("genre_count"), "profile", centers)


def add_group_means(store: Store, assignments: DataFrame, tag: str = "") -> DataFrame:
    """Merge mean movie ratings for any stored user grouping into ``ratings_index`` and return the stored table."""
    index = store["ratings_index"].read()
    catalog = store["movies"].read()
    user_clusters = assignments.selectExpr("user_id", "cluster")
    means = cohorts.movie_means(filter_rated_rows(index), user_clusters)
    merged = cohorts.with_cluster_means(
        index, catalog, user_clusters, means, bundled=True
    )
    return store["ratings_index"].replace(merged, tag)


def add_cluster_means(
    store: Store, k: int = kmeans.DEFAULT_NUM_CLUSTERS, seed: int = 0, tag: str = ""
) -> DataFrame:
    """Cluster the stored index's users by genre profile and merge each cluster's mean movie ratings into the index."""
    ratings = filter_rated_rows(store["ratings_index"].read())
    return add_group_means(
        store, fit_clusters(store, ratings, store["movies"].read(), k, seed), tag
    )


def evaluate_cluster_means(
    store: Store, ratings: DataFrame, catalog: DataFrame, seed: int = 0
) -> DataFrame:
    """Hold out each user's last rating, predict it from cluster and overall movie means, and report both RMSEs."""
    split_ratings = materialize(
        mark_last_held_out(ratings).selectExpr(
            "user_id", "movie_id", "rating", "held_out"
        )
    )
    assignments = fit_clusters(
        store, split_ratings.filter("NOT held_out"), catalog, seed=seed
    )
    estimates = materialize(
        cohorts.held_out_estimates(
            split_ratings, assignments.selectExpr("user_id", "cluster")
        )
    )
    metrics.report(
        store,
        "cluster_means",
        estimates,
        movie_rmse=metrics.root_mean_squared_error("movie_estimate"),
        cluster_rmse=metrics.root_mean_squared_error("cluster_estimate"),
    )
    return estimates
