"""Queries on users' genre preferences: profiles, clusters, cohorts, and per-group movie ratings.

A cohort is the set of users with the same most-rated genre. Unlike clusters, cohorts require no model fitting.
"""

from pyspark.sql import DataFrame, SparkSession

from reelsift.jobs import clustering
from reelsift.operators import cohorts, kmeans, profiles
from reelsift.operators.neighbors import find_nearest_neighbors
from reelsift.operators.ratings import filter_rated_rows
from reelsift.plans import datasets
from reelsift.session import materialize
from reelsift.sources.inputs import read_catalog
from reelsift.sources.store import Store

CLUSTER_COUNTS = range(2, 13)


def _load_ratings_and_cohorts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ratings = materialize(
        datasets.current_ratings(spark, data_dir).selectExpr(
            "user_id", "movie_id", "rating"
        )
    )
    return ratings, cohorts.by_favorite_genre(ratings, read_catalog(spark, data_dir))


def user_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating for their 10 most-rated genres."""
    return profiles.compute_genre_means(
        datasets.current_ratings(spark, data_dir), read_catalog(spark, data_dir)
    )


def user_profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the user-genre matrix used for clustering."""
    store = Store.scratch(spark)
    catalog = read_catalog(spark, data_dir)
    labels = clustering.save_genre_labels(store, catalog)
    return clustering.save_profiles(
        store, datasets.current_ratings(spark, data_dir), catalog, labels
    )


def fit_taste_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit eight taste clusters and assign each user with a profile to the nearest centroid."""
    ratings = datasets.current_ratings(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return clustering.fit_clusters(Store.scratch(spark), ratings, catalog, seed=seed)


def refine_taste_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taste centroids without a seed: initialize eight clusters by user ID modulo 8, then run k-means."""
    init_expr = f"int(pmod(user_id, {kmeans.DEFAULT_NUM_CLUSTERS})) AS cluster"
    return kmeans.refine_assignments(
        datasets.user_profiles(spark, data_dir).selectExpr(init_expr, "profile"),
        "profile",
    )


def choose_cluster_count(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the cost, centroids and cluster sizes for k = 2 to 12, with the k = 1 cost as a baseline."""
    return kmeans.sweep_cluster_counts(
        datasets.user_profiles(spark, data_dir), "profile", CLUSTER_COUNTS, seed
    )


def assign_feed_users(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit and save clusters on historical ratings, then assign new users from the rating feed to them."""
    store = Store.scratch(spark)
    catalog = read_catalog(spark, data_dir)
    clustering.fit_clusters(
        store, datasets.current_ratings(spark, data_dir), catalog, seed=seed
    )
    return clustering.assign_users_to_clusters(
        store, datasets.newcomer_ratings(spark, data_dir), catalog
    )


def cluster_enrich(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Upsert each cluster's mean movie ratings into the ratings index, for both rated and unrated user-movie pairs."""
    index = clustering.add_cluster_means(
        datasets.create_loaded_store(spark, data_dir), seed=seed
    )
    return index.selectExpr(
        "user_id", "movie_id", "title", "rating", "cluster", "cluster_mean"
    )


def evaluate_cluster_means(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compare each user's held-out latest rating with the estimates from their cluster and from all users."""
    ratings = datasets.positives(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return clustering.evaluate_cluster_means(
        Store.scratch(spark), ratings, catalog, seed
    )


def cohort_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted user IDs of each cohort, in pages of 1,000."""
    members = cohorts.by_favorite_genre(
        datasets.current_ratings(spark, data_dir), read_catalog(spark, data_dir)
    )
    pages = cohorts.member_pages(members)
    return pages.selectExpr(
        "cluster AS cohort", "page_no", "user_ids", "cluster_size AS cohort_size"
    )


def cohort_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's mean rating for its 1,000 most-rated movies."""
    return cohorts.movie_means(
        *_load_ratings_and_cohorts(spark, data_dir)
    ).withColumnRenamed("cluster", "cohort")


def cohort_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each cohort's mean movie ratings into the ratings index, marking each row as updated, added or kept."""
    store = datasets.create_loaded_store(spark, data_dir)
    members = cohorts.by_favorite_genre(
        filter_rated_rows(store["ratings_index"].read()), store["movies"].read()
    )
    index = clustering.add_group_means(store, materialize(members))
    return index.selectExpr(
        "user_id", "movie_id", "title", "rating", "cluster_mean", "outcome"
    )


def recommend_from_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies each user has not rated, ranked by their cohort's mean rating."""
    ratings, members = _load_ratings_and_cohorts(spark, data_dir)
    return cohorts.recommend(
        ratings, read_catalog(spark, data_dir), materialize(members)
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Find each user's 10 approximate nearest neighbors by genre profile."""
    vectors = datasets.user_profiles(spark, data_dir).selectExpr(
        "user_id AS id", "profile AS vector"
    )
    return find_nearest_neighbors(vectors, seed=seed).selectExpr(
        "id AS user_id", "rank", "neighbor_id", "distance"
    )
