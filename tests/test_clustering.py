from collections import defaultdict

import numpy as np
import pytest

from reelsift.jobs import clustering
from reelsift.operators import kmeans
from reelsift.operators.points import Points
from reelsift.plans import datasets, loading_sql, streams_sql, taste, taste_sql
from reelsift.session import create_small_df
from reelsift.sources.inputs import read_catalog
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    to_ids_and_matrix,
    collect_tuples,
)


@pytest.fixture(scope="module")
def profiles(data_dir):
    return to_ids_and_matrix(query_duckdb(data_dir, taste_sql.PROFILE_VECTORS))


def make_vectors_df(spark, vectors, clusters=None):
    return create_small_df(
        spark,
        "cluster int, vector array<double>",
        zip(clusters or [0] * len(vectors), vectors),
    )


def test_kmeans_cost_is_within_five_percent_of_best_reference_run(
    spark, data_dir, profiles
):
    user_ids, vectors = profiles
    rows = sorted(taste.fit_taste_clusters(spark, data_dir).collect())
    assert [row.user_id for row in rows] == user_ids.tolist() and {
        row.cluster for row in rows
    } == set(range(8))
    assert brute_force.assert_nearest_centers(
        rows, vectors
    ) <= 1.05 * brute_force.best_kmeans_cost(vectors, 8)


def test_refined_centers_match_reference_lloyd_kmeans(spark, data_dir, profiles):
    user_ids, vectors = profiles
    centers, labels = brute_force.run_lloyd_kmeans(
        vectors, [vectors[user_ids % 8 == cluster].mean(axis=0) for cluster in range(8)]
    )
    expected = [
        (
            cluster,
            int((labels == cluster).sum()),
            center.tolist(),
            np.square(vectors[labels == cluster] - center).sum(),
        )
        for cluster, center in enumerate(centers)
    ]
    assert_same_rows(
        collect_tuples(taste.refine_taste_centers(spark, data_dir)), expected
    )


def test_ties_go_to_lowest_cluster_id_and_empty_cluster_keeps_center(spark):
    assignments_df = make_vectors_df(
        spark, [[0.0], [4.0], [1.0], [3.0]], clusters=[2, 2, 5, 5]
    )
    assert collect_tuples(kmeans.refine_assignments(assignments_df, "vector")) == [
        (2, 4, [2.0], 10.0),
        (5, 0, [2.0], 0.0),
    ]


def test_fewer_than_k_distinct_vectors_each_become_a_center(spark):
    with Points(
        make_vectors_df(spark, [[0.1, 0.0]] * 500 + [[0.0, 1 / 3]] * 7 + [[0.0, 0.0]]),
        "vector",
    ) as points:
        result = kmeans.fit(points, [8])[8]
    assert sorted(result.sizes) == [1, 7, 500] and result.costs.sum() < 1e-20


def test_warm_start_reinitializes_empty_clusters(spark):
    with Points(
        make_vectors_df(spark, [[0.0], [1.0], [10.0], [11.0], [20.0], [21.0]]), "vector"
    ) as points:
        result = kmeans.refine_centers(
            points, {3: np.array([[0.0], [15.0], [1000.0]])}
        )[3]
    assert len(result.sizes) == 3 and result.sizes.all()


def test_seeded_fit_is_independent_of_partitioning(spark, profiles):
    profiles_df = make_vectors_df(spark, list(profiles[1])).withColumnRenamed(
        "vector", "profile"
    )
    np.testing.assert_allclose(
        *(
            clustering.fit_centers(profiles_df.repartition(n), 8, seed=5)
            for n in (1, 7)
        ),
        atol=1e-9,
    )


def test_assigns_new_users_to_nearest_saved_center_without_refitting(
    spark, data_dir, store
):
    catalog = read_catalog(spark, data_dir)
    clustering.fit_clusters(store, datasets.current_ratings(spark, data_dir), catalog)
    centers, labels = clustering.load_centers(store)
    rows = sorted(taste.assign_feed_users(spark, data_dir).collect())
    new_user_ratings_sql = f"FROM ({streams_sql.LATEST_RATING_EVENTS}) ANTI JOIN ratings USING (user_id) WHERE rating IS NOT NULL"
    expected = [
        row[:2]
        for row in query_duckdb(
            data_dir, taste_sql.profile_vectors_sql(new_user_ratings_sql)
        )
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    nearest = brute_force.squared_distances(
        to_ids_and_matrix(expected)[1], centers
    ).argmin(axis=1)
    np.testing.assert_allclose(
        [row.center for row in rows], centers[nearest], atol=1e-9
    )
    assert labels == sorted(labels) and len(labels) == centers.shape[1]


def test_add_cluster_means_matches_expected_values_and_is_idempotent(spark, six_dir):
    store = datasets.create_loaded_store(spark, six_dir)
    index_df = clustering.add_cluster_means(store, k=2)
    means = {(0, 1): {1: 4.5, 2: 3.0, 3: 2.0}, (2, 3): {3: 4.5, 4: 3.5, 5: 4.5}}
    expected = [
        (user, *mean)
        for users in means
        for user in users
        for mean in means[users].items()
    ]
    unchanged_rows = [(3, 99, None), (None, 6, None)]
    assert_same_rows(
        collect_tuples(index_df.select("user_id", "movie_id", "cluster_mean")),
        expected + unchanged_rows,
    )
    added_df = index_df.filter(
        "outcome = 'added' AND rating IS NULL AND title IS NOT NULL"
    ).select("user_id", "movie_id")
    assert_same_rows(collect_tuples(added_df), [(0, 2), (1, 3), (3, 3), (3, 4)])
    first_run_rows = collect_tuples(store["ratings_index"].read())
    clustering.add_cluster_means(store, k=2)
    assert_same_rows(collect_tuples(store["ratings_index"].read()), first_run_rows)


def test_enriched_index_is_consistent_with_cluster_assignments(spark, tiny_dir):
    rows = collect_tuples(taste.cluster_enrich(spark, tiny_dir))
    cluster_by_user = {
        user: cluster for user, *_, cluster, _ in rows if cluster is not None
    }
    assert sorted(cluster_by_user) == sorted(
        row[0] for row in query_duckdb(tiny_dir, taste_sql.PROFILE_VECTORS)
    )
    titles = dict(query_duckdb(tiny_dir, "SELECT movie_id, title FROM movies"))
    ratings_by_group = defaultdict(list)
    expected = {}
    for user, movie, title, _, rating, _ in query_duckdb(
        tiny_dir, loading_sql.RATINGS_INDEX
    ):
        expected[user, movie] = [title, rating, cluster_by_user.get(user), None]
        if rating is not None and movie in titles:
            ratings_by_group[cluster_by_user.get(user), movie].append(rating)
    for (cluster, movie), ratings in ratings_by_group.items():
        for user in (
            user for user in cluster_by_user if cluster_by_user[user] == cluster
        ):
            expected.setdefault((user, movie), [titles[movie], None, cluster, None])[
                -1
            ] = sum(ratings) / len(ratings)
    assert_same_rows(rows, [(*key, *values) for key, values in expected.items()])


def test_held_out_ratings_are_predicted_from_training_ratings(
    spark, data_dir, query_store
):
    rows = taste.evaluate_cluster_means(spark, data_dir).collect()
    store = query_store
    cluster_by_user = {row.user_id: row.cluster for row in rows}
    ratings_by_user = defaultdict(list)
    for user, movie, rating, *_ in query_duckdb(
        data_dir, f"{loading_sql.POSITIVES} ORDER BY line_no"
    ):
        ratings_by_user[user].append((movie, rating))
    held_out = {
        user: user_ratings.pop()
        for user, user_ratings in ratings_by_user.items()
        if len(user_ratings) > 1
    }
    train_ratings = defaultdict(list)
    for user, user_ratings in ratings_by_user.items():
        for movie, rating in user_ratings:
            for group in [
                "all",
                movie,
                *(
                    [(cluster_by_user[user], movie)]
                    if cluster_by_user[user] is not None
                    else []
                ),
            ]:
                train_ratings[group].append(rating)
    expected = [
        (user, cluster_by_user[user], None, None, None, None)
        for user in ratings_by_user
        if user not in held_out
    ]
    for user, (movie, rating) in held_out.items():
        movie_ratings = train_ratings[movie] or train_ratings["all"]
        cluster_ratings = train_ratings[cluster_by_user[user], movie] or movie_ratings
        expected.append(
            (
                user,
                cluster_by_user[user],
                movie,
                rating,
                np.mean(movie_ratings),
                np.mean(cluster_ratings),
            )
        )
    assert_same_rows(rows, expected)
    metrics = {row.metric: row.value for row in store["metrics"].read().collect()}
    baseline_rmse = np.sqrt(
        np.mean(
            np.square(
                [rating for _, rating in held_out.values()]
                - np.mean(train_ratings["all"])
            )
        )
    )
    assert (
        metrics["cluster_rmse"] < baseline_rmse
        and metrics["movie_rmse"] < baseline_rmse
    )
