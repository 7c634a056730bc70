from collections import defaultdict

import numpy as np
import pytest

from reelsift import session
from reelsift.jobs import recommending
from reelsift.operators import audiences
from reelsift.operators.unseen import top_k_popular_unseen
from reelsift.plans import (
    datasets,
    loading_sql,
    recommend,
    recommend_sql,
    streams_sql,
    taste_sql,
)
from reelsift.session import materialize
from reelsift.sources.store import Store
from tests import brute_force, six_movies
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    to_ids_and_matrix,
    collect_tuples,
    write_tables,
)

HOLDOUT_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating, count(*) OVER own > 1 AND line_no = max(line_no) OVER own AS held_out
FROM ({loading_sql.POSITIVES}) WINDOW own AS (PARTITION BY user_id)
"""


def read_factors(store):
    """Return the user IDs, user factors, movie IDs and movie factors from the store."""
    users, movies = (
        collect_tuples(store[name].read().drop("positives"))
        for name in ("user_factors", "movie_factors")
    )
    return *to_ids_and_matrix(users), *to_ids_and_matrix(movies)


def get_factors_by_kind(rows, kind):
    return to_ids_and_matrix(
        [(row.entity_id, row.factors) for row in rows if row.kind == kind]
    )


def read_metrics(store):
    return {row.metric: row.value for row in store["metrics"].read().collect()}


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    store = Store.scratch(spark)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "scratch", lambda _: store)
        recommendations_df = recommend.recommend_unseen_movies(spark, data_dir)
    assert_same_rows(
        collect_tuples(recommendations_df),
        collect_tuples(store["recommendations"].read()),
    )
    return store


def test_recommendations_are_top_unseen_movies_and_reflect_favorite_genre(
    data_dir, trained
):
    rows, (user_ids, users, movie_ids, movies) = collect_tuples(
        trained["recommendations"].read()
    ), read_factors(trained)
    seen_mask = brute_force.pair_mask(
        query_duckdb(data_dir, HOLDOUT_SPLIT_SQL), user_ids, movie_ids
    )
    has_history = seen_mask.any(axis=1)
    expected = brute_force.best_unseen(
        users[has_history] @ movies.T,
        seen_mask[has_history],
        user_ids[has_history],
        movie_ids,
        10,
    )
    assert_same_rows(rows, expected)
    favorite_genres = dict(query_duckdb(data_dir, taste_sql.COHORTS))
    genres_by_movie = {
        movie: labels or []
        for movie, _, labels in query_duckdb(data_dir, loading_sql.CATALOG)
    }

    def compute_genre_match_rate(recommendations):
        return np.mean(
            [
                favorite_genres.get(user) in genres_by_movie[movie]
                for user, _, movie, _ in recommendations
            ]
        )

    assert compute_genre_match_rate(rows) > 2 * compute_genre_match_rate(
        query_duckdb(data_dir, recommend_sql.POPULAR_UNSEEN_MOVIES)
    )


def test_fold_in_fits_new_users_without_changing_existing_factors(
    spark, data_dir, trained
):
    factors_before = {
        name: collect_tuples(trained[name].read())
        for name in ("user_factors", "movie_factors")
    }
    new_user_rows = collect_tuples(
        recommending.fold_in_users(trained, datasets.newcomer_ratings(spark, data_dir))
    )
    assert_same_rows(
        collect_tuples(trained["user_factors"].read()),
        factors_before["user_factors"] + new_user_rows,
    )
    assert_same_rows(
        collect_tuples(trained["movie_factors"].read()), factors_before["movie_factors"]
    )
    pairs = query_duckdb(
        data_dir,
        f"""FROM ({streams_sql.LATEST_RATING_EVENTS}) ANTI JOIN ratings USING (user_id)
        SEMI JOIN ({loading_sql.POSITIVES}) USING (movie_id) WHERE rating IS NOT NULL""",
    )
    user_ids, users = to_ids_and_matrix([row[::2] for row in new_user_rows])
    movie_ids, movies = read_factors(trained)[2:]
    positive_mask = brute_force.pair_mask(pairs, user_ids, movie_ids)
    assert (
        positive_mask.sum() == len(pairs)
        and [row[1] for row in sorted(new_user_rows)]
        == positive_mask.sum(axis=1).tolist()
    )
    assert brute_force.mean_auc(users @ movies.T, positive_mask) > 0.9


def test_fold_in_query_returns_all_movies_and_only_new_users(spark, tiny_dir):
    rows = collect_tuples(recommend.fold_in_feed_users(spark, tiny_dir).drop("factors"))
    expected_sql = f"""
    SELECT 'movie', movie_id, count(*) FROM ({loading_sql.POSITIVES}) GROUP BY movie_id
    UNION ALL
    SELECT 'user', user_id, count(*) FROM ({streams_sql.LATEST_RATING_EVENTS}) ANTI JOIN ratings USING (user_id)
    SEMI JOIN ({loading_sql.POSITIVES}) USING (movie_id) WHERE rating IS NOT NULL GROUP BY user_id
    """
    assert_same_rows(rows, query_duckdb(tiny_dir, expected_sql))


def test_seeded_training_is_reproducible_across_cluster_sizes(
    spark, data_dir, monkeypatch, settings
):
    models = []
    for cores in (2, 11):
        monkeypatch.setattr(session, "parallelism", lambda _, cores=cores: cores)
        settings(
            {
                "spark.sql.shuffle.partitions": str(cores),
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        models.append(
            [
                row.factors
                for row in sorted(
                    recommend.train_pairwise_ranker(spark, data_dir).collect()
                )
            ]
        )
    np.testing.assert_allclose(*models, atol=1e-5)


def test_interrupted_training_resumes_from_last_checkpoint(
    spark, tiny_dir, store, fail_once
):
    positives_df = materialize(datasets.positives(spark, tiny_dir))
    fail_once("ranker_epochs", "epoch-40")
    with pytest.raises(Exception, match="stopped for the test"):
        recommending.train_ranker(store, positives_df)
    checkpoints = store["ranker_epochs"].writes()
    resumed_df = recommending.union_factor_tables(
        *recommending.train_ranker(store, positives_df)
    )
    assert len(checkpoints) == 2 and store["ranker_epochs"].writes()[:-2] == checkpoints
    assert_same_rows(
        collect_tuples(resumed_df),
        collect_tuples(recommend.train_pairwise_ranker(spark, tiny_dir)),
    )


def test_held_out_movies_are_ranked_against_all_candidates(
    spark, data_dir, query_store
):
    rows = collect_tuples(recommend.evaluate_ranker_holdout(spark, data_dir))
    store = query_store
    split, (user_ids, users, movie_ids, movies) = query_duckdb(
        data_dir, HOLDOUT_SPLIT_SQL
    ), read_factors(store)
    seen_mask = brute_force.pair_mask(split, user_ids, movie_ids)
    holdout_mask = brute_force.pair_mask(
        [row for row in split if row[3]], user_ids, movie_ids
    )
    popularity = (seen_mask & ~holdout_mask).sum(axis=0)
    expected = []
    assert [
        row[1] for row in sorted(collect_tuples(store["movie_factors"].read()))
    ] == popularity.tolist()
    for user, movie in np.argwhere(holdout_mask):
        unseen_mask = ~seen_mask[user]
        aucs = [
            brute_force.pairwise_auc(scores[movie], scores[unseen_mask])
            for scores in (popularity, movies @ users[user])
        ]
        expected.append(
            (user_ids[user].item(), movie_ids[movie].item(), unseen_mask.sum(), *aucs)
        )
    assert_same_rows(rows, expected)
    assert (
        read_metrics(store)["model_auc"] > read_metrics(store)["popularity_auc"] > 0.6
    )


def test_content_ranker_ranks_cold_start_movies(spark, data_dir, query_store):
    rows = collect_tuples(recommend.train_content_ranker(spark, data_dir))
    store = query_store
    model = store["content_model"].read().collect()
    pairs = query_duckdb(data_dir, HOLDOUT_SPLIT_SQL)
    user_ids, users = get_factors_by_kind(model, "user")
    movie_ids, movies = get_factors_by_kind(
        [row for row in model if row.entity_id % 5 == 0], "movie"
    )
    assert set(user_ids.tolist()) == {user for user, movie, *_ in pairs if movie % 5}
    scores = users @ movies.T
    positive_mask = brute_force.pair_mask(pairs, user_ids, movie_ids)
    expected = []
    for user, movie in np.argwhere(positive_mask):
        score = scores[user, movie]
        negative_scores = scores[user, ~positive_mask[user]]
        keys = user_ids[user].item(), movie_ids[movie].item()
        expected.append(
            (
                *keys,
                len(negative_scores),
                score,
                brute_force.pairwise_auc(score, negative_scores),
            )
        )
    assert_same_rows(rows, expected)
    assert brute_force.mean_auc(scores, positive_mask) > 0.7


def test_star_predictions_beat_global_mean_baseline(spark, data_dir, query_store):
    rows = collect_tuples(recommend.predict_star_ratings(spark, data_dir))
    store = query_store
    split = query_duckdb(data_dir, HOLDOUT_SPLIT_SQL)
    train_rows = [row for row in split if not row[3]]
    global_mean = np.mean([row[2] for row in train_rows])
    train_movie_ids = {row[1] for row in train_rows}
    assert_same_rows(
        [row[:4] for row in rows], [(*row[:3], global_mean) for row in split if row[3]]
    )
    assert all(
        0.5 <= row[4] <= 5 and (row[1] in train_movie_ids or row[4] == row[3])
        for row in rows
    )
    metrics = read_metrics(store)
    assert metrics["model_rmse"] == pytest.approx(
        np.sqrt(np.mean([(row[4] - row[2]) ** 2 for row in rows]))
    )
    assert metrics["model_rmse"] < 0.9 * metrics["baseline_rmse"]


def test_movies_with_same_item_key_share_ratings_and_factors(spark, tmp_path):
    duplicates = [(7, "Storm (2005)", "Drama"), (99, "Storm (2005)", "Drama")]
    input_dir = write_tables(
        tmp_path, six_movies.ROWS | {"movies": six_movies.MOVIES + duplicates}
    )
    rows = (
        recommend.train_ranker_by_item_key(spark, input_dir)
        .filter("kind = 'movie'")
        .collect()
    )
    assert {row.entity_id: row.positives for row in rows} == {
        1: 2,
        2: 1,
        3: 3,
        4: 1,
        5: 2,
        7: 3,
        99: 3,
    }
    factors = {row.entity_id: row.factors for row in rows}
    assert factors[3] == factors[7] == factors[99] != factors[4]


def test_user_with_thousands_of_ratings_still_gets_popular_unseen_movies(spark):
    rated_all_df = spark.range(3000).selectExpr("1L AS user_id", "id AS movie_id")
    rated_most_df = rated_all_df.filter("movie_id NOT IN (63, 64, 2000)").selectExpr(
        "2L AS user_id", "movie_id"
    )
    rated_few_df = rated_all_df.filter("movie_id IN (63, 64, 2000)").selectExpr(
        "3L AS user_id", "movie_id"
    )
    result_df = top_k_popular_unseen(
        rated_all_df.union(rated_most_df).union(rated_few_df),
        spark.range(1, 5).toDF("user_id"),
        k=4,
    )
    expected = {2: [63, 64, 2000], 3: [0, 1, 2, 3], 4: [0, 1, 2, 3]}
    assert_same_rows(
        collect_tuples(result_df),
        [
            (user, *ranked_movie, 2)
            for user in expected
            for ranked_movie in enumerate(expected[user], 1)
        ],
    )


def test_backtest_evaluates_each_recommender_against_feed_ratings(
    spark, data_dir, query_store, trained
):
    rows = collect_tuples(recommend.backtest_recommenders(spark, data_dir))
    reference_queries = [
        taste_sql.COHORT_RECOMMENDATIONS,
        recommend_sql.COLD_START_RECOMMENDATIONS,
        recommend_sql.POPULAR_UNSEEN_MOVIES,
    ]
    rankings = [defaultdict(list) for _ in range(4)]
    for movies_by_user, recommendations in zip(
        rankings,
        [
            collect_tuples(trained["recommendations"].read()),
            *(query_duckdb(data_dir, q) for q in reference_queries),
        ],
    ):
        for user, _, movie, *_ in sorted(recommendations):
            movies_by_user[user].append(movie)
    targets_sql = f"""
    SELECT user_id, list(movie_id) FROM ({streams_sql.LATEST_RATING_EVENTS}) SEMI JOIN movies USING (movie_id)
    ANTI JOIN ({loading_sql.POSITIVES}) USING (user_id, movie_id) SEMI JOIN ({loading_sql.POSITIVES}) USING (user_id)
    WHERE rating IS NOT NULL GROUP BY user_id
    """
    gains = 1 / np.log2(np.arange(2, 12))
    expected = []
    for user, targets in query_duckdb(data_dir, targets_sql):
        hit_positions = [
            np.flatnonzero(np.isin(movies_by_user[user], targets))
            for movies_by_user in rankings
        ]
        user_metrics = [
            value
            for hits in hit_positions
            for value in (len(hits), gains[hits].sum() / gains[: len(targets)].sum())
        ]
        expected.append((user, len(targets), rankings[0][user], *user_metrics))
    assert_same_rows(rows, expected)
    mean_metrics = read_metrics(query_store)
    assert mean_metrics["ranker_ndcg"] == pytest.approx(
        np.mean([row[4] for row in rows])
    )
    assert (
        mean_metrics["ranker_ndcg"] > 2 * mean_metrics["popular_ndcg"]
        and query_store["judged_lists"].exists()
    )


@pytest.mark.parametrize(("heavy_from", "bits"), [(60, 1024), (10, 150)])
def test_related_movies_are_independent_of_heavy_user_count(
    spark, data_dir, monkeypatch, heavy_from, bits
):
    monkeypatch.setattr(audiences, "HEAVY_FROM", heavy_from)
    monkeypatch.setattr(audiences, "MOST_BITS", bits)
    assert_matches_sql(
        recommend.related_movies_by_raters(spark, data_dir),
        data_dir,
        recommend_sql.RELATED_MOVIES,
    )


def test_heavy_users_do_not_cause_movie_pair_explosion(spark, monkeypatch):
    """Five users rate disjoint movie sets, a sixth duplicates the first, and each movie has one extra rater unique to it."""
    raters_expr = "array_compact(array(id DIV 50000, if(id < 50000, 5, NULL), 10 + id))"
    positives_df = spark.range(250_000).selectExpr(
        f"explode({raters_expr}) AS user_id", "id AS movie_id"
    )
    joined_dfs, tiled_join = [], audiences.tiled_join
    monkeypatch.setattr(
        audiences,
        "tiled_join",
        lambda *args: joined_dfs.append(tiled_join(*args)) or joined_dfs[-1],
    )
    actual = collect_tuples(audiences.find_related_movies(positives_df, k=2))
    expected_neighbors = (
        (movie, [other for other in range(3) if other != movie])
        for movie in range(50_000)
    )
    assert_same_rows(
        actual,
        [
            (movie, rank, neighbors[rank - 1], 2, 2 / 3)
            for movie, neighbors in expected_neighbors
            for rank in (1, 2)
        ],
    )
    assert sum(df.count() for df in joined_dfs) < 260_000


@pytest.mark.parametrize("heavy_from", [100, 500])
def test_movie_cooccurrences_are_aggregated_within_tiles(
    spark, monkeypatch, heavy_from
):
    rated_mask = np.random.default_rng(1).random((12, 300)) < 0.7
    positives_df = session.create_small_df(
        spark, "user_id bigint, movie_id bigint", np.argwhere(rated_mask).tolist()
    )
    joined_dfs, tiled_join = [], audiences.tiled_join
    monkeypatch.setattr(
        audiences,
        "tiled_join",
        lambda *args: joined_dfs.append(tiled_join(*args)) or joined_dfs[-1],
    )
    monkeypatch.setattr(audiences, "HEAVY_FROM", heavy_from)
    cooccurrence = rated_mask.T.astype(int) @ rated_mask
    similarity = cooccurrence / np.sqrt(
        np.outer(cooccurrence.diagonal(), cooccurrence.diagonal())
    )
    expected = []
    for movie, order in enumerate(
        np.argsort(-np.floor(similarity * 1e6 + 0.5), kind="stable").tolist()
    ):
        top_neighbors = enumerate(
            [
                other
                for other in order
                if other != movie and cooccurrence[movie, other] >= 2
            ][:3],
            1,
        )
        expected += [
            (
                movie,
                rank,
                neighbor,
                cooccurrence.item(movie, neighbor),
                similarity.item(movie, neighbor),
            )
            for rank, neighbor in top_neighbors
        ]
    assert_same_rows(
        collect_tuples(audiences.find_related_movies(positives_df, k=3)), expected
    )
    assert (
        sum(df.count() for df in joined_dfs)
        < np.square(rated_mask.sum(axis=1)).sum() / 100
    )


def test_heavy_user_tiles_keep_only_the_first_tied_movies(spark, monkeypatch):
    joined_dfs, tiled_join = [], audiences.tiled_join
    monkeypatch.setattr(
        audiences,
        "tiled_join",
        lambda *args: joined_dfs.append(tiled_join(*args)) or joined_dfs[-1],
    )
    positives_df = spark.range(10_000).selectExpr(
        "id % 2 AS user_id", "id DIV 2 AS movie_id"
    )
    assert audiences.find_related_movies(positives_df, k=2).count() == 10_000
    assert (
        sum(len(row.xs) * len(row.ys) for df in joined_dfs for row in df.collect())
        == 3 * 3
    )
