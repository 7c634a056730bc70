"""Recommender backtesting: generate recommendations from historical ratings and evaluate them on later ratings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from reelsift.jobs import metrics
from reelsift.jobs.recommending import recommend
from reelsift.operators import cohorts, profiles
from reelsift.operators.merges import prefilter_by_keys
from reelsift.operators.predictions import RECOMMENDATIONS, best_by_genre
from reelsift.operators.ratings import (
    PAIR_KEY,
    filter_in_catalog,
    filter_rated_rows,
    latest_events,
)
from reelsift.operators.unseen import top_k_popular_unseen
from reelsift.session import materialize, run_concurrently, sql
from reelsift.sources.store import Store

RECOMMENDERS = ("ranker", "cohort", "cold", "popular")


def save_recommendation_lists(
    store: Store,
    ratings: DataFrame,
    positives: DataFrame,
    catalog: DataFrame,
    k: int,
    seed: int = 0,
) -> DataFrame:
    """Write the top-k recommendations per user from each of the ``RECOMMENDERS`` to ``judged_lists``.

    ``positives`` are the user-movie pairs in ``ratings`` whose movie is in the catalogue. Both must be materialised.
    """
    labels = profiles.collect_genre_labels(catalog)
    user_profiles = materialize(
        profiles.build_profile_vectors(
            profiles.compute_genre_means(ratings, catalog), labels
        )
    )
    unrated_movies = catalog.join(
        ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    recommendation_dfs = run_concurrently(
        store.spark,
        lambda: recommend(store, positives, k, seed),
        lambda: cohorts.recommend(
            ratings,
            catalog,
            materialize(cohorts.by_favorite_genre(ratings, catalog)),
            k,
        ),
        lambda: best_by_genre(user_profiles, unrated_movies, labels, k),
        lambda: top_k_popular_unseen(
            positives, positives.select("user_id").distinct(), k
        ),
    )
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS recommender", "user_id", "rank", "movie_id")
        for name, df in zip(RECOMMENDERS, recommendation_dfs, strict=True)
    )
    return store["judged_lists"].replace(reduce(DataFrame.unionByName, tagged_dfs))


def get_future_positives(
    feed: DataFrame, positives: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the feed's newly rated user-movie pairs for catalogue movies and users in ``positives``, less deletes."""
    rated_pairs = materialize(
        filter_in_catalog(filter_rated_rows(latest_events(feed)), catalog).select(
            *PAIR_KEY
        )
    )
    new_pairs = rated_pairs.join(
        prefilter_by_keys(positives, rated_pairs, PAIR_KEY), list(PAIR_KEY), "left_anti"
    )
    return new_pairs.join(
        positives.select("user_id").distinct(), "user_id", "left_semi"
    ).select(*PAIR_KEY)


def evaluate_recommendation_lists(
    recommendations: DataFrame, targets: DataFrame, recommenders: Sequence[str], k: int
) -> DataFrame:
    """Compute each recommender's hits and NDCG per user in ``targets``, along with the first recommender's list.

    Few recommendations are hits, so they are prefiltered against the targets to reduce the shuffle.
    """
    ideal_dcg = " + ".join(
        f"int(targets >= {rank}) / log2({rank + 1})" for rank in range(1, k + 1)
    )
    agg_exprs = (
        f"count_if(recommender = '{name}') AS {name}_found,"
        f" sum(if(recommender = '{name}', 1 / log2(rank + 1), 0)) AS {name}_gain"
        for name in recommenders
    )
    metric_exprs = (
        f"coalesce({name}_found, 0) AS {name}_hits, coalesce({name}_gain, 0) / ({ideal_dcg}) AS {name}_ndcg"
        for name in recommenders
    )
    return sql(
        f"""
        SELECT user_id, targets, coalesce(shown, array()) AS {recommenders[0]}_ids, {", ".join(metric_exprs)}
        FROM (SELECT user_id, count(*) AS targets FROM $targets GROUP BY user_id)
        LEFT JOIN (
            SELECT user_id, sort_array(collect_list(struct(rank, movie_id))).movie_id AS shown
            FROM $lists WHERE recommender = '{recommenders[0]}' GROUP BY user_id
        ) USING (user_id)
        LEFT JOIN (
            SELECT user_id, {", ".join(agg_exprs)} FROM $likely JOIN $targets USING (user_id, movie_id) GROUP BY user_id
        ) USING (user_id)
        """,
        lists=recommendations,
        likely=prefilter_by_keys(recommendations, targets, PAIR_KEY),
        targets=targets,
    )


def run_backtest(
    store: Store,
    ratings: DataFrame,
    catalog: DataFrame,
    feed: DataFrame,
    k: int = RECOMMENDATIONS,
    seed: int = 0,
) -> DataFrame:
    """Fit all recommenders on the current ``ratings`` only, evaluate them on ``feed``, and report mean metrics."""
    ratings = materialize(ratings.select(*PAIR_KEY, "rating"))
    positives = materialize(filter_in_catalog(ratings, catalog).select(*PAIR_KEY))
    recommendations = save_recommendation_lists(
        store, ratings, positives, catalog, k, seed
    )
    targets = materialize(get_future_positives(feed, positives, catalog))
    results = materialize(
        evaluate_recommendation_lists(recommendations, targets, RECOMMENDERS, k)
    )
    metric_columns = (
        f"{name}_{metric}" for name in RECOMMENDERS for metric in ("hits", "ndcg")
    )
    metrics.report(
        store,
        "backtest",
        results,
        **{column: f"avg({column})" for column in metric_columns},
    )
    return results
