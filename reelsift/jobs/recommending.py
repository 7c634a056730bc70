"""Jobs that train the recommendation models and write their predictions."""

import math
from functools import partial

from pyspark.sql import DataFrame

from reelsift.jobs import metrics
from reelsift.jobs.embedding import save_item_features
from reelsift.operators import models, predictions
from reelsift.operators.bundled_rows import of_users
from reelsift.operators.ratings import (
    PAIR_KEY,
    filter_in_catalog,
    mark_last_held_out,
    filter_rated_rows,
)
from reelsift.session import materialize, run_concurrently, sql
from reelsift.sources.store import Store

# Predictions are written one user range at a time. Each range adds about this many rows, so an interrupted job loses
# little work. Ranges grow larger if there would otherwise be so many that each leaves most of the cluster idle.
ROWS_PER_RANGE = 1_000_000_000
MAX_RANGES = 256


def union_factor_tables(user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Union the user and movie factors into one table keyed by ``kind`` and ``entity_id``."""
    user_factors, movie_factors = (
        table.selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS entity_id", f"* EXCEPT ({kind}_id)"
        )
        for kind, table in [("user", user_factors), ("movie", movie_factors)]
    )
    return user_factors.unionByName(movie_factors)


def train_ranker(
    store: Store,
    positives: DataFrame,
    seed: int = 0,
    num_factors: int = models.NUM_FACTORS,
    epochs: int = models.EPOCHS,
    tag: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Train the ranker on materialized positives, then write and return ``user_factors`` and ``movie_factors``.

    Epochs are checkpointed to ``ranker_epochs``; a rerun with the same positives and seed resumes from the last one.
    """
    user_factors, movie_factors = models.train_ranker(
        positives, seed, store["ranker_epochs"].replace, num_factors, epochs
    )
    return store["user_factors"].replace(user_factors, tag), store[
        "movie_factors"
    ].replace(movie_factors, tag)


def update_ranker(
    store: Store, positives: DataFrame, seed: int = 0, tag: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Continue training the stored ranker on all current, materialized positives and write both factor tables.

    ``movie_factors`` is written last and its version identifies the epoch checkpoints, so an interrupted update
    resumes from them.
    """
    user_table = store["user_factors"]
    movie_table = store["movie_factors"]
    new_user_factors, new_movie_factors = models.update_ranker(
        positives,
        user_table.read(),
        movie_table.read(),
        movie_table.version(),
        seed,
        store["ranker_epochs"].replace,
    )
    return user_table.replace(new_user_factors, tag), movie_table.replace(
        new_movie_factors, tag
    )


def train_ranker_by_item_key(
    store: Store, positives: DataFrame, catalog: DataFrame, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Like ``train_ranker``, but treat movies that share an ``item_key`` as one item.

    Every movie gets its item's factors, even if the movie itself has no ratings.
    """
    movie_to_item = sql(
        """
        SELECT movie_id, item_id
        FROM $features
        JOIN (SELECT item_key, min(movie_id) AS item_id FROM $features GROUP BY item_key) USING (item_key)
        """,
        features=save_item_features(store, catalog, seed),
    )
    item_positives = materialize(
        positives.join(movie_to_item, "movie_id")
        .selectExpr("user_id", "item_id AS movie_id")
        .distinct()
    )
    user_factors, item_factors = models.train_ranker(
        item_positives, seed, save=store["ranker_epochs"].replace
    )
    movie_factors = movie_to_item.join(
        item_factors.withColumnRenamed("movie_id", "item_id"), "item_id"
    ).drop("item_id")
    return store["user_factors"].replace(user_factors), store["movie_factors"].replace(
        movie_factors
    )


def fold_in_users(store: Store, positives: DataFrame, seed: int = 0) -> DataFrame:
    """Upsert and return factors for users in ``positives`` who have none yet. Existing factors are unchanged."""
    new_user_positives = positives.join(
        store["user_factors"].read(), "user_id", "left_anti"
    )
    return store["user_factors"].upsert(
        models.fold_in(new_user_positives, store["movie_factors"].read(), seed)
    )


def add_predictions(
    store: Store,
    seed: int = 0,
    tag: str = "",
    top: int | None = None,
    exact: bool = True,
) -> DataFrame:
    """Publish item features, train the ranker on the ratings index, and merge a score for every pair into the index.

    If ``top`` is set, new rows are added only for each user's ``top`` highest-scoring unrated movies. If ``exact``
    is false, that search is approximate and may miss a few.

    The previous index stays readable until the last user range is written. An interrupted job resumes from its last
    epoch checkpoint, which yields the same factors, and then scores only the unfinished ranges.
    """
    index = store["ratings_index"].read_bundled()
    catalog = store["movies"].read()
    (user_factors, movie_factors), _ = run_concurrently(
        store.spark,
        lambda: train_ranker(
            store,
            materialize(
                filter_in_catalog(filter_rated_rows(index), catalog).selectExpr(
                    *PAIR_KEY
                )
            ),
            seed,
        ),
        lambda: store["item_features"].has(tag)
        or save_item_features(store, catalog, seed, tag),
    )

    def score_user_range(range_filter: str) -> DataFrame:
        rows = of_users(index, range_filter)
        bundled = True
        return predictions.with_predictions(
            rows,
            catalog,
            user_factors.filter(range_filter),
            movie_factors,
            top,
            exact,
            bundled,
        )

    users_per_range = max(
        1,
        ROWS_PER_RANGE // (top or movie_factors.count() or 1),
        math.ceil(user_factors.count() / MAX_RANGES),
    )
    part_builders = [
        partial(score_user_range, range_filter)
        for range_filter in predictions.user_ranges(user_factors, users_per_range)
    ]
    run_name = "-".join(
        map(
            str,
            [
                "predictions",
                store["movies"].version(),
                seed,
                top,
                exact,
                users_per_range,
            ],
        )
    )
    return store["ratings_index"].replace_in_parts(part_builders, run_name, tag)


def recommend(
    store: Store,
    positives: DataFrame,
    k: int = predictions.RECOMMENDATIONS,
    seed: int = 0,
) -> DataFrame:
    """Train the ranker and write each user's top ``k`` unrated movies to ``recommendations``."""
    pairs = materialize(positives.selectExpr(*PAIR_KEY))
    (user_factors, movie_factors), pairs_scored = train_ranker(
        store, pairs, seed
    ), store.spark.sparkContext.accumulator(0)
    recommendations = store["recommendations"].replace(
        predictions.best_unseen(user_factors, movie_factors, pairs, k, pairs_scored)
    )
    scored_fraction_sql = (
        f"try_divide({pairs_scored.value}D, count(*) * {movie_factors.count()}D)"
    )
    metrics.report(
        store, "recommend", user_factors, share_of_pairs_scored=scored_fraction_sql
    )
    return recommendations


def update_recommendations(
    store: Store,
    changed_pairs: DataFrame,
    tag: str,
    k: int = predictions.RECOMMENDATIONS,
    seed: int = 0,
) -> None:
    """Incrementally update the output of ``recommend`` for ``changed_pairs`` in the ratings index.

    The results stay exact, provided ``k`` matches the original run. Only the affected users' buckets are read, and
    only recommendations that may have changed are recomputed and rewritten. Users unknown to the ranker get
    ``newcomer_factors``, refitted on all their ratings whenever those change. A new user gets no recommendations
    unless they have rated a movie that has factors. Trained factors are unchanged.
    """
    recs_table = store["recommendations"]
    movie_factors = store["movie_factors"].read()
    if recs_table.has(tag):
        return
    changed_pairs = materialize(changed_pairs.select(*PAIR_KEY).dropna().distinct())
    affected_users = changed_pairs.select("user_id").distinct()

    def read_for_affected_users(table_name: str) -> DataFrame:
        return (
            store[table_name]
            .read(changed_pairs)
            .join(affected_users, "user_id", "left_semi")
        )

    rated_pairs = materialize(
        filter_rated_rows(read_for_affected_users("ratings_index")).select(*PAIR_KEY)
    )
    trained_factors = materialize(read_for_affected_users("user_factors"))
    current_recs = read_for_affected_users("recommendations")
    new_users, new_user_pairs = (
        df.join(trained_factors, "user_id", "left_anti")
        for df in (affected_users, rated_pairs)
    )
    new_user_factors, stale_users = run_concurrently(
        store.spark,
        lambda: store["newcomer_factors"].upsert(
            models.fold_in(new_user_pairs, movie_factors, seed), tag, clear=new_users
        ),
        lambda: materialize(
            predictions.outdated_users(
                current_recs,
                trained_factors,
                movie_factors,
                changed_pairs,
                rated_pairs,
                k,
            )
        ),
    )
    users_to_score = materialize(
        trained_factors.join(stale_users, "user_id", "left_semi").unionByName(
            new_user_factors
        )
    )
    updated_recs = predictions.best_unseen(
        users_to_score,
        movie_factors,
        rated_pairs.join(users_to_score, "user_id", "left_semi"),
        k,
    )
    recs_table.upsert(updated_recs, tag, clear=stale_users.union(new_users))


def evaluate_ranker(store: Store, positives: DataFrame, seed: int = 0) -> DataFrame:
    """Train with each user's last positive held out, and report the AUC of the ranker and a popularity baseline."""
    split = materialize(mark_last_held_out(positives).selectExpr(*PAIR_KEY, "held_out"))
    user_factors, movie_factors = train_ranker(
        store, split.filter("NOT held_out"), seed
    )
    results = materialize(
        sql(
            """
            SELECT user_id, movie_id, candidates, try_divide(beaten, candidates) AS popularity_auc, auc AS model_auc
            FROM $model JOIN $popularity USING (user_id)
            """,
            model=predictions.rank_quality(
                user_factors, movie_factors, split.filter("held_out"), split
            ),
            popularity=predictions.popularity_wins(
                movie_factors, split.filter("held_out"), split
            ),
        )
    )
    metrics.report(
        store,
        "ranker",
        results,
        popularity_auc="avg(popularity_auc)",
        model_auc="avg(model_auc)",
    )
    return results


def evaluate_content_ranker(
    store: Store,
    positives: DataFrame,
    catalog: DataFrame,
    holdout_filter: str,
    seed: int = 0,
) -> DataFrame:
    """Train a content-based ranker that uses only movie features, and evaluate it on held-out (cold-start) movies.

    ``holdout_filter`` is a SQL predicate on ``movie_id`` that selects the test movies. The model is written to
    ``content_model``.
    """
    pairs = materialize(positives.selectExpr(*PAIR_KEY))
    movie_factors = models.build_content_factors(
        save_item_features(store, catalog, seed)
    )
    user_factors = models.train_content_ranker(
        pairs, movie_factors.filter(f"NOT ({holdout_filter})"), seed
    )
    model = store["content_model"].replace(
        union_factor_tables(user_factors.drop("positives"), movie_factors)
    )
    return predictions.rank_quality(
        model.filter("kind = 'user'").selectExpr("entity_id AS user_id", "factors"),
        model.filter("kind = 'movie'")
        .selectExpr("entity_id AS movie_id", "factors")
        .filter(holdout_filter),
        probes=pairs.filter(holdout_filter),
        seen=pairs.filter(holdout_filter),
    )


def evaluate_star_model(store: Store, ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Train and write ``star_model`` with each user's last rating held out, then predict those and report the RMSE."""
    split = materialize(
        mark_last_held_out(ratings).selectExpr(*PAIR_KEY, "rating", "held_out")
    )
    model = store["star_model"].replace(
        models.train_rating_model(split.filter("NOT held_out"), seed)
    )
    estimates = materialize(
        models.predict_ratings(model, split.filter("held_out").drop("held_out"))
    )
    metrics.report(
        store,
        "star_model",
        estimates,
        baseline_rmse=metrics.root_mean_squared_error("baseline"),
        model_rmse=metrics.root_mean_squared_error("estimate"),
    )
    return estimates
