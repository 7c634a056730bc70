"""Queries that train and evaluate recommenders and generate recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.jobs import backtest, maintenance, recommending, refresh
from reelsift.operators.audiences import find_related_movies
from reelsift.operators.predictions import best_by_genre
from reelsift.operators.profiles import collect_genre_labels
from reelsift.operators.ratings import PAIR_KEY, filter_in_catalog, filter_rated_rows
from reelsift.operators.unseen import top_k_popular_unseen
from reelsift.plans import datasets
from reelsift.session import materialize
from reelsift.sources.inputs import read_catalog, read_input
from reelsift.sources.store import Store

# Selects the content ranker's test movies; ratings of all other movies form the training set.
TEST_MOVIE_CONDITION = "movie_id % 5 = 0"

NEW_ROWS_PER_USER = 20


def _positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(datasets.positives(spark, data_dir).selectExpr(*PAIR_KEY))


def train_pairwise_ranker(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Train 30 latent factors per user and movie to rank rated movies above unrated ones."""
    user_factors, movie_factors = recommending.train_ranker(
        Store.scratch(spark), _positive_pairs(spark, data_dir), seed
    )
    return recommending.union_factor_tables(user_factors, movie_factors)


def train_ranker_by_item_key(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Train the ranker with the feature text as the item key, so that duplicate movies pool their ratings."""
    positives = datasets.positives(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    user_factors, movie_factors = recommending.train_ranker_by_item_key(
        Store.scratch(spark), positives, catalog, seed
    )
    return recommending.union_factor_tables(user_factors, movie_factors)


def fold_in_feed_users(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train movie factors on the history, fold in new users from the live feed, and return both sets of factors."""
    store = Store.scratch(spark)
    _, movie_factors = recommending.train_ranker(
        store, _positive_pairs(spark, data_dir), seed
    )
    new_user_factors = recommending.fold_in_users(
        store, datasets.newcomer_ratings(spark, data_dir), seed
    )
    return recommending.union_factor_tables(new_user_factors, movie_factors)


def update_ranker_after_delivery(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Train the ranker on the history, apply a delivery, then resume training and return the updated factors."""
    store = datasets.create_loaded_store(spark, data_dir)
    recommending.train_ranker(store, _positive_pairs(spark, data_dir), seed)
    index = maintenance.apply_delivery(store, *datasets.read_delivery(spark, data_dir))
    positives = materialize(
        filter_in_catalog(filter_rated_rows(index), store["movies"].read()).select(
            *PAIR_KEY
        )
    )
    return recommending.union_factor_tables(
        *recommending.update_ranker(store, positives, seed)
    )


def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Recommend to each user the top 10 movies by ranker score that they have not rated."""
    return recommending.recommend(
        Store.scratch(spark), datasets.positives(spark, data_dir), seed=seed
    )


def recommend_popular_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the 10 most-rated movies they have not rated, as the ranker's baseline and fallback."""
    users = (
        read_input(spark, data_dir, "ratings")
        .filter("user_id IS NOT NULL")
        .selectExpr("user_id")
        .distinct()
    )
    return top_k_popular_unseen(_positive_pairs(spark, data_dir), users)


def recommend_cold_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the 10 cold-start movies (those with no ratings) that best match their genre profile."""
    catalog = read_catalog(spark, data_dir)
    rated_movie_ids = (
        datasets.current_ratings(spark, data_dir).selectExpr("movie_id").distinct()
    )
    labels = collect_genre_labels(catalog)
    profiles = datasets.user_profiles(spark, data_dir, labels)
    return best_by_genre(
        profiles, catalog.join(rated_movie_ids, "movie_id", "left_anti"), labels
    )


def related_movies_by_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's top 10 related movies by rater overlap."""
    return find_related_movies(_positive_pairs(spark, data_dir))


def evaluate_ranker_holdout(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compare the ranker with the popularity baseline on the rank of each user's held-out last movie."""
    return recommending.evaluate_ranker(
        Store.scratch(spark), datasets.positives(spark, data_dir), seed
    )


def backtest_recommenders(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Backtest four recommenders, trained only on the history, against the movies each user rates in the live feed."""
    ratings = datasets.current_ratings(spark, data_dir)
    feed = read_input(spark, data_dir, "rating_feed")
    return backtest.run_backtest(
        Store.scratch(spark), ratings, read_catalog(spark, data_dir), feed, seed=seed
    )


def train_content_ranker(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Train a ranker on titles and genres only, and evaluate how it ranks rated movies within the held-out movies."""
    positives = datasets.positives(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return recommending.evaluate_content_ranker(
        Store.scratch(spark), positives, catalog, TEST_MOVIE_CONDITION, seed
    )


def predict_star_ratings(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return each user's held-out last rating with its predicted star rating and the global mean."""
    return recommending.evaluate_star_model(
        Store.scratch(spark), datasets.positives(spark, data_dir), seed
    )


def prediction_enrich(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Enrich the ratings index with the ranker's score for every combination of user and rated movie."""
    index = recommending.add_predictions(
        datasets.create_loaded_store(spark, data_dir), seed
    )
    return index.selectExpr(
        "user_id", "movie_id", "title", "rating", "predicted_rating"
    )


def top_prediction_enrich(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Score existing index rows with the ranker and insert rows for each user's top 20 movies."""
    index = recommending.add_predictions(
        datasets.create_loaded_store(spark, data_dir), seed, top=NEW_ROWS_PER_USER
    )
    return index.selectExpr(
        "user_id", "movie_id", "title", "rating", "predicted_rating"
    )


def refresh_and_search(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Run the load and both enrichments, then return results for all plain and personalised search requests."""
    return refresh.refresh(spark, data_dir, Store.scratch(spark).folder, seed)


def refresh_top_and_search(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Run a refresh that inserts predictions only for each user's top 20 movies, then return all search results."""
    return refresh.refresh(
        spark, data_dir, Store.scratch(spark).folder, seed, top=NEW_ROWS_PER_USER
    )


def refresh_after_delivery(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Apply a delivery, recompute the signals and return all saved-search matches, ranked and with explanations."""
    store = datasets.create_loaded_store(spark, data_dir)
    searches = read_input(spark, data_dir, "saved_searches")
    return refresh.refresh_after_delivery(
        store, *datasets.read_delivery(spark, data_dir), searches, seed
    )
