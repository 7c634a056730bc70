"""Queries that build feature vectors from titles and genres."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.jobs import embedding
from reelsift.jobs.clustering import save_genre_labels
from reelsift.operators.features import word_counts
from reelsift.operators.neighbors import find_similar_movies
from reelsift.operators.profiles import with_genre_counts
from reelsift.plans import datasets
from reelsift.sources.inputs import read_catalog
from reelsift.sources.store import Store


def genre_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each movie's genres as a count vector over the catalogue's sorted genre labels."""
    catalog = read_catalog(spark, data_dir)
    return with_genre_counts(
        catalog, save_genre_labels(Store.scratch(spark), catalog)
    ).selectExpr("movie_id", "genre_counts")


def title_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of raw title words that the word vectors must cover, with word frequencies."""
    return word_counts(read_catalog(spark, data_dir))


def train_word_vectors(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train a 10-dimensional vector for each title word, then save and reload the vectors."""
    return embedding.save_word_vectors(
        Store.scratch(spark), read_catalog(spark, data_dir), seed
    )


def item_feature_vectors(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Save and return each movie's features (mean title word vector, then genre counts) and their text key."""
    return embedding.save_item_features(
        Store.scratch(spark), read_catalog(spark, data_dir), seed
    )


def embed_delivered_movies(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute features for the delivered movies using the catalogue's saved word vectors and genre labels."""
    store = Store.scratch(spark)
    catalog = read_catalog(spark, data_dir)
    embedding.save_word_vectors(store, catalog, seed)
    save_genre_labels(store, catalog)
    return embedding.embed_new_movies(store, datasets.delivered_movies(spark, data_dir))


def extend_word_vectors(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the trained word vectors, unchanged, plus ``induced`` vectors for a delivery's out-of-vocabulary words."""
    store = Store.scratch(spark)
    catalog = read_catalog(spark, data_dir)
    trained = embedding.save_word_vectors(store, store["movies"].replace(catalog), seed)
    store["movies"].upsert(datasets.delivered_movies(spark, data_dir))
    induced = embedding.add_new_words(store, store["movies"].read())
    return trained.selectExpr("*", "false AS induced").unionByName(
        induced.selectExpr("*", "true AS induced")
    )


def approx_similar_movies(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Find each movie's 10 approximate nearest neighbours by cosine similarity of title and genre features."""
    return find_similar_movies(item_feature_vectors(spark, data_dir, seed), seed=seed)
